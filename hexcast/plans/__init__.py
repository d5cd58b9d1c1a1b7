"""Whole jobs over a folder of tables.  Each public function takes (spark, tables_dir) and
returns a DataFrame; parameters have the defaults of the production cadence.  Where a job's
result can be stated in SQL, the SQL sits beside it as a module constant and serves as its test.
"""
