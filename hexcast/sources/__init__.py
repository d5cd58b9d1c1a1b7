"""Readers: the Parquet tables, CSV log folders, task files, per-series Parquet stores and JDBC."""
