"""Preparation of text corpora for language-model training, as Spark jobs.

Each module is one operation on DataFrames; ``queries`` applies each of them to a folder of tables.
"""
