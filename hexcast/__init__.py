"""hexcast: short-term ride demand and surge forecasting over hexagonal map cells, on Spark.

The package turns pricing logs, counter-set members and snapshot-build tasks into a
deduplicated time series per (hexagon, service_type), forecasts demand at several horizons,
trains an elastic net and a temporal convolutional model across the cluster, and exports
pricing-log slices as batched JSON envelopes.  Everything is expressed with DataFrames,
MLlib and Structured Streaming.

Layout:
    functions/  column expressions (periods, ISO time text, rounding, strict parsing, JSON)
    sources/    readers for the tables, CSV log folders, task files and per-series Parquet stores
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole jobs over a folder of tables, each taking (spark, tables_dir)
    streaming/  Structured Streaming forms of ingest, counting, export and training
"""

SERIES_KEY = ("hexagon", "service_type")
