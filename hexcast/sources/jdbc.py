"""Database tables and queries as DataFrames over JDBC.

A table name or a SELECT (wrapped as a subquery) is read in parallel ranges of a numeric or time
column; filters and column pruning written on the returned DataFrame are pushed into the
database query by Spark.  Column names can be given to rename the result positionally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_database(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
                  columns: list[str] | None = None, partition_column: str | None = None,
                  lower_bound=None, upper_bound=None, num_partitions: int | None = None,
                  fetch_size: int = 10_000, properties: dict | None = None) -> DataFrame:
    """Read ``table`` or the result of ``query`` from a JDBC database.

    With ``partition_column`` and bounds, the read is split into ``num_partitions`` range
    queries run by separate tasks; ``fetch_size`` rows are fetched per round trip.
    """
    if (table is None) == (query is None):
        raise ValueError("give exactly one of table or query")
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", int(fetch_size))
    source = table if table is not None else f"({query}) AS q"
    reader = reader.option("dbtable", source)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned read needs bounds and a partition count")
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", int(num_partitions)))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    if columns:
        if len(columns) != len(df.columns):
            raise ValueError(f"{len(columns)} names for {len(df.columns)} columns")
        df = df.toDF(*columns)
    return df
