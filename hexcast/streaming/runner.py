"""Starting streams over table folders and running them to the end of the available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import TABLES
from ..session import use_utc


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's Parquet file(s) as a file stream with the table's schema.

    The glob matches ``name.parquet`` exactly, whether it is one file or a folder of parts.
    """
    use_utc(spark)
    reader = spark.readStream.schema(TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.[p]arquet")


def run_to_end(writer, checkpoint: str, timeout_seconds: float | None = None,
               processing_time: str | None = None):
    """Start a stream with a checkpoint and wait for it.

    Without ``processing_time`` the stream takes everything available now and stops; with it the
    stream polls at that interval until ``timeout_seconds`` (then it is stopped).
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if processing_time:
        query = writer.trigger(processingTime=processing_time).start()
        query.awaitTermination(timeout_seconds)
        query.stop()
    else:
        query = writer.trigger(availableNow=True).start()
        if timeout_seconds is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_seconds):
            query.stop()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream failed: {err}")
    return query


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's output under ``path/batch_id=N``, replacing it on a replay."""
    df.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")


def latest_per_key(path: str, spark: SparkSession, key: list[str], schema: str | None = None) -> DataFrame:
    """Rows of the newest micro-batch per key from an upsert log written by ``write_batch``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    log = reader.parquet(path)
    newest = log.groupBy(*key).agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, [*key, "batch_id"]).drop("batch_id")
