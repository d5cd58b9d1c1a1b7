"""Stream jobs over the task queue, the envelope subject, the pricing log and the store."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import envelopes as env
from ..operators import export as ex
from ..operators import forecast as fc
from ..operators import snapshots as snap
from ..plans.ingest import sync_tasks
from ..schemas import LOG_COLUMNS, SNAPSHOT_COLUMNS
from ..sources.tables import read_or_empty
from .runner import latest_per_key, run_to_end, write_batch


def stream_task_ingest(spark: SparkSession, messages: DataFrame, members: DataFrame,
                       catalog: DataFrame, store_path: str, rejects_path: str, checkpoint: str,
                       canary: bool = False, timeout_seconds: float | None = None) -> DataFrame:
    """Keep the series store current from a task-message stream; first write wins.

    Each micro-batch is synced like the batch job: decoded, rejects quarantined under their
    batch id, repeated tasks reduced to the lowest msg_id, counted against the counter sets and
    appended to the store only for keys it does not hold.  Returns the store.
    """
    queue = "canary" if canary else "main"
    picked = messages.where(F.col("queue") == queue)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        sync_tasks(spark, batch, members, catalog, store_path, f"{rejects_path}/batch_id={batch_id}")

    run_to_end(picked.writeStream.foreachBatch(per_batch), checkpoint, timeout_seconds)
    return snap.store_rows(spark, store_path)


def stream_envelope_signals(spark: SparkSession, messages: DataFrame, staging_path: str,
                            checkpoint: str, subject: str = env.DEFAULT_SUBJECT,
                            timeout_seconds: float | None = None) -> DataFrame:
    """Decode an envelope stream into training signals appended to a staging table."""
    signals = env.envelope_signals(messages, subject)
    writer = signals.writeStream.format("parquet").option("path", staging_path).outputMode("append")
    run_to_end(writer, checkpoint, timeout_seconds)
    return spark.read.schema(signals.schema).parquet(staging_path)


def collect_messages(spark: SparkSession, messages: DataFrame, staging_path: str, checkpoint: str,
                     subject: str = env.DEFAULT_SUBJECT, max_messages: int | None = None,
                     timeout_seconds: float | None = None) -> tuple[DataFrame, bool]:
    """Rows of a subject's staged messages, and whether the stream's available input was read to its end.

    The first ``max_messages`` are chosen by msg_id over everything staged, whatever order the
    micro-batches came in; a micro-batch stages no more than it could contribute to them.
    """
    picked = messages.where(F.col("subject") == subject).select("msg_id", "value")

    def first(df: DataFrame) -> DataFrame:
        return df if max_messages is None else df.orderBy("msg_id").limit(max_messages)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(first(batch), staging_path, batch_id)

    query = (picked.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    complete = query.awaitTermination(timeout_seconds) is not False
    query.stop()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    try:
        staged = spark.read.schema(picked.schema).parquet(staging_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        staged = spark.createDataFrame([], picked.schema)
    return env.envelopes_to_rows(first(staged)).select("msg_id", "position", "row"), complete


def stream_bounded_collect(spark: SparkSession, messages: DataFrame, staging_path: str,
                           checkpoint: str, subject: str = env.DEFAULT_SUBJECT,
                           max_messages: int | None = None,
                           timeout_seconds: float | None = None) -> DataFrame:
    """The flattened rows of a subject's first ``max_messages`` messages by msg_id, or of those that
    arrived within the timeout."""
    return collect_messages(spark, messages, staging_path, checkpoint, subject, max_messages, timeout_seconds)[0]


def stream_incremental_export(spark: SparkSession, log: DataFrame, messages_path: str,
                              sent_path: str, cursor_path: str, checkpoint: str,
                              batch_size: int = ex.DEFAULT_BATCH_SIZE,
                              subject: str = ex.DEFAULT_SUBJECT, poll: str | None = None,
                              timeout_seconds: float | None = None, start=None,
                              end=None) -> DataFrame:
    """Export new pricing-log rows every poll interval as envelopes, exactly once.

    Each pass (micro-batch) numbers its rows in (from, seq) order into batches from 1, publishes
    the messages, records the rows it sent and then the cursor (from, seq of the last row sent)
    with the pass summary.  Stream offsets make each row arrive in exactly one pass; a replayed
    pass overwrites its own output.  With ``start``/``end`` only rows with start < from <= end
    are exported, and (without ``poll``) the range is exported once and the stream stops.
    Returns (seq, from) of every published row.
    """
    if start is not None:
        log = log.where(F.col("from") > F.lit(ex.whole_second(start)))
    if end is not None:
        log = log.where(F.col("from") <= F.lit(ex.whole_second(end)))
    def per_pass(rows: DataFrame, pass_id: int) -> None:
        rows = rows.select("seq", *LOG_COLUMNS)
        if not rows.take(1):
            return
        msgs = ex.envelopes(rows, subject, batch_size)
        write_batch(msgs, messages_path, pass_id)
        write_batch(rows.select("seq", "from"), sent_path, pass_id)
        cursor = rows.agg(F.max(F.struct("from", "seq")).alias("c"),
                          F.count(F.lit(1)).alias("rows"))
        summary = cursor.select(F.lit(pass_id).cast("bigint").alias("pass"),
                                F.col("c.from").alias("cursor_from"), F.col("c.seq").alias("cursor_seq"),
                                "rows", F.ceil(F.col("rows") / F.lit(batch_size)).cast("bigint").alias("batches"))
        write_batch(summary, cursor_path, pass_id)

    run_to_end(log.writeStream.foreachBatch(per_pass), checkpoint, timeout_seconds, poll)
    return read_or_empty(spark, sent_path, "seq bigint, `from` timestamp").select("seq", "from")


def stream_forecast_refresh(spark: SparkSession, snapshots: DataFrame, store_path: str,
                            forecasts_path: str, checkpoint: str,
                            horizons=fc.DEFAULT_HORIZONS,
                            timeout_seconds: float | None = None) -> DataFrame:
    """Keep forecasts of every series current while snapshots stream in.

    Each micro-batch is appended to a working store (first write wins); the series it touched
    are re-forecast over all their rows so far (a semi-join prunes the store to them) and the
    result replaces their earlier forecasts in an upsert log keyed by series.
    """
    key = ["hexagon", "service_type"]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*SNAPSHOT_COLUMNS).withColumn("seq", F.lit(batch_id).cast("bigint"))
        stored = snap.read_store(spark, store_path)
        fresh = snap.merge_new(stored, rows).select(*SNAPSHOT_COLUMNS)
        snap.write_store_rows(fresh, store_path)
        touched = batch.select(*key).distinct()
        history = snap.store_rows(spark, store_path).join(touched, key, "left_semi")
        write_batch(fc.demand_forecast(history, horizons), forecasts_path, batch_id)

    run_to_end(snapshots.writeStream.foreachBatch(per_batch), checkpoint, timeout_seconds)
    columns = ["hexagon", "service_type", "horizon_min", "demand", "driver_gap",
               "surge_delta_percent", "confidence"]
    try:
        return latest_per_key(forecasts_path, spark, key).select(*columns)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], fc.demand_forecast(
            spark.createDataFrame([], snap.STORE_SCHEMA)).schema)
