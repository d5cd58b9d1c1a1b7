"""A live ranking of the active series of each period from a stream of updates to the activity sets."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.signals import active_series
from .runner import latest_per_key, run_to_end, write_batch

COLUMNS = ["period_start", "rank", "hexagon", "service_type", "member", "score"]


def current_members(updates: DataFrame) -> DataFrame:
    """The update that holds for each member of a period: the latest; of equally late ones that with the greatest
    score, and any score before a removal (a null score)."""
    return (updates.groupBy("period_start", "member").agg(F.max(F.struct("updated_at", "score")).alias("_last"))
            .select("period_start", "member", "_last.*"))


def stream_active_series(spark: SparkSession, updates: DataFrame, members_path: str, ranking_path: str,
                         checkpoint: str, timeout_seconds: float | None = None) -> DataFrame:
    """Keep the ranking current and return it.

    Each micro-batch adds the updates that hold in it to a log by date, and ranks the periods that it touched again from
    that log.  Which update holds doesn't depend on the order of delivery, so neither do the rankings; a replayed
    micro-batch writes the same again.  Only the dates of touched periods are read.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        held = current_members(batch).withColumn("period_date", F.to_date("period_start"))
        held.write.mode("overwrite").partitionBy("period_date").parquet(f"{members_path}/batch_id={batch_id}")
        log = spark.read.schema(f"{held.drop('period_date').schema.toDDL()}, batch_id bigint, period_date date").parquet(members_path)
        touched = log.where(F.col("batch_id") == batch_id).select("period_date", "period_start").distinct().persist()
        try:
            dates = [row.period_date for row in touched.select("period_date").distinct().collect()]
            known = (log.where((F.col("batch_id") <= batch_id) & F.col("period_date").isin(dates))
                     .join(touched.select("period_start"), "period_start", "left_semi"))
            ranked = active_series(current_members(known).where(F.col("score").isNotNull()))
            # A period without members keeps a row, which replaces its earlier ranking.
            write_batch(touched.select("period_start").join(ranked, "period_start", "left").select(*COLUMNS), ranking_path, batch_id)
        finally:
            touched.unpersist()

    run_to_end(updates.writeStream.foreachBatch(per_batch), checkpoint, timeout_seconds)
    try:
        return latest_per_key(ranking_path, spark, ["period_start"]).where(F.col("rank").isNotNull()).select(*COLUMNS)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return active_series(spark.createDataFrame([], "period_start timestamp, member string, score double"))
