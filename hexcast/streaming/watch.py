"""Live demand of every series against what was usual just before, with an alert where it far exceeds that."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.periods import period_start
from ..operators.signals import price_counts_by_type
from ..sources.tables import read_or_empty
from .counts import add_first_seen
from .runner import latest_per_key, run_to_end, write_batch

KINDS = ("ride_requests", "get_prices")
COUNTS_SCHEMA = "period_start timestamp, hexagon bigint, service int, ride_requests bigint, get_prices bigint, period_date date, batch_id bigint"
TYPES_SCHEMA = "service_type int, batch_id bigint"
RESULT_SCHEMA = "hexagon bigint, service_type int, period_start timestamp, demand double, usual double, spread double, alert boolean"


def demand_alerts(counts: DataFrame, periods: int = 12, seconds: int = 450) -> DataFrame:
    """Demand of each row, mean and deviation of the ``periods`` before it (0 where there is no row), and the alert."""
    w = (Window.partitionBy("hexagon", "service_type").orderBy(F.unix_seconds("period_start"))
         .rangeBetween(-periods * seconds, -1))
    rows = counts.withColumn("demand", F.col("ride_requests") + F.lit(0.5) * F.col("get_prices"))
    total, squares = F.coalesce(F.sum("demand").over(w), F.lit(0.0)), F.coalesce(F.sum(F.col("demand") * F.col("demand")).over(w), F.lit(0.0))
    return (rows.withColumn("usual", total / periods).withColumn("spread", F.sqrt(periods * squares - total * total) / periods)
            .withColumn("alert", F.col("demand") > F.col("usual") + 3 * F.greatest("spread", F.lit(1.0)))
            .select("hexagon", "service_type", "period_start", "demand", "usual", "spread", "alert"))


def stream_demand_watch(spark: SparkSession, members: DataFrame, catalog: DataFrame, folder: str, periods: int = 12,
                        seconds: int = 450, timeout_seconds: float | None = None) -> DataFrame:
    """Keep the alerts current under ``folder`` and return them.

    Each micro-batch stores the members that it is the first to see and their counts.  It then brings the periods that
    it touched and the ``periods`` after them up to date, from the stored counts of those cells around that time.  Late
    members count like others, and a replayed micro-batch writes the same again.  A type without a catalog entry takes
    part once it has a ride request, which touches all price views of that type.
    """
    def around(touched: DataFrame, before: int) -> DataFrame:
        steps = F.explode(F.sequence(F.lit(-before), F.lit(periods)))
        return (touched.select("hexagon", "period_start", steps.alias("_step"))
                .select("hexagon", F.timestamp_seconds(F.unix_seconds("period_start") + F.col("_step") * seconds).alias("period_start")).distinct())

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        first = add_first_seen(spark, batch, batch_id, f"{folder}/members")
        (first.groupBy("period_start", "hexagon", "service").agg(*[F.count(F.when(F.col("kind") == kind, 1)).alias(kind) for kind in KINDS])
         .withColumn("period_date", F.to_date("period_start"))
         .write.mode("overwrite").partitionBy("period_date").parquet(f"{folder}/counts/batch_id={batch_id}"))
        known = read_or_empty(spark, f"{folder}/types", TYPES_SCHEMA).where(F.col("batch_id") < batch_id)
        types = (first.where("kind = 'ride_requests'").select(F.col("service").alias("service_type")).distinct()
                 .join(known, "service_type", "left_anti"))
        write_batch(types, f"{folder}/types", batch_id)
        seen = spark.read.schema(TYPES_SCHEMA).parquet(f"{folder}/types").where(F.col("batch_id") <= batch_id)
        log = spark.read.schema(COUNTS_SCHEMA).parquet(f"{folder}/counts").where(F.col("batch_id") <= batch_id)
        # Few: types enter this list once.
        new = [row.service_type for row in seen.where(F.col("batch_id") == batch_id).join(catalog, "service_type", "left_anti").collect()]
        touched = log.where((F.col("batch_id") == batch_id) | (F.col("service").isin(new) & (F.col("get_prices") > 0)))
        touched = touched.select("hexagon", "period_start").distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            span = touched.agg(F.min("period_start").alias("low"), F.max("period_start").alias("high")).first()
            if span.low is not None:
                reach = F.expr(f"INTERVAL {periods * seconds} SECONDS")
                near = log.where(F.col("period_date").between(F.to_date(F.lit(span.low) - reach), F.to_date(F.lit(span.high) + reach)))
                counts = (near.join(around(touched, periods), ["hexagon", "period_start"], "left_semi")
                          .groupBy("period_start", "hexagon", "service").agg(*[F.sum(kind).alias(kind) for kind in KINDS]))
                alerts = demand_alerts(price_counts_by_type(counts, catalog, seen), periods, seconds)
                write_batch(alerts.join(around(touched, 0), ["hexagon", "period_start"], "left_semi"), f"{folder}/alerts", batch_id)
        finally:
            touched.unpersist()

    rows = (members.where(F.col("kind").isin(*KINDS))
            .select(period_start(F.col("event_time"), seconds).alias("period_start"), "hexagon", "service", "kind", "member"))
    run_to_end(rows.writeStream.foreachBatch(per_batch), f"{folder}/checkpoint", timeout_seconds)
    names = [field.split()[0] for field in RESULT_SCHEMA.split(", ")]
    if not read_or_empty(spark, f"{folder}/alerts", RESULT_SCHEMA).take(1):
        return spark.createDataFrame([], RESULT_SCHEMA)
    return latest_per_key(f"{folder}/alerts", spark, ["hexagon", "service_type", "period_start"]).select(*names)
