"""Ingest jobs: pricing log or queued tasks to snapshots in the series store, and the backfill."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import PERIOD_MINUTES, period_seconds
from ..operators import forecast as fc
from ..operators import signals, snapshots as snap, tasks as tk
from ..schemas import SNAPSHOT_COLUMNS
from ..session import new_workspace
from ..sources.tables import read_table
from . import forecasting as fc_sql
from .tasks import TASK_DECODE_SQL, task_sync_sql


def cumulative_surge_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored series with missing running surge totals filled from the per-period surges."""
    return snap.fill_running_totals(read_table(spark, tables_dir, "snapshots")).select(*SNAPSHOT_COLUMNS)


def log_snapshots(log: DataFrame, minutes: float = PERIOD_MINUTES) -> DataFrame:
    """One snapshot per (cell, service type, period) of the pricing log, with ``seq`` for merging.

    A single fused aggregate yields the proxy counts, the smallest city and the period's last
    row; signals and surge values are then plain column expressions.
    """
    agg = signals.log_period_aggregate(log, minutes)
    counted = agg.select("*", *signals.proxy_counts())
    sig = snap.snapshot_signals(counted)
    return sig.select(
        F.col("hex_id").alias("hexagon"), "service_type", "city_id", "period_start", "period_end",
        "acceptance_rate", "price_conversion", "demand_signal", "supply_signal",
        *signals.latest_surge_columns(), F.lit(0).cast("bigint").alias("seq"))


def append_log_snapshots(spark: SparkSession, store_path: str, log: DataFrame) -> DataFrame:
    """Append the log's snapshots to the store (stored periods win); returns the store after."""
    snap.append_to_store(spark, store_path, log_snapshots(log))
    return snap.store_rows(spark, store_path)


def require_rows(df: DataFrame, what: str) -> None:
    if not df.take(1):
        raise ValueError(f"no input: {what} is empty")


def backfill_forecast(spark: SparkSession, tables_dir: str, store_path: str | None = None,
                      output_path: str | None = None, minutes: float = PERIOD_MINUTES) -> DataFrame:
    """Whole offline job: pricing log to snapshots appended to the store, then forecasts for every
    series at 30, 60 and 90 minutes, also written as JSON lines."""
    period_seconds(minutes)
    work = None
    if store_path is None or output_path is None:
        work = new_workspace(spark, "backfill")
    store = store_path or f"{work}/store"
    out = output_path or f"{work}/forecasts"
    log = read_table(spark, tables_dir, "surge_log")
    require_rows(log.select("seq"), "pricing log")
    append_log_snapshots(spark, store, log)
    forecasts = fc.demand_forecast(snap.store_rows(spark, store))
    forecasts.write.mode("overwrite").json(out)
    return spark.read.schema(forecasts.schema).json(out)


def dedupe_tasks(tasks: DataFrame) -> DataFrame:
    """One task per (hexagon, service_type, period_start): the lowest msg_id wins."""
    others = [c for c in tasks.columns if c not in ("hexagon", "service_type", "period_start")]
    first = tasks.groupBy("hexagon", "service_type", "period_start").agg(
        F.min_by(F.struct(*others), F.col("msg_id")).alias("_t"))
    return first.select("hexagon", "service_type", "period_start", "_t.*")


def task_snapshots(tasks: DataFrame, members: DataFrame, catalog: DataFrame,
                   window=None) -> DataFrame:
    """Snapshots of distinct tasks from their counter sets; surge values unknown (null)."""
    counts = tk.task_counter_join(tasks, members, catalog, window=window)
    joined = tasks.select("msg_id", "city_id", "period_end").join(counts, "msg_id")
    sig = snap.snapshot_signals(joined)
    return sig.select(
        "hexagon", "service_type", "city_id", "period_start", "period_end",
        "acceptance_rate", "price_conversion", "demand_signal", "supply_signal",
        F.lit(None).cast("bigint").alias("rule_sheet_id"),
        F.lit(None).cast("double").alias("surge_percent"),
        F.lit(None).cast("double").alias("surge_absolute"),
        F.lit(None).cast("double").alias("cumulative_surge_percent"),
        F.lit(None).cast("double").alias("cumulative_surge_absolute"),
        F.col("msg_id").alias("seq"))


def quarantine(spark: SparkSession, rejects: DataFrame, rejects_path: str) -> None:
    """Append rejected messages ``(msg_id, body)`` not already quarantined (reruns add nothing)."""
    try:
        known = spark.read.schema("msg_id bigint, body string").parquet(rejects_path).select("msg_id")
        rejects = rejects.join(known, "msg_id", "left_anti")
    except AnalysisException:
        pass
    rejects.write.mode("append").parquet(rejects_path)


def sync_tasks(spark: SparkSession, messages: DataFrame, members: DataFrame, catalog: DataFrame,
               store_path: str, rejects_path: str) -> int:
    """Decode messages, quarantine rejects, build snapshots of new tasks and append them.

    Returns the number of rows appended.  Rerunning with the same messages appends nothing.
    """
    decoded = tk.decode_payloads(messages.select("msg_id", "body", F.col("body").alias("raw_body")))
    # Reused by the quarantine write and the sync below; inputs are deterministic, so a lost
    # executor recomputes its blocks.
    decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        quarantine(spark, decoded.where(~F.col("valid")).select("msg_id", F.col("raw_body").alias("body")),
                   rejects_path)
        tasks = dedupe_tasks(decoded.where("valid").select("msg_id", *tk.TASK_COLUMNS))
        tasks = tasks.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            window = tk.time_window(tasks)
            if window is None:
                return 0
            return snap.append_to_store(spark, store_path,
                                        task_snapshots(tasks, members, catalog, window))
        finally:
            tasks.unpersist()
    finally:
        decoded.unpersist()


def task_sync(spark: SparkSession, tables_dir: str, store_path: str | None = None,
              rejects_path: str | None = None, queue: str | None = None) -> DataFrame:
    """Batch sync of the task queue into the series store; returns the store after the sync.

    ``queue`` restricts to one queue ('main' or 'canary'); None takes every message.
    """
    work = None
    if store_path is None or rejects_path is None:
        work = new_workspace(spark, "task-sync")
    store = store_path or f"{work}/store"
    rejects = rejects_path or f"{work}/rejects"
    messages = read_table(spark, tables_dir, "task_messages")
    if queue is not None:
        messages = messages.where(F.col("queue") == queue)
    sync_tasks(spark, messages, read_table(spark, tables_dir, "counter_members"),
               read_table(spark, tables_dir, "service_catalog"), store, rejects)
    return snap.store_rows(spark, store)


CUMULATIVE_SURGE_FILL_SQL = """
WITH s AS (
  SELECT *,
    count(cumulative_surge_percent) OVER w AS gp,
    count(cumulative_surge_absolute) OVER w AS ga
  FROM snapshots
  WINDOW w AS (PARTITION BY hexagon, service_type ORDER BY period_start
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT hexagon, service_type, city_id, period_start, period_end, acceptance_rate, price_conversion,
       demand_signal, supply_signal, rule_sheet_id, surge_percent, surge_absolute,
       coalesce(cumulative_surge_percent,
                sum(coalesce(cumulative_surge_percent, CASE WHEN surge_percent IS NULL OR isnan(surge_percent) THEN 0.0 ELSE surge_percent END))
                OVER (PARTITION BY hexagon, service_type, gp ORDER BY period_start
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS cumulative_surge_percent,
       coalesce(cumulative_surge_absolute,
                sum(coalesce(cumulative_surge_absolute, CASE WHEN surge_absolute IS NULL OR isnan(surge_absolute) THEN 0.0 ELSE surge_absolute END))
                OVER (PARTITION BY hexagon, service_type, ga ORDER BY period_start
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS cumulative_surge_absolute
FROM s
"""

LOG_NEW_ROWS_CTES = """
WITH l AS (
  SELECT *, to_timestamp(floor(epoch_us(clickhouse_time) / 450000000) * 450) AS period_start,
         row_number() OVER (PARTITION BY hex_id, service_type,
                                         to_timestamp(floor(epoch_us(clickhouse_time) / 450000000) * 450)
                            ORDER BY clickhouse_time DESC, seq DESC) AS last_rank
  FROM surge_log WHERE hex_id IS NOT NULL
), g AS (
  SELECT hex_id AS hexagon, service_type, period_start, count(*) AS n, min(city_id) AS city_id,
         sum(CASE WHEN surge_percent IS NULL OR isnan(surge_percent) THEN 0.0 ELSE abs(surge_percent) END) AS s
  FROM l GROUP BY ALL
), c AS (
  SELECT *, floor(10.0 * s + 5.0 * n) AS requests, floor(15.0 * s + 8.0 * n) AS get_prices FROM g
), c2 AS (
  SELECT *, floor(requests * 0.7::DOUBLE) AS accepts, floor(get_prices * 0.6::DOUBLE) AS ride_requests FROM c
), snap AS (
  SELECT c2.hexagon, c2.service_type, c2.city_id, c2.period_start,
         c2.period_start + INTERVAL 450 SECOND AS period_end,
         CASE WHEN requests <= 0 THEN 0.0 ELSE least(greatest(accepts / requests, 0.0), 5.0) END AS acceptance_rate,
         CASE WHEN get_prices <= 0 THEN 0.0 ELSE least(greatest(ride_requests / get_prices, 0.0), 5.0) END AS price_conversion,
         ride_requests + 0.5 * get_prices AS demand_signal,
         greatest(accepts, 1.0) AS supply_signal,
         CASE WHEN l.rule_sheet_id <> 0 THEN l.rule_sheet_id END AS rule_sheet_id,
         CASE WHEN l.surge_percent IS NULL OR isnan(l.surge_percent) THEN 0.0 ELSE l.surge_percent END AS surge_percent,
         CASE WHEN l.surge_absolute IS NULL OR isnan(l.surge_absolute) THEN 0.0 ELSE l.surge_absolute END AS surge_absolute,
         CASE WHEN NOT isnan(l.cumulative_surge_percent) THEN l.cumulative_surge_percent END AS cp,
         CASE WHEN NOT isnan(l.cumulative_surge_absolute) THEN l.cumulative_surge_absolute END AS ca
  FROM c2 JOIN l ON l.hex_id = c2.hexagon AND l.service_type IS NOT DISTINCT FROM c2.service_type
               AND l.period_start = c2.period_start AND l.last_rank = 1
)
"""

LOG_SNAPSHOTS_SQL = LOG_NEW_ROWS_CTES + """, seg AS (
  SELECT *, count(cp) OVER w AS gp, count(ca) OVER w AS ga FROM snap
  WINDOW w AS (PARTITION BY hexagon, service_type ORDER BY period_start
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT hexagon, service_type, city_id, period_start, period_end, acceptance_rate, price_conversion,
       demand_signal, supply_signal, rule_sheet_id, surge_percent, surge_absolute,
       coalesce(cp, sum(coalesce(cp, surge_percent)) OVER (PARTITION BY hexagon, service_type, gp
                ORDER BY period_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS cumulative_surge_percent,
       coalesce(ca, sum(coalesce(ca, surge_absolute)) OVER (PARTITION BY hexagon, service_type, ga
                ORDER BY period_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS cumulative_surge_absolute
FROM seg
"""

BACKFILL_FORECAST_SQL = (
    "WITH snapshots AS (" + LOG_SNAPSHOTS_SQL + ")\nSELECT * FROM (" + fc_sql.DEMAND_FORECAST_SQL + ") f"
)

TASK_SYNC_SQL = task_sync_sql(TASK_DECODE_SQL)
