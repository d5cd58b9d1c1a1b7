"""Stream jobs run over a folder of tables: each table is read as a file stream, the job runs to
the end of the available input with its checkpoint in a fresh folder under the shared checkpoint
folder, and the result is read back from the job's sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import envelopes as env
from ..session import new_workspace
from ..sources.tables import read_table
from ..streaming import activity, counts, jobs, watch
from ..streaming.runner import stream_table
from .logs import PRICE_COUNTS_SQL
from .tasks import TASK_DECODE_SQL, task_sync_sql


def stream_period_counts(spark: SparkSession, tables_dir: str, mode: str = "update") -> DataFrame:
    """Live distinct-member counts per period, cell and service from the counter stream."""
    work = new_workspace(spark, "period-counts")
    return counts.stream_period_counts(spark, stream_table(spark, tables_dir, "counter_members"),
                                       f"{work}/counts", f"{work}/checkpoint", mode=mode)


def approx_period_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct-member counts per period, cell and service over the whole table."""
    return counts.approx_period_counts(read_table(spark, tables_dir, "counter_members"))


def stream_task_ingest(spark: SparkSession, tables_dir: str, canary: bool = False) -> DataFrame:
    """The series store kept current from the task-message stream of one queue."""
    work = new_workspace(spark, "task-ingest")
    return jobs.stream_task_ingest(
        spark, stream_table(spark, tables_dir, "task_messages"),
        read_table(spark, tables_dir, "counter_members"),
        read_table(spark, tables_dir, "service_catalog"),
        f"{work}/store", f"{work}/rejects", f"{work}/checkpoint", canary)


def stream_envelope_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training signals decoded continuously from the envelope stream into a staging table."""
    work = new_workspace(spark, "envelope-signals")
    return jobs.stream_envelope_signals(spark, stream_table(spark, tables_dir, "envelopes"),
                                        f"{work}/staging", f"{work}/checkpoint")


def stream_bounded_collect(spark: SparkSession, tables_dir: str,
                           subject: str = env.DEFAULT_SUBJECT,
                           max_messages: int | None = None) -> DataFrame:
    """Envelope rows of a subject collected from the stream until a cap or a timeout."""
    work = new_workspace(spark, "collect")
    return jobs.stream_bounded_collect(spark, stream_table(spark, tables_dir, "envelopes"),
                                       f"{work}/staging", f"{work}/checkpoint", subject, max_messages)


def stream_incremental_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pricing-log row exported exactly once as envelopes, pass by pass."""
    work = new_workspace(spark, "incremental-export")
    return jobs.stream_incremental_export(
        spark, stream_table(spark, tables_dir, "surge_log"), f"{work}/messages", f"{work}/sent",
        f"{work}/cursor", f"{work}/checkpoint")


def stream_forecast_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecasts of every series kept current while the snapshots stream in."""
    work = new_workspace(spark, "forecast-refresh")
    return jobs.stream_forecast_refresh(spark, stream_table(spark, tables_dir, "snapshots"),
                                        f"{work}/store", f"{work}/forecasts", f"{work}/checkpoint")


def stream_demand_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live demand of every series against the twelve periods before, with alerts."""
    return watch.stream_demand_watch(spark, stream_table(spark, tables_dir, "counter_members"),
                                     read_table(spark, tables_dir, "service_catalog"), new_workspace(spark, "demand-watch"))


def stream_active_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The active series of each period, ranked live from the stream of updates to the activity sets."""
    work = new_workspace(spark, "active-series")
    return activity.stream_active_series(spark, stream_table(spark, tables_dir, "activity_updates"),
                                         f"{work}/members", f"{work}/ranking", f"{work}/checkpoint")


STREAM_ACTIVE_SERIES_SQL = r"""
WITH m AS (
  SELECT period_start, member, score,
         row_number() OVER (PARTITION BY period_start, member ORDER BY updated_at DESC, score DESC NULLS LAST) AS n
  FROM activity_updates
), s AS (
  SELECT period_start, member, score, try_cast(split_part(member, ':', 1) AS BIGINT) AS hexagon,
         try_cast(split_part(member, ':', 2) AS INTEGER) AS service_type
  FROM m WHERE n = 1 AND score IS NOT NULL AND regexp_matches(member, '^[+-]?[0-9]+:[+-]?[0-9]+(:|$)')
)
SELECT period_start, CAST(row_number() OVER (PARTITION BY period_start ORDER BY score DESC, encode(member) DESC) AS INTEGER) AS rank,
       hexagon, service_type, member, score
FROM s WHERE hexagon IS NOT NULL AND service_type IS NOT NULL
"""

STREAM_PERIOD_COUNTS_SQL = """
SELECT to_timestamp(floor(epoch_us(event_time) / 450000000) * 450) AS period_start, hexagon, service,
       count(DISTINCT CASE WHEN kind = 'requests' THEN member END) AS requests,
       count(DISTINCT CASE WHEN kind = 'accepts' THEN member END) AS accepts,
       count(DISTINCT CASE WHEN kind = 'ride_requests' THEN member END) AS ride_requests,
       count(DISTINCT CASE WHEN kind = 'get_prices' THEN member END) AS get_prices
FROM counter_members WHERE kind IN ('requests', 'accepts', 'ride_requests', 'get_prices')
GROUP BY ALL
"""

STREAM_INCREMENTAL_EXPORT_SQL = 'SELECT seq, "from" FROM surge_log'

STREAM_TASK_INGEST_SQL = task_sync_sql(
    TASK_DECODE_SQL.replace("FROM task_messages", "FROM task_messages WHERE queue = 'main'"))

STREAM_DEMAND_WATCH_SQL = f"""
WITH d AS (
  SELECT hexagon, service_type, period_start, ride_requests + 0.5::DOUBLE * get_prices AS demand FROM ({PRICE_COUNTS_SQL}) p
), s AS (
  SELECT d.hexagon, d.service_type, d.period_start, d.demand, coalesce(sum(b.demand), 0) / 12 AS usual,
         coalesce(sum(b.demand * b.demand), 0) / 12 AS squares
  FROM d LEFT JOIN d b ON b.hexagon = d.hexagon AND b.service_type = d.service_type AND b.period_start < d.period_start
                      AND b.period_start >= d.period_start - INTERVAL 5400 SECOND
  GROUP BY ALL
)
SELECT hexagon, service_type, period_start, demand, usual, sqrt(greatest(squares - usual * usual, 0)) AS spread,
       demand > usual + 3 * greatest(sqrt(greatest(squares - usual * usual, 0)), 1) AS alert
FROM s
"""
