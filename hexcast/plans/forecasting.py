"""Serving-side queries over the series store: tails, trends, forecasts, bulk requests, catalog."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators import forecast as fc
from ..sources.tables import read_table


def history_tail(spark: SparkSession, tables_dir: str, limit: int = fc.HISTORY_LIMIT) -> DataFrame:
    """Newest ``limit`` rows of every stored series, oldest first (rn 1..k)."""
    return fc.history_tail(read_table(spark, tables_dir, "snapshots"), limit)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest stored row of every series."""
    return fc.latest_snapshot(read_table(spark, tables_dir, "snapshots"))


def series_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-series linear demand trend and confidence over the newest 96 usable periods."""
    return fc.series_trend(read_table(spark, tables_dir, "snapshots"))


def demand_forecast(spark: SparkSession, tables_dir: str,
                    horizons: Sequence[int] = fc.DEFAULT_HORIZONS) -> DataFrame:
    """Demand, driver shortfall and surge change for every series at 30, 60 and 90 minutes."""
    return fc.demand_forecast(read_table(spark, tables_dir, "snapshots"), horizons)


def series_catalog(spark: SparkSession, tables_dir: str, service_type: int | None = None) -> DataFrame:
    """Every stored series, optionally of one service type, cell id as text."""
    return fc.series_catalog(read_table(spark, tables_dir, "snapshots"), service_type)


def bulk_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers to every bulk forecast request."""
    return fc.bulk_forecast(read_table(spark, tables_dir, "forecast_requests"),
                            read_table(spark, tables_dir, "snapshots"))


HISTORY_TAIL_SQL = """
SELECT hexagon, service_type, city_id, period_start, period_end, acceptance_rate, price_conversion,
       demand_signal, supply_signal, rule_sheet_id, surge_percent, surge_absolute,
       cumulative_surge_percent, cumulative_surge_absolute,
       CAST(count(*) OVER (PARTITION BY hexagon, service_type) - d + 1 AS INTEGER) AS rn
FROM (SELECT *, row_number() OVER (PARTITION BY hexagon, service_type ORDER BY period_start DESC) AS d
      FROM snapshots) t
WHERE d <= 96
"""

LATEST_SNAPSHOT_SQL = """
SELECT hexagon, service_type, city_id, period_start, period_end, acceptance_rate, price_conversion,
       demand_signal, supply_signal, rule_sheet_id, surge_percent, surge_absolute,
       cumulative_surge_percent, cumulative_surge_absolute
FROM (SELECT *, row_number() OVER (PARTITION BY hexagon, service_type ORDER BY period_start DESC) AS d
      FROM snapshots) t
WHERE d = 1
"""

SERIES_TREND_SQL = """
WITH kept AS (
  SELECT hexagon, service_type, demand_signal, supply_signal, d,
         count(*) OVER (PARTITION BY hexagon, service_type) AS k
  FROM (SELECT *, row_number() OVER (PARTITION BY hexagon, service_type ORDER BY period_start DESC) AS d
        FROM snapshots WHERE demand_signal IS NOT NULL) u
  WHERE d <= 96
)
SELECT hexagon, service_type, CAST(count(*) AS INTEGER) AS n,
       regr_slope(demand_signal, k - d) AS slope,
       regr_intercept(demand_signal, k - d) AS intercept,
       avg(demand_signal) AS mean, stddev_samp(demand_signal) AS std,
       greatest(0.2, 1 - stddev_samp(demand_signal) / (avg(demand_signal) + 1e-6)) AS confidence,
       max(CASE WHEN d = 1 THEN demand_signal END) AS last_demand,
       max(CASE WHEN d = 1 THEN supply_signal END) AS last_supply
FROM kept
GROUP BY hexagon, service_type
HAVING count(*) >= 4
"""

_PROJECT = """
  floor(100 * dm + 0.5 + 1e-7) / 100 AS demand,
  floor(100 * (dm - last_supply) + 0.5 + 1e-7) / 100 AS driver_gap,
  floor(100 * least(greatest((dm - c) / c * 100, -20), 80) + 0.5 + 1e-7) / 100 AS surge_delta_percent,
  floor(100 * confidence + 0.5 + 1e-7) / 100 AS confidence
"""

DEMAND_FORECAST_SQL = f"""
WITH trend AS ({SERIES_TREND_SQL}),
h AS (SELECT unnest([30, 60, 90]) AS horizon_min),
p AS (
  SELECT t.*, CAST(h.horizon_min AS INTEGER) AS horizon_min,
         intercept + slope * (n - 1 + CASE WHEN h.horizon_min < 5 THEN 1 ELSE h.horizon_min // 5 END) AS dm,
         CASE WHEN last_demand > 0 THEN last_demand ELSE 1.0 END AS c
  FROM trend t CROSS JOIN h
)
SELECT hexagon, service_type, horizon_min, {_PROJECT}
FROM p
"""

BULK_FORECAST_SQL = f"""
WITH trend AS ({SERIES_TREND_SQL}),
ids AS (
  SELECT request_id, service_type, coalesce(horizons, [30]) AS horizons,
         CAST(i - 1 AS INTEGER) AS position, cell_ids[i] AS cell_text
  FROM forecast_requests, range(1, least(len(cell_ids), 500) + 1) r(i)
),
parsed AS (
  SELECT *, TRY_CAST(regexp_extract(cell_text, '^\\s*([+-]?[0-9]+)\\s*$', 1) AS BIGINT) AS hexagon
  FROM ids WHERE regexp_matches(cell_text, '^\\s*[+-]?[0-9]+\\s*$')
),
p AS (
  SELECT q.request_id, q.position, q.hexagon, q.service_type, CAST(h AS INTEGER) AS horizon_min,
         t.*,
         t.intercept + t.slope * (t.n - 1 + CASE WHEN h < 5 THEN 1 ELSE h // 5 END) AS dm,
         CASE WHEN t.last_demand > 0 THEN t.last_demand ELSE 1.0 END AS c
  FROM parsed q
  JOIN trend t ON t.hexagon = q.hexagon AND t.service_type = q.service_type,
  unnest(q.horizons) u(h)
  WHERE q.hexagon IS NOT NULL
)
SELECT request_id, position, CAST(hexagon AS VARCHAR) AS hexagon, service_type, horizon_min, {_PROJECT}
FROM p
"""

SERIES_CATALOG_SQL = """
SELECT DISTINCT CAST(hexagon AS VARCHAR) AS hexagon, service_type FROM snapshots
"""


def forecast_backtest(spark: SparkSession, tables_dir: str,
                      horizons: Sequence[int] = fc.DEFAULT_HORIZONS) -> DataFrame:
    """Accuracy of the trend forecast replayed at every stored cut-off, per type and horizon."""
    return fc.forecast_backtest(read_table(spark, tables_dir, "snapshots"), horizons)


FORECAST_BACKTEST_SQL = """
WITH u AS (
  SELECT hexagon, service_type, period_start, demand_signal AS y,
         row_number() OVER (PARTITION BY hexagon, service_type ORDER BY period_start) AS i
  FROM snapshots WHERE demand_signal IS NOT NULL
), f AS (
  SELECT *, count(*) OVER w AS n, regr_slope(y, i) OVER w AS b, regr_intercept(y, i) OVER w AS a,
         lead(y, 6) OVER o AS y6, lead(y, 12) OVER o AS y12, lead(y, 18) OVER o AS y18
  FROM u
  WINDOW w AS (PARTITION BY hexagon, service_type ORDER BY period_start
               ROWS BETWEEN 95 PRECEDING AND CURRENT ROW),
         o AS (PARTITION BY hexagon, service_type ORDER BY period_start)
), p AS (
  SELECT service_type, 30 AS horizon_min, a + b * (i + 6) AS forecast, y6 AS actual FROM f WHERE n >= 4
  UNION ALL
  SELECT service_type, 60, a + b * (i + 12), y12 FROM f WHERE n >= 4
  UNION ALL
  SELECT service_type, 90, a + b * (i + 18), y18 FROM f WHERE n >= 4
)
SELECT service_type, horizon_min, count(*) AS forecasts, avg(abs(forecast - actual)) AS mae,
       sqrt(avg((forecast - actual) * (forecast - actual))) AS rmse, avg(forecast - actual) AS bias
FROM p WHERE actual IS NOT NULL
GROUP BY ALL
"""


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far stored forecasts were from the demand that came, per service type, date and horizon."""
    return fc.forecast_accuracy(read_table(spark, tables_dir, "stored_forecasts"), read_table(spark, tables_dir, "snapshots"))


FORECAST_ACCURACY_SQL = """
WITH f AS (
  SELECT DISTINCT issued_at, hexagon, service_type, horizon_min, demand, driver_gap, surge_delta_percent, confidence,
         make_timestamptz(CAST(floor((epoch_us(issued_at) + CAST(horizon_min AS BIGINT) * 60000000) / 450000000) * 450000000 AS BIGINT)) AS period_start
  FROM stored_forecasts WHERE demand IS NOT NULL
)
SELECT service_type, CAST(timezone('UTC', period_start) AS DATE) AS target_date, horizon_min, count(*) AS forecasts,
       count(demand_signal) AS matched, avg(abs(demand - demand_signal)) AS mae,
       sqrt(avg((demand - demand_signal) * (demand - demand_signal))) AS rmse, avg(demand - demand_signal) AS bias
FROM f LEFT JOIN snapshots USING (hexagon, service_type, period_start)
GROUP BY ALL
"""
