"""Queries over the queued snapshot-build tasks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ..operators import tasks as tk
from ..sources.tables import read_table


def task_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every queued message decoded into a typed task, rejected messages flagged."""
    return tk.task_decode(read_table(spark, tables_dir, "task_messages"))


def shift_periods(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """Each valid task's period moved back by ``n`` period lengths."""
    return tk.shift_periods(tk.valid_tasks(read_table(spark, tables_dir, "task_messages")), n)


def period_counter_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Period key and counter-store keys of each valid task."""
    return tk.period_counter_keys(tk.valid_tasks(read_table(spark, tables_dir, "task_messages")))


def decoded_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid decoded tasks, materialised once in the shared checkpoint folder because the joins
    below read them more than once."""
    return tk.valid_tasks(read_table(spark, tables_dir, "task_messages")).checkpoint(eager=True)


def task_counter_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct-member counts of each valid task's cell, service and exact period."""
    return tk.task_counter_join(decoded_tasks(spark, tables_dir),
                                read_table(spark, tables_dir, "counter_members"),
                                read_table(spark, tables_dir, "service_catalog"))


def task_interval_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pricing-log rows inside each valid task's own period, with proxy counts."""
    return tk.task_interval_join(decoded_tasks(spark, tables_dir),
                                 read_table(spark, tables_dir, "surge_log"))


FUTURE_GRID_START = dt.datetime(2026, 3, 10, 0, 0, tzinfo=dt.timezone.utc)


def future_task_grid(spark: SparkSession, tables_dir: str, start=FUTURE_GRID_START,
                     steps: int = 6) -> DataFrame:
    """Build-tasks for every listed series over the next ``steps`` periods from ``start``."""
    return tk.future_task_grid(read_table(spark, tables_dir, "series_list"), start, steps)



FUTURE_TASK_GRID_SQL = """
SELECT hexagon, service_type, city_id, CAST(k AS INTEGER) AS k,
       TIMESTAMPTZ '2026-03-10 00:00:00+00' + k * INTERVAL 450 SECOND AS period_start,
       TIMESTAMPTZ '2026-03-10 00:00:00+00' + (k + 1) * INTERVAL 450 SECOND AS period_end,
       1.0::DOUBLE AS pc_weight, 1.0::DOUBLE AS ar_weight
FROM (SELECT DISTINCT hexagon, service_type, coalesce(city_id, 0) AS city_id FROM series_list) s,
     range(6) r(k)
"""


# Reference SQL (DuckDB) for the task queries.  Decoding follows the same field rules with
# DuckDB's JSON functions: integers as JSON integers or integer text, times as ISO text,
# weights as numbers or numeric text, absent optional fields defaulted, anything else rejected.
_INT = r"^\s*[+-]?[0-9]+\s*$"
_NUM = r"^\s*[+-]?(([0-9]+\.?[0-9]*)|(\.[0-9]+))([eE][+-]?[0-9]+)?\s*$"
_TIME = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?)?\s*(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*$"
def _int_of(path, typ):
    return f"""CASE WHEN json_type(body, '{path}') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(body, '{path}')::VARCHAR AS {typ})
             WHEN json_type(body, '{path}') = 'VARCHAR' AND regexp_matches(json_extract_string(body, '{path}'), '{_INT}')
               THEN TRY_CAST(trim(json_extract_string(body, '{path}'), ' \t\n\r') AS {typ}) END"""
def _time_of(path):
    return f"""CASE WHEN json_type(body, '{path}') = 'VARCHAR' AND regexp_matches(json_extract_string(body, '{path}'), '{_TIME}')
             THEN TRY_CAST(trim(json_extract_string(body, '{path}')) AS TIMESTAMPTZ) END"""
def _weight(path):
    return f"""CASE WHEN json_type(body, '{path}') IS NULL THEN 1.0
             WHEN json_type(body, '{path}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(body, '{path}')::DOUBLE
             WHEN json_type(body, '{path}') = 'VARCHAR' AND regexp_matches(json_extract_string(body, '{path}'), '{_NUM}')
               THEN TRY_CAST(trim(json_extract_string(body, '{path}')) AS DOUBLE) END"""
TASK_DECODE_SQL = f"""
WITH m AS (
  SELECT msg_id, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS body
  FROM task_messages
), t AS (
  SELECT msg_id,
    {_int_of('$.hexagon', 'BIGINT')} AS hexagon,
    {_int_of('$.service_type', 'INTEGER')} AS service_type,
    CASE WHEN json_type(body, '$.city_id') IS NULL THEN 0 ELSE {_int_of('$.city_id', 'INTEGER')} END AS city_id,
    json_type(body, '$.period') = 'OBJECT' AS period_ok,
    {_time_of('$.period.from')} AS period_start,
    {_time_of('$.period.to')} AS period_end,
    json_type(body, '$.period.collect_duration') IS NULL AS no_collect,
    {_time_of('$.period.collect_duration')} AS collect,
    json_type(body, '$.expansion_weight') IS NULL OR json_type(body, '$.expansion_weight') = 'OBJECT' AS w_ok,
    CASE WHEN json_type(body, '$.expansion_weight') IS NULL THEN 1.0 ELSE {_weight('$.expansion_weight.pc_weight')} END AS pc_weight,
    CASE WHEN json_type(body, '$.expansion_weight') IS NULL THEN 1.0 ELSE {_weight('$.expansion_weight.ar_weight')} END AS ar_weight,
    coalesce(json_type(body, '$.expansion_weight.pc_weight') = 'NULL', false) AS pc_null,
    coalesce(json_type(body, '$.expansion_weight.ar_weight') = 'NULL', false) AS ar_null,
    body IS NOT NULL AS parsed
  FROM m
), v AS (
  SELECT *, CASE WHEN no_collect THEN period_end ELSE collect END AS collect_end,
    coalesce(parsed AND period_ok AND w_ok AND hexagon IS NOT NULL AND service_type IS NOT NULL
      AND city_id IS NOT NULL AND period_start IS NOT NULL AND period_end IS NOT NULL
      AND (no_collect OR collect IS NOT NULL)
      AND (pc_weight IS NOT NULL OR pc_null) AND (ar_weight IS NOT NULL OR ar_null), false) AS valid
  FROM t
)
SELECT msg_id,
  CASE WHEN valid THEN hexagon END AS hexagon, CASE WHEN valid THEN service_type END AS service_type,
  CASE WHEN valid THEN city_id END AS city_id, CASE WHEN valid THEN period_start END AS period_start,
  CASE WHEN valid THEN period_end END AS period_end, CASE WHEN valid THEN collect_end END AS collect_end,
  CASE WHEN valid THEN pc_weight END AS pc_weight, CASE WHEN valid THEN ar_weight END AS ar_weight, valid
FROM v
"""

_VALID = f"SELECT * FROM ({TASK_DECODE_SQL}) d WHERE valid"

SHIFT_PERIODS_SQL = f"""
SELECT msg_id, period_start - (period_end - period_start) AS shifted_start,
       period_end - (period_end - period_start) AS shifted_end
FROM ({_VALID}) t
"""


def _iso(col: str) -> str:
    return (f"strftime({col}, '%Y-%m-%dT%H:%M:%S') || CASE WHEN epoch_us({col}) % 1000000 <> 0 "
            f"THEN '.' || strftime({col}, '%f') ELSE '' END || '+00:00'")


PERIOD_COUNTER_KEYS_SQL = f"""
WITH k AS (SELECT msg_id, hexagon, service_type, {_iso('period_start')} || '_' || {_iso('period_end')} AS p
           FROM ({_VALID}) t)
SELECT msg_id, p AS period_key,
  'surge:ar:rr:period:' || p || ':hex:' || hexagon || ':st:' || service_type || ':set' AS requests_key,
  'surge:ar:ra:period:' || p || ':hex:' || hexagon || ':st:' || service_type || ':set' AS accepts_key,
  'surge:pc:rr:period:' || p || ':hex:' || hexagon || ':st:' || service_type || ':set' AS ride_requests_key,
  'surge:pc:gp:period:' || p || ':hex:' || hexagon || ':sc:' || service_type || ':set' AS get_prices_key,
  'surge:period:mru:hexagons:' || p || ':type' AS active_key
FROM k
"""


def counter_counts_sql(tasks: str) -> str:
    """Counts of each task in ``tasks`` (a subquery with msg_id, hexagon, service_type and the
    period bounds) from the counter members of its cell, service or category and period."""
    return f"""
WITH t AS (SELECT t.*, coalesce(c.service_category, t.service_type) AS cat
           FROM ({tasks}) t LEFT JOIN service_catalog c USING (service_type))
SELECT t.msg_id, t.hexagon, t.service_type, t.period_start,
  count(DISTINCT CASE WHEN m.kind = 'requests' AND m.service = t.service_type THEN m.member END) AS requests,
  count(DISTINCT CASE WHEN m.kind = 'accepts' AND m.service = t.service_type THEN m.member END) AS accepts,
  count(DISTINCT CASE WHEN m.kind = 'ride_requests' AND m.service = t.service_type THEN m.member END) AS ride_requests,
  count(DISTINCT CASE WHEN m.kind = 'get_prices' AND m.service = t.cat THEN m.member END) AS get_prices
FROM t LEFT JOIN counter_members m
  ON m.hexagon = t.hexagon AND m.event_time >= t.period_start AND m.event_time < t.period_end
GROUP BY ALL
"""


TASK_COUNTER_JOIN_SQL = counter_counts_sql(_VALID)

TASK_INTERVAL_JOIN_SQL = f"""
WITH g AS (
  SELECT t.msg_id, count(l.seq) AS rows,
         coalesce(sum(CASE WHEN l.surge_percent IS NULL OR isnan(l.surge_percent) THEN 0.0
                           ELSE abs(l.surge_percent) END), 0.0) AS surge_abs_sum
  FROM ({_VALID}) t LEFT JOIN surge_log l
    ON l.hex_id = t.hexagon AND l.service_type = t.service_type
   AND l.clickhouse_time >= t.period_start AND l.clickhouse_time < t.period_end
  GROUP BY ALL
), r AS (SELECT *, CAST(floor(10.0 * surge_abs_sum + 5.0 * rows) AS BIGINT) AS requests,
                   CAST(floor(15.0 * surge_abs_sum + 8.0 * rows) AS BIGINT) AS get_prices FROM g)
SELECT msg_id, rows, surge_abs_sum, requests, CAST(floor(requests * 0.7::DOUBLE) AS BIGINT) AS accepts,
       get_prices, CAST(floor(get_prices * 0.6::DOUBLE) AS BIGINT) AS ride_requests
FROM r
"""


def task_sync_sql(decoded: str) -> str:
    """The store after syncing the valid rows of ``decoded`` into an empty store."""
    first = f"""SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hexagon, service_type, period_start
                                                   ORDER BY msg_id) AS r
                        FROM ({decoded}) d WHERE valid) x WHERE r = 1"""
    return f"""
WITH f AS ({first}),
k AS ({counter_counts_sql("SELECT * FROM f")})
SELECT f.hexagon, f.service_type, f.city_id, f.period_start, f.period_end,
  CASE WHEN requests <= 0 THEN 0.0 ELSE least(greatest(accepts / requests, 0.0), 5.0) END AS acceptance_rate,
  CASE WHEN get_prices <= 0 THEN 0.0 ELSE least(greatest(ride_requests / get_prices, 0.0), 5.0) END AS price_conversion,
  ride_requests + 0.5 * get_prices AS demand_signal, greatest(accepts, 1.0) AS supply_signal,
  CAST(NULL AS BIGINT) AS rule_sheet_id, 0.0 AS surge_percent, 0.0 AS surge_absolute,
  0.0 AS cumulative_surge_percent, 0.0 AS cumulative_surge_absolute
FROM f JOIN k USING (msg_id)
"""

