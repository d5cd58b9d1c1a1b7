"""Queries over published envelope messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import envelopes as env
from ..sources.tables import read_table


def envelopes_to_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every inner row of every valid message, as an untyped string map."""
    return env.envelopes_to_rows(read_table(spark, tables_dir, "envelopes"))


def envelope_signals(spark: SparkSession, tables_dir: str,
                     subject: str = env.DEFAULT_SUBJECT) -> DataFrame:
    """Demand and supply training signals from the envelope rows of one subject."""
    return env.envelope_signals(read_table(spark, tables_dir, "envelopes"), subject)


# Reference SQL (DuckDB): the rows of valid messages of subject 'surge.params', typed with the
# same rules (absent identifiers and rates 0, explicit null or malformed values drop the row).
_INT = r"^\s*[+-]?[0-9]+\s*$"
_NUM = r"^\s*[+-]?(([0-9]+\.?[0-9]*)|(\.[0-9]+))([eE][+-]?[0-9]+)?\s*$"
_TIME = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?)?\s*(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*$"


def _ident(key, typ):
    t, v = f"json_type(r, '$.{key}')", f"json_extract_string(r, '$.{key}')"
    return f"""CASE WHEN {t} IS NULL THEN 0
             WHEN {t} IN ('UBIGINT', 'BIGINT') THEN TRY_CAST({v} AS {typ})
             WHEN {t} = 'VARCHAR' AND regexp_matches({v}, '{_INT}') THEN TRY_CAST(trim({v}, ' \t\n\r') AS {typ}) END"""


def _number(key, absent, null):
    t, v = f"json_type(r, '$.{key}')", f"json_extract_string(r, '$.{key}')"
    return f"""CASE WHEN {t} IS NULL THEN {absent} WHEN {t} = 'NULL' THEN {null}
             WHEN {t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST({v} AS DOUBLE)
             WHEN {t} = 'VARCHAR' AND regexp_matches({v}, '{_NUM}') THEN TRY_CAST(trim({v}) AS DOUBLE) END"""


def _time(key):
    t, v = f"json_type(r, '$.{key}')", f"json_extract_string(r, '$.{key}')"
    return f"""CASE WHEN {t} = 'VARCHAR' AND regexp_matches({v}, '{_TIME}') THEN TRY_CAST(trim({v}) AS TIMESTAMPTZ) END"""


ENVELOPE_SIGNALS_SQL = f"""
WITH m AS (
  SELECT msg_id, value FROM envelopes
  WHERE subject = 'surge.params' AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.rows') = 'ARRAY'
), e AS (
  SELECT msg_id, CAST(i AS INTEGER) AS position, json_extract(value, '$.rows[' || i || ']') AS r
  FROM m, range(CAST(json_array_length(value, '$.rows') AS BIGINT)) t(i)
), typed AS (
  SELECT msg_id, position,
    {_ident('hex_id', 'BIGINT')} AS hexagon, {_ident('service_type', 'INTEGER')} AS service_type,
    {_ident('city_id', 'INTEGER')} AS city_id, {_time('from')} AS period_start, {_time('to')} AS period_end,
    {_number('accept_rate', '0.0', 'NULL')} AS acceptance_rate,
    {_number('price_cnvr', '0.0', 'NULL')} AS price_conversion,
    {_number('surge_percent', '0.0', '0.0')} AS surge_percent,
    {_number('surge_absolute', '0.0', '0.0')} AS surge_absolute
  FROM e WHERE json_type(r) = 'OBJECT'
)
SELECT msg_id, position, hexagon, service_type, city_id, period_start, period_end, acceptance_rate,
  price_conversion,
  CASE WHEN surge_absolute > 0 THEN greatest(100 * acceptance_rate, surge_absolute) ELSE 100 * acceptance_rate END AS demand_signal,
  greatest(100 * acceptance_rate, 1.0) AS supply_signal, surge_percent, surge_absolute
FROM typed
WHERE hexagon IS NOT NULL AND service_type IS NOT NULL AND city_id IS NOT NULL AND period_start IS NOT NULL
  AND period_end IS NOT NULL AND acceptance_rate IS NOT NULL AND price_conversion IS NOT NULL
  AND surge_percent IS NOT NULL AND surge_absolute IS NOT NULL
"""
