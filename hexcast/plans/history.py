"""What the series store holds over time: surge episodes, and the store as it stood at a past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import episodes
from ..operators import snapshots as snap
from ..sources.tables import read_table

AS_OF = "2026-03-06T12:00:00Z"


def surge_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every unbroken stretch of raised surge, with acceptance and demand before, during and after it."""
    return episodes.surge_episodes(read_table(spark, tables_dir, "snapshots"))


def store_as_of(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The store at a given moment: which write holds for each period, and how many later ones were ignored."""
    return snap.store_as_of(read_table(spark, tables_dir, "snapshot_writes"), as_of)


SURGE_EPISODES_SQL = """
WITH r AS (
  SELECT *, coalesce(surge_percent > 0 AND NOT isnan(surge_percent), false) AS raised,
         coalesce(lag(period_end) OVER w = period_start, false) AS joins,
         coalesce(lead(period_start) OVER w = period_end, false) AS joined,
         lag(acceptance_rate) OVER w AS la, lead(acceptance_rate) OVER w AS na,
         lag(demand_signal) OVER w AS ld, lead(demand_signal) OVER w AS nd
  FROM snapshots WINDOW w AS (PARTITION BY hexagon, service_type ORDER BY period_start)
), e AS (
  SELECT *, sum(CASE WHEN NOT raised OR NOT joins THEN 1 ELSE 0 END)
            OVER (PARTITION BY hexagon, service_type ORDER BY period_start) AS run
  FROM r
)
SELECT hexagon, service_type, min(period_start) AS episode_start, max(period_end) AS episode_end, count(*) AS periods,
       max(surge_percent) AS peak_surge_percent,
       first(CASE WHEN joins THEN la END ORDER BY period_start) AS acceptance_before, avg(acceptance_rate) AS acceptance_during,
       last(CASE WHEN joined THEN na END ORDER BY period_start) AS acceptance_after,
       first(CASE WHEN joins THEN ld END ORDER BY period_start) AS demand_before, avg(demand_signal) AS demand_during,
       last(CASE WHEN joined THEN nd END ORDER BY period_start) AS demand_after
FROM e WHERE raised GROUP BY hexagon, service_type, run
"""

STORE_AS_OF_SQL = f"""
SELECT * EXCLUDE (n)
FROM (SELECT *, row_number() OVER (PARTITION BY hexagon, service_type, period_start ORDER BY appended_at, write_id) AS n,
             count(*) OVER (PARTITION BY hexagon, service_type, period_start) - 1 AS ignored
      FROM snapshot_writes WHERE appended_at <= TIMESTAMPTZ '{AS_OF}') t
WHERE n = 1
"""
