"""What the stored data tells about the market and about the models: driver moves, price response, drift, estimate quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import drift, moves, signals, visits
from ..operators.features import SEQUENCE_FEATURES
from ..sources.tables import read_table
from .forecasting import DEMAND_FORECAST_SQL
from .logs import ACCEPTANCE_COUNTS_SQL, PRICE_COUNTS_SQL, PROXY_SIGNAL_COUNTS_SQL


def driver_move_plan(spark: SparkSession, tables_dir: str, horizon_min: int = 30) -> DataFrame:
    """How many drivers should move between the cells of each city to follow the demand forecast."""
    return moves.driver_move_plan(read_table(spark, tables_dir, "snapshots"), horizon_min)


def surge_price_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of price views that lead to a ride request, by the surge that the passenger saw."""
    return visits.surge_price_response(read_table(spark, tables_dir, "counter_members"), read_table(spark, tables_dir, "surge_log"),
                                       read_table(spark, tables_dir, "service_catalog"))


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each untrained date's features have moved from the trained dates."""
    return drift.feature_drift(read_table(spark, tables_dir, "snapshots"), read_table(spark, tables_dir, "training_ledger"))


def proxy_signal_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts that offline runs estimate from the pricing log against the true counter sets."""
    return signals.proxy_signal_accuracy(read_table(spark, tables_dir, "surge_log"), read_table(spark, tables_dir, "counter_members"),
                                         read_table(spark, tables_dir, "service_catalog"))


# Drivers as single numbers: the n-th given meets the n-th lacking.
DRIVER_MOVE_PLAN_SQL = f"""
WITH f AS (SELECT * FROM ({DEMAND_FORECAST_SQL}) x WHERE horizon_min = 30),
s AS (SELECT hexagon, service_type, supply_signal FROM snapshots WHERE demand_signal IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY hexagon, service_type ORDER BY period_start DESC) = 1),
c AS (SELECT hexagon, service_type, city_id FROM snapshots WHERE city_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY hexagon, service_type ORDER BY period_start DESC) = 1),
a AS (SELECT city_id, service_type, hexagon, surge_delta_percent, confidence,
             CAST(greatest(round(demand * 100), 0) AS HUGEINT) AS d,
             CAST(greatest(floor(coalesce(supply_signal, 0)), 0) AS HUGEINT) AS s
      FROM f JOIN s USING (hexagon, service_type) JOIN c USING (hexagon, service_type)),
b AS (SELECT *, CAST(sum(s) OVER m AS HUGEINT) AS ss, CAST(sum(d) OVER m AS HUGEINT) AS dd FROM a
      WINDOW m AS (PARTITION BY city_id, service_type)),
e AS (SELECT *, ss * d // dd AS due, ss * d % dd AS rest FROM b WHERE dd > 0),
g AS (SELECT *, s - due - CASE WHEN row_number() OVER (PARTITION BY city_id, service_type ORDER BY rest DESC, hexagon)
                                    <= ss - sum(due) OVER (PARTITION BY city_id, service_type) THEN 1 ELSE 0 END AS spare FROM e),
u AS (SELECT *, unnest(range(CAST(abs(spare) AS BIGINT))) AS i FROM g),
n AS (SELECT *, row_number() OVER (PARTITION BY city_id, service_type, spare > 0 ORDER BY abs(spare) DESC, hexagon, i) AS n FROM u)
SELECT x.city_id, x.service_type, x.hexagon AS from_hexagon, y.hexagon AS to_hexagon, count(*) AS drivers,
       any_value(y.surge_delta_percent) AS surge_delta_percent, any_value(y.confidence) AS confidence
FROM n x JOIN n y ON x.city_id = y.city_id AND x.service_type = y.service_type AND x.n = y.n AND x.spare > 0 AND y.spare < 0
GROUP BY ALL
"""

SURGE_PRICE_RESPONSE_SQL = """
WITH v AS (
  SELECT DISTINCT member, hexagon, service AS category, event_time AS t FROM counter_members WHERE kind = 'get_prices'
), o AS (
  SELECT *, coalesce(t - lag(t) OVER w > INTERVAL 10 MINUTE, true) AS opens FROM v
  WINDOW w AS (PARTITION BY member, hexagon, category ORDER BY t)
), n AS (
  SELECT *, sum(opens::INT) OVER (PARTITION BY member, hexagon, category ORDER BY t) AS visit FROM o
), s AS (
  SELECT member, hexagon, category, min(t) AS a, max(t) AS b FROM n GROUP BY member, hexagon, category, visit
), r AS (
  SELECT member, hexagon, coalesce(service_category, service) AS category, event_time AS t
  FROM counter_members LEFT JOIN service_catalog ON service = service_type WHERE kind = 'ride_requests'
), l AS (
  SELECT *, coalesce(service_category, l.service_type) AS category
  FROM surge_log l LEFT JOIN service_catalog c ON l.service_type = c.service_type
), z AS (
  SELECT s.member, s.hexagon, s.category, s.a, s.b, l.surge_percent AS surge
  FROM s LEFT JOIN l ON l.hex_id = s.hexagon AND l.category = s.category AND l."from" <= s.a AND s.a < l."to"
  QUALIFY row_number() OVER (PARTITION BY s.member, s.hexagon, s.category, s.a ORDER BY l.clickhouse_time DESC NULLS LAST, l.seq DESC) = 1
), q AS (
  SELECT *, EXISTS (SELECT 1 FROM r WHERE r.member = z.member AND r.hexagon = z.hexagon AND r.category = z.category
                                      AND r.t BETWEEN z.a AND z.b + INTERVAL 10 MINUTE) AS converted FROM z
)
SELECT category AS service_category, CASE WHEN NOT isnan(surge) THEN floor(surge / 10) * 10 END AS surge_level,
       count(*) AS visits, CAST(sum(converted::INT) AS BIGINT) AS converted, avg(converted::INT) AS conversion
FROM q GROUP BY ALL
"""

FEATURE_DRIFT_SQL = f"""
WITH r AS (
  SELECT CAST(timezone('UTC', period_start) AS DATE) AS data_date, unnest({SEQUENCE_FEATURES}) AS feature,
         unnest([{', '.join(SEQUENCE_FEATURES)}]) AS raw
  FROM snapshots
), x AS (
  SELECT data_date, feature, CASE WHEN NOT isnan(raw) THEN raw END AS v,
         data_date IN (SELECT train_date FROM training_ledger) AS trained FROM r
), o AS (
  SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) AS i, count(*) OVER (PARTITION BY feature) AS n
  FROM x WHERE trained AND v IS NOT NULL
), c AS (
  SELECT DISTINCT feature, v AS cut FROM o, range(1, 10) k(k) WHERE i = (k * n + 9) // 10
), b AS (
  SELECT data_date, feature, trained, v, (SELECT count(*) FROM c WHERE c.feature = x.feature AND cut < v) AS bin FROM x
), d AS (
  SELECT data_date, feature, count(v) AS present, count(*) - count(v) AS missing FROM b WHERE NOT trained GROUP BY ALL
), p AS (
  SELECT feature, count(v) AS n FROM b WHERE trained GROUP BY ALL
), t AS (
  SELECT d.*, p.n,
         greatest((SELECT count(v) FROM b WHERE b.trained AND b.feature = d.feature AND b.bin = k.k) / p.n, 0.0001) AS p,
         greatest((SELECT count(v) FROM b WHERE b.data_date = d.data_date AND b.feature = d.feature AND b.bin = k.k) / d.present, 0.0001) AS q
  FROM d LEFT JOIN p USING (feature), range(10) k(k)
)
SELECT data_date, feature, present, missing, CASE WHEN present > 0 AND n > 0 THEN sum((q - p) * ln(q / p)) END AS psi
FROM t GROUP BY data_date, feature, present, missing, n
"""

PROXY_SIGNAL_ACCURACY_SQL = f"""
WITH e AS ({PROXY_SIGNAL_COUNTS_SQL}), a AS ({ACCEPTANCE_COUNTS_SQL}), p AS ({PRICE_COUNTS_SQL}),
keys AS (
  SELECT hexagon, service_type, period_start FROM e UNION SELECT hexagon, service_type, period_start FROM a
  UNION SELECT hexagon, service_type, period_start FROM p
), k AS (
  SELECT k.service_type, unnest(['requests', 'accepts', 'ride_requests', 'get_prices']) AS kind,
         unnest([coalesce(a.requests, 0), coalesce(a.accepts, 0), coalesce(p.ride_requests, 0), coalesce(p.get_prices, 0)]) AS t,
         unnest([coalesce(e.requests, 0), coalesce(e.accepts, 0), coalesce(e.ride_requests, 0), coalesce(e.get_prices, 0)]) AS g
  FROM keys k
  LEFT JOIN e ON e.hexagon = k.hexagon AND e.period_start = k.period_start AND e.service_type IS NOT DISTINCT FROM k.service_type
  LEFT JOIN a ON a.hexagon = k.hexagon AND a.period_start = k.period_start AND a.service_type = k.service_type
  LEFT JOIN p ON p.hexagon = k.hexagon AND p.period_start = k.period_start AND p.service_type = k.service_type
)
SELECT service_type, kind, count(*) AS periods, CAST(sum(t) AS BIGINT) AS true_total, CAST(sum(g) AS BIGINT) AS estimated_total,
       avg(abs(g - t)) AS mae, CASE WHEN sum(g) <> 0 THEN sum(t) / sum(g) END AS factor
FROM k GROUP BY ALL
"""
