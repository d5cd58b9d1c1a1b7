import os

import duckdb

from hexcast.operators import snapshots as snap
from hexcast.plans import ingest as q
from hexcast.plans import tasks as tq
from tests.helpers import assert_same


def test_task_sync_matches_brute_force(spark, sf01, scratch):
    store, rejects = os.path.join(scratch, "store"), os.path.join(scratch, "rejects")
    got = q.task_sync(spark, sf01, store, rejects)
    decoded = tq.task_decode(spark, sf01).toPandas()
    for c in ("period_start", "period_end", "collect_end"):
        decoded[c] = decoded[c].astype("datetime64[us]").dt.tz_localize("UTC")
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("decoded", decoded)
    for t in ("counter_members", "service_catalog"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf01, t + '.parquet')}')")
    want = con.execute("""
        WITH t AS (
          SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hexagon, service_type, period_start
                                                      ORDER BY msg_id) AS r
                         FROM decoded WHERE valid) x WHERE r = 1),
        tc AS (SELECT t.*, coalesce(c.service_category, t.service_type) AS cat
               FROM t LEFT JOIN service_catalog c USING (service_type)),
        k AS (
          SELECT tc.hexagon, tc.service_type, tc.city_id, tc.period_start, tc.period_end,
            count(DISTINCT CASE WHEN m.kind = 'requests' AND m.service = tc.service_type THEN m.member END) AS rq,
            count(DISTINCT CASE WHEN m.kind = 'accepts' AND m.service = tc.service_type THEN m.member END) AS ac,
            count(DISTINCT CASE WHEN m.kind = 'ride_requests' AND m.service = tc.service_type THEN m.member END) AS rr,
            count(DISTINCT CASE WHEN m.kind = 'get_prices' AND m.service = tc.cat THEN m.member END) AS gp
          FROM tc LEFT JOIN counter_members m
            ON m.hexagon = tc.hexagon AND m.event_time >= tc.period_start AND m.event_time < tc.period_end
          GROUP BY ALL)
        SELECT hexagon, service_type, city_id, period_start, period_end,
          CASE WHEN rq <= 0 THEN 0.0 ELSE least(greatest(ac / rq, 0.0), 5.0) END AS acceptance_rate,
          CASE WHEN gp <= 0 THEN 0.0 ELSE least(greatest(rr / gp, 0.0), 5.0) END AS price_conversion,
          rr + 0.5 * gp AS demand_signal, greatest(ac, 1.0) AS supply_signal,
          CAST(NULL AS BIGINT) AS rule_sheet_id, 0.0 AS surge_percent, 0.0 AS surge_absolute,
          0.0 AS cumulative_surge_percent, 0.0 AS cumulative_surge_absolute
        FROM k""").df()
    assert_same(got.toPandas(), want, ["hexagon", "service_type", "period_start"], tol=1e-12)
    quarantined = spark.read.parquet(rejects)
    assert quarantined.count() == int((~decoded.valid).sum())
    n = snap.store_rows(spark, store).count()
    q.task_sync(spark, sf01, store, rejects)
    assert snap.store_rows(spark, store).count() == n
    assert spark.read.parquet(rejects).count() == int((~decoded.valid).sum())


def test_task_sync_matches_sql(spark, odd, scratch):
    from tests.helpers import compare_sql
    got = q.task_sync(spark, odd, os.path.join(scratch, "store"), os.path.join(scratch, "rejects"))
    compare_sql(got, odd, q.TASK_SYNC_SQL, ["hexagon", "service_type", "period_start"], tol=1e-12)
