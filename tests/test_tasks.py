import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from hexcast.plans import tasks as q
from tests.helpers import compare_sql, duck
from tests.taskref import decode

FIELDS = ["hexagon", "service_type", "city_id", "period_start", "period_end", "collect_end",
          "pc_weight", "ar_weight"]


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_decode_matches_python(spark, request, where):
    tables = request.getfixturevalue(where)
    got = {r.msg_id: r for r in q.task_decode(spark, tables).collect()}
    rows = pq.read_table(os.path.join(tables, "task_messages.parquet")).to_pylist()
    assert len(got) == len(rows)
    bad = []
    for row in rows:
        want = decode(row["body"])
        have = got[row["msg_id"]]
        if want is None:
            if have.valid or any(have[f] is not None for f in FIELDS):
                bad.append((row["body"], have))
        else:
            if not have.valid or tuple(have[f] for f in FIELDS) != want:
                bad.append((row["body"], have, want))
    assert not bad, bad[:5]


def test_shift_periods_exact(spark, sf01):
    got = {r.msg_id: r for r in q.shift_periods(spark, sf01, 2).collect()}
    dec = {r.msg_id: r for r in q.task_decode(spark, sf01).where("valid").collect()}
    assert set(got) == set(dec)
    for k, r in dec.items():
        length = r.period_end - r.period_start
        assert got[k].shifted_start == r.period_start - 2 * length
        assert got[k].shifted_end == r.period_end - 2 * length


def _iso(t):
    s = t.strftime("%Y-%m-%dT%H:%M:%S")
    return s + (".%06d" % t.microsecond if t.microsecond else "") + "+00:00"


def test_counter_keys(spark, sf01):
    got = {r.msg_id: r for r in q.period_counter_keys(spark, sf01).collect()}
    for r in q.task_decode(spark, sf01).where("valid").collect():
        p = _iso(r.period_start) + "_" + _iso(r.period_end)
        k = got[r.msg_id]
        assert k.period_key == p
        assert k.requests_key == f"surge:ar:rr:period:{p}:hex:{r.hexagon}:st:{r.service_type}:set"
        assert k.accepts_key == f"surge:ar:ra:period:{p}:hex:{r.hexagon}:st:{r.service_type}:set"
        assert k.ride_requests_key == f"surge:pc:rr:period:{p}:hex:{r.hexagon}:st:{r.service_type}:set"
        assert k.get_prices_key == f"surge:pc:gp:period:{p}:hex:{r.hexagon}:sc:{r.service_type}:set"
        assert k.active_key == f"surge:period:mru:hexagons:{p}:type"


def _decoded_view(spark, tables):
    pdf = q.task_decode(spark, tables).where("valid").toPandas()
    for c in ("period_start", "period_end", "collect_end"):
        pdf[c] = pdf[c].astype("datetime64[us]").dt.tz_localize("UTC")
    return pdf


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_counter_join_brute_force(spark, request, where):
    import duckdb
    tables = request.getfixturevalue(where)
    tasks = _decoded_view(spark, tables)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("tasks", tasks)
    for t in ("counter_members", "service_catalog"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables, t + '.parquet')}')")
    want = con.execute("""
        WITH t AS (SELECT t.*, coalesce(c.service_category, t.service_type) AS cat
                   FROM tasks t LEFT JOIN service_catalog c USING (service_type))
        SELECT t.msg_id, t.hexagon, t.service_type, t.period_start,
          count(DISTINCT CASE WHEN m.kind = 'requests' AND m.service = t.service_type THEN m.member END) AS requests,
          count(DISTINCT CASE WHEN m.kind = 'accepts' AND m.service = t.service_type THEN m.member END) AS accepts,
          count(DISTINCT CASE WHEN m.kind = 'ride_requests' AND m.service = t.service_type THEN m.member END) AS ride_requests,
          count(DISTINCT CASE WHEN m.kind = 'get_prices' AND m.service = t.cat THEN m.member END) AS get_prices
        FROM t LEFT JOIN counter_members m
          ON m.hexagon = t.hexagon AND m.event_time >= t.period_start
             AND m.event_time < t.period_end
        GROUP BY ALL""").df()
    from tests.helpers import assert_same
    got = q.task_counter_join(spark, tables).toPandas()
    assert_same(got, want, ["msg_id"])


def test_counter_join_keeps_no_list_of_matches(spark):
    from hexcast.operators import tasks as tk
    start = dt.datetime(2026, 3, 2)

    def at(seconds):
        return start + dt.timedelta(seconds=seconds)

    # made-up members, some added again in the same period, the next bin or later
    additions = [("a", 10), ("a", 10), ("a", 440), ("a", 460), ("b", 300), ("b", 900), ("c", 899)]
    members = spark.createDataFrame(
        [(7, service, kind, member, at(seconds)) for member, seconds in additions
         for service, kind in ((4, "requests"), (1, "get_prices"), (4, "get_prices"))],
        "hexagon long, service int, kind string, member string, event_time timestamp")
    periods = [(0, 450), (0, 450), (200, 650), (450, 900), (11, 440), (0, 901), (901, 1000)]
    tasks = spark.createDataFrame([(i, 7, 4, at(lo), at(hi)) for i, (lo, hi) in enumerate(periods)],
                                  "msg_id long, hexagon long, service_type int, period_start timestamp, period_end timestamp")
    catalog = spark.createDataFrame([(4, 1)], "service_type int, service_category int")
    counted = tk.task_counter_join(tasks, members, catalog)
    want = {i: len({m for m, t in additions if lo <= t < hi}) for i, (lo, hi) in enumerate(periods)}
    rows = counted.collect()
    assert {row.msg_id: row.requests for row in rows} == want
    assert {row.msg_id: row.get_prices for row in rows} == want
    # Grouping matches by member would hold one row per task and member.
    plan = counted._jdf.queryExecution().executedPlan().toString()
    groupings = [line for line in plan.split("\n") if "Aggregate(keys=" in line]
    assert groupings and not [line for line in groupings if "member#" in line.split("functions=")[0]]


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_interval_join_brute_force(spark, request, where):
    import duckdb
    tables = request.getfixturevalue(where)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("tasks", _decoded_view(spark, tables))
    con.execute(f"CREATE VIEW surge_log AS SELECT * FROM read_parquet('{os.path.join(tables, 'surge_log.parquet')}')")
    want = con.execute("""
        WITH g AS (
          SELECT t.msg_id, count(l.seq) AS rows,
                 coalesce(sum(CASE WHEN l.surge_percent IS NULL OR isnan(l.surge_percent) THEN 0.0
                                   ELSE abs(l.surge_percent) END), 0.0) AS surge_abs_sum
          FROM tasks t LEFT JOIN surge_log l
            ON l.hex_id = t.hexagon AND l.service_type = t.service_type
           AND l.clickhouse_time >= t.period_start
           AND l.clickhouse_time < t.period_end
          GROUP BY ALL),
        r AS (SELECT *, CAST(floor(10.0 * surge_abs_sum + 5.0 * rows) AS BIGINT) AS requests,
                        CAST(floor(15.0 * surge_abs_sum + 8.0 * rows) AS BIGINT) AS get_prices FROM g)
        SELECT msg_id, rows, surge_abs_sum, requests,
               CAST(floor(requests * 0.7::DOUBLE) AS BIGINT) AS accepts, get_prices,
               CAST(floor(get_prices * 0.6::DOUBLE) AS BIGINT) AS ride_requests FROM r""").df()
    from tests.helpers import assert_same
    assert_same(q.task_interval_join(spark, tables).toPandas(), want, ["msg_id"], tol=1e-9)


def test_future_grid(spark, odd):
    compare_sql(q.future_task_grid(spark, odd), odd, q.FUTURE_TASK_GRID_SQL,
                ["hexagon", "service_type", "city_id", "k"])


def test_single_series_period_filter(spark, sf01):
    from hexcast.operators.tasks import series_period_rows
    log = spark.read.parquet(os.path.join(sf01, "surge_log.parquet"))
    first = duck(sf01, "SELECT hex_id, service_type, clickhouse_time FROM surge_log "
                       "WHERE hex_id IS NOT NULL ORDER BY seq LIMIT 1").iloc[0]
    start = first.clickhouse_time.to_pydatetime() - dt.timedelta(minutes=3)
    end = start + dt.timedelta(seconds=450)
    got = sorted(r.seq for r in series_period_rows(log, int(first.hex_id), int(first.service_type),
                                                     start, end).collect())
    con_sql = f"""SELECT seq FROM surge_log WHERE hex_id = {int(first.hex_id)}
        AND service_type = {int(first.service_type)}
        AND clickhouse_time >= TIMESTAMPTZ '{start.isoformat()}'
        AND clickhouse_time < TIMESTAMPTZ '{end.isoformat()}' ORDER BY seq"""
    want = duck(sf01, con_sql)
    assert got == list(want.seq) and got


def test_normalize_event_times(spark):
    from hexcast.functions.periods import normalize_event_times
    # made-up times in the zone spellings seen on the wire
    df = spark.createDataFrame([("2026-03-08T13:52:30+03:30",), ("2026-03-04T03:09:06.788931Z",),
                                ("2026-03-04T13:15:00",), ("not-a-time",), ("",)], "t string")
    got = [r.t for r in normalize_event_times(df, "t").collect()]
    assert got == [dt.datetime(2026, 3, 8, 10, 22, 30), dt.datetime(2026, 3, 4, 3, 9, 6, 788931),
                   dt.datetime(2026, 3, 4, 13, 15), None, None]


SQL_CASES = [
    (q.task_decode, q.TASK_DECODE_SQL, ["msg_id"]),
    (q.shift_periods, q.SHIFT_PERIODS_SQL, ["msg_id"]),
    (q.period_counter_keys, q.PERIOD_COUNTER_KEYS_SQL, ["msg_id"]),
    (q.task_counter_join, q.TASK_COUNTER_JOIN_SQL, ["msg_id"]),
    (q.task_interval_join, q.TASK_INTERVAL_JOIN_SQL, ["msg_id"]),
]


@pytest.mark.parametrize("job,sql,key", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_matches_sql(spark, request, where, job, sql, key):
    tables = request.getfixturevalue(where)
    compare_sql(job(spark, tables), tables, sql, key, tol=1e-9)
