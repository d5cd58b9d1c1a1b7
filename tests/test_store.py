import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hexcast.operators import snapshots as snap
from hexcast.plans import ingest as q
from hexcast.schemas import SNAPSHOTS
from tests.helpers import assert_same, compare_sql, duck

UTC = dt.timezone.utc
KEY3 = ["hexagon", "service_type", "period_start"]


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_cumulative_fill_matches_sql(spark, request, where):
    tables = request.getfixturevalue(where)
    compare_sql(q.cumulative_surge_fill(spark, tables), tables, q.CUMULATIVE_SURGE_FILL_SQL, KEY3, tol=1e-9)


def _rows(spark, surges, totals, start_minute=0):
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    data = []
    for i, (s, t) in enumerate(zip(surges, totals)):
        p = base + dt.timedelta(seconds=450 * (i + start_minute))
        data.append((7, 1, 1, p, p + dt.timedelta(seconds=450), 0.5, 0.5, 10.0, 5.0, None,
                     s, s, t, t))
    return spark.createDataFrame(data, SNAPSHOTS)


def test_fill_worked_example(spark):
    df = snap.fill_running_totals(_rows(spark, [1.0, 2.0, 3.0, 4.0], [None, 50.0, None, None]))
    got = [r.cumulative_surge_percent for r in df.orderBy("period_start").collect()]
    assert got == [1.0, 50.0, 53.0, 57.0]


def test_fill_null_surge_counts_zero(spark):
    df = snap.fill_running_totals(_rows(spark, [None, 2.0, None], [None, None, None]))
    assert [r.cumulative_surge_absolute for r in df.orderBy("period_start").collect()] == [0.0, 2.0, 2.0]


def test_append_seed_late_rows_and_idempotence(spark, scratch):
    store = os.path.join(scratch, "store")
    first = _rows(spark, [1.0, 2.0], [None, 10.0]).withColumn("seq", F.lit(0).cast("bigint"))
    snap.append_to_store(spark, store, first)
    # stored: totals 1, 10 at periods 0, 1.  New: a late row before period 0, a repeat of period 1,
    # and two later rows; one later row carries a given total.
    late = _rows(spark, [5.0], [None], start_minute=-1)
    repeat = _rows(spark, [9.0], [None], start_minute=1)
    later = _rows(spark, [3.0, 4.0, 1.0], [None, 100.0, None], start_minute=2)
    new = late.unionByName(repeat).unionByName(later).withColumn("seq", F.lit(1).cast("bigint"))
    snap.append_to_store(spark, store, new)
    rows = snap.store_rows(spark, store).orderBy("period_start").collect()
    assert [r.cumulative_surge_percent for r in rows] == [15.0, 1.0, 10.0, 13.0, 100.0, 101.0]
    assert [r.surge_percent for r in rows] == [5.0, 1.0, 2.0, 3.0, 4.0, 1.0]
    snap.append_to_store(spark, store, new)
    assert snap.store_rows(spark, store).count() == 6


def test_first_wins_among_new_rows(spark, scratch):
    store = os.path.join(scratch, "store")
    a = _rows(spark, [1.0], [None]).withColumn("seq", F.lit(5).cast("bigint"))
    b = _rows(spark, [2.0], [None]).withColumn("seq", F.lit(3).cast("bigint"))
    snap.append_to_store(spark, store, a.unionByName(b))
    assert [r.surge_percent for r in snap.store_rows(spark, store).collect()] == [2.0]


def test_backfill_matches_sql_and_reruns(spark, sf01, scratch):
    store, out = os.path.join(scratch, "store"), os.path.join(scratch, "fc")
    got = q.backfill_forecast(spark, sf01, store, out)
    compare_sql(got, sf01, q.BACKFILL_FORECAST_SQL, ["hexagon", "service_type", "horizon_min"], tol=1e-9)
    stored = snap.store_rows(spark, store)
    assert_same(stored.toPandas(), duck(sf01, q.LOG_SNAPSHOTS_SQL), KEY3, tol=1e-9)
    n = stored.count()
    q.backfill_forecast(spark, sf01, store, os.path.join(scratch, "fc2"))
    assert snap.store_rows(spark, store).count() == n
    dirs = [d for d in os.listdir(store) if not d.startswith((".", "_"))]
    assert dirs and all(d.startswith("service_type=") for d in dirs)
    inner = [d for d in os.listdir(os.path.join(store, dirs[0])) if not d.startswith(".")]
    assert inner and all(d.startswith("period_date=") for d in inner)


def test_backfill_fails_without_input(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq
    empty = os.path.join(scratch, "tables")
    os.makedirs(empty)
    pq.write_table(pa.Table.from_pylist([], schema=pq.read_schema(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "surge_log.parquet"))),
        os.path.join(empty, "surge_log.parquet"))
    with pytest.raises(ValueError):
        q.backfill_forecast(spark, empty, os.path.join(scratch, "s"), os.path.join(scratch, "o"))


def test_backfill_on_odd_tables_keeps_null_service_types(spark, odd, scratch):
    got = q.backfill_forecast(spark, odd, os.path.join(scratch, "store"), os.path.join(scratch, "fc"))
    compare_sql(got, odd, q.BACKFILL_FORECAST_SQL, ["hexagon", "service_type", "horizon_min"], tol=1e-9)
    stored = snap.store_rows(spark, os.path.join(scratch, "store"))
    assert_same(stored.toPandas(), duck(odd, q.LOG_SNAPSHOTS_SQL), KEY3, tol=1e-9)


def test_seed_found_in_older_partitions(spark, scratch):
    """New rows days after a series' newest stored row still continue its running total."""
    store = os.path.join(scratch, "store")
    snap.append_to_store(spark, store, _rows(spark, [1.0, 2.0], [None, 10.0])
                         .withColumn("seq", F.lit(0).cast("bigint")))
    days_later = 3 * 192  # 192 periods of 450 s per day
    later = _rows(spark, [3.0, 4.0], [None, None], start_minute=days_later)
    other = later.withColumn("hexagon", F.lit(8).cast("bigint"))
    snap.append_to_store(spark, store, later.unionByName(other).withColumn("seq", F.lit(1).cast("bigint")))
    rows = snap.store_rows(spark, store).orderBy("hexagon", "period_start").collect()
    assert [(r.hexagon, r.cumulative_surge_percent) for r in rows] == [
        (7, 1.0), (7, 10.0), (7, 13.0), (7, 17.0), (8, 3.0), (8, 7.0)]
    heads = snap.newest_stored(snap.read_store(spark, store),
                               _rows(spark, [1.0], [None], start_minute=10 * 192)).collect()
    assert [(h.hexagon, h._seed.cumulative_surge_percent) for h in heads] == [(7, 17.0)]


def test_append_twice_with_null_keys(spark, odd, scratch):
    """Rows without a service type or cell are stored once, however often they are appended."""
    args = [os.path.join(scratch, name) for name in ("store", "first")]
    q.backfill_forecast(spark, odd, store_path=args[0], output_path=args[1]).count()
    once = sorted(map(str, snap.store_rows(spark, args[0]).collect()))
    q.backfill_forecast(spark, odd, store_path=args[0], output_path=os.path.join(scratch, "second")).count()
    assert sorted(map(str, snap.store_rows(spark, args[0]).collect())) == once


def test_stored_keys_are_read_from_the_touched_dates_alone(spark, sf01, scratch):
    store = os.path.join(scratch, "store")
    snap.write_store_rows(spark.read.parquet(f"{sf01}/snapshots.parquet"), store)
    part = snap._stored_beside(snap.read_store(spark, store), _rows(spark, [1.0], [None]))
    filters = next(line for line in part._jdf.queryExecution().toString().splitlines() if "PartitionFilters" in line)
    assert "period_date" in filters.partition("PartitionFilters")[2].partition("]")[0]
    assert {str(row.period_date) for row in part.select("period_date").distinct().collect()} == {"2026-03-02"}


def test_a_stopped_append_is_finished_with_the_same_rows(spark, scratch, monkeypatch):
    old = _rows(spark, [1.0, 2.0], [None, 10.0]).withColumn("seq", F.lit(0).cast("bigint"))
    new = _rows(spark, [3.0, 4.0, 5.0], [None, None, None], start_minute=2).withColumn("seq", F.lit(1).cast("bigint"))
    whole, stopped = os.path.join(scratch, "whole"), os.path.join(scratch, "stopped")
    for store in (whole, stopped):
        snap.append_to_store(spark, store, old)
    snap.append_to_store(spark, whole, new)
    add = snap._add_rows

    def add_one_and_stop(rows, store):
        # The latest row alone: totals prepared anew would take it for the series' newest.
        add(rows.orderBy(F.desc("period_start")).limit(1), store)
        raise RuntimeError("stopped")

    monkeypatch.setattr(snap, "_add_rows", add_one_and_stop)
    with pytest.raises(RuntimeError):
        snap.append_to_store(spark, stopped, new)
    monkeypatch.setattr(snap, "_add_rows", add)
    for _ in range(2):
        assert snap.append_to_store(spark, stopped, new) == 0
        assert_same(snap.store_rows(spark, stopped).toPandas(), snap.store_rows(spark, whole).toPandas(), KEY3)
