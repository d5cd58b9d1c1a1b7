import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hexcast.plans import envelopes as envq
from hexcast.plans import forecasting, ingest, streams
from hexcast.streaming import counts, jobs
from hexcast.streaming.runner import stream_table
from tests.helpers import assert_same


def _split_table(src_dir, name, dest, parts, order):
    """Copy a table as several files (in ``order``) so a stream sees several micro-batches."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by(order)
    folder = os.path.join(dest, f"{name}.parquet")
    os.makedirs(folder)
    n = table.num_rows
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, f"part-{i:03d}.parquet"))
    return dest


def _tables_with(src, scratch, name, parts, order):
    dest = os.path.join(scratch, "tables")
    os.makedirs(dest, exist_ok=True)
    for f in os.listdir(src):
        if f.endswith(".parquet") and f != f"{name}.parquet":
            os.symlink(os.path.join(src, f), os.path.join(dest, f))
    return _split_table(src, name, dest, parts, order)


def test_period_counts_stream_equals_batch(spark, sf01, scratch):
    tables = _tables_with(sf01, scratch, "counter_members", 4, "event_time")
    members = stream_table(spark, tables, "counter_members", max_files_per_trigger=1)
    got = counts.stream_period_counts(spark, members, os.path.join(scratch, "sink"),
                                      os.path.join(scratch, "ckpt"))
    m = spark.read.parquet(os.path.join(sf01, "counter_members.parquet"))
    from hexcast.operators.signals import distinct_member_counts
    want = distinct_member_counts(m)
    key = ["period_start", "hexagon", "service"]
    assert_same(got.toPandas(), want.select(*got.columns).toPandas(), key)
    again = counts.stream_period_counts(spark, members, os.path.join(scratch, "sink"),
                                        os.path.join(scratch, "ckpt"))
    assert_same(again.toPandas(), want.select(*got.columns).toPandas(), key)


@pytest.mark.parametrize("method", ["hash", "sketch"])
def test_approx_counts_within_bound(spark, sf01, method):
    from hexcast.streaming.counts import approx_period_counts
    got = approx_period_counts(spark.read.parquet(os.path.join(sf01, "counter_members.parquet")),
                               method=method)
    from hexcast.operators.signals import distinct_member_counts
    want = distinct_member_counts(spark.read.parquet(os.path.join(sf01, "counter_members.parquet")))
    key = ["period_start", "hexagon", "service"]
    j = got.alias("g").join(want.alias("w"), key, "full_outer")
    assert j.where(F.col("g.requests").isNull() | F.col("w.requests").isNull()).count() == 0
    for k in ("requests", "accepts", "ride_requests", "get_prices"):
        bad = j.where((F.abs(F.col(f"g.{k}") - F.col(f"w.{k}")) > F.greatest(F.lit(2.0), 0.05 * F.col(f"w.{k}")))
                      | ((F.col(f"w.{k}") == 0) & (F.col(f"g.{k}") != 0)))
        assert bad.count() == 0, k


def test_task_ingest_equals_batch_sync_and_restarts(spark, sf01, scratch):
    tables = _tables_with(sf01, scratch, "task_messages", 3, "msg_id")
    m = lambda: stream_table(spark, tables, "task_messages", max_files_per_trigger=1)
    store, rejects, ckpt = (os.path.join(scratch, x) for x in ("store", "rejects", "ckpt"))
    members = spark.read.parquet(os.path.join(sf01, "counter_members.parquet"))
    catalog = spark.read.parquet(os.path.join(sf01, "service_catalog.parquet"))
    got = jobs.stream_task_ingest(spark, m(), members, catalog, store, rejects, ckpt)
    want = ingest.task_sync(spark, sf01, os.path.join(scratch, "s2"), os.path.join(scratch, "r2"), queue="main")
    key = ["hexagon", "service_type", "period_start"]
    assert_same(got.toPandas(), want.toPandas(), key)
    n = got.count()
    again = jobs.stream_task_ingest(spark, m(), members, catalog, store, rejects, ckpt)
    assert again.count() == n


def test_envelope_signals_stream(spark, sf01, scratch):
    tables = _tables_with(sf01, scratch, "envelopes", 3, "msg_id")
    got = jobs.stream_envelope_signals(spark, stream_table(spark, tables, "envelopes", 1),
                                       os.path.join(scratch, "st"), os.path.join(scratch, "ck"))
    assert_same(got.toPandas(), envq.envelope_signals(spark, sf01).toPandas(), ["msg_id", "position"])


def test_bounded_collect_cap_and_whole(spark, sf01, scratch):
    whole = streams.stream_bounded_collect(spark, sf01)
    assert_same(whole.toPandas().assign(row=lambda d: d.row.map(lambda x: sorted(x.items()))),
                envq.envelopes_to_rows(spark, sf01).toPandas().assign(
                    row=lambda d: d.row.map(lambda x: sorted(x.items()))).pipe(
                    lambda d: d[d.msg_id.isin(spark.read.parquet(os.path.join(sf01, "envelopes.parquet"))
                                              .where("subject = 'surge.params'").toPandas().msg_id)]),
                ["msg_id", "position"])
    tables = _tables_with(sf01, scratch, "envelopes", 4, "msg_id")
    capped = jobs.stream_bounded_collect(spark, stream_table(spark, tables, "envelopes", 1),
                                         os.path.join(scratch, "st"), os.path.join(scratch, "ck"),
                                         max_messages=5)
    first5 = (spark.read.parquet(os.path.join(sf01, "envelopes.parquet"))
              .where("subject = 'surge.params'").orderBy("msg_id").limit(5))
    want = envq.envelopes_to_rows(spark, sf01).join(first5.select("msg_id"), "msg_id")
    assert sorted(map(tuple, capped.select("msg_id", "position").collect())) == \
        sorted(map(tuple, want.select("msg_id", "position").collect()))


def test_incomplete_collection_trains_nothing(spark, sf01, scratch):
    from hexcast.operators import ledger
    from hexcast.streaming.training import stream_train_elastic_net
    paths = [os.path.join(scratch, name) for name in ("staged", "checkpoint", "ledger", "runs")]
    result = stream_train_elastic_net(spark, stream_table(spark, sf01, "envelopes"), *paths, "2026-03-05",
                                      timeout_seconds=0.001)
    assert result.first().status == "incomplete"
    assert ledger.read_ledger(spark, paths[2]).count() == 0 and not os.path.exists(paths[3])


def test_incremental_export_exactly_once(spark, sf01, scratch):
    tables = _tables_with(sf01, scratch, "surge_log", 3, "seq")
    args = [os.path.join(scratch, x) for x in ("msgs", "sent", "cursor", "ckpt")]
    got = jobs.stream_incremental_export(spark, stream_table(spark, tables, "surge_log", 1), *args)
    seqs = [r.seq for r in got.collect()]
    assert len(seqs) == len(set(seqs)) == spark.read.parquet(os.path.join(sf01, "surge_log.parquet")).count()
    again = jobs.stream_incremental_export(spark, stream_table(spark, tables, "surge_log", 1), *args)
    assert again.count() == len(seqs)
    cursors = spark.read.parquet(args[2]).orderBy("pass").collect()
    assert len(cursors) == 3 and sum(c.rows for c in cursors) == len(seqs)
    import json
    inner = sum(json.loads(r.value)["row_count"] for r in spark.read.parquet(args[0]).collect())
    assert inner == len(seqs)


def test_forecast_refresh_equals_batch(spark, sf01, scratch):
    tables = _tables_with(sf01, scratch, "snapshots", 3, "period_start")
    args = [os.path.join(scratch, x) for x in ("store", "fc", "ck")]
    got = jobs.stream_forecast_refresh(spark, stream_table(spark, tables, "snapshots", 1), *args)
    want = forecasting.demand_forecast(spark, sf01).toPandas()
    assert_same(got.toPandas(), want, ["hexagon", "service_type", "horizon_min"])
    again = jobs.stream_forecast_refresh(spark, stream_table(spark, tables, "snapshots", 1), *args)
    assert_same(again.toPandas(), want, ["hexagon", "service_type", "horizon_min"])


def test_period_counts_append_mode_emits_closed_periods_once(spark, sf01, scratch):
    tables = _tables_with(sf01, scratch, "counter_members", 4, "event_time")
    members = stream_table(spark, tables, "counter_members", max_files_per_trigger=1)
    got = counts.stream_period_counts(spark, members, os.path.join(scratch, "sink"),
                                      os.path.join(scratch, "ckpt"), mode="append",
                                      lateness="10 minutes").toPandas()
    from hexcast.operators.signals import distinct_member_counts
    m = spark.read.parquet(os.path.join(sf01, "counter_members.parquet"))
    want = distinct_member_counts(m).toPandas()
    key = ["period_start", "hexagon", "service"]
    assert not got.duplicated(key).any()
    merged = got.merge(want, on=key, suffixes=("", "_exact"))
    assert len(merged) == len(got) > 0
    for k in ("requests", "accepts", "ride_requests", "get_prices"):
        assert (merged[k] == merged[k + "_exact"]).all()
    last_watermark_bound = m.agg(F.max("event_time")).first()[0]
    import datetime as dt
    closed = want[want.period_start + dt.timedelta(seconds=450)
                  <= last_watermark_bound.replace(tzinfo=None) - dt.timedelta(minutes=10, seconds=450 * 4)]
    assert len(closed.merge(got, on=key)) == len(closed)


def test_period_counts_emit_closed_periods_once(spark, sf01, scratch):
    tables = _tables_with(sf01, scratch, "counter_members", 4, "event_time")
    members = stream_table(spark, tables, "counter_members", max_files_per_trigger=1)
    sink = os.path.join(scratch, "sink")
    counts.stream_period_counts(spark, members, sink, os.path.join(scratch, "ckpt"),
                                lateness="10 minutes")
    closed = spark.read.parquet(sink + "_closed").drop("batch_id").toPandas()
    from hexcast.operators.signals import distinct_member_counts
    m = spark.read.parquet(os.path.join(sf01, "counter_members.parquet"))
    want = distinct_member_counts(m).toPandas()
    key = ["period_start", "hexagon", "service"]
    assert len(closed) > 0 and not closed.duplicated(key).any()
    merged = closed.merge(want, on=key, suffixes=("", "_exact"))
    assert len(merged) == len(closed)
    for k in ("requests", "accepts", "ride_requests", "get_prices"):
        assert (merged[k] == merged[k + "_exact"]).all()
    newest = want.period_start.max()
    import datetime as dt
    should = want[want.period_start + dt.timedelta(seconds=450) + dt.timedelta(minutes=10) <= newest]
    assert len(should.merge(closed, on=key)) == len(should)


def test_stream_training_counts_and_guard(spark, sf01, scratch):
    import datetime as dt
    from hexcast.operators import envelopes as env
    from hexcast.operators import ledger as lg
    from hexcast.streaming.training import envelope_training_rows, stream_train_elastic_net
    ledger = os.path.join(scratch, "ledger")
    spark.createDataFrame([(dt.date(2026, 3, 5), dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc))],
                          "train_date date, marked_at timestamp").write.parquet(ledger)
    messages = spark.read.parquet(os.path.join(sf01, "envelopes.parquet"))
    rows = envelope_training_rows(env.envelopes_to_rows(messages.where("subject = 'surge.params'")))
    n, cells = rows.count(), rows.select("hexagon").distinct().count()

    def run(day, tag):
        return stream_train_elastic_net(
            spark, stream_table(spark, sf01, "envelopes"), os.path.join(scratch, f"st{tag}"),
            os.path.join(scratch, f"ck{tag}"), ledger, os.path.join(scratch, "runs"), day).first()

    skipped = run("2026-03-05", 1)
    assert skipped.status == "skipped" and skipped.rows is None
    trained = run("2026-03-10", 2)
    assert trained.status == "trained" and (trained.rows, trained.hexagons) == (n, cells)
    assert trained.mae > 0 and trained.rmse >= trained.mae
    assert dt.date(2026, 3, 10) in {r.train_date for r in lg.read_ledger(spark, ledger).collect()}
    assert run("2026-03-10", 3).status == "skipped"


def test_period_counts_keep_no_stream_state(spark, sf01, scratch):
    """The stream's checkpoint holds no state, and members that come in any order are counted exactly."""
    tables = _tables_with(sf01, scratch, "counter_members", 3, "event_time")
    members = stream_table(spark, tables, "counter_members", max_files_per_trigger=1)
    got = counts.stream_period_counts(spark, members, os.path.join(scratch, "sink"),
                                      os.path.join(scratch, "ckpt"))
    assert not os.path.exists(os.path.join(scratch, "ckpt", "state"))
    from hexcast.operators.signals import distinct_member_counts
    want = distinct_member_counts(spark.read.parquet(os.path.join(sf01, "counter_members.parquet")))
    assert_same(got.toPandas(), want.select(*got.columns).toPandas(), ["period_start", "hexagon", "service"])


def test_period_counts_are_grouped_after_the_shuffle(spark, scratch):
    start = dt.datetime(2026, 3, 2)
    rows = [(start, 7, 1, 2, 0, 1, 0, start.date(), batch) for batch in (0, 1)]
    spark.createDataFrame(rows, "period_start timestamp, hexagon bigint, service int, requests bigint, accepts bigint, "
                          "ride_requests bigint, get_prices bigint, period_date date, batch_id bigint").write.parquet(f"{scratch}/counts")
    got = counts.period_counts_from_increments(spark, f"{scratch}/counts")
    plan = got._jdf.queryExecution().sparkPlan().toString() + got._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan.rsplit("Exchange", 1)[1]
    assert [tuple(row)[1:] for row in got.collect()] == [(7, 1, 4, 0, 2, 0)]
