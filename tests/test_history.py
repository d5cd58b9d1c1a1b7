"""Surge episodes, the store at past moments, forecast accuracy and the live ranking."""

import datetime as dt
import random

import pytest

from hexcast.operators.episodes import surge_episodes
from hexcast.operators.snapshots import store_as_of
from hexcast.plans import forecasting, history, streams
from hexcast.streaming.activity import stream_active_series
from tests.helpers import assert_same, compare_sql, duck

UTC = dt.timezone.utc


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job, sql, key", [
    (history.surge_episodes, history.SURGE_EPISODES_SQL, ["hexagon", "service_type", "episode_start"]),
    (history.store_as_of, history.STORE_AS_OF_SQL, ["hexagon", "service_type", "period_start"]),
    (forecasting.forecast_accuracy, forecasting.FORECAST_ACCURACY_SQL, ["service_type", "target_date", "horizon_min"]),
    (streams.stream_active_series, streams.STREAM_ACTIVE_SERIES_SQL, ["period_start", "rank"])])
def test_against_sql(spark, request, folder, job, sql, key):
    tables = request.getfixturevalue(folder)
    compare_sql(job(spark, tables), tables, sql, key)


def test_episodes_end_at_gaps_and_at_rows_without_surge(spark):
    start = dt.datetime(2026, 3, 2, tzinfo=UTC)
    # (period, surge, acceptance, demand): a run of two, one alone after a gap, NaN and null between others.
    rows = [(0, 0.0, 0.5, 1.0), (1, 5.0, 0.6, None), (2, 7.0, None, 3.0), (4, 1.0, None, None), (5, float("nan"), 0.9, 9.0),
            (6, 2.0, 0.7, 4.0), (7, None, 0.8, 5.0), (9, 3.0, 0.1, 2.0)]
    at = [start + dt.timedelta(seconds=450 * i) for i in range(12)]
    df = spark.createDataFrame([(1, 1, at[i], at[i + 1], *rest) for i, *rest in rows],
                               "hexagon long, service_type int, period_start timestamp, period_end timestamp, surge_percent double, "
                               "acceptance_rate double, demand_signal double")
    got = [tuple(row)[4:] for row in surge_episodes(df).orderBy("episode_start").collect()]
    assert got == [(2, 7.0, 0.5, 0.6, None, 1.0, 3.0, None), (1, 1.0, None, None, 0.9, None, None, 9.0),
                   (1, 2.0, 0.9, 0.7, 0.8, 9.0, 4.0, 5.0), (1, 3.0, None, 0.1, None, None, 2.0, None)]


def test_later_writes_do_not_change_a_past_store(spark, sf01):
    early, late = "2026-03-04T00:00:00Z", "2026-03-05T00:00:00Z"
    writes = spark.read.parquet(f"{sf01}/snapshot_writes.parquet")
    pinned = store_as_of(writes, early).toPandas()
    assert_same(store_as_of(writes.where(f"appended_at <= '{late}'"), early).toPandas(), pinned, ["hexagon", "service_type", "period_start"])
    assert pinned.ignored.sum() > 0


def test_live_ranking_in_any_order_and_after_restarts(spark, odd, scratch):
    rows = spark.read.parquet(f"{odd}/activity_updates.parquet").collect()
    schema = spark.read.parquet(f"{odd}/activity_updates.parquet").schema
    random.Random(3).shuffle(rows)
    third = len(rows) // 3
    for part in (rows[:third], rows[third:2 * third], rows[2 * third:]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/updates")
        # Each call is a restart that goes on from the checkpoint.
        updates = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/updates")
        got = stream_active_series(spark, updates, f"{scratch}/members", f"{scratch}/ranking", f"{scratch}/checkpoint")
    assert_same(got.toPandas(), duck(odd, streams.STREAM_ACTIVE_SERIES_SQL), ["period_start", "rank"])


def test_a_period_whose_members_are_all_removed_has_no_ranking(spark, scratch):
    at = dt.datetime(2026, 3, 2, tzinfo=UTC)
    schema = "msg_id long, updated_at timestamp, period_start timestamp, period_end timestamp, member string, score double"
    for i, score in enumerate((1.0, None)):
        spark.createDataFrame([(i, at + dt.timedelta(minutes=i), at, at, "7:1", score)], schema).write.mode("append").parquet(f"{scratch}/updates")
        updates = spark.readStream.schema(schema).parquet(f"{scratch}/updates")
        got = stream_active_series(spark, updates, f"{scratch}/members", f"{scratch}/ranking", f"{scratch}/checkpoint").count()
        assert got == (1 if score else 0)
