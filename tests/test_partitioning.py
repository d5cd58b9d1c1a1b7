"""Results must not depend on how the input is partitioned or ordered."""

import os

import pytest
from pyspark.sql import functions as F

from hexcast.operators import features as ft
from hexcast.operators import forecast as fc
from hexcast.operators import signals, snapshots, tasks
from tests.helpers import assert_same


def _shuffled(df, n):
    return df.repartition(n).sortWithinPartitions(F.rand(11))


CASES = [
    ("snapshots", lambda df: fc.demand_forecast(df), ["hexagon", "service_type", "horizon_min"]),
    ("snapshots", lambda df: fc.history_tail(df), ["hexagon", "service_type", "period_start"]),
    ("snapshots", lambda df: snapshots.fill_running_totals(df), ["hexagon", "service_type", "period_start"]),
    ("snapshots", lambda df: ft.lag_training_rows(df), ["hexagon", "service_type", "period_start"]),
    ("snapshots", lambda df: ft.holdout_split(ft.lag_training_rows(df), 3).select(
        "hexagon", "service_type", "period_start", "split"), ["hexagon", "service_type", "period_start"]),
    ("surge_log", lambda df: signals.latest_surge_in_period(df), ["hexagon", "service_type", "period_start"]),
    ("surge_log", lambda df: signals.first_seen_series(df), ["rank"]),
    ("counter_members", lambda df: signals.acceptance_counts(df), ["period_start", "hexagon", "service_type"]),
    ("task_messages", lambda df: tasks.task_decode(df), ["msg_id"]),
]


@pytest.mark.parametrize("table,job,key", CASES, ids=[f"{c[0]}-{i}" for i, c in enumerate(CASES)])
def test_independent_of_partitioning(spark, odd, table, job, key):
    df = spark.read.parquet(os.path.join(odd, f"{table}.parquet"))
    base = job(df).toPandas()
    for n in (1, 5, 13):
        assert_same(job(_shuffled(df, n)).toPandas(), base, key)
