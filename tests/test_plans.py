"""Plan checks: the lazy queries stay on the JVM and never window over unpartitioned fact rows."""

import re

import pytest

from hexcast.plans import envelopes, forecasting, ingest, insight, sequence, streams, tasks, training

QUERIES = [
    forecasting.demand_forecast, forecasting.series_trend, forecasting.history_tail,
    forecasting.latest_snapshot, forecasting.series_catalog, forecasting.bulk_forecast,
    forecasting.forecast_backtest,
    
    
    tasks.task_decode, tasks.shift_periods, tasks.period_counter_keys,
    tasks.task_counter_join, tasks.task_interval_join, tasks.future_task_grid,
    ingest.cumulative_surge_fill, training.lag_training_rows, training.training_set_profile,
    training.elastic_net_score, training.regression_metrics, training.pending_training_rows,
    training.ledger_summary, training.untrained_dates, envelopes.envelopes_to_rows,
    envelopes.envelope_signals, streams.approx_period_counts, sequence.sequence_samples,
    insight.driver_move_plan, insight.surge_price_response, insight.feature_drift, insight.proxy_signal_accuracy,
]
PYTHON_NODES = re.compile(r"EvalPython|InPandas|PythonUDF|MapInArrow")


def _nodes(plan, depth=0):
    """(depth, node) for every node of a physical plan, looking inside adaptive plans."""
    if plan.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
        plan = plan.initialPlan()
    yield depth, plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i), depth + 1)


def _plan(df):
    return list(_nodes(df._jdf.queryExecution().executedPlan()))


def _global_windows(nodes):
    return [(d, n) for d, n in nodes
            if n.getClass().getSimpleName() == "WindowExec" and n.partitionSpec().isEmpty()]


@pytest.mark.parametrize("job", QUERIES, ids=[f"{j.__module__.rsplit('.', 1)[-1]}.{j.__name__}" for j in QUERIES])
def test_plan_stays_jvm_side_and_partitioned(spark, sf001, job):
    nodes = _plan(job(spark, sf001))
    names = [n.getClass().getSimpleName() for _, n in nodes]
    assert not [x for x in names if PYTHON_NODES.search(x)], names
    assert not _global_windows(nodes), names


def test_scans_are_pruned(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = forecasting.demand_forecast(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "ReadSchema: struct<hexagon:bigint,service_type:int,period_start:timestamp,demand_signal:double,supply_signal:double>" in scan
    assert "PushedFilters: [IsNotNull(demand_signal)]" in scan


def test_only_small_sides_are_broadcast(spark):
    from hexcast.operators.ledger import pending_rows
    rows = spark.range(1000).selectExpr("timestamp_seconds(id * 86400) AS period_start")
    ledger = spark.createDataFrame([("1970-01-02",)], "day string").selectExpr("to_date(day) AS train_date")

    def plan():
        return pending_rows(rows, ledger)._jdf.queryExecution().executedPlan().toString()

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        assert "BroadcastHashJoin" not in plan()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert pending_rows(rows, ledger).count() == 999


def test_jdbc_source_checks_arguments(spark):
    from hexcast.sources.jdbc import read_database
    with pytest.raises(ValueError):
        read_database(spark, "jdbc:none", table="t", query="select 1")
    with pytest.raises(ValueError):
        read_database(spark, "jdbc:none", table="t", partition_column="id")
