"""Driver moves, price response, feature drift and estimate quality."""

import datetime as dt

import pytest

from hexcast.operators.visits import price_visits, surge_price_response
from hexcast.plans import insight
from tests.helpers import compare_sql

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("job, sql, key", [
    (insight.driver_move_plan, insight.DRIVER_MOVE_PLAN_SQL, ["service_type", "from_hexagon", "to_hexagon"]),
    (insight.surge_price_response, insight.SURGE_PRICE_RESPONSE_SQL, ["service_category", "surge_level"]),
    (insight.feature_drift, insight.FEATURE_DRIFT_SQL, ["data_date", "feature"]),
    (insight.proxy_signal_accuracy, insight.PROXY_SIGNAL_ACCURACY_SQL, ["service_type", "kind"])])
def test_against_sql(spark, request, folder, job, sql, key):
    tables = request.getfixturevalue(folder)
    result = job(spark, tables)
    assert result.count() > 0
    compare_sql(result, tables, sql, key, tol=1e-7)


def _members(spark, events):
    return spark.createDataFrame([(kind, 1, service, member, START + dt.timedelta(minutes=at)) for kind, service, member, at in events],
                                 "kind string, hexagon long, service int, member string, event_time timestamp")


def test_visits_end_after_ten_minutes(spark):
    catalog = spark.createDataFrame([(4, 1)], "service_type int, service_category int")
    members = _members(spark, [("get_prices", 1, "a", 0), ("get_prices", 1, "a", 10), ("get_prices", 1, "a", 10), ("ride_requests", 4, "a", 20),
                               ("get_prices", 1, "a", 20.5), ("ride_requests", 4, "b", 0), ("get_prices", 1, "b", 1), ("ride_requests", 4, "b", 11.5),
                               ("get_prices", 9, "c", 3), ("ride_requests", 9, "c", 3), ("ride_requests", 4, "c", 3)])
    got = {(row.member, row.service_category, (row.first_view - START.replace(tzinfo=None)).total_seconds() / 60, row.converted)
           for row in price_visits(members, catalog).collect()}
    assert got == {("a", 1, 0, 1), ("a", 1, 20.5, 0), ("b", 1, 1, 0), ("c", 9, 3, 1)}
    log = spark.createDataFrame([(1, 4, START, START + dt.timedelta(minutes=1), START, 1, 25.0),
                                 (1, 1, START - dt.timedelta(days=90), START + dt.timedelta(days=9), START - dt.timedelta(days=90), 2, -0.5),
                                 (1, 9, START, None, START, 3, 7.0)],
                                "hex_id long, service_type int, `from` timestamp, `to` timestamp, clickhouse_time timestamp, seq long, surge_percent double")
    rows = {tuple(row) for row in surge_price_response(members, log, catalog).collect()}
    assert rows == {(1, 20.0, 1, 1, 1.0), (1, -10.0, 2, 0, 0.0), (9, None, 1, 1, 1.0)}
