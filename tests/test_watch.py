"""Live demand alerts against SQL, in one micro-batch and in many of any order."""

import pytest
from pyspark.sql import functions as F

from hexcast.plans import streams
from hexcast.sources.tables import read_table
from hexcast.streaming.runner import stream_table
from hexcast.streaming.watch import stream_demand_watch
from tests.helpers import compare_sql

KEY = ["hexagon", "service_type", "period_start"]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_against_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    compare_sql(streams.stream_demand_watch(spark, tables), tables, streams.STREAM_DEMAND_WATCH_SQL, KEY)


def test_any_order_and_restarts(spark, sf001, scratch):
    # Service 77 is made up: the catalog doesn't list it, and its price views come before its first ride request.
    members = read_table(spark, sf001, "counter_members").withColumn("service", F.when(F.col("service") == 1, 77).otherwise(F.col("service")))
    catalog = read_table(spark, sf001, "service_catalog")
    catalog.coalesce(1).write.parquet(f"{scratch}/service_catalog.parquet")
    path = f"{scratch}/counter_members.parquet"
    members.where("kind <> 'ride_requests'").repartition(2).write.parquet(path)
    result = stream_demand_watch(spark, stream_table(spark, scratch, "counter_members", 1), catalog, f"{scratch}/watch")
    members.where("kind = 'ride_requests'").repartition(2).write.mode("append").parquet(path)
    result = stream_demand_watch(spark, stream_table(spark, scratch, "counter_members", 1), catalog, f"{scratch}/watch")
    sql = streams.STREAM_DEMAND_WATCH_SQL
    for name in ("counter_members", "service_catalog"):
        sql = sql.replace(f"FROM {name}", f"FROM read_parquet('{scratch}/{name}.parquet/*.parquet')")
    compare_sql(result, sf001, sql, KEY)
