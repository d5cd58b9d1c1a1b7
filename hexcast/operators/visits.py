"""From price view to ride request: whether passengers still ask for a ride at the surge they saw."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tasks import _bins, _bins_of, _levels

PLACE = ["hexagon", "service_category"]


def _with_category(rows: DataFrame, catalog: DataFrame, service_type: str) -> DataFrame:
    """Rows with their type's category; a type that the catalog doesn't list is its own."""
    types = catalog.select(F.col("service_type").alias(service_type), "service_category")
    return (rows.join(types, service_type, "left")
            .withColumn("service_category", F.coalesce("service_category", service_type)))


def price_visits(members: DataFrame, catalog: DataFrame, minutes: int = 10) -> DataFrame:
    """One row per visit: its first price view, and whether a ride request followed.

    Views of one member in a cell and category form a visit while each comes at most ``minutes`` after the one before; a
    request belongs to the visit whose latest view lies at most that long before it.  Views and requests are read in one
    order, so a single shuffle by member and place serves both.
    """
    views = (members.where("kind = 'get_prices'")
             .select("member", "hexagon", F.col("service").alias("service_category"), "event_time", F.lit(0).alias("_request")))
    requests = (_with_category(members.where("kind = 'ride_requests'"), catalog, "service")
                .select("member", *PLACE, "event_time", F.lit(1).alias("_request")))
    order = Window.partitionBy("member", *PLACE).orderBy("event_time", "_request")
    viewed = F.when(F.col("_request") == 0, F.unix_micros("event_time"))
    before = F.last(viewed, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    follows = F.coalesce(F.unix_micros("event_time") - F.col("_before") <= minutes * 60_000_000, F.lit(False))
    opens = F.when((F.col("_request") == 0) & ~F.col("_follows"), 1)
    return (views.unionByName(requests).withColumn("_before", before).withColumn("_follows", follows)
            .withColumn("_visit", F.count(opens).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .where("_request = 0 OR _follows").groupBy("member", *PLACE, "_visit")
            .agg(F.min("event_time").alias("first_view"), F.max("_request").alias("converted")).drop("_visit"))


def _level(surge: Column, step: int) -> Column:
    return F.when(~F.isnan(surge), F.floor(surge / step).cast("double") * step)


def surge_price_response(members: DataFrame, log: DataFrame, catalog: DataFrame, minutes: int = 10, step: int = 10) -> DataFrame:
    """Visits and the share of them that led to a ride request, per category and level of the surge seen.

    The surge seen is that of the newest log row valid in the cell at the first view.  Log rows are reduced to the newest
    per validity period and visits to counts per moment before they meet on the time bins that a period overlaps.
    """
    moments = (price_visits(members, catalog, minutes).groupBy(*PLACE, "first_view")
               .agg(F.count(F.lit(1)).alias("visits"), F.sum("converted").alias("converted")))
    age = F.struct("clickhouse_time", "seq")
    valid = (_with_category(log.where("hex_id IS NOT NULL AND `from` < `to`"), catalog, "service_type")
             .groupBy(F.col("hex_id").alias("_hexagon"), F.col("service_category").alias("_category"),
                      F.col("from").alias("period_start"), F.col("to").alias("period_end"))
             .agg(F.max(age).alias("_age"), F.max_by("surge_percent", age).alias("_surge")))
    levels = _levels(log.select(F.col("from").alias("period_start"), F.col("to").alias("period_end")))
    left = moments.withColumn("_at", F.explode(_bins_of(F.col("first_view"), levels)))
    right = valid.withColumn("_bin", F.explode(_bins(F.col("period_start"), F.col("period_end"))))
    inside = ((F.col("hexagon") == F.col("_hexagon")) & (F.col("service_category") == F.col("_category"))
              & (F.col("_at") == F.col("_bin")) & (F.col("period_start") <= F.col("first_view")) & (F.col("first_view") < F.col("period_end")))
    seen = (left.join(right, inside, "left").groupBy(*PLACE, "first_view", "visits", "converted")
            .agg(F.max_by("_surge", "_age").alias("_surge")))
    return (seen.groupBy("service_category", _level(F.col("_surge"), step).alias("surge_level"))
            .agg(F.sum("visits").alias("visits"), F.sum("converted").cast("bigint").alias("converted"))
            .withColumn("conversion", F.col("converted") / F.col("visits")))
