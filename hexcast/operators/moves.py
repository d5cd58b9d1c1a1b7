"""Moving drivers between the cells of a city so that supply follows the forecast demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import nan_or_null_to_zero
from .forecast import KEY, project_trend, series_trend

MARKET = ["city_id", "service_type"]


def driver_targets(snapshots: DataFrame, horizon_min: int = 30) -> DataFrame:
    """Each cell's drivers and the number it is due: its city's drivers shared out by forecast demand.

    Shares are rounded down; drivers left over go one each to the greatest remainders, ties to the smaller cell.
    Demand counts in hundredths, to which forecasts are rounded, so remainders compare exactly.  Series without a
    city are left out; without any demand in the city all drivers stay where they are.
    """
    trend = series_trend(snapshots)
    demand, _, surge, confidence = project_trend(trend, F.lit(int(horizon_min)))
    cities = (snapshots.where(F.col("city_id").isNotNull()).groupBy(*KEY)
              .agg(F.max_by("city_id", "period_start").alias("city_id")))
    cells = (trend.select(*KEY, demand, surge, confidence, F.floor(nan_or_null_to_zero(F.col("last_supply"))).alias("_supply"))
             .join(cities, KEY)
             .withColumn("drivers", F.greatest(F.col("_supply"), F.lit(0)).cast("decimal(18,0)"))
             .withColumn("_d", F.greatest(F.round(nan_or_null_to_zero(F.col("demand")) * 100), F.lit(0.0)).cast("decimal(18,0)")))
    # One row a cell, so a city's window is bounded by its map, not by the data.
    market = Window.partitionBy(*MARKET)
    shared = (cells.withColumn("_all", F.sum("drivers").over(market).cast("decimal(18,0)"))
              .withColumn("_demand", F.sum("_d").over(market).cast("decimal(18,0)"))
              .withColumn("_rest", F.expr("CASE WHEN _demand > 0 THEN (_all * _d) % _demand END"))
              .withColumn("_due", F.expr("CASE WHEN _demand > 0 THEN (_all * _d) div _demand END")))
    left = F.col("_all") - F.sum("_due").over(market)
    place = F.row_number().over(market.orderBy(F.col("_rest").desc(), "hexagon"))
    due = F.col("_due") + F.when(place <= left, 1).otherwise(0)
    return shared.select(*MARKET, "hexagon", F.col("drivers").cast("bigint").alias("drivers"),
                         F.coalesce(due, F.col("drivers")).cast("bigint").alias("due"), "surge_delta_percent", "confidence")


def driver_move_plan(snapshots: DataFrame, horizon_min: int = 30) -> DataFrame:
    """How many drivers go from which cell to which, with the forecast of the cell that takes them.

    Cells with too many drivers and cells with too few are each lined up by that number, and the n-th driver given fills
    the n-th place lacking.  Both lines cover the same stretch of numbers; between two neighbouring ends on either line
    there is one giver and one taker, so no pairs have to be tried.
    """
    spare = F.col("drivers") - F.col("due")
    line = (Window.partitionBy(*MARKET, "_gives").orderBy(F.col("_n").desc(), "hexagon")
            .rowsBetween(Window.unboundedPreceding, 0))
    cell = F.struct("hexagon", "surge_delta_percent", "confidence")
    ends = (driver_targets(snapshots, horizon_min).where(spare != 0)
            .withColumn("_gives", spare > 0).withColumn("_n", F.abs(spare))
            .withColumn("_end", F.sum("_n").over(line))
            .groupBy(*MARKET, "_end").agg(F.max(F.when(F.col("_gives"), F.col("hexagon"))).alias("_giver"),
                                          F.max(F.when(~F.col("_gives"), cell)).alias("_taker")))
    order = Window.partitionBy(*MARKET).orderBy("_end")
    ahead = order.rowsBetween(0, Window.unboundedFollowing)
    return (ends.select(*MARKET, F.first("_giver", ignorenulls=True).over(ahead).alias("from_hexagon"),
                        F.first("_taker", ignorenulls=True).over(ahead).alias("_to"),
                        (F.col("_end") - F.lag("_end", 1, 0).over(order)).alias("drivers"))
            .select(*MARKET, "from_hexagon", F.col("_to.hexagon").alias("to_hexagon"), "drivers",
                    "_to.surge_delta_percent", "_to.confidence"))
