"""Unbroken stretches of raised surge along each series, with what went before and came after."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .snapshots import KEY

SIGNALS = (("acceptance", "acceptance_rate"), ("demand", "demand_signal"))


def surge_episodes(snapshots: DataFrame) -> DataFrame:
    """One row per longest run of rows with ``surge_percent`` above 0 in which each row adjoins the next.

    Rows adjoin when one starts as the other ends.  The signals before and after are those of the adjoining
    rows, null where none adjoins.  The windows and the aggregate share one shuffle by series.
    """
    along = Window.partitionBy(*KEY).orderBy("period_start")
    surge = F.col("surge_percent")
    rows = (snapshots
            .withColumn("_raised", F.coalesce((surge > 0) & ~F.isnan(surge), F.lit(False)))
            .withColumn("_joins", F.coalesce(F.lag("period_end").over(along) == F.col("period_start"), F.lit(False)))
            .withColumn("_joined", F.coalesce(F.lead("period_start").over(along) == F.col("period_end"), F.lit(False)))
            .withColumn("_first", F.col("_raised") & ~(F.col("_joins") & F.lag("_raised", 1, False).over(along))))
    for name, column in SIGNALS:
        rows = (rows.withColumn(f"_{name}_before", F.when(F.col("_joins"), F.lag(column).over(along)))
                .withColumn(f"_{name}_after", F.when(F.col("_joined"), F.lead(column).over(along))))
    runs = rows.withColumn("_run", F.count(F.when(F.col("_first"), 1)).over(along)).where("_raised")
    signals = [agg for name, column in SIGNALS for agg in (
        F.min_by(f"_{name}_before", "period_start").alias(f"{name}_before"), F.avg(column).alias(f"{name}_during"),
        F.max_by(f"_{name}_after", "period_start").alias(f"{name}_after"))]
    return (runs.groupBy(*KEY, "_run")
            .agg(F.min("period_start").alias("episode_start"), F.max_by("period_end", "period_start").alias("episode_end"),
                 F.count(F.lit(1)).alias("periods"), F.max("surge_percent").alias("peak_surge_percent"), *signals).drop("_run"))
