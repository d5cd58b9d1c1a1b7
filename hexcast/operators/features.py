"""Training features over the stored series: lag rows, exact seeded holdout split, profile,
and windowed sequence samples.  Per-series windows partition by the series key only; a series
is bounded by its number of periods."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .numbering import number_rows

KEY = ["hexagon", "service_type"]
LAG_FEATURES = ["lag_demand", "lag_supply", "lag_acceptance", "price_conversion"]
SEQUENCE_FEATURES = ["acceptance_rate", "price_conversion", "demand_signal", "supply_signal",
                     "surge_percent", "surge_absolute", "cumulative_surge_percent",
                     "cumulative_surge_absolute"]


def by_service_types(rows: DataFrame, service_types: Sequence[int] | None) -> DataFrame:
    """Rows of the listed service types; an empty list or None keeps all."""
    if not service_types:
        return rows
    return rows.where(F.col("service_type").isin([int(s) for s in service_types]))


def add_lags(rows: DataFrame, order: Sequence[str] = ("period_start",)) -> DataFrame:
    """Previous row's demand, supply and acceptance along each series, by position."""
    w = Window.partitionBy(*KEY).orderBy(*order)
    return (rows.withColumn("lag_demand", F.lag("demand_signal").over(w))
            .withColumn("lag_supply", F.lag("supply_signal").over(w))
            .withColumn("lag_acceptance", F.lag("acceptance_rate").over(w)))


def add_lags_by_hour(rows: DataFrame, order: Sequence[str] = ("period_start",)) -> DataFrame:
    """The columns of ``add_lags`` for series of any length: each hour of a series is sorted on its own.

    An hour starts with the last row of the series' hour before it, which is found by an aggregate and leaves again once
    the others have seen it.  ``order`` starts with ``period_start`` and has no nulls.
    """
    signals = ["demand_signal", "supply_signal", "acceptance_rate"]
    hours = rows.withColumn("_hour", F.date_trunc("hour", "period_start"))
    ends = hours.groupBy(*KEY, "_hour").agg(F.max_by(F.struct(*signals), F.struct(*order)).alias("_last"))
    handed = (ends.withColumn("_last", F.lag("_last").over(Window.partitionBy(*KEY).orderBy("_hour")))
              .where(F.col("_last").isNotNull()).select(*KEY, "_hour", "_last.*", F.lit(True).alias("_handed")))
    both = hours.withColumn("_handed", F.lit(False)).unionByName(handed, allowMissingColumns=True)
    w = Window.partitionBy(*KEY, "_hour").orderBy(F.col("_handed").desc(), *order)
    lags = [F.lag(name).over(w).alias(lag) for name, lag in zip(signals, LAG_FEATURES)]
    return both.select("*", *lags).where(~F.col("_handed")).drop("_hour", "_handed")


def complete_rows(rows: DataFrame) -> DataFrame:
    return rows.dropna(subset=["lag_demand", "lag_supply", "lag_acceptance",
                               "price_conversion", "demand_signal"])


def lag_training_rows(snapshots: DataFrame, service_types: Sequence[int] | None = None) -> DataFrame:
    """Each stored row with the previous row's signals; incomplete rows dropped."""
    rows = add_lags(by_service_types(snapshots, service_types))
    return complete_rows(rows).select(
        *KEY, "period_start", "acceptance_rate", "price_conversion", "demand_signal",
        "supply_signal", "lag_demand", "lag_supply", "lag_acceptance")


def holdout_split(rows: DataFrame, seed: int = 42, train_fraction: float = 0.8,
                  key: Sequence[str] = ("hexagon", "service_type", "period_start")) -> DataFrame:
    """Label rows 'train' or 'test', exactly floor(train_fraction * n) of them 'train'.

    Rows are ranked by a seeded 64-bit hash of their key (ties broken by the key), which is a
    pseudo-random permutation independent of input order and partitioning; the first
    floor(train_fraction * n) ranks train.  Ranking uses global numbering, not one partition.
    """
    hashed = rows.withColumn("_h", F.xxhash64(F.lit(int(seed)), *key))
    numbered = number_rows(hashed, ["_h", *key], name="_rank")
    n = numbered.count()
    cut = int(train_fraction * n)
    return (numbered.withColumn("split", F.when(F.col("_rank") <= cut, F.lit("train")).otherwise(F.lit("test")))
            .drop("_h", "_rank"))


def training_set_profile(rows: DataFrame) -> DataFrame:
    """Rows, distinct cells, distinct series, first and last data date (UTC)."""
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("hexagon").alias("hexagons"),
        F.count_distinct("hexagon", "service_type").alias("series"),
        F.to_date(F.min("period_start")).alias("first_date"),
        F.to_date(F.max("period_start")).alias("last_date"))


def horizon_steps(horizons: Sequence[int], period_minutes: float = 7.5) -> list[int]:
    """Sequence-model steps per horizon: max(1, round-half-even(h / period))."""
    return [max(1, round(h / period_minutes)) for h in horizons]


def sequence_features() -> Column:
    """The sequence model's eight features of a row, null as 0."""
    return F.array(*[F.coalesce(F.col(c), F.lit(0.0)).cast("float") for c in SEQUENCE_FEATURES])


def newest_windows(snapshots: DataFrame, window: int = 12) -> DataFrame:
    """The features of the ``window`` newest rows of each series, oldest first; shorter series are left out."""
    newest = Window.partitionBy(*KEY).orderBy(F.col("period_start").desc())
    rows = snapshots.select(*KEY, "period_start", sequence_features().alias("_f"), F.row_number().over(newest).alias("_desc"))
    return (rows.where(F.col("_desc") <= window).groupBy(*KEY)
            .agg(F.array_sort(F.collect_list(F.struct("period_start", "_f"))).alias("_rows"))
            .where(F.size("_rows") == window).select(*KEY, F.transform("_rows", lambda row: row["_f"]).alias("inputs")))


def sequence_samples(snapshots: DataFrame, service_types: Sequence[int] | None = (1,),
                     window: int = 12, horizons: Sequence[int] = (30, 60, 90),
                     period_minutes: float = 7.5) -> DataFrame:
    """For each row i of a series with window <= i and i + max step <= n - 1: the eight features
    of rows i-window..i-1 (nulls as 0, float32) and surge_percent at i + step per horizon."""
    steps = horizon_steps(horizons, period_minutes)
    rows = by_service_types(snapshots, service_types)
    w = Window.partitionBy(*KEY).orderBy("period_start")
    past = w.rowsBetween(-window, -1)
    surge0 = F.coalesce(F.col("surge_percent"), F.lit(0.0)).cast("float")
    staged = (rows.select(*KEY, "period_start", sequence_features().alias("_f"), surge0.alias("_s"))
              .withColumn("_i", F.row_number().over(w) - 1)
              .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*KEY)))
              .withColumn("inputs", F.collect_list("_f").over(past))
              .withColumn("targets", F.array(*[F.lead("_s", s).over(w) for s in steps])))
    keep = (F.col("_i") >= window) & (F.col("_i") + max(steps) <= F.col("_n") - 1)
    return staged.where(keep).select(*KEY, "period_start", "inputs", "targets")
