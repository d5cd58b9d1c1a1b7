"""How far the features of new data have moved from the data that models were trained on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .features import KEY, SEQUENCE_FEATURES
from .numbering import number_rows

BINS = 10
#: Least share of a bin, so that an empty one keeps the index finite.
LEAST_SHARE = 0.0001


def _present(name: str) -> Column:
    """The value as a double; null where it is null or NaN."""
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value), value)


def decile_cuts(rows: DataFrame, features: Sequence[str]) -> dict[str, list[float]]:
    """Per feature, the smallest values that at least 1/10, 2/10 ... 9/10 of its values don't exceed; equal ones once.

    All values are put in one order over many tasks and the wanted places are read from it, so the cuts are exact at any
    size.  Nine values a feature reach the driver.  The row's key keeps equal values apart, which may be most of all.
    """
    values = (rows.select(F.xxhash64(*KEY, "period_start").alias("_row"),
                          F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), _present(name).alias("value"))
                                              for name in features])).alias("_v"))
              .select("_v.feature", "_v.value", "_row").where(F.col("value").isNotNull()))
    placed = number_rows(values, ["feature", "value", "_row"], name="_place")
    sizes = {row.feature: row["count"] for row in placed.groupBy("feature").count().collect()}
    places, before = {}, 0
    for name in sorted(sizes):
        for k in range(1, BINS):
            places.setdefault(before + -(-k * sizes[name] // BINS), name)
        before += sizes[name]
    cuts = {name: set() for name in features}
    for row in placed.where(F.col("_place").isin(list(places))).collect():
        cuts[row.feature].add(row.value)
    return {name: sorted(found) for name, found in cuts.items()}


def feature_drift(snapshots: DataFrame, ledger: DataFrame, features: Sequence[str] = tuple(SEQUENCE_FEATURES)) -> DataFrame:
    """The population stability index of every feature on each date that isn't trained yet, against all trained dates.

    Bins are the deciles of the trained dates; a cut belongs to the bin below it.  ``present`` and ``missing`` count a
    date's values; the index is null where either side has none.  Rows are counted by date in one pass.
    """
    rows = snapshots.withColumn("data_date", F.to_date("period_start"))
    trained = ledger.select(F.col("train_date").alias("data_date")).distinct()
    cuts = decile_cuts(rows.join(trained, "data_date", "left_semi"), features)

    def bin_of(name: str) -> Column:
        above = F.lit(0)
        for cut in cuts[name]:
            above = above + (_present(name) > F.lit(cut)).cast("int")
        return F.when(_present(name).isNotNull(), above)

    bins = [f"_bin{at}" for at in range(BINS)]
    by_date = (rows.select("data_date", F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), bin_of(name).alias("bin"))
                                                            for name in features])).alias("_b"))
               .groupBy("data_date", F.col("_b.feature").alias("feature"))
               .agg(F.count("_b.bin").alias("present"), F.count(F.when(F.col("_b.bin").isNull(), 1)).alias("missing"),
                    *[F.count(F.when(F.col("_b.bin") == at, 1)).alias(name) for at, name in enumerate(bins)]))
    known = (by_date.join(trained, "data_date", "left_semi").groupBy("feature")
             .agg(F.sum("present").alias("_known"), *[F.sum(name).alias(f"_known{name}") for name in bins]))
    index = F.lit(0.0)
    for name in bins:
        p = F.greatest(F.try_divide(F.col(f"_known{name}"), F.col("_known")), F.lit(LEAST_SHARE))
        q = F.greatest(F.try_divide(F.col(name), F.col("present")), F.lit(LEAST_SHARE))
        index = index + (q - p) * F.log(q / p)
    return (by_date.join(trained, "data_date", "left_anti").join(known, "feature", "left")
            .select("data_date", "feature", "present", "missing",
                    F.when((F.col("present") > 0) & (F.col("_known") > 0), index).alias("psi")))
