"""Choosing the demand model's penalties by testing every day against a model of all other days."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, product

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .features import LAG_FEATURES
from .moments import Moments, moment_rows, no_rows, solve_elastic_net, unpack

ALPHAS = (0.03, 0.1, 0.3, 1.0)
L1_RATIOS = (0.05, 0.1, 0.5, 0.9)
LABEL = "demand_signal"
MODELS = ("service_type int, day date, days bigint, train_rows bigint, alpha double, l1_ratio double, "
          "intercept double, weights array<double>")


def _all_but_each(parts: Sequence[Moments]) -> Iterator[Moments]:
    """The sum of all parts but one, for each, from sums up to it and sums after it: nothing is subtracted."""
    none = no_rows(len(LAG_FEATURES) + 1)
    before = accumulate(parts[:-1], Moments.plus, initial=none)
    after = list(accumulate(reversed(parts[1:]), Moments.plus, initial=none))
    return (past.plus(rest) for past, rest in zip(before, reversed(after), strict=True))


def left_out_models(rows: DataFrame, alphas: Sequence[float] = ALPHAS, l1_ratios: Sequence[float] = L1_RATIOS) -> DataFrame:
    """For each service type and pair of penalties, the models of all days but one, and that of all days (``day`` null).

    Rows are summed by type and day in one pass; a task then solves a type's models from one set of sums a day.
    Types with a single day have none.
    """
    pairs = list(product(alphas, l1_ratios))

    def solve(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day")
        parts = [unpack(*sums) for sums in zip(days["_n"], days["_mean"], days["_products"])]
        if len(parts) < 2:
            return pd.DataFrame(columns=[field.split()[0] for field in MODELS.split(", ")])
        others = list(_all_but_each(parts))
        sets = [*zip(days["day"], others), (None, others[0].plus(parts[0]))]
        service_type = days["service_type"].iloc[0]
        return pd.DataFrame([(service_type, day, len(parts), rest.n, alpha, l1_ratio, *solve_elastic_net(rest, alpha, l1_ratio))
                             for day, rest in sets for alpha, l1_ratio in pairs],
                            columns=[field.split()[0] for field in MODELS.split(", ")])

    sums = moment_rows(rows, [F.col("service_type"), F.to_date("period_start").alias("day")], [*LAG_FEATURES, LABEL])
    return sums.groupBy("service_type").applyInPandas(solve, MODELS)


def tuning_errors(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Errors of every pair of penalties over all rows, each predicted by the model that hasn't seen its day; the pair with
    the smallest RMSE of a type is ``chosen``."""
    model = F.struct("alpha", "l1_ratio", "intercept", "weights")
    by_day = models.where(F.col("day").isNotNull()).groupBy("service_type", "day", "days").agg(F.collect_list(model).alias("_models"))
    predicted = F.col("_m.intercept")
    for at, name in enumerate(LAG_FEATURES):
        predicted = predicted + F.col("_m.weights")[at] * F.col(name)
    error = F.col(LABEL) - predicted
    # One row a type and day, so its size is bounded by the catalog and the time that the rows span.
    errors = (rows.withColumn("day", F.to_date("period_start")).join(F.broadcast(by_day), ["service_type", "day"])
              .withColumn("_m", F.explode("_models")).groupBy("service_type", "_m.alpha", "_m.l1_ratio", "days")
              .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse")))
    best = F.row_number().over(Window.partitionBy("service_type").orderBy("rmse", "alpha", "l1_ratio")) == 1
    return errors.select("service_type", "alpha", "l1_ratio", "days", "rows", "mae", "rmse", best.alias("chosen"))
