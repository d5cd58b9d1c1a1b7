"""Elastic nets from means and products summed beforehand, so that many models need one pass over the rows.

The sums of disjoint sets of rows add up (Chan et al., 1979), and the optimum of a linear model depends on nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Moments(NamedTuple):
    """Number of rows, column means, and sums of the products of deviations from them; the label comes last."""
    n: int
    mean: np.ndarray
    products: np.ndarray

    def plus(self, other: Moments) -> Moments:
        n, step = self.n + other.n, other.mean - self.mean
        if not n:
            return self
        return Moments(n, self.mean + step * (other.n / n),
                       self.products + other.products + np.outer(step, step) * (self.n * other.n / n))


def no_rows(columns: int) -> Moments:
    return Moments(0, np.zeros(columns), np.zeros((columns, columns)))


def moment_rows(rows: DataFrame, by: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """The groups' columns with ``_n``, ``_mean`` and ``_products``, from which ``unpack`` makes their moments."""
    pairs = _pairs(len(columns))
    return (rows.groupBy(*by)
            .agg(F.count(F.lit(1)).alias("_n"), F.array(*[F.avg(name) for name in columns]).alias("_mean"),
                 F.array(*[F.covar_pop(columns[i], columns[j]) for i, j in pairs]).alias("_products")))


def _pairs(columns: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(columns) for j in range(i, columns)]


def unpack(n: int, mean: Sequence[float], covariances: Sequence[float]) -> Moments:
    products = np.zeros((len(mean), len(mean)))
    for (i, j), value in zip(_pairs(len(mean)), covariances, strict=True):
        products[i, j] = products[j, i] = value * n
    return Moments(int(n), np.array(mean), products)


def grouped_moments(rows: DataFrame, by: Column, columns: Sequence[str]) -> list[tuple[object, Moments]]:
    """The moments of each group in ascending order; for groups such as days, whose number is bounded."""
    sums = moment_rows(rows, [by.alias("_group")], columns)
    return [(row["_group"], unpack(row["_n"], row["_mean"], row["_products"])) for row in sums.orderBy("_group").collect()]


def solve_elastic_net(moments: Moments, alpha: float, l1_ratio: float, tol: float = 1e-13, sweeps: int = 100_000) -> tuple[float, list[float]]:
    """Intercept and weights with the least RSS / (2n) + alpha * (l1_ratio * |w|_1 + (1 - l1_ratio) * |w|^2 / 2).

    Each sweep sets every weight to its best value beside the others, until none moves by more than ``tol``.
    """
    shared = moments.products / max(1, moments.n)
    slopes, target = shared[:-1, :-1], shared[:-1, -1]
    weights = np.zeros(len(target))
    for _ in range(sweeps):
        moved = 0.0
        for i, own in enumerate(np.diag(slopes)):
            rest = target[i] - slopes[i] @ weights + own * weights[i]
            scale = own + alpha * (1 - l1_ratio)
            best = np.sign(rest) * max(0.0, abs(rest) - alpha * l1_ratio) / scale if scale > 0 else 0.0
            moved, weights[i] = max(moved, abs(best - weights[i])), best
        if moved <= tol * max(1.0, float(np.abs(weights).max())):
            break
    return float(moments.mean[-1] - moments.mean[:-1] @ weights), weights.tolist()
