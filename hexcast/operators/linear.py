"""The global linear demand model: elastic net on lag features, scoring and error metrics.

Objective (over the m training rows, unscaled features, with intercept):
    RSS / (2m) + alpha * l1_ratio * |w|_1 + alpha * (1 - l1_ratio) * |w|^2 / 2
MLlib scales the label by its standard deviation sigma internally; with standardization off,
regParam = alpha*l1_ratio + alpha*(1-l1_ratio)*sigma and elasticNetParam =
alpha*l1_ratio / regParam give exactly that objective.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .features import LAG_FEATURES


def mllib_penalty(alpha: float, l1_ratio: float, label_std: float) -> tuple[float, float]:
    """(regParam, elasticNetParam) of MLlib equal to the objective above."""
    if alpha <= 0:
        return 0.0, 0.0
    reg = alpha * l1_ratio + alpha * (1.0 - l1_ratio) * label_std
    if reg <= 0:
        return 0.0, 0.0
    return reg, alpha * l1_ratio / reg


def fit_elastic_net(train: DataFrame, alpha: float = 0.3, l1_ratio: float = 0.1,
                    label: str = "demand_signal", features=tuple(LAG_FEATURES)):
    """Fit the global model; returns (intercept, coefficients, fitted MLlib model).

    An empty training set is an error (there is no model to fit).
    """
    stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("s")).first()
    if stats.n == 0:
        raise ValueError("no training rows")
    sigma = stats.s or 0.0
    reg, en = mllib_penalty(alpha, l1_ratio, float(sigma))
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(train)
    lr = LinearRegression(featuresCol="features", labelCol=label, fitIntercept=True,
                          standardization=False, regParam=reg, elasticNetParam=en,
                          maxIter=1000, tol=1e-12)
    model = lr.fit(assembled)
    return float(model.intercept), [float(c) for c in model.coefficients], model


def score(rows: DataFrame, intercept: float, coefficients, features=tuple(LAG_FEATURES),
          label: str = "demand_signal") -> DataFrame:
    """Predictions as a plain column expression (stays inside whole-stage codegen)."""
    pred = F.lit(float(intercept))
    for name, w in zip(features, coefficients):
        pred = pred + F.lit(float(w)) * F.col(name)
    return (rows.withColumn("actual", F.col(label)).withColumn("predicted", pred)
            .withColumn("error", F.abs(F.col("actual") - F.col("predicted"))))


def regression_metrics(scored: DataFrame) -> DataFrame:
    """rows, MAE and RMSE of scored rows; no rows gives 0, null, null."""
    e = F.col("actual") - F.col("predicted")
    return scored.agg(F.count(F.lit(1)).alias("rows"),
                      F.avg(F.abs(e)).alias("mae"),
                      F.sqrt(F.avg(e * e)).alias("rmse"))


def prediction_sample(scored: DataFrame, n: int = 10, seed: int = 42,
                      key=("hexagon", "service_type", "period_start")) -> DataFrame:
    """Up to ``n`` scored rows drawn without replacement by a seeded hash order (a sample)."""
    h = F.xxhash64(F.lit(int(seed) + 1), *key)
    return (scored.withColumn("_h", h).orderBy("_h", *key).limit(n)
            .select(*key, "actual", "predicted", "error"))
