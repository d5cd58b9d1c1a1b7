"""The sequence model: windowed samples, data-parallel CNN training, scoring and pooled errors."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cnn
from ..operators import features as ft
from ..session import new_workspace
from ..sources.tables import read_table

KEY = ["hexagon", "service_type", "period_start"]
MIN_SAMPLES = 100


def sequence_samples(spark: SparkSession, tables_dir: str,
                     service_types: Sequence[int] = (1,)) -> DataFrame:
    """12-period windows of eight features with surge targets at 30, 60 and 90 minutes."""
    return ft.sequence_samples(read_table(spark, tables_dir, "snapshots"), service_types)


def weights_frame(spark: SparkSession, params: dict) -> DataFrame:
    """Model weights as a table: one row per tensor with its shape and flattened values."""
    rows = [(k, list(map(int, v.shape)), [float(x) for x in v.ravel()]) for k, v in params.items()]
    return spark.createDataFrame(rows, "name string, shape array<int>, values array<double>")


def load_weights(df: DataFrame) -> dict:
    import numpy as np
    return {r.name: np.array(r.values, dtype=np.float64).reshape(r.shape) for r in df.collect()}


def fit_sequence_model(spark: SparkSession, samples: DataFrame, seed: int = 42, epochs: int = 25,
                       batch_size: int = 128, lr: float = 1e-3):
    """Seeded 80/20 split, data-parallel training and scoring of every sample.

    Returns (weights, per-epoch training losses, scored samples with ``split``).
    """
    n = samples.count()
    if n < MIN_SAMPLES:
        raise ValueError(f"need at least {MIN_SAMPLES} sequence samples, got {n}")
    split = ft.holdout_split(samples, seed).checkpoint(eager=True)
    horizons = len(split.select("targets").first().targets)
    params, losses = cnn.train(split.where(F.col("split") == "train"), horizons, epochs,
                               batch_size, lr, seed)
    scored = cnn.predict(split, params, [*KEY, "split", "targets"])
    return params, losses, scored


def temporal_cnn_train(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                       service_types: Sequence[int] = (1,), seed: int = 42,
                       epochs: int = 25) -> DataFrame:
    """Train the temporal convolutional surge model, save its weights, log the run and return
    series, samples, last-epoch training MSE, validation MSE and pooled MAE/RMSE."""
    run_dir = run_dir or f"{new_workspace(spark, 'cnn')}/runs"
    samples = sequence_samples(spark, tables_dir, service_types)
    params, losses, scored = fit_sequence_model(spark, samples, seed, epochs)
    scored = scored.checkpoint(eager=True)
    m = cnn.pooled_metrics(scored).first()
    series = scored.select("hexagon", "service_type").distinct().count()
    run_id = uuid.uuid4().hex
    uri = f"{run_dir}/models/{run_id}"
    weights_frame(spark, params).coalesce(1).write.parquet(uri)
    result = (series, m.samples, float(losses[-1]), m.val_mse, m.mae, m.rmse)
    spark.createDataFrame([(run_id, "temporal_cnn", json.dumps({
        "seed": seed, "epochs": epochs, "service_types": list(service_types), "losses": losses}),
        *result, uri, dt.datetime.now(dt.timezone.utc))],
        "run_id string, model string, params string, series bigint, samples bigint, "
        "train_mse double, val_mse double, mae double, rmse double, model_uri string, "
        "logged_at timestamp").write.mode("append").parquet(f"{run_dir}/runs")
    return spark.createDataFrame([result], "series bigint, samples bigint, train_mse double, "
                                           "val_mse double, mae double, rmse double")


def newest_model(models: DataFrame):
    """The saved model trained last, ties to the greatest id, as (model_id, horizons, weights); None if there is none."""
    row = models.orderBy(F.desc("trained_at"), F.desc("model_id")).first()
    return row and (row.model_id, row.horizons, cnn.stored_params(
        row.conv1_weight, row.conv1_bias, row.conv2_weight, row.conv2_bias, row.fc_weight, row.fc_bias))


def surge_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surge of every stored series at the horizons of the newest saved model, without training.

    Series with fewer rows than the model looks at give nothing; neither does a folder without saved models.
    """
    windows = ft.newest_windows(read_table(spark, tables_dir, "snapshots"))
    model = newest_model(read_table(spark, tables_dir, "saved_models"))
    if model is None:
        return spark.createDataFrame([], "hexagon bigint, service_type int, horizon_min int, surge_percent double, model_id bigint")
    model_id, horizons, params = model
    pairs = F.arrays_zip(F.array(*map(F.lit, horizons)).alias("horizon_min"), F.col("predicted").alias("surge_percent"))
    return (cnn.predict(windows, params, ["hexagon", "service_type"]).select("hexagon", "service_type", F.inline(pairs))
            .select("hexagon", "service_type", F.col("horizon_min").cast("int").alias("horizon_min"),
                    F.col("surge_percent").cast("double").alias("surge_percent"), F.lit(model_id).cast("bigint").alias("model_id")))


def _scored_samples(spark: SparkSession, tables_dir: str, seed: int) -> DataFrame:
    model = newest_model(read_table(spark, tables_dir, "saved_models"))
    if model is None:
        raise ValueError("no saved sequence model")
    _, horizons, params = model
    samples = ft.sequence_samples(read_table(spark, tables_dir, "snapshots"), horizons=horizons)
    return cnn.predict(ft.holdout_split(samples, seed), params, [*KEY, "split", "targets"])


def temporal_cnn_score(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Surge predicted by the newest saved model at each of its horizons, for every sequence sample of the seeded split."""
    return _scored_samples(spark, tables_dir, seed).select(*KEY, "split", "predicted", "targets")


def multi_horizon_metrics(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Pooled MAE and RMSE of the newest saved model over all samples and horizons, and the MSE of each split."""
    return cnn.pooled_metrics(_scored_samples(spark, tables_dir, seed))


SEQUENCE_SAMPLES_SQL = """
WITH r AS (
  SELECT hexagon, service_type, period_start,
         [coalesce(acceptance_rate, 0)::FLOAT, coalesce(price_conversion, 0)::FLOAT,
          coalesce(demand_signal, 0)::FLOAT, coalesce(supply_signal, 0)::FLOAT,
          coalesce(surge_percent, 0)::FLOAT, coalesce(surge_absolute, 0)::FLOAT,
          coalesce(cumulative_surge_percent, 0)::FLOAT, coalesce(cumulative_surge_absolute, 0)::FLOAT] AS f,
         coalesce(surge_percent, 0)::FLOAT AS s,
         row_number() OVER w - 1 AS i,
         count(*) OVER (PARTITION BY hexagon, service_type) AS n
  FROM snapshots WHERE service_type = 1
  WINDOW w AS (PARTITION BY hexagon, service_type ORDER BY period_start)
), s AS (
  SELECT *,
         list(f) OVER (PARTITION BY hexagon, service_type ORDER BY period_start
                       ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS inputs,
         [lead(s, 4) OVER w, lead(s, 8) OVER w, lead(s, 12) OVER w] AS targets
  FROM r WINDOW w AS (PARTITION BY hexagon, service_type ORDER BY period_start)
)
SELECT hexagon, service_type, period_start, inputs, targets FROM s WHERE i >= 12 AND i + 12 <= n - 1
"""
