"""Training jobs and their building-block queries: lag rows, holdout, profile, scoring, the
elastic-net training run with its ledger guard and run records, and ledger queries."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from typing import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as ft
from ..operators import ledger as lg
from ..operators import linear
from ..operators import moments as mo
from ..operators import tuning
from ..session import new_workspace
from ..sources.tables import read_table

# A fixed linear demand model used by the scoring queries: intercept, then the weights of
# lag_demand, lag_supply, lag_acceptance and price_conversion.
GIVEN_INTERCEPT = 5.0
GIVEN_COEFFICIENTS = (0.8, 0.1, 10.0, 20.0)
DEFAULT_SEED = 42


def lag_training_rows(spark: SparkSession, tables_dir: str,
                      service_types: Sequence[int] = ()) -> DataFrame:
    """Training rows with the previous row's demand, supply and acceptance."""
    return ft.lag_training_rows(read_table(spark, tables_dir, "snapshots"), service_types)


def holdout_split(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded 80/20 split of all lag training rows with exact sizes."""
    rows = lag_training_rows(spark, tables_dir)
    return ft.holdout_split(rows, seed).select("hexagon", "service_type", "period_start", "split")


def training_set_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, cells, series and date range of the lag training rows."""
    return ft.training_set_profile(lag_training_rows(spark, tables_dir))


def elastic_net_score(spark: SparkSession, tables_dir: str, intercept: float = GIVEN_INTERCEPT,
                      coefficients: Sequence[float] = GIVEN_COEFFICIENTS) -> DataFrame:
    """Predictions and absolute errors of a given linear model over the lag training rows."""
    scored = linear.score(lag_training_rows(spark, tables_dir), intercept, coefficients)
    return scored.select("hexagon", "service_type", "period_start", "actual", "predicted", "error")


def regression_metrics(spark: SparkSession, tables_dir: str, intercept: float = GIVEN_INTERCEPT,
                       coefficients: Sequence[float] = GIVEN_COEFFICIENTS) -> DataFrame:
    """Rows, MAE and RMSE of a given linear model over the lag training rows."""
    return linear.regression_metrics(elastic_net_score(spark, tables_dir, intercept, coefficients))


def untrained_dates(spark: SparkSession, tables_dir: str, start_date="2026-03-01",
                    end_date="2026-03-10") -> DataFrame:
    """Dates of an inclusive range missing from the training ledger."""
    return lg.untrained_dates(spark, read_table(spark, tables_dir, "training_ledger"),
                              start_date, end_date)


def pending_training_rows(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    """Stored rows whose training date is not yet in the ledger (all rows when forced)."""
    return lg.pending_rows(read_table(spark, tables_dir, "snapshots"),
                           read_table(spark, tables_dir, "training_ledger"), force)


def ledger_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, first, last and sorted list of trained dates."""
    return lg.ledger_summary(read_table(spark, tables_dir, "training_ledger"))


def _run_row(spark: SparkSession, fields: dict) -> DataFrame:
    return spark.createDataFrame([fields], RUN_SCHEMA)


RUN_SCHEMA = ("run_id string, model string, status string, train_date date, params string, "
              "first_date date, last_date date, hexagons bigint, series bigint, rows bigint, "
              "mae double, rmse double, model_uri string, logged_at timestamp")


def train_elastic_net(spark: SparkSession, rows: DataFrame, ledger_path: str, run_dir: str,
                      train_date, force: bool = False, alpha: float = 0.3,
                      l1_ratio: float = 0.1, seed: int = DEFAULT_SEED,
                      run_time: dt.datetime | None = None,
                      key: Sequence[str] = ("hexagon", "service_type", "period_start")) -> dict:
    """Train the demand elastic net on lag rows, guarded by the ledger, and record the run.

    Skipped (metrics None) when ``train_date`` is already in the ledger and not forced.  Else a
    seeded exact 80/20 split, MLlib fit, held-out MAE/RMSE; the model is saved under
    ``run_dir/models``, the run appended to ``run_dir/runs``, up to 100 held-out predictions
    written as CSV and 10 sampled predictions as JSON, and the date marked in the ledger.
    Only coefficients and metrics reach the driver.
    """
    day = lg.as_date(train_date)
    ledger = lg.read_ledger(spark, ledger_path)
    if not force and lg.is_trained(ledger, day):
        return {"status": "skipped", "hexagons": None, "series": None, "rows": None,
                "mae": None, "rmse": None}
    split = ft.holdout_split(rows, seed, key=key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _train_on_split(spark, split, ledger_path, run_dir, day, alpha, l1_ratio, seed,
                               run_time, key)
    finally:
        split.unpersist()


def _train_on_split(spark, split, ledger_path, run_dir, day, alpha, l1_ratio, seed, run_time,
                    key) -> dict:
    """Fit, score, save and record one run on a labelled split; marks the ledger last."""
    profile = ft.training_set_profile(split).first()
    if profile.rows == 0:
        raise ValueError("no training rows")
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    intercept, coefs, model = linear.fit_elastic_net(train, alpha, l1_ratio)
    scored = linear.score(test, intercept, coefs)
    metrics = linear.regression_metrics(scored).first()
    run_id = uuid.uuid4().hex
    model_uri = f"{run_dir}/models/{run_id}"
    model.save(model_uri)
    (scored.withColumn("_h", F.xxhash64(F.lit(seed), *key))
     .orderBy("_h", *key).limit(100)
     .select("actual", "predicted", "error")
     .coalesce(1).write.mode("overwrite").option("header", True).csv(f"{run_dir}/predictions/{run_id}"))
    (linear.prediction_sample(scored, 10, seed, key)
     .coalesce(1).write.mode("overwrite").json(f"{run_dir}/samples/{run_id}"))
    result = {"status": "trained", "hexagons": profile.hexagons, "series": profile.series,
              "rows": profile.rows, "mae": metrics.mae, "rmse": metrics.rmse}
    params = json.dumps({"alpha": alpha, "l1_ratio": l1_ratio, "seed": seed,
                         "intercept": intercept, "coefficients": coefs})
    _run_row(spark, {
        "run_id": run_id, "model": "elastic_net", "status": "trained", "train_date": day,
        "params": params, "first_date": profile.first_date, "last_date": profile.last_date,
        "hexagons": profile.hexagons, "series": profile.series, "rows": profile.rows,
        "mae": metrics.mae, "rmse": metrics.rmse, "model_uri": model_uri,
        "logged_at": run_time or dt.datetime.combine(day, dt.time(), dt.timezone.utc),
    }).write.mode("append").parquet(f"{run_dir}/runs")
    lg.mark_dates(spark, ledger_path, day, day,
                  run_time or dt.datetime.combine(day, dt.time(), dt.timezone.utc))
    return result


TRAIN_RESULT_SCHEMA = ("status string, hexagons bigint, series bigint, rows bigint, "
                       "mae double, rmse double")


def result_frame(spark: SparkSession, result: dict, with_series: bool = True) -> DataFrame:
    cols = ["status", "hexagons", "series", "rows", "mae", "rmse"]
    if not with_series:
        cols.remove("series")
    df = spark.createDataFrame([tuple(result.get(c) for c in
                                      ["status", "hexagons", "series", "rows", "mae", "rmse"])],
                               TRAIN_RESULT_SCHEMA)
    return df.select(*cols)


def elastic_net_train(spark: SparkSession, tables_dir: str, ledger_path: str, run_dir: str,
                      train_date, service_types: Sequence[int] = (1,), force: bool = False,
                      alpha: float = 0.3, l1_ratio: float = 0.1,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Train the global demand elastic net from the stored series; one result row."""
    rows = lag_training_rows(spark, tables_dir, service_types)
    return result_frame(spark, train_elastic_net(spark, rows, ledger_path, run_dir, train_date,
                                                 force, alpha, l1_ratio, seed))


def prediction_sample(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                      alpha: float = 0.3, l1_ratio: float = 0.1) -> DataFrame:
    """Ten held-out predictions of a model trained on the seeded 80% of all lag rows."""
    split = ft.holdout_split(lag_training_rows(spark, tables_dir), seed).checkpoint(eager=True)
    intercept, coefs, _ = linear.fit_elastic_net(split.where("split = 'train'"), alpha, l1_ratio)
    return linear.prediction_sample(linear.score(split.where("split = 'test'"), intercept, coefs), 10, seed)


WALK_SCHEMA = "test_date date, train_rows bigint, intercept double, weights array<double>"


def walk_forward(rows: DataFrame, alpha: float = 0.3, l1_ratio: float = 0.1) -> DataFrame:
    """Daily retraining replayed: each day's rows predicted by the demand model of all earlier days.

    Sums of products per day, added up day by day, give every model; only they reach the driver, one set a day.
    Each day but the first gives its numbers of rows, MAE and RMSE, and the MAE of taking the last demand again.
    """
    columns = [*ft.LAG_FEATURES, "demand_signal"]
    past, models = mo.no_rows(len(columns)), []
    for day, own in mo.grouped_moments(rows, F.to_date("period_start"), columns):
        if past.n:
            models.append((day, past.n, *mo.solve_elastic_net(past, alpha, l1_ratio)))
        past = past.plus(own)
    # One row a day, so its size is bounded by the time that the rows span.
    table = F.broadcast(rows.sparkSession.createDataFrame(models, WALK_SCHEMA))
    predicted = F.col("intercept")
    for at, name in enumerate(ft.LAG_FEATURES):
        predicted = predicted + F.col("weights")[at] * F.col(name)
    error, naive = F.col("demand_signal") - predicted, F.col("demand_signal") - F.col("lag_demand")
    return (rows.withColumn("test_date", F.to_date("period_start")).join(table, "test_date").groupBy("test_date", "train_rows")
            .agg(F.count(F.lit(1)).alias("test_rows"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
                 F.avg(F.abs(naive)).alias("naive_mae")))


def elastic_net_walk_forward(spark: SparkSession, tables_dir: str, service_types: Sequence[int] = (1,),
                             alpha: float = 0.3, l1_ratio: float = 0.1) -> DataFrame:
    """Replay daily retraining of the demand model over the stored series and compare it with a naive forecast."""
    return walk_forward(lag_training_rows(spark, tables_dir, service_types), alpha, l1_ratio)


def elastic_net_tuning(spark: SparkSession, tables_dir: str, models_path: str | None = None,
                       alphas: Sequence[float] = tuning.ALPHAS, l1_ratios: Sequence[float] = tuning.L1_RATIOS) -> DataFrame:
    """Choose the demand model's penalties for each service type by testing every day against a model of all others.

    The model with the chosen pair, fitted on all rows of its type, is added to the table at ``models_path`` (a new one by
    default): service_type, alpha, l1_ratio, train_rows, intercept and weights.
    """
    rows = lag_training_rows(spark, tables_dir)
    models = tuning.left_out_models(rows, alphas, l1_ratios).checkpoint()
    errors = tuning.tuning_errors(rows, models).checkpoint()
    (models.where(F.col("day").isNull()).join(errors.where("chosen"), ["service_type", "alpha", "l1_ratio"], "left_semi")
     .select("service_type", "alpha", "l1_ratio", "train_rows", "intercept", "weights")
     .write.mode("append").parquet(models_path or f"{new_workspace(spark, 'tuned-models')}/models"))
    return errors


_LAGS = """
SELECT hexagon, service_type, period_start, acceptance_rate, price_conversion, demand_signal,
       supply_signal, lag_demand, lag_supply, lag_acceptance
FROM (SELECT *,
        lag(demand_signal) OVER w AS lag_demand, lag(supply_signal) OVER w AS lag_supply,
        lag(acceptance_rate) OVER w AS lag_acceptance
      FROM snapshots WINDOW w AS (PARTITION BY hexagon, service_type ORDER BY period_start)) t
WHERE lag_demand IS NOT NULL AND lag_supply IS NOT NULL AND lag_acceptance IS NOT NULL
  AND price_conversion IS NOT NULL AND demand_signal IS NOT NULL
"""

LAG_TRAINING_ROWS_SQL = _LAGS

TRAINING_SET_PROFILE_SQL = f"""
SELECT count(*) AS rows, count(DISTINCT hexagon) AS hexagons,
       count(DISTINCT (hexagon, service_type)) AS series,
       CAST(timezone('UTC', min(period_start)) AS DATE) AS first_date,
       CAST(timezone('UTC', max(period_start)) AS DATE) AS last_date
FROM ({_LAGS}) r
"""

_PRED = (f"{GIVEN_INTERCEPT} + {GIVEN_COEFFICIENTS[0]} * lag_demand + {GIVEN_COEFFICIENTS[1]} * lag_supply"
         f" + {GIVEN_COEFFICIENTS[2]} * lag_acceptance + {GIVEN_COEFFICIENTS[3]} * price_conversion")

ELASTIC_NET_SCORE_SQL = f"""
SELECT hexagon, service_type, period_start, demand_signal AS actual, {_PRED} AS predicted,
       abs(demand_signal - ({_PRED})) AS error
FROM ({_LAGS}) r
"""

REGRESSION_METRICS_SQL = f"""
SELECT count(*) AS rows, avg(abs(demand_signal - ({_PRED}))) AS mae,
       sqrt(avg((demand_signal - ({_PRED})) * (demand_signal - ({_PRED})))) AS rmse
FROM ({_LAGS}) r
"""

UNTRAINED_DATES_SQL = """
SELECT CAST(d AS DATE) AS train_date
FROM range(DATE '2026-03-01', DATE '2026-03-11', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT train_date FROM training_ledger)
"""

PENDING_TRAINING_ROWS_SQL = """
SELECT * FROM snapshots
WHERE CAST(timezone('UTC', period_start) AS DATE) NOT IN (SELECT train_date FROM training_ledger)
"""

LEDGER_SUMMARY_SQL = """
SELECT count(DISTINCT train_date) AS trained, min(train_date) AS first_date,
       max(train_date) AS last_date, list_sort(list(DISTINCT train_date)) AS dates
FROM training_ledger
"""
