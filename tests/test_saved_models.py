"""Daily retraining against fits from scratch, and scoring with stored weights against a network written out."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexcast.operators import cnn, linear
from hexcast.operators.features import SEQUENCE_FEATURES
from hexcast.operators.moments import Moments, solve_elastic_net
from hexcast.plans import sequence, training


def test_each_day_equals_a_fit_from_scratch(spark, sf01):
    rows = training.lag_training_rows(spark, sf01, (1,)).withColumn("day", F.to_date("period_start")).cache()
    got = training.elastic_net_walk_forward(spark, sf01).orderBy("test_date").collect()
    days = [row.day for row in rows.select("day").distinct().orderBy("day").collect()]
    assert [row.test_date for row in got] == days[1:]
    for row in (got[0], got[-1]):
        before, own = rows.where(F.col("day") < row.test_date), rows.where(F.col("day") == row.test_date)
        intercept, weights, _ = linear.fit_elastic_net(before)
        want = linear.regression_metrics(linear.score(own, intercept, weights)).first()
        assert (row.train_rows, row.test_rows) == (before.count(), want.rows)
        assert (row.mae, row.rmse) == (pytest.approx(want.mae, rel=1e-6), pytest.approx(want.rmse, rel=1e-6))
        assert row.naive_mae == pytest.approx(own.agg(F.avg(F.abs(F.col("demand_signal") - F.col("lag_demand")))).first()[0])


def test_an_elastic_net_meets_its_optimality_conditions():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 4)) * [1, 10, 0.1, 3] + 7
    x[:, 3] = x[:, 0] * 2
    y = x @ [1.0, 0.5, 0.0, 1.0] + rng.normal(size=500)
    table = np.c_[x, y]
    parts = [Moments(len(part), part.mean(0), (part - part.mean(0)).T @ (part - part.mean(0))) for part in (table[:100], table[100:101], table[101:])]
    intercept, weights = solve_elastic_net(parts[0].plus(parts[1]).plus(parts[2]), 0.3, 0.4)
    slope = x.T @ (y - x @ weights - intercept) / 500 - 0.3 * 0.6 * np.array(weights)
    assert abs((y - x @ weights - intercept).mean()) < 1e-9
    for weight, own in zip(weights, slope):
        assert abs(own - 0.12 * np.sign(weight)) < 1e-9 if weight else abs(own) <= 0.12 + 1e-9


def written_out(model, rows):
    """The network for one series as loops over outputs, inputs and taps."""
    def conv(steps, weight, bias):
        out = []
        for t in range(len(steps)):
            out.append([max(0.0, bias[o] + sum(weight[(o * len(steps[0]) + i) * 3 + tap] * steps[t + tap - 1][i]
                                               for tap in range(3) if 0 <= t + tap - 1 < len(steps) for i in range(len(steps[0]))))
                        for o in range(len(bias))])
        return out

    hidden = conv(conv(rows, model.conv1_weight, model.conv1_bias), model.conv2_weight, model.conv2_bias)
    mean = [sum(step[o] for step in hidden) / len(hidden) for o in range(64)]
    return [model.fc_bias[h] + sum(model.fc_weight[h * 64 + o] * mean[o] for o in range(64)) for h in range(len(model.fc_bias))]


def test_surge_forecast_equals_the_network_written_out(spark, sf01):
    model = max(spark.read.parquet(f"{sf01}/saved_models.parquet").collect(), key=lambda row: (row.trained_at, row.model_id))
    got = {}
    for row in sequence.surge_forecast(spark, sf01).collect():
        assert row.model_id == model.model_id
        got.setdefault((row.hexagon, row.service_type), {})[row.horizon_min] = row.surge_percent
    stored = {}
    for row in spark.read.parquet(f"{sf01}/snapshots.parquet").orderBy("period_start").collect():
        stored.setdefault((row.hexagon, row.service_type), []).append([row[name] or 0.0 for name in SEQUENCE_FEATURES])
    assert set(got) == {key for key, rows in stored.items() if len(rows) >= 12}
    for key in sorted(got)[:3]:
        want = written_out(model, stored[key][-12:])
        assert [got[key][horizon] for horizon in model.horizons] == pytest.approx(want, rel=1e-4, abs=1e-4)


def test_metrics_of_a_saved_model(spark, sf01):
    scored = sequence.temporal_cnn_score(spark, sf01).toPandas()
    predicted, targets = np.stack(scored.predicted), np.stack(scored.targets)
    got = sequence.multi_horizon_metrics(spark, sf01).first()
    assert got.samples == len(scored) and got.mae == pytest.approx(np.abs(predicted - targets).mean(), rel=1e-5)
    assert got.val_mse == pytest.approx((predicted - targets)[scored.split == "test"].__pow__(2).mean(), rel=1e-5)
    params = {"w1": np.zeros((24, 64)), "b1": np.zeros(64), "w2": np.zeros((192, 64)), "b2": np.ones(64), "w3": np.full((64, 1), 0.5), "b3": np.array([1.0])}
    assert cnn.forward(params, np.ones((2, 12, 8)))[0].tolist() == [[33.0], [33.0]]
