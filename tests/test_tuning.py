"""Penalties chosen by left-out days, and lags of long series taken hour by hour."""

import datetime as dt
import random

import numpy as np
import pytest

from hexcast.operators.features import LAG_FEATURES, add_lags, add_lags_by_hour
from hexcast.operators.linear import fit_elastic_net
from hexcast.plans import training
from tests.helpers import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_left_out_days_equal_models_fitted_from_scratch(spark, request, folder, scratch):
    tables = request.getfixturevalue(folder)
    got = training.elastic_net_tuning(spark, tables, f"{scratch}/models", alphas=(0.1, 1.0), l1_ratios=(0.5,)).toPandas()
    rows = training.lag_training_rows(spark, tables).selectExpr("*", "to_date(period_start) AS day").toPandas()
    days = rows.groupby("service_type").day.nunique()
    assert set(got.service_type) == set(days[days > 1].index) and (got.groupby("service_type").chosen.sum() == 1).all()
    service_type = got.service_type.iloc[0]
    own = rows[rows.service_type == service_type]
    for line in got[got.service_type == service_type].itertuples():
        errors = []
        for day in own.day.unique():
            intercept, weights, _ = fit_elastic_net(spark.createDataFrame(own[own.day != day]), line.alpha, line.l1_ratio)
            test = own[own.day == day]
            errors.append(test.demand_signal - intercept - test[LAG_FEATURES].to_numpy() @ np.array(weights))
        errors = np.concatenate(errors)
        assert (line.days, line.rows) == (own.day.nunique(), len(own))
        assert line.mae == pytest.approx(np.abs(errors).mean(), rel=1e-5) and line.rmse == pytest.approx(np.sqrt((errors ** 2).mean()), rel=1e-5)
    saved = spark.read.parquet(f"{scratch}/models").toPandas()
    chosen = got[got.chosen].merge(saved, on=["service_type", "alpha", "l1_ratio"])
    assert len(chosen) == len(saved) == got.service_type.nunique() and (chosen.rows == chosen.train_rows).all()


def test_lags_by_hour_equal_the_window(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    # One long series with gaps, repeated periods and nulls, and short ones beside it.
    rows = [(1 if i % 3 else rng.randrange(9), None if i % 7 == 0 else 1, start + dt.timedelta(seconds=450 * rng.randrange(900)), i,
             rng.choice([None, float(i)]), float(i), rng.random()) for i in range(800)]
    df = spark.createDataFrame(rows, "hexagon long, service_type int, period_start timestamp, msg_id long, demand_signal double, "
                                     "supply_signal double, acceptance_rate double")
    order = ("period_start", "msg_id")
    assert_same(add_lags_by_hour(df, order).toPandas(), add_lags(df, order).toPandas(), ["msg_id"])
