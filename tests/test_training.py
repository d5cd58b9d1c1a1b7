import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hexcast.operators import features as ft
from hexcast.operators import ledger as lg
from hexcast.operators import linear
from hexcast.plans import training as q
from tests.helpers import compare_sql

KEY3 = ["hexagon", "service_type", "period_start"]
CASES = [
    (q.lag_training_rows, q.LAG_TRAINING_ROWS_SQL, KEY3),
    (q.training_set_profile, q.TRAINING_SET_PROFILE_SQL, None),
    (q.elastic_net_score, q.ELASTIC_NET_SCORE_SQL, KEY3),
    (q.regression_metrics, q.REGRESSION_METRICS_SQL, None),
    (q.untrained_dates, q.UNTRAINED_DATES_SQL, ["train_date"]),
    (q.pending_training_rows, q.PENDING_TRAINING_ROWS_SQL, KEY3),
    (q.ledger_summary, q.LEDGER_SUMMARY_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_matches_sql(spark, request, where, job, sql, key):
    tables = request.getfixturevalue(where)
    compare_sql(job(spark, tables), tables, sql, key, tol=1e-9)


def test_untrained_dates_empty_when_reversed(spark):
    ledger = spark.createDataFrame([], "train_date date, marked_at timestamp")
    assert lg.untrained_dates(spark, ledger, "2026-03-05", "2026-03-01").count() == 0


def test_holdout_exact_and_stable(spark, sf01):
    rows = q.lag_training_rows(spark, sf01)
    n = rows.count()
    a = {tuple(r[:3]): r.split for r in ft.holdout_split(rows, 7).select(*KEY3, "split").collect()}
    assert sum(1 for v in a.values() if v == "train") == int(0.8 * n) and len(a) == n
    shuffled = rows.repartition(13).sortWithinPartitions(F.rand(3))
    b = {tuple(r[:3]): r.split for r in ft.holdout_split(shuffled, 7).select(*KEY3, "split").collect()}
    assert a == b
    c = {tuple(r[:3]): r.split for r in ft.holdout_split(rows, 8).select(*KEY3, "split").collect()}
    assert a != c


def _numpy_elastic_net(x, y, alpha, l1_ratio, iters=20000):
    """Coordinate descent on RSS/(2m) + a*r*|w|_1 + a*(1-r)*|w|^2/2 with an unpenalised intercept."""
    m, p = x.shape
    xm, ym = x.mean(0), y.mean()
    xc, yc = x - xm, y - ym
    w = np.zeros(p)
    l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    sq = (xc ** 2).sum(0) / m
    for _ in range(iters):
        prev = w.copy()
        for j in range(p):
            r = yc - xc @ w + xc[:, j] * w[j]
            rho = (xc[:, j] @ r) / m
            w[j] = np.sign(rho) * max(abs(rho) - l1, 0.0) / (sq[j] + l2)
        if np.max(np.abs(w - prev)) < 1e-13:
            break
    return ym - xm @ w, w


def test_elastic_net_matches_numpy_solver(spark, sf01):
    rows = q.lag_training_rows(spark, sf01, (1,))
    pdf = rows.toPandas()
    x = pdf[["lag_demand", "lag_supply", "lag_acceptance", "price_conversion"]].to_numpy()
    y = pdf["demand_signal"].to_numpy()
    b0, w0 = _numpy_elastic_net(x, y, 0.3, 0.1)
    b1, w1, _ = linear.fit_elastic_net(rows, 0.3, 0.1)
    assert np.allclose(w1, w0, rtol=1e-4, atol=1e-4), (w1, w0)
    assert abs(b1 - b0) <= 1e-3 * max(1, abs(b0))


def test_training_run_guard_and_records(spark, sf01, scratch):
    ledger = os.path.join(scratch, "ledger")
    spark.createDataFrame([(dt.date(2026, 3, 5), dt.datetime(2026, 3, 6, tzinfo=dt.timezone.utc))],
                          "train_date date, marked_at timestamp").write.parquet(ledger)
    runs = os.path.join(scratch, "runs")
    skipped = q.elastic_net_train(spark, sf01, ledger, runs, "2026-03-05").first()
    assert skipped.status == "skipped" and skipped.mae is None
    done = q.elastic_net_train(spark, sf01, ledger, runs, "2026-03-09").first()
    assert done.status == "trained" and done.rows > 0 and done.mae > 0 and done.rmse >= done.mae
    profile = ft.training_set_profile(q.lag_training_rows(spark, sf01, (1,))).first()
    assert (done.rows, done.hexagons, done.series) == (profile.rows, profile.hexagons, profile.series)
    assert {r.train_date for r in lg.read_ledger(spark, ledger).collect()} == {
        dt.date(2026, 3, 5), dt.date(2026, 3, 9)}
    assert spark.read.parquet(os.path.join(runs, "runs")).count() == 1
    preds = spark.read.option("header", True).csv(os.path.join(runs, "predictions", "*"))
    assert 0 < preds.count() <= 100 and preds.columns == ["actual", "predicted", "error"]
    again = q.elastic_net_train(spark, sf01, ledger, runs, "2026-03-09").first()
    assert again.status == "skipped"
    forced = q.elastic_net_train(spark, sf01, ledger, runs, "2026-03-09", force=True).first()
    assert forced.status == "trained"


def test_mark_dates_is_a_set(spark, scratch):
    ledger = os.path.join(scratch, "ledger")
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    spark.createDataFrame([(dt.date(2026, 3, 2), t0), (dt.date(2026, 3, 2), t0 + dt.timedelta(hours=1))],
                          "train_date date, marked_at timestamp").write.parquet(ledger)
    t1 = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
    after = lg.mark_dates(spark, ledger, "2026-03-01", "2026-03-03", t1)
    got = sorted((r.train_date, r.marked_at) for r in after.collect())
    assert got == [(dt.date(2026, 3, 1), t1.replace(tzinfo=None)), (dt.date(2026, 3, 2), t0.replace(tzinfo=None)),
                   (dt.date(2026, 3, 3), t1.replace(tzinfo=None))]
    again = lg.mark_dates(spark, ledger, "2026-03-01", "2026-03-03", t1 + dt.timedelta(days=1))
    assert sorted((r.train_date, r.marked_at) for r in again.collect()) == got
    assert lg.mark_dates(spark, ledger, "2026-03-05", "2026-03-04", t1).count() == 3


def test_empty_training_set_is_an_error(spark):
    rows = spark.createDataFrame([], "lag_demand double, lag_supply double, lag_acceptance double, "
                                     "price_conversion double, demand_signal double")
    with pytest.raises(ValueError):
        linear.fit_elastic_net(rows)
