import pytest

from hexcast.plans import forecasting as q
from tests.helpers import compare_sql

CASES = [
    (q.history_tail, q.HISTORY_TAIL_SQL, ["hexagon", "service_type", "period_start"]),
    (q.latest_snapshot, q.LATEST_SNAPSHOT_SQL, ["hexagon", "service_type"]),
    (q.series_trend, q.SERIES_TREND_SQL, ["hexagon", "service_type"]),
    (q.demand_forecast, q.DEMAND_FORECAST_SQL, ["hexagon", "service_type", "horizon_min"]),
    (q.bulk_forecast, q.BULK_FORECAST_SQL, ["request_id", "position", "horizon_min"]),
    (q.series_catalog, q.SERIES_CATALOG_SQL, ["hexagon", "service_type"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_matches_sql(spark, request, where, job, sql, key):
    tables = request.getfixturevalue(where)
    compare_sql(job(spark, tables), tables, sql, key, tol=1e-6)


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_backtest_matches_sql(spark, request, where):
    tables = request.getfixturevalue(where)
    compare_sql(q.forecast_backtest(spark, tables), tables, q.FORECAST_BACKTEST_SQL,
                ["service_type", "horizon_min"], tol=1e-6)


def test_backtest_cutoff_equals_forecast(spark, sf01):
    """The replayed fit at each series' newest row is the live forecast's fit."""
    from pyspark.sql import functions as F
    from hexcast.operators import forecast as fc
    snaps = spark.read.parquet(f"{sf01}/snapshots.parquet")
    trend = fc.series_trend(snaps).collect()
    import numpy as np
    for r in trend[:5]:
        rows = (snaps.where((F.col("hexagon") == r.hexagon) & (F.col("service_type") == r.service_type))
                .where(F.col("demand_signal").isNotNull()).orderBy("period_start").toPandas())
        ys = rows.demand_signal.to_numpy()[-96:]
        b, a = np.polyfit(np.arange(len(ys)), ys, 1)
        assert abs(b - r.slope) <= 1e-6 * max(1, abs(b)) and abs(a - r.intercept) <= 1e-6 * max(1, abs(a))


def test_point_forecast_equals_row_of_bulk_job(spark, sf01):
    from hexcast.operators import forecast as fc
    snaps = spark.read.parquet(f"{sf01}/snapshots.parquet")
    every = {(r.hexagon, r.service_type, r.horizon_min): r for r in fc.demand_forecast(snaps).collect()}
    h, s = next(iter(every))[:2]
    one = fc.forecast_series(snaps, h, s).collect()
    assert len(one) == 3 and all(every[(r.hexagon, r.service_type, r.horizon_min)] == r for r in one)
    assert fc.forecast_series(snaps, 1, 1).count() == 0
    plan = fc.forecast_series(snaps, h, s)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(hexagon), IsNotNull(service_type), EqualTo(hexagon" in plan
