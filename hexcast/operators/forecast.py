"""Trend forecasting over the stored series.

A series is the rows of one (hexagon, service_type) ordered by period_start.  Missing periods
are never filled: row position stands in for time.  Each operator partitions by the series key
only, so one shuffle serves the tail window and the aggregate that follows it, and a series is
bounded by the number of periods it covers, not by the data volume.
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import round2, strict_long
from ..functions.periods import period_start
from ..schemas import SNAPSHOT_COLUMNS

KEY = ["hexagon", "service_type"]
DEFAULT_HORIZONS = (30, 60, 90)
HISTORY_LIMIT = 96
MIN_HISTORY = 4
STEP_MINUTES = 5


def _newest_first() -> Window:
    return Window.partitionBy(*KEY).orderBy(F.col("period_start").desc())


def history_tail(snapshots: DataFrame, limit: int = HISTORY_LIMIT) -> DataFrame:
    """The ``limit`` newest rows of every series, numbered ``rn`` 1..k from oldest to newest.

    The filter on a row_number over the series window plans as a per-partition group limit
    (WindowGroupLimit) before the shuffle's sort, so at most ``limit`` rows per series flow on.
    """
    ranked = snapshots.withColumn("_desc", F.row_number().over(_newest_first()))
    kept = ranked.where(F.col("_desc") <= limit)
    k = F.count(F.lit(1)).over(Window.partitionBy(*KEY))
    return (kept.withColumn("rn", (k - F.col("_desc") + 1).cast("int"))
            .select(*SNAPSHOT_COLUMNS, "rn"))


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """The newest stored row of every series, all columns as stored."""
    return (snapshots.withColumn("_desc", F.row_number().over(_newest_first()))
            .where(F.col("_desc") == 1).select(*SNAPSHOT_COLUMNS))


def series_trend(snapshots: DataFrame, limit: int = HISTORY_LIMIT,
                 min_rows: int = MIN_HISTORY) -> DataFrame:
    """Least-squares line of demand_signal on row position over the newest ``limit`` usable rows.

    Position is x = 0..n-1 oldest to newest.  The aggregate regresses on ``-desc`` (desc = 1 for
    the newest row), which differs from x by the constant n, so slope is shared and
    ``intercept = intercept' - slope * n``.  One shuffle on the series key serves both the window
    and the aggregate.
    """
    usable = snapshots.where(F.col("demand_signal").isNotNull())
    ranked = (usable.withColumn("_desc", F.row_number().over(_newest_first()))
              .where(F.col("_desc") <= limit))
    x = -F.col("_desc").cast("double")
    y = F.col("demand_signal")
    newest = F.col("_desc") == 1
    agg = ranked.groupBy(*KEY).agg(
        F.count(F.lit(1)).cast("int").alias("n"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("_icpt"),
        F.avg(y).alias("mean"),
        F.stddev_samp(y).alias("std"),
        F.max(F.when(newest, y)).alias("last_demand"),
        F.max(F.when(newest, F.col("supply_signal"))).alias("last_supply"),
    ).where(F.col("n") >= min_rows)
    return agg.select(
        *KEY, "n", "slope",
        (F.col("_icpt") - F.col("slope") * F.col("n")).alias("intercept"),
        "mean", "std",
        F.greatest(F.lit(0.2), F.lit(1.0) - F.col("std") / (F.col("mean") + F.lit(1e-6))).alias("confidence"),
        "last_demand", "last_supply",
    )


def horizon_step(h: Column, step_minutes: int = STEP_MINUTES) -> Column:
    """Trend steps for a horizon in minutes: ``h // step_minutes``, at least 1 below one step."""
    return F.when(h < step_minutes, F.lit(1)).otherwise(F.floor(h / F.lit(step_minutes)))


def project_trend(trend: DataFrame, horizon: Column) -> list[Column]:
    """Forecast columns of a trend row at ``horizon`` minutes (all rounded last)."""
    step = horizon_step(horizon)
    demand = F.col("intercept") + F.col("slope") * (F.col("n") - F.lit(1) + step)
    base = F.when(F.col("last_demand") > 0, F.col("last_demand")).otherwise(F.lit(1.0))
    delta = F.least(F.greatest((demand - base) / base * F.lit(100.0), F.lit(-20.0)), F.lit(80.0))
    return [
        round2(demand).alias("demand"),
        round2(demand - F.col("last_supply")).alias("driver_gap"),
        round2(delta).alias("surge_delta_percent"),
        round2(F.col("confidence")).alias("confidence"),
    ]


def demand_forecast(snapshots: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS) -> DataFrame:
    """Demand, driver shortfall and surge change of every series at each horizon."""
    if not horizons:
        return series_trend(snapshots).limit(0).select(
            *KEY, F.lit(None).cast("int").alias("horizon_min"),
            *[F.lit(None).cast("double").alias(c)
              for c in ("demand", "driver_gap", "surge_delta_percent", "confidence")])
    trend = series_trend(snapshots)
    h = F.explode(F.array(*[F.lit(int(x)) for x in horizons])).alias("horizon_min")
    return (trend.select("*", h)
            .select(*KEY, "horizon_min", *project_trend(trend, F.col("horizon_min"))))


def forecast_series(snapshots: DataFrame, hexagon: int, service_type: int,
                    horizons: Sequence[int] = DEFAULT_HORIZONS) -> DataFrame:
    """Forecasts of one series (a point lookup): the key filter reaches the Parquet scan, so
    only that series' rows are read; an unknown or short series gives no rows."""
    one = snapshots.where((F.col("hexagon") == F.lit(int(hexagon)))
                          & (F.col("service_type") == F.lit(int(service_type))))
    return demand_forecast(one, horizons)


def series_catalog(snapshots: DataFrame, service_type: int | None = None) -> DataFrame:
    """Every stored series, however short, with the cell id as canonical decimal text."""
    rows = snapshots if service_type is None else snapshots.where(F.col("service_type") == service_type)
    return (rows.select(*KEY).distinct()
            .select(F.col("hexagon").cast("string").alias("hexagon"), "service_type"))


def bulk_forecast(requests: DataFrame, snapshots: DataFrame, max_ids: int = 500,
                  default_horizons: Iterable[int] = (30,)) -> DataFrame:
    """Forecasts for bulk requests of cell ids given as text, one service type per request.

    Each request keeps its first ``max_ids`` ids, then drops non-integers; repeated ids repeat
    rows.  The requested series prune the history with a semi-join before the trend is fitted,
    then the trend is joined back to every (request, position).
    """
    default = F.array(*[F.lit(int(h)) for h in default_horizons])
    ids = (requests
           .select("request_id", "service_type",
                   F.coalesce(F.col("horizons"), default).alias("horizons"),
                   F.posexplode(F.slice(F.col("cell_ids"), 1, max_ids)).alias("position", "cell_text"))
           .select("request_id", "service_type", "horizons", F.col("position").cast("int"),
                   strict_long(F.col("cell_text")).alias("hexagon"))
           .where(F.col("hexagon").isNotNull()))
    wanted = ids.select(*KEY).distinct()
    history = snapshots.join(wanted, KEY, "left_semi")
    trend = series_trend(history)
    joined = ids.join(trend, KEY, "inner")
    with_h = joined.select("*", F.explode("horizons").alias("horizon_min"))
    return with_h.select(
        "request_id", "position", F.col("hexagon").cast("string").alias("hexagon"), "service_type",
        "horizon_min", *project_trend(trend, F.col("horizon_min")))


def forecast_backtest(snapshots: DataFrame, horizons: Sequence[int] = DEFAULT_HORIZONS,
                      limit: int = HISTORY_LIMIT, min_rows: int = MIN_HISTORY) -> DataFrame:
    """Errors of the trend forecast replayed at every cut-off of every series.

    For each usable row c (demand not null) with at least ``min_rows`` usable rows up to and
    including it, the line is fitted on the ``limit`` usable rows ending at c, exactly as a
    forecast made at c would be, and its demand at each horizon (``horizon_step`` rows ahead) is
    compared with the demand stored that many usable rows later.  Sliding-frame aggregates over
    the series window give every fit in one pass; one shuffle on the series key serves all.
    Returns count, MAE, RMSE and bias (mean forecast minus actual) per service type and horizon.
    """
    usable = snapshots.where(F.col("demand_signal").isNotNull())
    order = Window.partitionBy(*KEY).orderBy("period_start")
    frame = order.rowsBetween(-(limit - 1), 0)
    pos = F.col("_i").cast("double")
    y = F.col("demand_signal")
    fitted = (usable.select(*KEY, "period_start", "demand_signal")
              .withColumn("_i", F.row_number().over(order))
              .withColumn("_n", F.count(F.lit(1)).over(frame))
              .withColumn("_b", F.regr_slope(y, pos).over(frame))
              .withColumn("_a", F.regr_intercept(y, pos).over(frame)))
    steps = [(int(h), int(h) // STEP_MINUTES if h >= STEP_MINUTES else 1) for h in horizons]
    for h, s in steps:
        fitted = fitted.withColumn(f"_y{h}", F.lead(y, s).over(order))
    per_h = F.explode(F.array(*[
        F.struct(F.lit(h).alias("horizon_min"),
                 (F.col("_a") + F.col("_b") * (F.col("_i") + F.lit(s))).alias("forecast"),
                 F.col(f"_y{h}").alias("actual"))
        for h, s in steps])).alias("_h")
    pairs = (fitted.where(F.col("_n") >= min_rows).select("service_type", per_h)
             .select("service_type", "_h.*").where(F.col("actual").isNotNull()))
    e = F.col("forecast") - F.col("actual")
    return pairs.groupBy("service_type", "horizon_min").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(e).alias("bias"))


def forecast_accuracy(forecasts: DataFrame, snapshots: DataFrame, seconds: int = 450) -> DataFrame:
    """Stored demand forecasts against the demand stored later, per service type, target date and horizon.

    A forecast's target is the period that holds the moment it was made for.  Forecasts stored again by a rerun
    (equal but for ``forecast_id``) count once; those without a stored target count as not matched.
    """
    made = forecasts.where(F.col("demand").isNotNull()).drop("forecast_id").distinct()
    target = F.timestamp_micros(F.unix_micros("issued_at") + F.col("horizon_min").cast("bigint") * 60_000_000)
    seen = snapshots.select(*KEY, "period_start", F.col("demand_signal").alias("_seen"))
    error = F.col("demand") - F.col("_seen")
    return (made.withColumn("period_start", period_start(target, seconds)).join(seen, [*KEY, "period_start"], "left")
            .groupBy("service_type", F.to_date("period_start").alias("target_date"), "horizon_min")
            .agg(F.count(F.lit(1)).alias("forecasts"), F.count("_seen").alias("matched"), F.avg(F.abs(error)).alias("mae"),
                 F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(error).alias("bias")))
