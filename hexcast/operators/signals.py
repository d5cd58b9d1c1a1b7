"""Per-period signals from the pricing log and from counter-set members.

The pricing log and the counter streams are the big, skewed inputs (one cell may hold a large
share of all rows).  Everything here first reduces rows to one per group with map-side partial
aggregation (or a map-side de-duplication of (group, member) for distinct counts), so a hot cell
costs a partial aggregate per task, not one task holding its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import nan_or_null_to_zero, nan_to_null, strict_int, strict_long
from ..functions.periods import (COLLECT_MINUTES, PERIOD_MINUTES, iso_utc, period_seconds,
                                 period_start)

LOG_KEY = ["hex_id", "service_type", "period_start"]
#: Two whole numbers without white space, then the end or further fields.
SERIES_MEMBER = r"^[+-]?[0-9]+:[+-]?[0-9]+(:|\z)"
COUNTER_KINDS = ("requests", "accepts", "ride_requests", "get_prices")


def assign_periods(log: DataFrame, minutes: float = PERIOD_MINUTES,
                   time_col: str = "clickhouse_time") -> DataFrame:
    """Tag rows with the epoch-aligned period holding ``time_col``."""
    d = period_seconds(minutes)
    start = period_start(F.col(time_col), d)
    return (log.withColumn("period_start", start)
            .withColumn("period_end", F.col("period_start") + F.expr(f"INTERVAL {d} SECONDS")))


def proxy_counts(rows: Column = None, abs_sum: Column = None) -> list:
    """The four counter estimates from a row count ``n`` and ``S = sum(|surge_percent|)``.

    Products are taken in binary doubles and truncated, so 90 requests give 62 accepts.
    """
    n = F.col("rows") if rows is None else rows
    s = F.col("surge_abs_sum") if abs_sum is None else abs_sum
    requests = F.floor(F.lit(10.0) * s + F.lit(5.0) * n)
    get_prices = F.floor(F.lit(15.0) * s + F.lit(8.0) * n)
    return [
        requests.alias("requests"),
        F.floor(requests.cast("double") * F.lit(0.7)).alias("accepts"),
        get_prices.alias("get_prices"),
        F.floor(get_prices.cast("double") * F.lit(0.6)).alias("ride_requests"),
    ]


def _log_periods(log: DataFrame, minutes: float) -> DataFrame:
    return assign_periods(log.where(F.col("hex_id").isNotNull()), minutes)


def log_period_aggregate(log: DataFrame, minutes: float = PERIOD_MINUTES) -> DataFrame:
    """One fused aggregate per (hex_id, service_type, period): row count, |surge| sum, smallest
    city, and the last row (greatest clickhouse_time, then seq) as a struct."""
    last = F.max_by(
        F.struct("rule_sheet_id", "surge_percent", "surge_absolute",
                 "cumulative_surge_percent", "cumulative_surge_absolute"),
        F.struct("clickhouse_time", "seq"))
    return (_log_periods(log, minutes)
            .groupBy(*LOG_KEY)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.abs(nan_or_null_to_zero(F.col("surge_percent")))).alias("surge_abs_sum"),
                 F.min("city_id").alias("city_id"),
                 F.max("period_end").alias("period_end"),
                 last.alias("last")))


def proxy_signal_counts(log: DataFrame, minutes: float = PERIOD_MINUTES) -> DataFrame:
    """Counter estimates per series and period from pricing-log surge values."""
    agg = (_log_periods(log, minutes).groupBy(*LOG_KEY)
           .agg(F.count(F.lit(1)).alias("rows"),
                F.sum(F.abs(nan_or_null_to_zero(F.col("surge_percent")))).alias("surge_abs_sum")))
    return agg.select(F.col("hex_id").alias("hexagon"), "service_type", "period_start", "rows",
                      *proxy_counts())


def latest_surge_columns(last: str = "last") -> list:
    """Rule sheet (0 as null) and surge values of the period's last log row, NaN as null."""
    return [
        F.when(F.col(f"{last}.rule_sheet_id") != 0, F.col(f"{last}.rule_sheet_id")).alias("rule_sheet_id"),
        nan_to_null(F.col(f"{last}.surge_percent")).alias("surge_percent"),
        nan_to_null(F.col(f"{last}.surge_absolute")).alias("surge_absolute"),
        nan_to_null(F.col(f"{last}.cumulative_surge_percent")).alias("cumulative_surge_percent"),
        nan_to_null(F.col(f"{last}.cumulative_surge_absolute")).alias("cumulative_surge_absolute"),
    ]


def latest_surge_in_period(log: DataFrame, minutes: float = PERIOD_MINUTES) -> DataFrame:
    """Surge values of the last log row of each series and period."""
    last = F.max_by(
        F.struct("rule_sheet_id", "surge_percent", "surge_absolute",
                 "cumulative_surge_percent", "cumulative_surge_absolute"),
        F.struct("clickhouse_time", "seq"))
    agg = _log_periods(log, minutes).groupBy(*LOG_KEY).agg(last.alias("last"))
    return agg.select(F.col("hex_id").alias("hexagon"), "service_type", "period_start",
                      *latest_surge_columns())


def tasks_from_log(log: DataFrame, minutes: float = PERIOD_MINUTES,
                   collect_minutes: float = COLLECT_MINUTES) -> DataFrame:
    """One snapshot-build task per distinct (period, service type, city, cell) of the log."""
    d = period_seconds(minutes)
    c = period_seconds(collect_minutes)
    keys = (_log_periods(log, minutes)
            .select("period_start", "service_type", "city_id", "hex_id").distinct())
    tasks = keys.select(
        F.col("hex_id").alias("hexagon"), "service_type", "city_id", "period_start",
        (F.col("period_start") + F.expr(f"INTERVAL {d} SECONDS")).alias("period_end"),
        (F.col("period_start") + F.expr(f"INTERVAL {c} SECONDS")).alias("collect_end"),
        F.lit(1.0).alias("pc_weight"), F.lit(1.0).alias("ar_weight"))
    payload = F.to_json(F.struct(
        "hexagon", "service_type", "city_id",
        F.struct(iso_utc(F.col("period_start")).alias("from"),
                 iso_utc(F.col("period_end")).alias("to"),
                 iso_utc(F.col("collect_end")).alias("collect_duration")).alias("period"),
        F.struct("pc_weight", "ar_weight").alias("expansion_weight")),
        {"ignoreNullFields": "false"})
    return tasks.withColumn("payload", payload)


def first_seen_series(log: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` series seen first in arrival order (a top-n report)."""
    first = (log.where(F.col("hex_id").isNotNull())
             .groupBy("hex_id", "service_type").agg(F.min("seq").alias("first_seq")))
    top = first.orderBy("first_seq", "hex_id", "service_type").limit(n)
    return top.select(
        F.row_number().over(Window.orderBy("first_seq", "hex_id", "service_type")).cast("int").alias("rank"),
        F.col("hex_id").alias("hexagon"), "service_type", "first_seq")


def _counter_periods(members: DataFrame, seconds: int, kinds) -> DataFrame:
    return (members.where(F.col("kind").isin(*kinds))
            .select(period_start(F.col("event_time"), seconds).alias("period_start"),
                    "hexagon", "service", "kind", "member"))


def distinct_member_counts(members: DataFrame, kinds=COUNTER_KINDS, seconds: int = 450) -> DataFrame:
    """Exact distinct members per (period_start, hexagon, service) for each kind.

    De-duplicating (period, cell, service, kind, member) first shuffles on the member too, so a
    hot cell spreads over all tasks; the count that follows is a partial aggregate.
    """
    distinct = _counter_periods(members, seconds, kinds).distinct()
    return (distinct.groupBy("period_start", "hexagon", "service")
            .agg(*[F.count(F.when(F.col("kind") == k, F.lit(1))).alias(k) for k in kinds]))


def acceptance_counts(members: DataFrame, seconds: int = 450) -> DataFrame:
    """Distinct requesting and accepting members per period, cell and service type."""
    counts = distinct_member_counts(members, ("requests", "accepts"), seconds)
    return counts.select("period_start", "hexagon", F.col("service").alias("service_type"),
                         "requests", "accepts")


def service_types_with_category(catalog: DataFrame, extra_types: DataFrame | None = None) -> DataFrame:
    """(service_type, service_category) for catalog types, plus unlisted types mapped to themselves."""
    listed = catalog.select("service_type", "service_category")
    if extra_types is None:
        return listed
    unlisted = (extra_types.select("service_type").distinct()
                .join(listed, "service_type", "left_anti")
                .select("service_type", F.col("service_type").alias("service_category")))
    return listed.unionByName(unlisted)


def price_counts(members: DataFrame, catalog: DataFrame, seconds: int = 450) -> DataFrame:
    """Distinct ride requests per service type and distinct price views per service category."""
    # Types seen with ride requests come from a two-column scan, not from the counts, so the distinct
    # aggregation does not run twice.
    seen = (members.where(F.col("kind") == "ride_requests")
            .select(F.col("service").alias("service_type")).distinct())
    return price_counts_by_type(distinct_member_counts(members, ("ride_requests", "get_prices"), seconds), catalog, seen)


def price_counts_by_type(counts: DataFrame, catalog: DataFrame, seen: DataFrame) -> DataFrame:
    """Counts per service, with price views given to every type of their category; ``seen`` lists the types in use."""
    rr = (counts.where(F.col("ride_requests") > 0)
          .select("period_start", "hexagon", F.col("service").alias("service_type"), "ride_requests"))
    gp = (counts.where(F.col("get_prices") > 0)
          .select("period_start", "hexagon", F.col("service").alias("service_category"), "get_prices"))
    types = service_types_with_category(catalog, seen)
    gp_by_type = gp.join(types, "service_category").drop("service_category")
    both = rr.join(gp_by_type, ["period_start", "hexagon", "service_type"], "full_outer")
    return both.select("period_start", "hexagon", "service_type",
                       F.coalesce("ride_requests", F.lit(0)).cast("bigint").alias("ride_requests"),
                       F.coalesce("get_prices", F.lit(0)).cast("bigint").alias("get_prices"))


def proxy_signal_accuracy(log: DataFrame, members: DataFrame, catalog: DataFrame) -> DataFrame:
    """The counts estimated from the pricing log against the true ones, per service type and kind of count.

    All three sets of counts are stacked and summed by series and period, so a count missing on one side is 0 and rows
    of the log without a service type keep a group of their own.  ``factor`` would correct the estimates in total.
    """
    key = ["hexagon", "service_type", "period_start"]
    sides = [(proxy_signal_counts(log), "_guess", COUNTER_KINDS), (acceptance_counts(members), "_true", ("requests", "accepts")),
             (price_counts(members, catalog), "_true", ("ride_requests", "get_prices"))]
    stacked = None
    for counts, side, kinds in sides:
        rows = counts.select(*key, *[F.col(kind).alias(f"{side}_{kind}") for kind in kinds])
        stacked = rows if stacked is None else stacked.unionByName(rows, allowMissingColumns=True)
    per_kind = F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), *[F.coalesce(F.sum(f"{side}_{kind}"), F.lit(0)).alias(side) for side in ("_true", "_guess")])
        for kind in COUNTER_KINDS]))
    return (stacked.groupBy(*key).agg(per_kind.alias("_k")).select("service_type", "_k.*").groupBy("service_type", "kind")
            .agg(F.count(F.lit(1)).alias("periods"), F.sum("_true").alias("true_total"), F.sum("_guess").alias("estimated_total"),
                 F.avg(F.abs(F.col("_guess") - F.col("_true"))).alias("mae"))
            .withColumn("factor", F.try_divide("true_total", "estimated_total")))


def active_series(active: DataFrame) -> DataFrame:
    """Series named by the recent-activity sets, ranked per period by score then member, descending."""
    parts = F.split(F.col("member"), ":")
    parsed = active.select(
        "period_start", "member", "score",
        strict_long(F.try_element_at(parts, F.lit(1))).alias("hexagon"),
        strict_int(F.try_element_at(parts, F.lit(2))).alias("service_type"),
        (F.size(parts) >= 2).alias("_ok"))
    kept = parsed.where(F.col("_ok") & F.col("hexagon").isNotNull() & F.col("service_type").isNotNull()
                        & F.col("member").rlike(SERIES_MEMBER))
    w = Window.partitionBy("period_start").orderBy(F.col("score").desc(), F.col("member").desc())
    return kept.select("period_start", F.row_number().over(w).cast("int").alias("rank"),
                       "hexagon", "service_type", "member", "score")


def untrained_data_dates(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """Dates with pricing-log data that the training ledger does not hold, with their row counts."""
    per_date = log.groupBy(F.to_date("from").alias("data_date")).agg(F.count(F.lit(1)).alias("rows"))
    trained = ledger.select(F.col("train_date").alias("data_date")).distinct()
    return per_date.join(trained, "data_date", "left_anti")
