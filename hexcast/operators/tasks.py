"""Snapshot-build tasks: decoding queued payloads and joining tasks to counters and the log.

A task names a series and a period ``[period_start, period_end)`` that may lie off the period
grid.  Range matching is an equi-join on (series, grid bin) after exploding each task into the
few bins its period overlaps, followed by the exact range predicate.  Longer periods use longer
bins, so that none overlaps more than 17.  Each member or log row falls in one bin of every length
that the tasks use, mostly one, and a hot cell is spread over all its bins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.jsontext import json_object
from ..functions.numeric import nan_or_null_to_zero, strict_double, strict_int, strict_long
from ..functions.periods import iso_utc, parse_time, shift_back
from .signals import COUNTER_KINDS, proxy_counts

TASK_COLUMNS = ["hexagon", "service_type", "city_id", "period_start", "period_end",
                "collect_end", "pc_weight", "ar_weight"]
REQUIRED_COLUMNS = TASK_COLUMNS[:-2]
BIN_SECONDS = 450
#: A period longer than this many bins uses bins that many times as long.
BINS_PER_PERIOD = 16


def _present(m: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def decode_payloads(payloads: DataFrame, body_col: str = "body") -> DataFrame:
    """Typed tasks from JSON payload text; one row per input row plus ``valid``.

    Required: hexagon, service_type, period.from, period.to.  Integers may be JSON integers or
    decimal text; city_id defaults to 0 and each weight to 1.0 when absent.  collect_end is
    period.collect_duration read as a time, or period_end when absent; a weight of JSON null stays
    null.  A row whose text is not one JSON object, lacks a required field, or holds another value
    that does not convert is not valid and has every task field null.

    Three projections: parse the JSON objects, convert each field once, then combine the
    null checks, so no parse or pattern match is repeated per output column.
    """
    others = [c for c in payloads.columns if c != body_col]
    parsed = payloads.select(*others, F.from_json(json_object(F.col(body_col)), "map<string,string>").alias("_m"))
    parsed = parsed.select(
        *others, "_m",
        F.from_json(F.col("_m")["period"], "map<string,string>").alias("_p"),
        F.from_json(F.col("_m")["expansion_weight"], "map<string,string>").alias("_w"))
    m, p, w = F.col("_m"), F.col("_p"), F.col("_w")
    weights_given = _present(m, "expansion_weight")

    def weight(name: str) -> Column:
        return F.when(weights_given & _present(w, name), strict_double(w[name])).otherwise(F.lit(1.0))

    def converts(name: str) -> Column:
        return F.coalesce(w[name].isNull() | strict_double(w[name]).isNotNull(), F.lit(True))

    typed = parsed.select(
        *others,
        m.isNotNull().alias("_has_m"), p.isNotNull().alias("_has_p"),
        (~weights_given | (w.isNotNull() & converts("pc_weight") & converts("ar_weight"))).alias("_w_ok"),
        strict_long(m["hexagon"]).alias("hexagon"),
        strict_int(m["service_type"]).alias("service_type"),
        F.when(_present(m, "city_id"), strict_int(m["city_id"])).otherwise(F.lit(0)).alias("city_id"),
        parse_time(p["from"]).alias("period_start"),
        parse_time(p["to"]).alias("period_end"),
        F.when(_present(p, "collect_duration"), parse_time(p["collect_duration"])).alias("_collect"),
        _present(p, "collect_duration").alias("_collect_given"),
        weight("pc_weight").cast("double").alias("pc_weight"),
        weight("ar_weight").cast("double").alias("ar_weight"))
    typed = typed.withColumn("collect_end", F.when(F.col("_collect_given"), F.col("_collect"))
                             .otherwise(F.col("period_end")))
    valid = F.col("_has_m") & F.col("_has_p") & F.col("_w_ok")
    for c in REQUIRED_COLUMNS:
        valid = valid & F.col(c).isNotNull()
    checked = typed.withColumn("valid", F.coalesce(valid, F.lit(False)))
    return checked.select(*others, *[F.when(F.col("valid"), F.col(c)).alias(c) for c in TASK_COLUMNS],
                          "valid")


def task_decode(messages: DataFrame) -> DataFrame:
    """One typed task row per queued message, with ``valid`` separating rejected messages."""
    return decode_payloads(messages.select("msg_id", "body")).select("msg_id", *TASK_COLUMNS, "valid")


def valid_tasks(messages: DataFrame) -> DataFrame:
    return task_decode(messages).where("valid").drop("valid")


def shift_periods(tasks: DataFrame, n: int = 1) -> DataFrame:
    """Each task's period moved back by ``n`` of its own lengths (negative moves forward), exact
    to the microsecond."""
    start, end = shift_back(F.col("period_start"), F.col("period_end"), n)
    return tasks.select("msg_id", start.alias("shifted_start"), end.alias("shifted_end"))


def period_counter_keys(tasks: DataFrame) -> DataFrame:
    """Period key and the five counter-store keys of each task."""
    p = F.concat(iso_utc(F.col("period_start")), F.lit("_"), iso_utc(F.col("period_end")))
    h, s = F.col("hexagon").cast("string"), F.col("service_type").cast("string")

    def key(prefix: str, sep: str = "st") -> Column:
        return F.concat(F.lit(prefix), F.lit(":period:"), F.col("period_key"),
                        F.lit(":hex:"), h, F.lit(f":{sep}:"), s, F.lit(":set"))

    keyed = tasks.withColumn("period_key", p)
    return keyed.select(
        "msg_id", "period_key",
        key("surge:ar:rr").alias("requests_key"),
        key("surge:ar:ra").alias("accepts_key"),
        key("surge:pc:rr").alias("ride_requests_key"),
        key("surge:pc:gp", "sc").alias("get_prices_key"),
        F.concat(F.lit("surge:period:mru:hexagons:"), F.col("period_key"), F.lit(":type")).alias("active_key"))


def _floor_div(micros: Column, step: Column) -> Column:
    """Exact floor division of microseconds by a step (integer arithmetic, negatives included)."""
    return ((micros - F.pmod(micros, step)) / step).cast("bigint")


#: Bin lengths in microseconds; the longest covers 16 bins' worth of any period that a timestamp can hold.
_BIN_STEPS = [BIN_SECONDS * 1_000_000 * BINS_PER_PERIOD ** level for level in range(8)]


def _level(start: Column, end: Column) -> Column:
    """The first bin length of which a period spans at most 16; null for an empty period."""
    length = F.unix_micros(end) - F.unix_micros(start)
    fits = [F.when(length <= F.lit(step * BINS_PER_PERIOD), F.lit(level)) for level, step in enumerate(_BIN_STEPS[:-1])]
    return F.when(length > 0, F.coalesce(*fits, F.lit(len(_BIN_STEPS) - 1)))


def _bins(start: Column, end: Column) -> Column:
    """The bins overlapped by ``[start, end)``; null for an empty period, which overlaps none."""
    level = _level(start, end)
    step = F.element_at(F.array(*[F.lit(step) for step in _BIN_STEPS]), level + 1)
    numbers = F.sequence(_floor_div(F.unix_micros(start), step), _floor_div(F.unix_micros(end) - F.lit(1), step))
    return F.transform(numbers, lambda number: F.struct(level.alias("level"), number.alias("number")))


def _bins_of(ts: Column, levels: list[int]) -> Column:
    """The bin that holds a time, for each bin length in use."""
    return F.array(*[F.struct(F.lit(level).alias("level"), _floor_div(F.unix_micros(ts), F.lit(_BIN_STEPS[level])).alias("number"))
                     for level in levels])


def _levels(tasks: DataFrame) -> list[int]:
    """The bin lengths that a task set uses; at most eight."""
    rows = tasks.select(_level(F.col("period_start"), F.col("period_end")).alias("level")).distinct().collect()
    return sorted(row.level for row in rows if row.level is not None) or [0]


def _salts(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1))).alias("salt")


def time_window(tasks: DataFrame):
    """(earliest period_start, latest period_end) of a task set, or None when it is empty."""
    row = tasks.agg(F.min("period_start").alias("lo"), F.max("period_end").alias("hi")).first()
    return None if row is None or row.lo is None else (row.lo, row.hi)


def task_counter_join(tasks: DataFrame, members: DataFrame, catalog: DataFrame,
                      salt: int = 8, window=None) -> DataFrame:
    """The four distinct-member counts of each task's cell, service and exact period.

    requests, accepts and ride_requests match the task's service type; get_prices matches the
    type's service category (the type itself when the catalog does not list it).  Each period is
    counted once, however many tasks ask for it.  A member counts where it was first added inside
    the period, that is, where its previous addition lies before the period's start; so counts
    add up over bins and no list of matched members is kept.  Members of one (cell, bin) are
    spread over ``salt`` join keys by a hash of the member, and each period is repeated per salt,
    so a hot cell's bin never lands in a single task.  A ``window`` (see ``time_window``) bounds
    the members scan so Parquet row groups outside it are skipped, which matters when tasks
    arrive in small batches.
    """
    if window is not None:
        members = members.where((F.col("event_time") >= F.lit(window[0]))
                                & (F.col("event_time") < F.lit(window[1])))
    period = ["hexagon", "service_type", "period_start", "period_end"]
    listed = F.broadcast(catalog.select("service_type", "service_category").distinct())
    keyed = (tasks.select(*period).distinct().join(listed, "service_type", "left")
             .select(*period, F.explode(F.array(
                 F.struct(F.lit("ar").alias("grp"), F.col("service_type").alias("service")),
                 F.struct(F.lit("gp").alias("grp"),
                          F.coalesce("service_category", "service_type").alias("service")))).alias("k"))
             .select(*period, "k.grp", "k.service",
                     F.explode(_bins(F.col("period_start"), F.col("period_end"))).alias("bin"))
             .select("*", _salts(salt)))
    additions = Window.partitionBy("hexagon", "service", "kind", "member").orderBy("event_time")
    m = (members.where(F.col("kind").isin(*COUNTER_KINDS))
         .select("hexagon", "service", "kind", "member", "event_time",
                 F.lag("event_time").over(additions).alias("previous_time"))
         .select("hexagon", "service", "kind", "event_time", "previous_time",
                 F.when(F.col("kind") == "get_prices", F.lit("gp")).otherwise(F.lit("ar")).alias("grp"),
                 F.explode(_bins_of(F.col("event_time"), _levels(tasks))).alias("bin"),
                 F.pmod(F.xxhash64("member"), F.lit(max(1, salt))).cast("int").alias("salt")))
    first_inside = ((F.col("event_time") >= F.col("period_start")) & (F.col("event_time") < F.col("period_end"))
                    & (F.col("previous_time").isNull() | (F.col("previous_time") < F.col("period_start"))))
    counts = (m.join(keyed, ["hexagon", "service", "grp", "bin", "salt"]).where(first_inside)
              .groupBy(*period)
              .agg(*[F.count(F.when(F.col("kind") == k, F.lit(1))).alias(k) for k in COUNTER_KINDS]))
    out = tasks.join(counts, period, "left")
    return out.select("msg_id", "hexagon", "service_type", "period_start",
                      *[F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias(k)
                        for k in ("requests", "accepts", "ride_requests", "get_prices")])


def task_interval_join(tasks: DataFrame, log: DataFrame, salt: int = 8) -> DataFrame:
    """Pricing-log rows of each task's series inside its own period, with the proxy counts.

    Log rows are first reduced to one per (cell, service, clickhouse_time), which collapses
    re-deliveries map-side, then matched through grid bins and the exact range; a hash of the
    time salts the join key so a hot cell's bin is split over ``salt`` tasks.
    """
    per_time = (log.where(F.col("hex_id").isNotNull())
                .groupBy("hex_id", "service_type", "clickhouse_time")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.abs(nan_or_null_to_zero(F.col("surge_percent")))).alias("s"))
                .select(F.col("hex_id").alias("hexagon"), "service_type", "clickhouse_time", "n", "s",
                        F.explode(_bins_of(F.col("clickhouse_time"), _levels(tasks))).alias("bin"),
                        F.pmod(F.xxhash64("clickhouse_time"), F.lit(max(1, salt))).cast("int").alias("salt")))
    keyed = (tasks.select("msg_id", "hexagon", "service_type", "period_start", "period_end",
                          F.explode(_bins(F.col("period_start"), F.col("period_end"))).alias("bin"))
             .select("*", _salts(salt)))
    matched = (per_time.join(keyed, ["hexagon", "service_type", "bin", "salt"])
               .where((F.col("clickhouse_time") >= F.col("period_start"))
                      & (F.col("clickhouse_time") < F.col("period_end")))
               .groupBy("msg_id").agg(F.sum("n").alias("rows"), F.sum("s").alias("surge_abs_sum")))
    out = (tasks.select("msg_id").join(matched, "msg_id", "left")
           .select("msg_id", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                   F.coalesce("surge_abs_sum", F.lit(0.0)).alias("surge_abs_sum")))
    return out.select("msg_id", "rows", "surge_abs_sum", *proxy_counts())


def future_task_grid(series: DataFrame, start, steps: int = 6, seconds: int = 450) -> DataFrame:
    """Build-tasks for every listed series over the next ``steps`` periods from ``start``."""
    distinct = series.select("hexagon", "service_type",
                             F.coalesce(F.col("city_id"), F.lit(0)).alias("city_id")).distinct()
    if steps <= 0:
        ks = F.array().cast("array<int>")
    else:
        ks = F.sequence(F.lit(0), F.lit(steps - 1))
    grid = distinct.select("*", F.explode(ks).alias("k"))
    begin = F.lit(start).cast("timestamp")
    p_start = F.timestamp_micros(F.unix_micros(begin) + F.col("k").cast("bigint") * F.lit(seconds * 1_000_000))
    return grid.select("hexagon", "service_type", "city_id", F.col("k").cast("int").alias("k"),
                       p_start.alias("period_start"),
                       (p_start + F.expr(f"INTERVAL {seconds} SECONDS")).alias("period_end"),
                       F.lit(1.0).alias("pc_weight"), F.lit(1.0).alias("ar_weight"))


def series_period_rows(log: DataFrame, hexagon: int, service_type: int, start, end) -> DataFrame:
    """Pricing-log rows of one series with ``start <= clickhouse_time < end`` (the single-task
    form of ``task_interval_join``; both predicates reach the Parquet scan)."""
    return log.where((F.col("hex_id") == F.lit(hexagon)) & (F.col("service_type") == F.lit(service_type))
                     & (F.col("clickhouse_time") >= F.lit(start).cast("timestamp"))
                     & (F.col("clickhouse_time") < F.lit(end).cast("timestamp")))
