"""Live distinct-member counts per period, cell and service from the counter-member stream.

``mode='update'`` (exact, nothing dropped): the members seen so far lie in a table by date, and a
micro-batch looks only at the dates that it touches.  Members that it is the first to see are added
there, and their per-period counts are appended as increments.  The stream itself keeps no state, so
it stays flat however long it runs, and a member that comes days late still counts.  The member is
part of the shuffle key, so a hot cell spreads over all tasks.  The counts at any moment are the sums
of the increments.

``mode='append'`` with a watermark: a windowed aggregate keeps the member sets of each open
period, emits each period once when the watermark closes it, and evicts its state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from ..functions.periods import period_start
from ..operators.signals import COUNTER_KINDS
from ..sources.tables import read_or_empty
from .runner import run_to_end, write_batch

KEY = ["period_start", "hexagon", "service"]


def period_member_sets(members: DataFrame, seconds: int = 450, lateness: str | None = None) -> DataFrame:
    """Streaming aggregate of member-set sizes per period, cell and service."""
    rows = members.where(F.col("kind").isin(*COUNTER_KINDS))
    if lateness:
        rows = rows.withWatermark("event_time", lateness)
        window = F.window("event_time", f"{seconds} seconds")
        grouped = rows.groupBy(window.alias("w"), "hexagon", "service")
        start = F.col("w.start")
    else:
        grouped = rows.withColumn("period_start", period_start(F.col("event_time"), seconds)) \
                      .groupBy("period_start", "hexagon", "service")
        start = F.col("period_start")
    agg = grouped.agg(*[F.collect_set(F.when(F.col("kind") == k, F.col("member"))).alias(k)
                        for k in COUNTER_KINDS])
    return agg.select(start.alias("period_start"), "hexagon", "service",
                      *[F.size(k).cast("bigint").alias(k) for k in COUNTER_KINDS])


def stream_period_counts(spark: SparkSession, members: DataFrame, sink_path: str,
                         checkpoint: str, seconds: int = 450, mode: str = "update",
                         lateness: str = "30 minutes", timeout_seconds: float | None = None) -> DataFrame:
    """Run the live counts over ``members`` (a stream) into ``sink_path``; returns the counts.

    In update mode the exact counts so far are the sums of the increments under ``sink_path``,
    and each period's final counts are also written once, when it closes (``lateness`` after
    its end, judged by the newest period seen), under ``sink_path + '_closed'``; members that
    arrive for a period after it closed still reach the exact counts.
    """
    if mode == "append":
        counts = period_member_sets(members, seconds, lateness)
        writer = counts.writeStream.outputMode("append").format("parquet").option("path", sink_path)
        run_to_end(writer, checkpoint, timeout_seconds)
        return spark.read.parquet(sink_path)
    rows = members.where(F.col("kind").isin(*COUNTER_KINDS))
    rows = rows.select(period_start(F.col("event_time"), seconds).alias("period_start"), "hexagon", "service", "kind", "member")
    lateness_s = _seconds(lateness)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = add_first_seen(spark, batch, batch_id, f"{sink_path}_members")
        increments = (dealt_groups(batch, KEY).agg(
            *[F.count(F.when(F.col("kind") == k, F.lit(1))).alias(k) for k in COUNTER_KINDS])
            .withColumn("period_date", F.to_date("period_start")))
        increments.write.mode("overwrite").partitionBy("period_date").parquet(
            f"{sink_path}/batch_id={batch_id}")
        emit_closed_periods(spark, batch, batch_id, sink_path, seconds, lateness_s)

    run_to_end(rows.writeStream.foreachBatch(per_batch), checkpoint, timeout_seconds)
    return period_counts_from_increments(spark, sink_path)


MEMBERS_SCHEMA = ("period_start timestamp, hexagon bigint, service int, kind string, member string, batch_id bigint, "
                  "period_date date")


def dealt_groups(rows: DataFrame, keys: list[str]) -> GroupedData:
    """Groups of rows that are dealt out by key first.

    Few rows share a key here, so grouping them before the shuffle would hold nearly all rows of a part of a file in one
    task, and a part of a well-packed file has tens of millions.
    """
    return rows.repartition(*keys).groupBy(*keys)


def add_first_seen(spark: SparkSession, batch: DataFrame, batch_id: int, members_path: str) -> DataFrame:
    """The members that no earlier micro-batch has seen, stored under this one's id (again on a replay)."""
    keys = [*KEY, "kind", "member"]
    dates = [row.d for row in batch.select(F.to_date("period_start").alias("d")).distinct().collect()]
    known = read_or_empty(spark, members_path, MEMBERS_SCHEMA).where(
        (F.col("batch_id") < batch_id) & F.col("period_date").isin(dates))
    rows = batch.select(*keys, F.lit(False).alias("_known")).unionByName(known.select(*keys, F.lit(True).alias("_known")))
    first = dealt_groups(rows, keys).agg(F.bool_or("_known").alias("_known")).where("NOT _known").drop("_known")
    (first.withColumn("period_date", F.to_date("period_start"))
     .write.mode("overwrite").partitionBy("period_date").parquet(f"{members_path}/batch_id={batch_id}"))
    return spark.read.schema(MEMBERS_SCHEMA).parquet(members_path).where(F.col("batch_id") == batch_id)


def _seconds(interval: str) -> int:
    """Seconds of an interval such as '30 minutes' or '90 seconds'."""
    number, unit = interval.split()
    scale = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s").lower()]
    return int(float(number) * scale)


PROGRESS_SCHEMA = "seen_until timestamp, closed_until timestamp, batch_id bigint"


def emit_closed_periods(spark: SparkSession, batch: DataFrame, batch_id: int, sink_path: str,
                        seconds: int, lateness_s: int) -> None:
    """Write the final counts of periods that closed with this micro-batch, once each.

    A period closes when the newest period seen so far starts at least ``lateness_s`` after its
    end.  Progress (newest period seen, closed up to) is kept per micro-batch beside the counts,
    so a replayed batch recomputes the same result and overwrites its own output.
    """
    progress_path = f"{sink_path}_progress"
    before = (read_or_empty(spark, progress_path, PROGRESS_SCHEMA).where(F.col("batch_id") < batch_id)
              .agg(F.max("seen_until").alias("seen"), F.max("closed_until").alias("closed")).first())
    newest = batch.agg(F.max("period_start").alias("p")).first().p
    seen = max([t for t in (newest, before.seen) if t is not None], default=None)
    if seen is None:
        return
    closed_until = seen - dt.timedelta(seconds=lateness_s + seconds)
    previous = before.closed
    progress = spark.createDataFrame([(seen, max(closed_until, previous) if previous else closed_until,
                                       batch_id)], PROGRESS_SCHEMA)
    if previous is None or closed_until > previous:
        lo = previous
        schema = ("period_start timestamp, hexagon bigint, service int, "
                  + ", ".join(f"{k} bigint" for k in COUNTER_KINDS) + ", period_date date, batch_id bigint")
        log = spark.read.schema(schema).parquet(sink_path).where(F.col("batch_id") <= batch_id)
        window = F.col("period_start") <= F.lit(closed_until)
        dates = F.col("period_date") <= F.lit(closed_until.date())
        if lo is not None:
            window = window & (F.col("period_start") > F.lit(lo))
            dates = dates & (F.col("period_date") >= F.lit(lo.date()))
        closed = (dealt_groups(log.where(dates & window), KEY)
                  .agg(*[F.sum(k).cast("bigint").alias(k) for k in COUNTER_KINDS]))
        closed.write.mode("overwrite").parquet(f"{sink_path}_closed/batch_id={batch_id}")
    progress.write.mode("overwrite").parquet(f"{progress_path}/batch_id={batch_id}")


def period_counts_from_increments(spark: SparkSession, sink_path: str) -> DataFrame:
    """Current counts from an increments log: the sum of every micro-batch's increments."""
    schema = ("period_start timestamp, hexagon bigint, service int, "
              + ", ".join(f"{k} bigint" for k in COUNTER_KINDS) + ", period_date date, batch_id bigint")
    return dealt_groups(read_or_empty(spark, sink_path, schema), KEY).agg(*[F.sum(k).cast("bigint").alias(k) for k in COUNTER_KINDS])


def approx_period_counts(members: DataFrame, seconds: int = 450, method: str = "hash",
                         rsd: float = 0.02) -> DataFrame:
    """Estimated distinct members per period, cell and service for very large counter streams.

    ``method='hash'`` (default) counts distinct 64-bit hashes of the member text: repeated adds
    collapse map-side, only (group, kind, hash) rows are shuffled (8 bytes instead of the member
    text, with the hash in the shuffle key so a hot cell spreads over all tasks), and the count
    differs from the exact one only on a hash collision inside a group, about n^2 / 2^65.  It
    suits many small groups, as here.

    ``method='sketch'`` merges HyperLogLog++ sketches instead: no member or hash is shuffled, but
    each group carries four sketches of about 3 KB at ``rsd`` 0.02 (the 5% bound holds at about
    3 standard errors), which pays off only for groups far larger than that.  An absent kind
    counts 0 either way.
    """
    rows = (members.where(F.col("kind").isin(*COUNTER_KINDS))
            .withColumn("period_start", period_start(F.col("event_time"), seconds)))
    if method == "sketch":
        return rows.groupBy(*KEY).agg(
            *[F.approx_count_distinct(F.when(F.col("kind") == k, F.col("member")), rsd)
              .cast("bigint").alias(k) for k in COUNTER_KINDS])
    if method != "hash":
        raise ValueError(f"unknown method {method!r}")
    hashed = rows.select(*KEY, "kind", F.xxhash64("member").alias("_h")).distinct()
    return hashed.groupBy(*KEY).agg(
        *[F.count(F.when(F.col("kind") == k, F.lit(1))).alias(k) for k in COUNTER_KINDS])
