"""Snapshots and the series store.

The store is one Parquet table partitioned by ``service_type`` and ``period_date`` (the UTC date
of ``period_start``), with rows sorted by cell and period inside each file.  It
holds at most one row per (hexagon, service_type, period_start): the first write wins, so an
append is an anti-join against the stored keys plus a plain append, and repeating an append (for
example after a stop) adds nothing.  Plain Parquet allows one writer at a time.
"""

from __future__ import annotations

import functools
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from ..functions.numeric import clipped_ratio, nan_or_null_to_zero
from ..schemas import SNAPSHOT_COLUMNS, SNAPSHOTS

KEY = ["hexagon", "service_type"]
STORE_SCHEMA = T.StructType(SNAPSHOTS.fields + [T.StructField("period_date", T.DateType())])
TOTALS = (("cumulative_surge_percent", "surge_percent"),
          ("cumulative_surge_absolute", "surge_absolute"))


def snapshot_signals(counts: DataFrame) -> DataFrame:
    """Signals from the four counts: acceptance and conversion ratios clipped to [0, 5] (0 when
    the denominator is not positive), demand = ride_requests + 0.5 * get_prices, supply =
    max(accepts, 1)."""
    return (counts
            .withColumn("acceptance_rate", clipped_ratio(F.col("accepts"), F.col("requests")))
            .withColumn("price_conversion", clipped_ratio(F.col("ride_requests"), F.col("get_prices")))
            .withColumn("demand_signal", F.col("ride_requests").cast("double") + F.lit(0.5) * F.col("get_prices"))
            .withColumn("supply_signal", F.greatest(F.col("accepts").cast("double"), F.lit(1.0))))


def fill_running_totals(rows: DataFrame, order: str = "period_start",
                        seed: dict[str, Column] | None = None) -> DataFrame:
    """Fill null running totals along each series in ``order``, percent and absolute apart.

    A given total is kept and becomes the carry; a missing one is carry + this row's surge (null
    as 0).  The carry starts at ``seed`` (a column per total, default 0).  Rows are cut into
    segments by the count of given totals so far; inside a segment the value is a running sum
    of (given total, then surges), plus the seed in the first segment.
    """
    w = Window.partitionBy(*KEY).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    out = rows
    for total, surge in TOTALS:
        seg = f"_seg_{total}"
        out = out.withColumn(seg, F.count(total).over(w))
        ws = (Window.partitionBy(*KEY, seg).orderBy(order)
              .rowsBetween(Window.unboundedPreceding, 0))
        running = F.sum(F.coalesce(F.col(total), nan_or_null_to_zero(F.col(surge)))).over(ws)
        start = (seed or {}).get(total, F.lit(0.0))
        filled = F.when(F.col(seg) == 0, start + running).otherwise(running)
        out = out.withColumn(total, F.coalesce(F.col(total), filled)).drop(seg)
    return out


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The series store at ``path``; a store that does not exist yet is empty."""
    try:
        return spark.read.schema(STORE_SCHEMA).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], STORE_SCHEMA)
        raise


def _join_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """A join on ``keys`` in which nulls equal each other; the right side's keys are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_right_{c}" if c in keys else c) for c in right.columns])
    same = functools.reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys])
    return left.join(renamed, same, how).drop(*[f"_right_{k}" for k in keys])


def merge_new(stored: DataFrame, new: DataFrame) -> DataFrame:
    """New snapshots whose (series, period_start) is neither stored nor repeated: among repeats
    in ``new`` the one with the smallest ``seq`` wins; stored rows always win."""
    keyed = new.groupBy(*KEY, "period_start").agg(
        F.min_by(F.struct(*[c for c in new.columns if c not in (*KEY, "period_start")]),
                 F.col("seq")).alias("_r"))
    firsts = keyed.select(*KEY, "period_start", "_r.*")
    return _join_keys(firsts, stored.select(*KEY, "period_start"), [*KEY, "period_start"], "left_anti")


def newest_stored(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per series of ``new``: the newest stored period_start and its running totals.

    Phase 1 reads only the date partitions on or after the new rows' earliest date: a series
    with any stored row there has its newest row there.  Phase 2 looks further back only for the
    remaining series.
    """
    series = new.select(*KEY).distinct()
    if not stored.take(1):
        return _heads(stored, series)
    earliest = new.agg(F.min(F.to_date("period_start")).alias("d")).first().d
    if earliest is None:
        return _heads(stored.limit(0), series)
    found = _heads(stored.where(F.col("period_date") >= F.lit(earliest)), series)
    missing = _join_keys(series, found.select(*KEY), KEY, "left_anti")
    older = stored.where(F.col("period_date") < F.lit(earliest))
    return found.unionByName(_heads(older, missing))


def _heads(stored: DataFrame, series: DataFrame) -> DataFrame:
    return _join_keys(stored, series, KEY, "left_semi").groupBy(*KEY).agg(
        F.max("period_start").alias("_newest"),
        F.max_by(F.struct(*[t for t, _ in TOTALS]), F.col("period_start")).alias("_seed"))


def prepare_new(stored: DataFrame, new: DataFrame) -> DataFrame:
    """New rows ready to store: surge nulls as 0 and running totals continued from the store.

    The seed of a series is the total of its newest stored row (0 if none or null).  Rows later
    than every stored row continue the carry; older rows get seed + surge and leave it.
    """
    newest = newest_stored(stored, new)
    rows = new.withColumn("surge_percent", nan_or_null_to_zero(F.col("surge_percent"))) \
              .withColumn("surge_absolute", nan_or_null_to_zero(F.col("surge_absolute")))
    rows = _join_keys(rows, newest, KEY, "left")
    seed = {t: F.coalesce(F.col(f"_seed.{t}"), F.lit(0.0)) for t, _ in TOTALS}
    late = F.col("_newest").isNotNull() & (F.col("period_start") < F.col("_newest"))
    later = fill_running_totals(rows.where(~late), seed=seed)
    early = rows.where(late)
    for total, surge in TOTALS:
        early = early.withColumn(total, F.coalesce(F.col(total), seed[total] + F.col(surge)))
    return later.unionByName(early).select(*SNAPSHOT_COLUMNS)


def _cluster_for_write(rows: DataFrame) -> DataFrame:
    """Group rows by store partition for writing: the rebalance hint lets adaptive execution
    split a skewed (type, date) over several tasks and merge small ones, with no sampling pass
    over the input; rows are then sorted by cell and period inside each file."""
    return (rows.hint("rebalance", "service_type", "period_date")
            .sortWithinPartitions("service_type", "period_date", "hexagon", "period_start"))


def append_to_store(spark: SparkSession, store_path: str, new: DataFrame) -> int:
    """Append snapshots to the store, first write wins; returns the number of rows appended.

    ``new`` needs the snapshot columns plus ``seq`` (arrival order among new rows).  Stored keys are read from the date
    partitions that the new rows span.  The rows are prepared in a hidden folder of the store before any of them is
    added: when a stop leaves only some of them there, the next append first adds the rest of that same set, since
    running totals prepared anew would build on the rows already added.
    """
    finish_appends(spark, store_path)
    stored = read_store(spark, store_path)
    # Kept, so that the (possibly expensive) upstream of the new rows runs once.
    new = new.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fresh = merge_new(_stored_beside(stored, new), new).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            pending = f"{store_path}/_pending/{uuid.uuid4().hex}"
            prepare_new(stored, fresh).withColumn("period_date", F.to_date("period_start")).write.parquet(pending)
        finally:
            fresh.unpersist()
    finally:
        new.unpersist()
    appended = _add_rows(spark.read.schema(STORE_SCHEMA).parquet(pending), store_path)
    folder, files = _folder(spark, pending)
    files.delete(folder, True)
    return appended


def _stored_beside(stored: DataFrame, rows: DataFrame) -> DataFrame:
    """The part of the store on the dates that ``rows`` span, as a filter that prunes partitions."""
    date = F.to_date("period_start")
    span = rows.agg(F.min(date).alias("first"), F.max(date).alias("last"), F.count(F.when(date.isNull(), 1)).alias("undated")).first()
    inside = F.col("period_date").between(F.lit(span["first"]), F.lit(span["last"])) if span["last"] else F.lit(False)
    return stored.where(inside | F.col("period_date").isNull() if span.undated else inside)


def _add_rows(rows: DataFrame, store_path: str) -> int:
    appended = Observation("store_append")
    # Counted after the exchange, in the write job only.
    (_cluster_for_write(rows).observe(appended, F.count(F.lit(1)).alias("rows"))
     .write.mode("append").partitionBy("service_type", "period_date").parquet(store_path))
    return int(appended.get.get("rows", 0))


def _folder(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def finish_appends(spark: SparkSession, store_path: str) -> None:
    """Add what stopped appends had prepared and not yet added; sets whose preparation was stopped are left alone."""
    pattern, files = _folder(spark, f"{store_path}/_pending/*/_SUCCESS")
    for found in files.globStatus(pattern) or []:
        folder = found.getPath().getParent()
        done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_ADDED")
        if not files.exists(done):
            rows = spark.read.schema(STORE_SCHEMA).parquet(folder.toString())
            stored = _stored_beside(read_store(spark, store_path), rows).select(*KEY, "period_start")
            _add_rows(_join_keys(rows, stored, [*KEY, "period_start"], "left_anti"), store_path)
            files.create(done).close()


def store_rows(spark: SparkSession, store_path: str) -> DataFrame:
    return read_store(spark, store_path).select(*SNAPSHOT_COLUMNS)


def write_store_rows(rows: DataFrame, store_path: str) -> None:
    """Write snapshot rows as they stand into the store layout (for example to move an existing
    table into a store); no merging or filling."""
    (_cluster_for_write(rows.select(*SNAPSHOT_COLUMNS).withColumn("period_date", F.to_date("period_start")))
     .write.mode("append").partitionBy("service_type", "period_date").parquet(store_path))


def store_as_of(writes: DataFrame, as_of) -> DataFrame:
    """The store as it stood at ``as_of``, from the log of all attempts to write a snapshot.

    The first attempt for a series and period holds, with its columns as written; ``ignored`` counts the others up to
    that moment.  Later attempts have no influence.  One aggregate by key, with partial results before the shuffle.
    """
    key = [*KEY, "period_start"]
    rest = [name for name in writes.columns if name not in key]
    return (writes.where(F.col("appended_at") <= F.lit(as_of).cast("timestamp")).groupBy(*key)
            .agg(F.min_by(F.struct(*rest), F.struct("appended_at", "write_id")).alias("_first"), (F.count(F.lit(1)) - 1).alias("ignored"))
            .select(*[F.col(name if name in key else f"_first.{name}").alias(name) for name in writes.columns], "ignored"))
