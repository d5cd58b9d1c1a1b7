"""The training ledger: the set of dates already trained, as an append-only table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ..schemas import TRAINING_LEDGER


def as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def date_range(spark: SparkSession, start_date, end_date) -> DataFrame:
    """Dates start..end inclusive, one per row; empty when start > end (never counts down)."""
    s, e = as_date(start_date), as_date(end_date)
    if s > e:
        return spark.createDataFrame([], "train_date date")
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))).alias("train_date"))


def untrained_dates(spark: SparkSession, ledger: DataFrame, start_date, end_date) -> DataFrame:
    """Dates in the inclusive range that the ledger does not hold."""
    return (date_range(spark, start_date, end_date)
            .join(ledger.select("train_date").distinct(), "train_date", "left_anti"))


def pending_rows(rows: DataFrame, ledger: DataFrame, force: bool = False,
                 time_col: str = "period_start") -> DataFrame:
    """Rows whose training date (UTC date of ``time_col``) is not in the ledger, unless forced."""
    if force:
        return rows
    trained = ledger.select(F.col("train_date").alias("_d")).distinct()
    return (rows.withColumn("_d", F.to_date(F.col(time_col)))
            .join(trained, "_d", "left_anti").drop("_d"))


def is_trained(ledger: DataFrame, train_date) -> bool:
    return bool(ledger.where(F.col("train_date") == F.lit(as_date(train_date))).take(1))


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger table at ``path``; a missing ledger is empty, a corrupt one fails."""
    try:
        return spark.read.schema(TRAINING_LEDGER).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], TRAINING_LEDGER)
        raise


def current_ledger(ledger: DataFrame) -> DataFrame:
    """One row per distinct date with its earliest marked_at."""
    return ledger.groupBy("train_date").agg(F.min("marked_at").alias("marked_at"))


def mark_dates(spark: SparkSession, ledger_path: str, start_date, end_date, marked_at) -> DataFrame:
    """Append the dates of [start, end] that the ledger lacks; returns the ledger after."""
    ledger = read_ledger(spark, ledger_path)
    new = (date_range(spark, start_date, end_date)
           .join(ledger.select("train_date").distinct(), "train_date", "left_anti")
           .select("train_date", F.lit(marked_at).cast("timestamp").alias("marked_at")))
    new = new.checkpoint(eager=True)
    if new.take(1):
        new.coalesce(1).write.mode("append").parquet(ledger_path)
    return current_ledger(read_ledger(spark, ledger_path))


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """Count, first, last and the ascending list of distinct trained dates."""
    return ledger.agg(
        F.count_distinct("train_date").alias("trained"),
        F.min("train_date").alias("first_date"),
        F.max("train_date").alias("last_date"),
        F.sort_array(F.collect_set("train_date")).alias("dates"))
