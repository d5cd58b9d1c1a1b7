"""Which pass of a polling job sends which row, when each pass sends a limited number of rows.

Rows wait in the order of their arrival.  A backlog builds up from a pass before which everything was sent, and is
worked off ``limit`` rows a pass from there on.  Those passes are found from the number of rows that each pass finds new,
by a running minimum, so no loop over passes is needed and a row's pass follows from its number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .numbering import number_rows


def schedule_passes(rows: DataFrame, interval_seconds: int = 60, limit: int | None = None,
                    after: Column | None = None, time_col: str = "clickhouse_time") -> DataFrame:
    """``rows`` with ``pass_time`` and ``position``, a row's number in its pass from 1.

    Passes run at whole multiples of the interval, UTC.  A pass sends, in (``time_col``, ``seq``) order, the first
    ``limit`` rows (null or 0: all) that have arrived by then and weren't sent before.  With ``after``, the
    passes up to that one are over, and the first row here is the next in line.
    """
    step = int(interval_seconds * 1_000_000)
    micros = F.unix_micros(time_col)
    due = F.ceil(micros / step)
    if after is not None:
        due = F.greatest(due, F.floor(F.unix_micros(after) / step) + 1)
    numbered = number_rows(rows.withColumn("_due", due.cast("bigint")), [time_col, "seq"], "_row")
    # One row for each pass that finds new rows, however many these are.
    found = numbered.groupBy("_due").agg(F.min("_row").alias("_first"))
    if limit:
        past = Window.orderBy("_due").rowsBetween(Window.unboundedPreceding, 0)
        spare = F.col("_first") - F.col("_due") * int(limit)
        clear = F.when(spare == F.min(spare).over(past), F.struct("_due", "_first"))
        found = found.withColumn("_clear", clear).select("_due", F.max("_clear").over(past).alias("_from"))
    else:
        found = found.select("_due", F.struct("_due", "_first").alias("_from"))
    waiting = F.col("_row") - F.col("_from._first")
    number = F.col("_from._due") + (F.floor(waiting / int(limit)) if limit else F.lit(0))
    position = (waiting % int(limit) if limit else waiting) + 1
    return (numbered.join(found, "_due")
            .withColumn("pass_time", F.timestamp_micros(number.cast("bigint") * step))
            .withColumn("position", position.cast("int")).drop("_due", "_row", "_from"))
