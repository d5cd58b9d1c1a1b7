"""Epoch-aligned periods and ISO-8601 time text (session time zone must be UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default period and collection lengths of the pricing cadence, in minutes.
PERIOD_MINUTES = 7.5
COLLECT_MINUTES = 5.5


def period_seconds(minutes: float) -> int:
    """Whole seconds of a period given in minutes (fraction of a second dropped)."""
    seconds = int(minutes * 60)
    if seconds <= 0:
        raise ValueError(f"period length must be positive, got {minutes} minutes")
    return seconds


def period_start(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned period of ``seconds`` holding ``ts``.

    Integer arithmetic on microseconds: floor to whole seconds, then to the period grid, so the
    boundary is exact and timestamps before 1970 floor toward minus infinity.
    """
    micros = F.unix_micros(ts)
    step = F.lit(seconds * 1_000_000).cast("bigint")
    return F.timestamp_micros(micros - F.pmod(micros, step))


def iso_utc(ts: Column, zone_suffix: str = "+00:00") -> Column:
    """ISO-8601 text of a UTC timestamp: seconds, then ``.ffffff`` only when non-zero, then a zone suffix."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.when(F.pmod(F.unix_micros(ts), F.lit(1_000_000)) != 0,
                  F.concat(F.lit("."), F.date_format(ts, "SSSSSS"))).otherwise(F.lit(""))
    return F.when(ts.isNotNull(), F.concat(base, frac, F.lit(zone_suffix)))


ISO_TIME = (r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"
            r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?)?"
            r"\s*(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?\s*$")


def parse_time(text: Column) -> Column:
    """Parse ISO-8601 text to a UTC timestamp; text with an offset is converted, text without one
    is read as UTC, microseconds are kept.  Unparsable, empty or null text gives null."""
    return F.when(text.rlike(ISO_TIME), F.try_to_timestamp(F.translate(F.trim(text), ",", ".")))


def normalize_event_times(df, column: str):
    """``df`` with an ISO-8601 text column replaced by its UTC timestamp (text without an offset
    is UTC; unparsable text becomes null)."""
    return df.withColumn(column, parse_time(F.col(column)))


def shift_back(start: Column, end: Column, n: int = 1) -> tuple[Column, Column]:
    """A period's bounds moved back by ``n`` of its own lengths, exact to the microsecond."""
    s, e = F.unix_micros(start), F.unix_micros(end)
    step = (e - s) * F.lit(n)
    return F.timestamp_micros(s - step), F.timestamp_micros(e - step)
