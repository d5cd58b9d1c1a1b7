"""Decoding published envelope messages back into pricing-log rows and training signals.

Rows are decoded to string maps first, so an absent field and an explicit JSON null stay apart:
absent identifiers and rates default to 0, while an explicit null drops the row.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsontext import json_object, mark_numbers, unmarked
from ..functions.numeric import strict_double, strict_int, strict_long
from ..functions.periods import parse_time

DEFAULT_SUBJECT = "surge.params"


def envelopes_to_rows(messages: DataFrame) -> DataFrame:
    """One (msg_id, position, row) per object element of each message's ``rows`` array.

    Messages with invalid JSON, invalid UTF-8 or no ``rows`` array give nothing; non-object
    elements are skipped and keep their position slot.  Numbers keep their digits as written.
    """
    ok = messages.where(F.is_valid_utf8("value"))
    parsed = ok.select("msg_id", F.from_json(json_object(mark_numbers(F.col("value").cast("string"))),
                                             "rows array<string>").alias("_e"))
    items = (parsed.select("msg_id", F.posexplode(F.col("_e.rows")).alias("position", "_item"))
             .where(F.col("_item").startswith("{")))
    return items.select("msg_id", F.col("position").cast("int"),
                        F.transform_values(F.from_json(F.col("_item"), "map<string,string>"),
                                           lambda _, value: unmarked(value)).alias("row"))


def _field(row: Column, key: str) -> tuple[Column, Column]:
    present = F.coalesce(F.map_contains_key(row, F.lit(key)), F.lit(False))
    return present, row[key]


def _int_field(row: Column, key: str, parse, default=0) -> Column:
    """Absent gives ``default``; null or anything but an integer gives null (row dropped)."""
    present, value = _field(row, key)
    return F.when(~present, F.lit(default)).otherwise(parse(value))


def rows_to_signals(rows: DataFrame) -> DataFrame:
    """Training signals from decoded log rows; malformed rows are dropped.

    With a = 100 * acceptance_rate: demand = max(a, surge_absolute) when surge_absolute > 0,
    else a; supply = max(a, 1).
    """
    r = F.col("row")
    hexagon = _int_field(r, "hex_id", strict_long).cast("bigint")
    service_type = _int_field(r, "service_type", strict_int).cast("int")
    city_id = _int_field(r, "city_id", strict_int).cast("int")
    start = parse_time(r["from"])
    end = parse_time(r["to"])
    acc = F.when(~_field(r, "accept_rate")[0], F.lit(0.0)).otherwise(strict_double(r["accept_rate"]))
    conv = F.when(~_field(r, "price_cnvr")[0], F.lit(0.0)).otherwise(strict_double(r["price_cnvr"]))
    sp_present, sp = _field(r, "surge_percent")
    sa_present, sa = _field(r, "surge_absolute")
    surge_pct = F.when(~sp_present | sp.isNull(), F.lit(0.0)).otherwise(strict_double(sp))
    surge_abs = F.when(~sa_present | sa.isNull(), F.lit(0.0)).otherwise(strict_double(sa))
    typed = rows.select(
        "msg_id", "position", hexagon.alias("hexagon"), service_type.alias("service_type"),
        city_id.alias("city_id"), start.alias("period_start"), end.alias("period_end"),
        acc.alias("acceptance_rate"), conv.alias("price_conversion"),
        surge_pct.alias("surge_percent"), surge_abs.alias("surge_absolute"))
    a = F.lit(100.0) * F.col("acceptance_rate")
    demand = F.when(F.col("surge_absolute") > 0, F.greatest(a, F.col("surge_absolute"))).otherwise(a)
    out = (typed.dropna()
           .withColumn("demand_signal", demand)
           .withColumn("supply_signal", F.greatest(a, F.lit(1.0))))
    return out.select("msg_id", "position", "hexagon", "service_type", "city_id", "period_start",
                      "period_end", "acceptance_rate", "price_conversion", "demand_signal",
                      "supply_signal", "surge_percent", "surge_absolute")


def envelope_signals(messages: DataFrame, subject: str = DEFAULT_SUBJECT,
                     service_types: Sequence[int] | None = None) -> DataFrame:
    """Signals from the envelope rows of one subject, optionally of some service types (the
    filter applies after the type is parsed)."""
    rows = envelopes_to_rows(messages.where(F.col("subject") == subject))
    sig = rows_to_signals(rows)
    if service_types:
        sig = sig.where(F.col("service_type").isin([int(s) for s in service_types]))
    return sig
