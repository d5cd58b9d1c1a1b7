"""Brute-force Python forms of envelope decoding, used to check the Spark jobs row by row."""

import json

from tests.taskref import NUM_TEXT, to_int, to_time


def rows_of(value):
    try:
        env = json.loads(value)
    except ValueError:
        return []
    if not isinstance(env, dict) or not isinstance(env.get("rows"), list):
        return []
    return [(i, r) for i, r in enumerate(env["rows"]) if isinstance(r, dict)]


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return v
    return json.dumps(v)


def _num(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUM_TEXT.match(v):
        return float(v)
    return None


def signal(row):
    """The signal tuple of one decoded row, or None when it is dropped."""
    def ident(key, bits):
        if key not in row:
            return 0
        v = row[key]
        if isinstance(v, float):
            return None
        return to_int(v, bits)

    h, s, c = ident("hex_id", 64), ident("service_type", 32), ident("city_id", 32)
    start, end = to_time(row.get("from")), to_time(row.get("to"))
    acc = 0.0 if "accept_rate" not in row else _num(row["accept_rate"])
    conv = 0.0 if "price_cnvr" not in row else _num(row["price_cnvr"])
    sp = 0.0 if row.get("surge_percent") is None else _num(row["surge_percent"])
    sa = 0.0 if row.get("surge_absolute") is None else _num(row["surge_absolute"])
    vals = (h, s, c, start, end, acc, conv, sp, sa)
    if any(v is None for v in vals):
        return None
    a = 100.0 * acc
    demand = max(a, sa) if sa > 0 else a
    return (h, s, c, start, end, acc, conv, demand, max(a, 1.0), sp, sa)
