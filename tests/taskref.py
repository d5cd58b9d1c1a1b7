"""Brute-force Python forms of the task rules, used to check the Spark jobs row by row."""

import datetime as dt
import json
import re

INT_TEXT = re.compile(r"^\s*[+-]?[0-9]+\s*$")
NUM_TEXT = re.compile(r"^\s*[+-]?(([0-9]+\.?[0-9]*)|(\.[0-9]+))([eE][+-]?[0-9]+)?\s*$")
UTC = dt.timezone.utc


def to_int(v, bits):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        x = v
    elif isinstance(v, str) and INT_TEXT.match(v):
        x = int(v)
    else:
        return None
    return x if -(1 << (bits - 1)) <= x < (1 << (bits - 1)) else None


def to_float(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str) and NUM_TEXT.match(v):
        return float(v)
    return None


def to_time(v):
    if not isinstance(v, str) or not v.strip():
        return None
    try:
        t = dt.datetime.fromisoformat(v.strip())
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=UTC)
    return t.astimezone(UTC).replace(tzinfo=None)


def decode(body):
    """The decoded task as a tuple, or None when the payload is rejected."""
    try:
        o = json.loads(body)
    except ValueError:
        return None
    if not isinstance(o, dict):
        return None
    p = o.get("period")
    if not isinstance(p, dict) or o.get("hexagon") is None or o.get("service_type") is None:
        return None
    hexagon, stype = to_int(o["hexagon"], 64), to_int(o["service_type"], 32)
    city = to_int(o["city_id"], 32) if "city_id" in o else 0
    start, end = to_time(p.get("from")), to_time(p.get("to"))
    collect = to_time(p["collect_duration"]) if "collect_duration" in p else end
    pc = ar = 1.0
    if "expansion_weight" in o:
        w = o["expansion_weight"]
        if not isinstance(w, dict):
            return None
        pc = to_float(w["pc_weight"]) if "pc_weight" in w else 1.0
        ar = to_float(w["ar_weight"]) if "ar_weight" in w else 1.0
        if any(to_float(w.get(k, 1.0)) is None and w[k] is not None for k in ("pc_weight", "ar_weight")):
            return None
    required = (hexagon, stype, city, start, end, collect)
    if any(f is None for f in required):
        return None
    return *required, pc, ar
