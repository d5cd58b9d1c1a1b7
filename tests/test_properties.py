"""Randomised checks of the running-total rules against a direct Python model."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from hexcast.operators import snapshots as snap
from hexcast.schemas import SNAPSHOTS

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 2, tzinfo=UTC)
value = st.one_of(st.none(), st.floats(-50, 50, allow_nan=False).map(lambda x: round(x, 2)))
series = st.lists(st.tuples(value, value), min_size=1, max_size=12)


def model(rows, seed=0.0):
    """The rule stated plainly: a given total is kept and becomes the carry; a missing total is
    carry + surge (null surge as 0)."""
    carry, out = seed, []
    for surge, total in rows:
        if total is None:
            total = carry + (surge or 0.0)
        out.append(total)
        carry = total
    return out


@settings(max_examples=5, deadline=None)
@given(st.lists(series, min_size=1, max_size=8))
def test_fill_matches_model(spark, many):
    data = []
    for h, rows in enumerate(many):
        for i, (surge, total) in enumerate(rows):
            p = BASE + dt.timedelta(seconds=450 * i)
            data.append((h, 1, 1, p, p + dt.timedelta(seconds=450), None, None, None, None, None,
                         surge, surge, total, total))
    got = {}
    for r in snap.fill_running_totals(spark.createDataFrame(data, SNAPSHOTS)).collect():
        got.setdefault(r.hexagon, []).append((r.period_start, r.cumulative_surge_percent))
    for h, rows in enumerate(many):
        have = [v for _, v in sorted(got[h])]
        want = model(rows)
        assert all(abs(a - b) <= 1e-9 * max(1.0, abs(b)) for a, b in zip(have, want)), (rows, have, want)


def append_model(stored, new):
    """Store after appending ``new`` to ``stored`` (dicts period -> (surge, total)), by the rules:
    stored periods win; the seed is the newest stored total (0 if none or null); rows after the
    newest stored period continue the carry; older rows get seed + surge."""
    out = dict(stored)
    newest = max(stored) if stored else None
    seed = (stored[newest][1] or 0.0) if stored else 0.0
    carry = seed
    for p in sorted(new):
        if p in stored:
            continue
        surge, total = new[p]
        surge = surge or 0.0
        if newest is not None and p < newest:
            out[p] = (surge, total if total is not None else seed + surge)
        else:
            total = total if total is not None else carry + surge
            out[p] = (surge, total)
            carry = total
    return out


periods = st.dictionaries(st.integers(0, 400), st.tuples(value, value), max_size=8)


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(periods, periods), min_size=1, max_size=5))
def test_append_matches_model(spark, tmp_path_factory, cases):
    import os
    from pyspark.sql import functions as F

    def frame(which):
        data = []
        for h, case in enumerate(cases):
            for p, (surge, total) in case[which].items():
                t = BASE + dt.timedelta(seconds=450 * p)
                data.append((h, 1, 1, t, t + dt.timedelta(seconds=450), None, None, None, None, None,
                             surge, surge, total, total))
        return spark.createDataFrame(data, SNAPSHOTS).withColumn("seq", F.lit(which).cast("bigint"))

    store = os.path.join(str(tmp_path_factory.mktemp("store")), "s")
    snap.write_store_rows(frame(0), store)
    snap.append_to_store(spark, store, frame(1))
    got = {}
    for r in snap.store_rows(spark, store).collect():
        p = int((r.period_start.replace(tzinfo=UTC) - BASE).total_seconds() // 450)
        got.setdefault(r.hexagon, {})[p] = (r.surge_percent, r.cumulative_surge_percent)
    for h, (stored, new) in enumerate(cases):
        want = append_model(stored, new)
        have = got.get(h, {})
        assert set(have) == set(want), (stored, new, have)
        for p, (surge, total) in want.items():
            hs, ht = have[p]
            if p in stored:
                assert (hs, ht) == (surge, total)
            else:
                assert hs == surge and (ht is None) == (total is None)
                assert total is None or abs(ht - total) <= 1e-9 * max(1.0, abs(total)), (stored, new, have)
