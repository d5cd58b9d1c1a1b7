import json
import os

import pyarrow.parquet as pq
import pytest

from hexcast.plans import envelopes as q
from tests.envref import as_text, rows_of, signal


def _messages(tables):
    return pq.read_table(os.path.join(tables, "envelopes.parquet")).to_pylist()


def _same_text(a, b):
    if isinstance(b, (int, float)) and not isinstance(b, bool):
        return a is not None and float(a) == float(b)
    if isinstance(b, str) and b[:1] in "[{" and a is not None and a[:1] in "[{":
        return json.loads(a) == json.loads(b)
    return a == b


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_rows_match_python(spark, request, where):
    tables = request.getfixturevalue(where)
    got = {(r.msg_id, r.position): r.row for r in q.envelopes_to_rows(spark, tables).collect()}
    want = {}
    for m in _messages(tables):
        for i, r in rows_of(m["value"]):
            want[(m["msg_id"], i)] = {k: as_text(v) for k, v in r.items()}
    assert set(got) == set(want)
    for k, row in want.items():
        assert set(got[k]) == set(row), k
        for f, v in row.items():
            assert _same_text(got[k][f], v), (k, f, got[k][f], v)


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_signals_match_python(spark, request, where):
    tables = request.getfixturevalue(where)
    got = {(r.msg_id, r.position): tuple(r)[2:] for r in q.envelope_signals(spark, tables).collect()}
    want = {}
    for m in _messages(tables):
        if m["subject"] != "surge.params":
            continue
        for i, r in rows_of(m["value"]):
            s = signal(r)
            if s is not None:
                h, st, c, start, end, acc, conv, demand, supply, sp, sa = s
                want[(m["msg_id"], i)] = (h, st, c, start, end, acc, conv, demand, supply, sp, sa)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == v, (k, got[k], v)


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_signals_match_sql(spark, request, where):
    from tests.helpers import compare_sql
    tables = request.getfixturevalue(where)
    compare_sql(q.envelope_signals(spark, tables), tables, q.ENVELOPE_SIGNALS_SQL,
                ["msg_id", "position"], tol=1e-12)
