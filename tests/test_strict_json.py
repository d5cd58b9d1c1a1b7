"""Decoding takes whole JSON documents only and keeps values as they were written."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from hexcast.operators import tasks as tk
from hexcast.operators.envelopes import envelopes_to_rows
from hexcast.sources.files import read_task_file
from hexcast.session import use_utc

# Made-up payloads; some are broken on purpose.
TASK = {"hexagon": 612345678901234567, "service_type": 1,
        "period": {"from": "2024-01-01T00:00:00,5", "to": "2024-01-01T00:07:30Z"}}


def _decoded(spark, bodies):
    use_utc(spark)
    rows = tk.task_decode(spark.createDataFrame(list(enumerate(bodies)), "msg_id long, body string")).collect()
    return [row for _, row in sorted((row.msg_id, row) for row in rows)]


def test_tasks_need_one_whole_object(spark):
    good, text = json.dumps(TASK), json.dumps(TASK | {"period": json.dumps(TASK["period"])})
    bad = [good + " junk", good + "] junk", good + "} junk", good + ", 1", f"[{good}]", json.dumps(good), text, "", None]
    rows = _decoded(spark, [good, f" {good}\n", *bad])
    assert [row.valid for row in rows] == [True, True] + [False] * len(bad)
    assert rows[0].period_start == dt.datetime(2024, 1, 1, 0, 0, 0, 500_000)


def test_null_weights_stay_null(spark):
    null, wrong = ({"expansion_weight": {"pc_weight": value}} for value in (None, "x"))
    rows = _decoded(spark, [json.dumps(TASK | null), json.dumps(TASK | wrong)])
    assert [(row.valid, row.pc_weight, row.ar_weight) for row in rows] == [(True, None, 1.0), (False, None, None)]


def test_rows_keep_numbers_as_written(spark):
    value = ('{"rows": [{"a": 0.10, "b": 1e2, "c": 12345678901234567890.5, "d": "x 5, \\"6", "e": [1.0, {"z": -0}],'
             ' "f": null, "g": true, "h": "{1}"}, "{\\"a\\":1}", 5, null, {}]}')
    messages = spark.createDataFrame([(1, value), (2, value + " junk"), (3, '{"rows": [{"a": 01}]}'), (4, '{"rows": {}}')],
                                     "msg_id long, value string")
    rows = sorted((row.msg_id, row.position, row.row) for row in envelopes_to_rows(messages).collect())
    assert rows == [(1, 0, {"a": "0.10", "b": "1e2", "c": "12345678901234567890.5", "d": 'x 5, "6',
                            "e": '[1.0,{"z":-0}]', "f": None, "g": "true", "h": "{1}"}), (1, 4, {})]


def test_task_file_rejects_text_elements(spark, scratch):
    for name, items in (("good", [TASK, TASK]), ("bad", [TASK, json.dumps(TASK)])):
        with open(f"{scratch}/{name}.json", "w", encoding="utf-8") as out:
            json.dump(items, out)
    assert [row.position for row in read_task_file(spark, f"{scratch}/good.json").collect()] == [0, 1]
    with pytest.raises(ValueError):
        read_task_file(spark, f"{scratch}/bad.json")


def test_long_periods_use_few_bins(spark):
    start = dt.datetime(2024, 1, 1)
    spans = [dt.timedelta(seconds=1), dt.timedelta(seconds=450), dt.timedelta(days=1), dt.timedelta(days=365),
             dt.timedelta(days=365 * 900), dt.timedelta(0)]
    tasks = spark.createDataFrame([(i, 7, 1, start, start + span) for i, span in enumerate(spans)],
                                  "msg_id long, hexagon long, service_type int, period_start timestamp, period_end timestamp")
    sizes = [row.n for row in tasks.select("msg_id", F.size(tk._bins(F.col("period_start"), F.col("period_end"))).alias("n"))
             .orderBy("msg_id").collect()]
    assert sizes.pop() is None and 1 <= min(sizes) and max(sizes) <= 17

    times = [start + dt.timedelta(hours=h) for h in range(0, 24 * 400, 5)]
    members = spark.createDataFrame([(7, 1, "requests", f"m{i}", t) for i, t in enumerate(times)] * 2,
                                    "hexagon long, service int, kind string, member string, event_time timestamp")
    catalog = spark.createDataFrame([(1, 1)], "service_type int, service_category int")
    got = {row.msg_id: row.requests for row in tk.task_counter_join(tasks, members, catalog).collect()}
    assert got == {i: sum(start <= t < start + span for t in times) for i, span in enumerate(spans)}
