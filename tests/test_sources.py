"""File sources on small inputs built here (all rows are made up for the tests)."""

import datetime as dt
import gzip
import json
import math
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hexcast.sources import files, jsonarray

UTC = dt.timezone.utc


def _write(path, text):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_folder_binds_by_header_name(spark, scratch):
    folder = os.path.join(scratch, "csv")
    os.makedirs(folder)
    _write(os.path.join(folder, "2026-03-02.csv"),
           'seq,from,hex_id,surge_percent,reason,clickhouse_time\n'
           '1,2026-03-02T00:00:00+00:00,613402885517221887,1.5,"a, ""quoted""\nreason",2026-03-02T00:00:01.5+00:00\n'
           '2,2026-03-02T00:07:30+00:00,,NaN,,2026-03-02T03:37:30+03:30\n')
    _write(os.path.join(folder, "2026-03-03.csv"),
           'clickhouse_time,reason,seq,service_type\n'
           '2026-03-03T00:00:00Z,  padded  ,3,2\n')
    _write(os.path.join(folder, "notes.txt"), "not a csv")
    rows = {r.seq: r for r in files.scan_log_csv(spark, folder).collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1].hex_id == 613402885517221887 and rows[1].surge_percent == 1.5
    assert rows[1].reason == 'a, "quoted"\nreason'
    assert rows[1].clickhouse_time == dt.datetime(2026, 3, 2, 0, 0, 1, 500000)
    assert rows[2].hex_id is None and math.isnan(rows[2].surge_percent) and rows[2].reason is None
    assert rows[2].clickhouse_time == dt.datetime(2026, 3, 2, 0, 7, 30)
    assert rows[3].reason == "  padded  " and rows[3].service_type == 2 and rows[3]["from"] is None
    assert len(files.scan_log_csv(spark, folder).columns) == 22


def test_large_csv_file_is_read_by_many_tasks(spark, scratch):
    """Quoted commas and quotes don't hinder it; a line break in a quoted field still stays in its row."""
    lines = [f'{i},"a, ""b"" {i}"\n' for i in range(20_000)]
    _write(os.path.join(scratch, "large.csv"), "seq,reason\n" + "".join(lines))
    _write(os.path.join(scratch, "broken.csv"), 'seq,reason\n-1,"one\ntwo, ""three"",\nfour"\n-2,5" pipe\n')
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        df = files.scan_log_csv(spark, scratch)
        assert df.where("seq >= 0").rdd.getNumPartitions() > 5
        rows = {r.seq: r.reason for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert rows == {i: f'a, "b" {i}' for i in range(20_000)} | {-1: 'one\ntwo, "three",\nfour', -2: '5" pipe'}


def test_csv_folder_without_files_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        files.scan_log_csv(spark, scratch)


def test_series_files(spark, scratch):
    folder = os.path.join(scratch, "series")
    os.makedirs(os.path.join(folder, "old"))
    t0 = dt.datetime(2026, 3, 2, tzinfo=UTC)
    full = pa.table({"city_id": pa.array([1], pa.int32()), "period_start": [t0],
                     "period_end": [t0 + dt.timedelta(seconds=450)], "demand_signal": [3.0],
                     "price_conversion": [0.5]})
    legacy = pa.table({"period_start": [t0 - dt.timedelta(seconds=450)], "demand_signal": [1.0]})
    pq.write_table(full, os.path.join(folder, "613402885517221887_1.parquet"), coerce_timestamps="us")
    pq.write_table(legacy, os.path.join(folder, "old", "613402885517221887_1.parquet"), coerce_timestamps="us")
    pq.write_table(pa.table({"x": [1]}), os.path.join(folder, "notes.parquet"))
    pq.write_table(pa.table({"x": [1]}), os.path.join(folder, "a_b_c.parquet"))
    got = sorted(files.scan_series_files(spark, folder).collect(), key=lambda r: r.period_start)
    assert [(r.hexagon, r.service_type, r.demand_signal, r.price_conversion) for r in got] == [
        (613402885517221887, 1, 1.0, None), (613402885517221887, 1, 3.0, 0.5)]


def test_task_file_in_order(spark, scratch):
    path = os.path.join(scratch, "tasks.json")
    bodies = [{"hexagon": 7, "service_type": 1, "period": {"from": "2026-03-02T00:00:00Z",
                                                           "to": "2026-03-02T00:07:30Z"}},
              {"hexagon": " 8 ", "service_type": "2", "city_id": 3,
               "period": {"from": "2026-03-02T03:30:00+03:30", "to": "2026-03-02T03:37:30+03:30",
                          "collect_duration": "2026-03-02T03:35:30+03:30"},
               "expansion_weight": {"pc_weight": 1.5}}]
    _write(path, json.dumps(bodies))
    got = files.read_task_file(spark, path).orderBy("position").collect()
    assert [(r.position, r.hexagon, r.service_type, r.city_id) for r in got] == [(0, 7, 1, 0), (1, 8, 2, 3)]
    assert got[1].period_start == dt.datetime(2026, 3, 2, 0, 0)
    assert got[1].collect_end == dt.datetime(2026, 3, 2, 0, 5, 30)
    assert (got[0].collect_end, got[1].pc_weight, got[1].ar_weight) == (dt.datetime(2026, 3, 2, 0, 7, 30), 1.5, 1.0)


@pytest.mark.parametrize("indent", [None, 2])
def test_large_task_file_is_read_by_many_tasks(spark, scratch, indent):
    path = os.path.join(scratch, "tasks.json")
    # Made-up payloads whose notes look like the array's own marks.
    notes = ["", "}, {", '"}]', "\\", '\\"{[', "é}\n", "]" * 90]
    period = {"from": "2026-03-02T00:00:00Z", "to": "2026-03-02T00:07:30Z"}
    tasks = [{"hexagon": i, "service_type": 1, "note": notes[i % 7], "period": period, "more": [{}, [i]]} for i in range(60)]
    text = json.dumps(tasks, indent=indent, ensure_ascii=False)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "997")
    try:
        _write(path, text)
        assert jsonarray._pieces(spark, path, False).rdd.getNumPartitions() > 5
        got = files.read_task_file(spark, path).orderBy("position").collect()
        assert [(r.position, r.hexagon) for r in got] == [(i, i) for i in range(60)]
        for broken in (text + "}", text + "]", text[:-1], text[1:], text.replace("}, {", "} {", 1) if indent is None else text + "x"):
            _write(path, broken)
            with pytest.raises(ValueError):
                files.read_task_file(spark, path)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_small_and_packed_task_files(spark, scratch):
    task = '{"hexagon": 1, "service_type": 1, "period": {"from": "2026-03-02T00:00:00Z", "to": "2026-03-02T00:07:30Z"}}'
    for name, text, rows in (("none", " [ ]\n", 0), ("one", f"[{task}]", 1), ("two", f"\n[{task}\n,{task}] ", 2)):
        _write(os.path.join(scratch, name), text)
        with gzip.open(os.path.join(scratch, f"{name}.gz"), "wt") as out:
            out.write(text)
        for path in (name, f"{name}.gz"):
            assert files.read_task_file(spark, os.path.join(scratch, path)).count() == rows
    for text in ("", "[", "{}", f"[{task},]", f"[{task}] 1", f"[1, {task}]", f"[{task}, null]", f"{task}", f"[[{task}]]"):
        _write(os.path.join(scratch, "bad"), text)
        with pytest.raises(ValueError):
            files.read_task_file(spark, os.path.join(scratch, "bad"))
