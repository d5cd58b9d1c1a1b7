"""File sources: a folder of pricing-log CSV files, a per-series Parquet store, a task file."""

from __future__ import annotations

import csv
import functools
import io

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.periods import parse_time
from ..operators.tasks import TASK_COLUMNS, decode_payloads
from ..schemas import SNAPSHOT_COLUMNS, SNAPSHOTS, SURGE_LOG
from ..session import use_utc
from .jsonarray import array_elements

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "mode": "FAILFAST"}
#: A quoted field with its end, and the start of one.
_QUOTED_FIELD = r'(^|,)"[^"]*+(?:""[^"]*+)*+"'
_QUOTED_START = r'(?:^|,)"'


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Files in ``folder`` matching a glob ``pattern``, in name order."""
    fs, _ = _fs(spark, folder)
    jvm = spark.sparkContext._jvm
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}")) or []
    return sorted((s.getPath().toString() for s in statuses if s.isFile()),
                  key=lambda p: p.rsplit("/", 1)[-1])


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The header line of a CSV file (only its first line is read)."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        line = reader.readLine() or ""
    finally:
        reader.close()
    return next(csv.reader(io.StringIO(line)), [])


def _typed(name: str, dtype: T.DataType) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(dtype, T.TimestampType):
        return parse_time(c)
    if isinstance(dtype, T.StringType):
        return F.when(c != "", c)
    if isinstance(dtype, T.DateType):
        return F.try_to_date(c)
    return F.trim(c).try_cast(dtype)


def files_with_line_breaks(spark: SparkSession, paths: list[str]) -> set[str]:
    """Names of the CSV files in which a quoted field goes on after the end of its line."""
    quoted = spark.read.text(paths).select("value", F.col("_metadata.file_name").alias("name")).where(F.contains("value", F.lit('"')))
    still_open = F.regexp_replace("value", _QUOTED_FIELD, "$1").rlike(_QUOTED_START)
    return {row.name for row in quoted.where(still_open).select("name").distinct().collect()}


def scan_log_csv(spark: SparkSession, folder: str, schema: T.StructType = SURGE_LOG) -> DataFrame:
    """Every ``*.csv`` in ``folder`` (name order), bound to columns by header name.

    Files are grouped by header, each group is one CSV read with all-string columns in that
    header's order, values are typed by name (times to UTC, empty text to null), and the groups
    are unioned by name with absent columns as null.  No CSV file is an error.

    Large files are read by many tasks.  Only a file with line breaks inside quoted fields is read by
    one, since a line's end doesn't tell there whether a record ends.
    """
    use_utc(spark)
    files = list_files(spark, folder, "*.csv")
    if not files:
        raise FileNotFoundError(f"no CSV files in {folder}")
    groups: dict[tuple, list[str]] = {}
    for f in files:
        groups.setdefault(tuple(read_header(spark, f)), []).append(f)
    types = {f.name: f.dataType for f in schema.fields}
    whole = files_with_line_breaks(spark, files)
    by_reading: dict[tuple, list[str]] = {}
    for header, paths in groups.items():
        for path in paths:
            by_reading.setdefault((header, path.rsplit("/", 1)[-1] in whole), []).append(path)
    parts = []
    for (header, multi_line), paths in by_reading.items():
        raw = T.StructType([T.StructField(h, T.StringType()) for h in header])
        df = spark.read.options(**CSV_OPTIONS, multiLine=multi_line).schema(raw).csv(paths)
        parts.append(df.select(*[_typed(h, types[h]).alias(h) for h in header if h in types]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) if f.name in out.columns
                        else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


SERIES_FILE = r"^(-?[0-9]+)_(-?[0-9]+)\.parquet$"


def scan_series_files(spark: SparkSession, folder: str) -> DataFrame:
    """A store kept as one Parquet file per series, ``{hexagon}_{service_type}.parquet``, in any
    sub-folder.  The key comes from the file name (split at its last underscore); other names
    are skipped; columns absent from a file read as null.  No series file is an error."""
    use_utc(spark)
    df = (spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true")
          .parquet(folder))
    name = F.col("_metadata.file_name")
    keyed = df.select("*", F.regexp_extract(name, SERIES_FILE, 1).alias("_h"),
                      F.regexp_extract(name, SERIES_FILE, 2).alias("_s"),
                      name.rlike(SERIES_FILE).alias("_ok"))
    rows = keyed.where("_ok")
    if not rows.select("_ok").take(1):
        raise FileNotFoundError(f"no series files in {folder}")
    types = {f.name: f.dataType for f in SNAPSHOTS.fields}
    cols = []
    for c in SNAPSHOT_COLUMNS:
        if c == "hexagon":
            cols.append(F.col("_h").try_cast("bigint").alias(c))
        elif c == "service_type":
            cols.append(F.col("_s").try_cast("int").alias(c))
        elif c in df.columns:
            cols.append(F.col(c).cast(types[c]).alias(c))
        else:
            cols.append(F.lit(None).cast(types[c]).alias(c))
    return rows.select(*cols)


def read_task_file(spark: SparkSession, path: str) -> DataFrame:
    """A task file: one JSON array of task payloads, decoded in file order (position from 0).

    Any element that fails to decode, or a file that is not a JSON array, fails the load.
    A large file is read by many tasks, however its lines are broken.  In a folder, each file is an array of its own.
    """
    use_utc(spark)
    fs, place = _fs(spark, path)
    paths = list_files(spark, path, "[^._]*") if fs.exists(place) and fs.isDirectory(place) else [path]
    tasks = [_read_task_array(spark, p) for p in paths]
    if not tasks:
        raise ValueError(f"no task file in {path}")
    return functools.reduce(DataFrame.unionByName, tasks)


def _read_task_array(spark: SparkSession, path: str) -> DataFrame:
    elements = array_elements(spark, path)
    if elements is None:
        raise ValueError(f"task file is not a JSON array: {path}")
    inner, edges = elements
    decoded = decode_payloads(inner).unionByName(decode_payloads(edges)).checkpoint(eager=True)
    bad = decoded.where(~F.col("valid")).select("position").take(1)
    if bad:
        raise ValueError(f"task at position {bad[0].position} of {path} does not decode")
    return decoded.select("position", *TASK_COLUMNS).orderBy("position")
