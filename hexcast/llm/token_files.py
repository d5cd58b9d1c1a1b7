"""Token ids of a corpus as binary files in document order, and their reader.

A range partition of the documents becomes one file.  A file is a row of segments of bounded size,
so that neither side holds more than one segment.  A segment is its length, the document ids, the
token counts and the ids in ``packed_ids`` blocks.  The manifest, written when all tasks have ended,
names the files that count: a task that runs again writes another file and leaves no half-read one.
"""

from __future__ import annotations

import struct
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .encoding import encoder
from .packed_ids import pack, unpack
from .words import batches_of, text_rows

#: A segment closes once it holds this many ids.
SEGMENT_IDS = 1 << 18
_MAGIC = b"TOKENS01"
_NO_ID = -(1 << 63)
_MANIFEST = pa.schema([("part", pa.int32()), ("file", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())])
_DIGEST = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _write_segment(out, docs: list[int | None], parts: list[bytes]) -> None:
    ids = np.frombuffer(b"".join(parts), "<u4")
    names = np.array([_NO_ID if doc is None else doc for doc in docs], "<i8").tobytes()
    counts = np.array([len(part) // 4 for part in parts], "<u4").tobytes()
    body = names + counts + pack(ids)
    out.write(struct.pack("<QQ", len(body), len(docs)) + body)


def read_segments(path: str):
    """Yields (document ids, token counts, all ids) for each segment of a file."""
    store, name = _open(path)
    with store.open_input_stream(name) as file:
        if file.read(8) != _MAGIC:
            raise ValueError(f"{path} is not a token file")
        while head := file.read(16):
            size, docs = struct.unpack("<QQ", head)
            body = file.read(size)
            yield (np.frombuffer(body, "<i8", docs), np.frombuffer(body, "<u4", docs, 8 * docs),
                   unpack(body[12 * docs:]))


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Writes every text's ids and ``end_id`` to files under ``folder``; returns the manifest.

    Documents lie in ascending ``doc_id`` order (null ids first, equal ids by text) through the
    files in ``part`` order.  A null text is empty: the end id alone.  ``folder`` must be reachable
    from all executors.  No documents give an empty manifest.
    """
    run = uuid.uuid4().hex[:8]

    def write(batches):
        encode = encoder(tokenizer).encode
        end = int(end_id).to_bytes(4, "little")
        task = TaskContext.get()
        part = task.partitionId()
        path = f"{folder}/ids-{part:06d}-{run}-{task.taskAttemptId()}.tokens"
        names, parts, size, n_docs, n_tokens, out = [], [], 0, 0, 0, None
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), text_rows(batch), strict=True):
                if out is None:
                    store, name = _open(path)
                    store.create_dir(name.rpartition("/")[0], recursive=True)
                    out = store.open_output_stream(name)
                    out.write(_MAGIC)
                ids = encode(text.decode("utf-8")) + end
                names.append(doc)
                parts.append(ids)
                size += len(ids) // 4
                n_docs += 1
                if size >= SEGMENT_IDS:
                    _write_segment(out, names, parts)
                    names, parts, n_tokens, size = [], [], n_tokens + size, 0
        if out is not None:
            if names:
                _write_segment(out, names, parts)
            out.close()
            yield from batches_of(_MANIFEST, [{"part": [part], "file": [path], "n_docs": [n_docs],
                                               "n_tokens": [n_tokens + size]}])

    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select("doc_id", "text").repartitionByRange(n, "doc_id")
               .sortWithinPartitions("doc_id", "text"))
    manifest = ordered.mapInArrow(write, "part int, file string, n_docs long, n_tokens long")
    manifest.write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document from the files: doc_id, start (ids of all documents before it),
    n_tokens and the unsigned crc32 of its ids as little-endian unsigned 32-bit integers."""
    # One manifest row per file: as many as there were partitions, whatever the corpus holds.
    files = spark.read.parquet(f"{folder}/manifest").orderBy("part").collect()
    starts = np.cumsum([0, *(row.n_tokens for row in files)]).tolist()
    table = spark.createDataFrame([(row.file, start) for row, start in zip(files, starts)],
                                  "file string, start long")

    def read(batches):
        for batch in batches:
            for path, start in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                for names, counts, ids in read_segments(path):
                    data, ends = memoryview(ids.astype("<u4").tobytes()), np.cumsum(counts, dtype=np.int64)
                    begins = ends - counts
                    yield from batches_of(_DIGEST, [{
                        "doc_id": [None if name == _NO_ID else name for name in names.tolist()],
                        "start": start + begins, "n_tokens": counts.astype(np.int64),
                        "ids_crc32": [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(begins, ends)]}])
                    start += len(ids)

    return (table.repartition(max(1, len(files)), F.monotonically_increasing_id())
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
