"""Arrays of keyed items dealt out to tasks in compact rows.

Counting tens of millions of short items a gigabyte costs most in rows of their
own. So each task sorts its items by a 64-bit key and writes one row for each
range of keys; bytes of equal weight stand together, which compresses well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HALF = np.uint64(32)


def packed(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b""


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deal(keys: np.ndarray, columns: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """Rows (part, keys, one binary for each column), one for each range of
    keys that has items, with keys as steps from the one before."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    part = (keys >> _HALF) * np.uint64(parts) >> _HALF
    cuts = np.concatenate(([0], np.flatnonzero(np.diff(part)) + 1, [len(keys)])) if len(keys) else np.zeros(1, np.int64)
    ranges = list(zip(cuts[:-1], cuts[1:], strict=True))
    rows = [pa.array([int(part[a]) for a, _ in ranges], pa.int32()), pa.array([packed(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in ranges], pa.binary())]
    for column in (c[order] for c in columns):
        rows.append(pa.array([packed(column[a:b]) for a, b in ranges], pa.binary()))
    return pa.RecordBatch.from_arrays(rows, ["part", "keys", *(f"c{i}" for i in range(len(columns)))])


def dealt_schema(columns: int) -> str:
    return "part int, keys binary" + "".join(f", c{i} binary" for i in range(columns))


def gathered(rows: DataFrame, parts: int) -> DataFrame:
    """Rows of ``deal`` with each range of keys in a task of its own."""
    return rows.repartitionById(parts, F.col("part"))


def received(batches: Iterator[pa.RecordBatch], kinds: list[type]) -> tuple[np.ndarray, ...]:
    """Keys and columns of all items that a task was dealt."""
    found: list[list[np.ndarray]] = [[np.zeros(0, kind)] for kind in (np.uint64, *kinds)]
    for batch in batches:
        for i, (to, kind) in enumerate(zip(found, (np.uint64, *kinds), strict=True)):
            new = [unpacked(x.as_buffer(), kind) for x in batch.column(i + 1)]
            to += [np.cumsum(x, dtype=np.uint64) for x in new] if i == 0 else new
    return tuple(np.concatenate(x) for x in found)
