"""Compact columns for shuffles of many small integers: one row holds a whole array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def pack_sorted(ids: np.ndarray) -> bytes:
    """Ascending int64 values as the first one and the steps between them."""
    steps = np.diff(ids)
    width = next(w for w in (1, 2, 4, 8) if w == 8 or not len(steps) or steps.max() < 1 << 8 * w)
    return bytes([width]) + ids[:1].tobytes() + steps.astype(f"u{width}").tobytes()


def unpack_sorted(raw: bytes) -> np.ndarray:
    first = np.frombuffer(raw, np.int64, 1 if len(raw) > 1 else 0, 1)
    steps = np.frombuffer(raw, f"u{raw[0]}", -1, 9) if len(raw) > 9 else np.zeros(0, np.int64)
    return np.cumsum(np.concatenate([first, steps.astype(np.int64)]))


def ranges(spark: SparkSession, per_partition: int = 4) -> int:
    """Number of hash ranges to deal packed arrays to.  It follows the number of shuffle
    partitions, which users size by their data, so that a range stays small."""
    return per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))


def range_bounds(hashes: np.ndarray, n: int) -> np.ndarray:
    """Where each of ``n`` equal ranges of the hash space begins in sorted hashes."""
    edges = np.array([(i << 64) // n for i in range(n)], np.uint64)
    return np.append(np.searchsorted(hashes, edges), len(hashes))


def joined(column: pa.ChunkedArray, read) -> np.ndarray:
    return np.concatenate([read(x) for x in column.to_pylist()])
