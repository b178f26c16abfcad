"""Arrow text columns as byte arrays, and vectorised 64-bit hashes of their words and n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; the working arrays take about a hundred times as much.
CHUNK_BYTES = 1 << 20
U64 = np.uint64
_BASE = U64(0x9E3779B97F4A7C13)
_BASE_INVERSE = U64(pow(0x9E3779B97F4A7C13, -1, 1 << 64))
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and the offset of each text (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    off = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[off[0] : off[-1]], off - off[0]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``limit`` bytes: first row, bytes, offsets."""
    data, off = utf8(column)
    row = 0
    while row < len(off) - 1:
        end = max(row + 1, int(np.searchsorted(off, off[row] + limit, "right")) - 1)
        yield row, data[off[row] : off[end]], off[row : end + 1] - off[row]
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each span, from one running polynomial sum."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(_BASE_INVERSE, len(data) + 1)[starts])


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position on."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=total[1:])
    return mix((total[size:] - total[:-size]) * powers(_BASE_INVERSE, len(data) - size + 1))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Bytes of words that end at ASCII white space, and of words of letters, digits and all of non-ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False
ALPHANUMERIC = np.array([chr(i).isalnum() or i > 127 for i in range(256)])


def word_hashes(data: np.ndarray, off: np.ndarray, word_bytes: np.ndarray = NOT_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words (runs of ``word_bytes``, A-Z lower-cased) of all texts end to end, and
    the index of each text's first word."""
    inside = word_bytes[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[off] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return span_hashes(_LOWER[data], starts, ends), np.searchsorted(starts, off)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row's sorted distinct hashes of ``width`` consecutive words; a shorter text counts as
    one shingle, a text without words has none."""
    weights = mix(np.arange(1, width + 1, dtype=np.uint64)) | U64(1)
    for row, data, off in chunks(column):
        words, first = word_hashes(data, off)
        n = max(0, len(words) - width + 1)
        rolled = np.zeros(n, np.uint64)
        for i, w in enumerate(weights):
            rolled += words[i : i + n] * w
        rolled = mix(rolled)
        for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
            if b - a >= width:
                yield row + i, np.unique(rolled[a : b - width + 1])
            elif b > a:
                yield row + i, mix((words[a:b] * weights[: b - a]).sum(keepdims=True, dtype=np.uint64) + U64(b - a))
            else:
                yield row + i, np.zeros(0, np.uint64)
