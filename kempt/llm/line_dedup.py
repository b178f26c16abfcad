"""Removal of lines that many documents share, such as menus, banners and footers.

1. Every line that isn't blank writes one row: a hash of its key, its document and its position.
2. The rows are range-partitioned by hash and document and sorted by hash, document and position.
   A range may end within a hash, so the rows of a very common line lie in many tasks.
3. Each task streams over its rows and holds those of a hash only until enough documents have come
   by.  Only the first and the last hash of a task can go on in another one; their counts are
   added up afterwards.
4. The lines to drop become one compressed bitmap for each document.  Texts are only touched again
   by the caller who wants them rewritten.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kempt.session import materialize

BLANKS = b" \t\n\x0b\x0c\r"
#: Lines written at once.
ROWS = 100_000
#: Two halves of the key's hash, the document (``_document``) and the place of the line in it.
LINE = ["high", "low", "doc_id", "version", "line"]


def _document() -> list[Column]:
    """What tells documents apart, also where ids are missing or repeated with another text."""
    return [F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc_id"), F.hash("text").alias("version")]


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digests, places, ids = [], [], []

    def rows() -> pa.RecordBatch:
        halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
        columns = [pa.array(halves[:, 0]), pa.array(halves[:, 1]), *(pa.array(c, t) for c, t in zip(zip(*ids, strict=True), (pa.int64(), pa.int32()), strict=True)), pa.array(places, pa.int32())]
        for kept in (digests, places, ids):
            kept.clear()
        return pa.RecordBatch.from_arrays(columns, LINE)

    for batch in batches:
        documents = zip(batch.column("doc_id").to_pylist(), batch.column("version").to_pylist(), strict=True)
        for document, text in zip(documents, batch.column("text").cast(pa.large_binary()), strict=True):
            for i, line in enumerate((text.as_py() or b"").lower().split(b"\n")):  # bytes: only A-Z change
                if key := line.strip(BLANKS):
                    digests.append(blake2b(key, digest_size=16).digest())
                    places.append(i)
                    ids.append(document)
                    if len(places) == ROWS:
                        yield rows()
    if places:
        yield rows()


def _common(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Lines of sorted rows whose key ``least`` documents have, with ``docs`` 0.

    The first and the last key of the task also give a row without a line, where ``docs`` is the
    number of documents here (``least`` at most).  If these are too few, their lines have ``docs`` -1.
    """
    last = np.zeros((0, len(LINE)), np.int64)  # the row before
    held: list[np.ndarray] = []  # rows of its key, while too few documents have had that
    count, at_edge = 0, True  # documents with that key so far; whether it is the task's first

    def give(rows: np.ndarray, docs: int) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32())
        columns = [pa.array(c, kind) for c, kind in zip(rows.T, kinds, strict=True)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(rows), docs), pa.int32())], [*LINE, "docs"])

    def edge(row: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield give(np.array([[*row[:2], 0, 0, -1]]), min(count, least))
        if held:
            yield give(np.concatenate(held), -1)

    for batch in batches:
        rows = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns], 1)
        if not len(rows):
            continue
        changed = np.concatenate([last, rows])
        changed = np.concatenate([np.full((1 - len(last), len(LINE)), True), changed[1:] != changed[:-1]])
        if changed[0, :2].any():  # the key before has ended
            if at_edge and len(last):
                yield from edge(last[0])
                at_edge = False
            held, count = [], 0
        starts = np.append(0, np.flatnonzero(changed[1:, :2].any(1)) + 1)
        docs = np.add.reduceat(changed[:, :4].any(1).astype(np.int64), starts)
        docs[0] += count
        if docs[0] >= least and held:
            yield give(np.concatenate(held), 0)
            held = []
        drop = np.repeat(docs >= least, np.diff(np.append(starts, len(rows))))
        if drop.any():
            yield give(rows[drop], 0)
        if len(starts) > 1:
            if at_edge:
                count = int(docs[0])
                if count < least:
                    held.append(rows[: starts[1]])
                yield from edge(rows[0])
                at_edge = False
            held = []
        count, last = int(docs[-1]), rows[-1:]
        if count < least:
            held.append(rows[starts[-1] :])
    if len(last):
        yield from edge(last[0])


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for lines in batch.column("lines"):
            places = lines.values.to_numpy()
            keep = np.ones(places.max() // 8 * 8 + 8, bool)
            keep[places] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("version"), pa.array(maps, pa.binary())], ["doc_id", "version", "keep"])


def keep_bitmaps(docs: DataFrame, documents: int = 10) -> DataFrame:
    """Which lines each document keeps if those found in ``documents`` or more are dropped everywhere.

    ``docs``: doc_id (long) and text; other columns are ignored.  Lines end at a line break and are equal
    if they are without white space around them and with A-Z in small letters; blank lines always
    stay.  Returns doc_id (the smallest long for null), version (a hash of the text) and keep for every
    document that loses a line: a zlib-compressed bitmap, first line first, with ones for lines that
    stay.  It covers the last dropped line at least; those after its end stay.  Repeated rows count as
    one document.  Null and empty texts have one empty line.
    """
    lines = docs.select(*_document(), "text").mapInArrow(_hashed, "high long, low long, doc_id long, version int, line int")
    dealt = lines.repartitionByRange(*LINE[:4]).sortWithinPartitions(*LINE)
    found = materialize(dealt.mapInArrow(partial(_common, least=documents), "high long, low long, doc_id long, version int, line int, docs int"))
    across = found.where("line < 0").groupBy("high", "low").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= documents)
    open_lines = found.where("docs < 0").join(across.select("high", "low"), ["high", "low"], "left_semi")
    dropped = found.where("line >= 0 AND docs = 0").unionByName(open_lines)
    by_document = dropped.groupBy("doc_id", "version").agg(F.collect_set("line").alias("lines"))
    return by_document.mapInArrow(_bitmaps, "doc_id long, version int, keep binary")


def _rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, before, dropped = [], [], []
        for text, keep in zip(batch.column("text").cast(pa.large_binary()), batch.column("keep"), strict=True):
            lines = (text.as_py() or b"").split(b"\n")
            before.append(len(lines))
            if keep.is_valid:
                stay = np.unpackbits(np.frombuffer(zlib.decompress(keep.as_py()), np.uint8))[: len(lines)]
                lines = [line for i, line in enumerate(lines) if i >= len(stay) or stay[i]]
            dropped.append(before[-1] - len(lines))
            texts.append(b"\n".join(lines))
        columns = [batch.column("id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(before, pa.int64()), pa.array(dropped, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_lines", "n_dropped"])


def without_common_lines(docs: DataFrame, documents: int = 10) -> DataFrame:
    """Every row of ``docs`` as doc_id, text without its common lines (see ``keep_bitmaps``), n_lines
    before and n_dropped.  A text that loses all lines, or was null, is empty."""
    rows = docs.select(F.col("doc_id").alias("id"), *_document(), "text")
    both = rows.join(keep_bitmaps(docs, documents), ["doc_id", "version"], "left").select("id", "text", "keep")
    return both.mapInArrow(_rewritten, "doc_id long, text string, n_lines long, n_dropped long")
