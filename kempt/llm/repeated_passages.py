"""Removal of passages that an earlier document has too, found in sorted suffixes.

A passage is any 50 bytes.  The suffixes of a whole corpus don't fit one machine, so passages are first
brought together that may be equal:

1. In each 50 bytes the 20 with the smallest hash are an anchor.  Equal passages have equal anchors.
   Anchors are dealt to hash ranges; those of one document only are done with.
2. The text around each other anchor, as far as the passages that have it reach, is dealt out by the anchor.
3. Each range sorts the suffixes of its texts (``suffixes``).  Neighbours with a common prefix of 50
   bytes are equal passages.  All but those of the smallest doc_id are marked.
4. The marks return to their documents.

Documents are handled in buckets by id.  Copies within a task are combined before they are dealt
out, so that a very common passage arrives once from each bucket.  The number of buckets and ranges follows the
bytes of text alone, so that each has the same amount of work in a corpus of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kempt.llm.hashing import U64, chunks, gram_hashes, mix, span_hashes
from kempt.llm.packed import joined, pack_sorted, range_bounds, unpack_sorted
from kempt.llm.suffixes import share_prefix, suffix_array, words_at

PASSAGE = 50
ANCHOR = 20
#: Bytes of text sorted at once.
SORTED_BYTES = 1 << 19
#: Bytes of text in a bucket of documents or a range of anchors, and the fewest of both.
RANGE_BYTES = 1 << 24
RANGES = 64
#: Anchors combined at once in a task.
FLUSH = 1 << 20
#: Passages whose text is dealt out as one, so that its length fits a byte.
PASSAGES = 200
_REACH = PASSAGE - ANCHOR  # bytes of a passage that may stand before its anchor
_DEALT = "part int, docs binary, keys binary, starts binary, sizes binary, texts binary"
_NAMES = ["part", "docs", "keys", "starts", "sizes", "texts"]


def _slide(x: np.ndarray, pick) -> np.ndarray:
    """``pick`` of each ``_REACH + 1`` consecutive values."""
    width, out = 1, x
    while 2 * width <= _REACH + 1:
        out = pick(out[:-width], out[width:])
        width *= 2
    rest = _REACH + 1 - width
    return pick(out[: len(out) - rest], out[rest:]) if rest else out


def anchors(data: np.ndarray, off: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the text of neighbouring passages with the same anchor starts and ends, and the anchors' hashes.

    Every passage of the texts lies in just one of these stretches.
    """
    if len(data) < PASSAGE:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    least = _slide(gram_hashes(data, ANCHOR) | U64(1), np.minimum)  # of each passage
    for end in off[1:-1]:
        least[max(0, end - PASSAGE + 1) : end] = 0  # would cross into the next text
    first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
    count = np.diff(np.append(first, len(least)))
    first, count = first[least[first] > 0], count[least[first] > 0]
    parts = -(-count // PASSAGES)
    start = np.repeat(first, parts) + PASSAGES * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    end = np.minimum(start + PASSAGES, np.repeat(first + count, parts)) + PASSAGE - 1
    return start, end, mix(least[start])  # as the smallest ones, their own hashes crowd the lower ranges


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int32(), *[pa.binary()] * 5]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kinds[i]) for i in range(6)], _NAMES)


def _dealt_anchors(value: np.ndarray, doc: np.ndarray, n_ranges: int) -> pa.RecordBatch:
    """Each anchor once (these rows have starts), and those that several of the documents have as
    found already; they go to any range, which passes them on."""
    order = np.lexsort((doc, value))
    value, doc = value[order], doc[order]
    fresh = np.append(True, (value[1:] != value[:-1]) | (doc[1:] != doc[:-1]))[: len(value)]
    value, doc = value[fresh], doc[fresh]
    again = np.append(False, value[1:] == value[:-1])[: len(value)]
    several = again | np.append(again[1:], False)[: len(value)]
    rows = []
    if several.any():
        by_doc = np.argsort(doc[several], kind="stable")
        rows.append((int(value.sum(dtype=np.uint64) % U64(n_ranges)), pack_sorted(doc[several][by_doc]), value[several][by_doc].astype("u4").tobytes(), None, None, None))
    value, doc = value[~again], doc[~again]
    bound = range_bounds(value, n_ranges)
    for part, (a, b) in enumerate(zip(bound[:-1], bound[1:], strict=True)):
        if a < b:
            by_doc = np.argsort(doc[a:b], kind="stable")
            rows.append((part, pack_sorted(doc[a:b][by_doc]), value[a:b][by_doc].astype("u4").tobytes(), b"", None, None))
    return _rows(rows)


def _anchor_rows(batches: Iterator[pa.RecordBatch], n_ranges: int) -> Iterator[pa.RecordBatch]:
    values, docs, held = [], [], 0
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for row, data, off in chunks(batch.column("text")):
            start, _, value = anchors(data, off)
            values.append(value)
            docs.append(ids[row + np.searchsorted(off, start, "right") - 1])
            held += len(value)
            if held > FLUSH:
                yield _dealt_anchors(np.concatenate(values), np.concatenate(docs), n_ranges)
                values, docs, held = [], [], 0
    if held:
        yield _dealt_anchors(np.concatenate(values), np.concatenate(docs), n_ranges)


def _by_bucket(doc: np.ndarray, buckets: int, **columns: np.ndarray) -> pa.Table:
    """One row for each bucket of documents with what belongs to them."""
    bucket = doc % buckets
    order = np.lexsort((doc, bucket))
    bound = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = [(i, order[a:b]) for i, (a, b) in enumerate(zip(bound[:-1], bound[1:], strict=True)) if a < b]
    out = {"bucket": pa.array([i for i, _ in rows], pa.int32()), "docs": pa.array([pack_sorted(doc[at]) for _, at in rows], pa.binary())}
    return pa.table(out | {k: pa.array([v[at].tobytes() for _, at in rows], pa.binary()) for k, v in columns.items()})


def _texts(rows: pa.Table) -> tuple[np.ndarray, pa.Array]:
    """Distinct ids of a bucket, ascending, and their texts; the smallest text of a repeated id."""
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]) if len(rows) else rows
    ids = rows["doc_id"].to_numpy()
    first = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[: len(ids)])
    return ids[first], rows["text"].take(pa.array(first)).cast(pa.large_string()).combine_chunks()


def _contexts(docs: pa.Table, found: pa.Table, n_ranges: int) -> pa.Table:
    """The surroundings of the shared anchors of a bucket's documents, by range of the anchor."""
    none = pa.Table.from_batches([_rows([])])
    if not len(found):
        return none
    ids, texts = _texts(docs)
    doc, key = joined(found["docs"], unpack_sorted), joined(found["keys"], lambda x: np.frombuffer(x, "u4"))
    place = np.searchsorted(ids, doc)
    wanted = np.unique(place.astype(np.uint64) << U64(32) | key)
    out = []
    some = np.unique(place)
    for row, data, off in chunks(texts.take(pa.array(some))):
        start, end, value = anchors(data, off)
        text = np.searchsorted(off, start, "right") - 1
        have = some[row + text].astype(np.uint64) << U64(32) | value.astype("u4")
        hit = wanted[np.minimum(np.searchsorted(wanted, have), len(wanted) - 1)] == have
        start, end, value, text = start[hit], end[hit], value[hit], text[hit]
        if not len(start):
            continue
        whole = span_hashes(data, start, end)
        doc = ids[some[row + text]]
        order = np.lexsort((doc, whole, value))
        value, whole, doc, start, end, begin = value[order], whole[order], doc[order], start[order], end[order], off[text[order]]
        first = np.append(True, (whole[1:] != whole[:-1]) | (value[1:] != value[:-1]))
        least = doc[first][np.cumsum(first) - 1]
        covered = doc > least  # an earlier document of this run has all of it
        if covered.any():
            by_doc = np.flatnonzero(covered)[np.argsort(doc[covered], kind="stable")]
            out.append((int(whole.sum(dtype=np.uint64) % U64(n_ranges)), pack_sorted(doc[by_doc]), None, (start - begin)[by_doc].astype("u4").tobytes(), (end - start)[by_doc].astype("u1").tobytes(), None))
        keep = np.flatnonzero(~covered)
        bound = range_bounds(value[keep], n_ranges)
        for part, (a, b) in enumerate(zip(bound[:-1], bound[1:], strict=True)):
            if a < b:
                rows = keep[a:b][np.argsort(doc[keep[a:b]], kind="stable")]
                size = end[rows] - start[rows]
                spot = np.repeat(start[rows] - (np.cumsum(size) - size), size) + np.arange(size.sum())
                out.append((part, pack_sorted(doc[rows]), value[rows].astype("u4").tobytes(), (start - begin)[rows].astype("u4").tobytes(), size.astype("u1").tobytes(), pa.compress(data[spot].tobytes(), "zstd", asbytes=True)))
    return pa.Table.from_batches([_rows(out)]) if out else none


def _runs(mark: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of the runs of marked places within each group."""
    before = np.append(False, mark[:-1] & (group[1:] == group[:-1]))
    after = np.append(mark[1:] & (group[1:] == group[:-1]), False)
    return np.flatnonzero(mark & ~before), np.flatnonzero(mark & ~after)


def _marks(doc: np.ndarray, begin: np.ndarray, start: np.ndarray, size: np.ndarray, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document, first byte and length of what smaller documents have too.  The texts are ``size``
    bytes of ``data`` from ``start`` on, and stand at ``begin`` in their documents."""
    whole = span_hashes(data, start, start + size)
    order = np.lexsort((doc, whole))
    first = np.append(True, whole[order][1:] != whole[order][:-1])
    least = doc[order][first][np.cumsum(first) - 1]
    copies = order[doc[order] > least]
    yield doc[copies], begin[copies], size[copies]
    # the smallest document of each text; the same text again in that document shares its fate
    own = order[doc[order] == least]
    head = np.cumsum(first)[doc[order] == least] - 1
    one = order[first]
    size, owner_doc = size[one], doc[one]
    length = size + 8  # zeros part the texts
    at = np.cumsum(length) - length
    text = np.zeros(int(length.sum()), np.uint8)
    inner = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    text[inner + np.repeat(at, size)] = data[inner + np.repeat(start[one], size)]
    words = words_at(text)
    owner = np.repeat(np.arange(len(one)), length)
    passage = np.arange(len(text)) - at[owner] + PASSAGE <= size[owner]
    ranked = suffix_array(text, PASSAGE, words)
    ranked = ranked[passage[ranked]]
    if not len(ranked):
        return
    new = np.append(True, ~share_prefix(words, ranked[:-1], ranked[1:], PASSAGE))
    smallest = np.minimum.reduceat(owner_doc[owner[ranked]], np.flatnonzero(new))[np.cumsum(new) - 1]
    covered = np.zeros(len(text), bool)
    covered[ranked] = smallest < owner_doc[owner[ranked]]
    low, high = _runs(covered, owner)
    per = np.searchsorted(owner[low], np.arange(len(one) + 1))
    count = np.diff(per)[head]  # runs of each member's text
    member = np.repeat(np.arange(len(own)), count)
    run = np.repeat(per[head] - (np.cumsum(count) - count), count) + np.arange(count.sum())
    yield doc[own][member], begin[own][member] + low[run] - at[head[member]], high[run] - low[run] + PASSAGE


def _repeats(rows: pa.Table, buckets: int) -> pa.Table:
    """Marks of one range of anchors, from a bounded stretch of text at a time."""
    with_text = rows["texts"].is_valid()
    known, rows = rows.filter(pa.compute.invert(with_text)), rows.filter(with_text)
    read = lambda t, name, kind: joined(t[name], lambda x: np.frombuffer(x, kind).astype(np.int64))
    found = [(np.zeros(0, np.int64),) * 3]
    if len(known):
        found.append((joined(known["docs"], unpack_sorted), read(known, "starts", "u4"), read(known, "sizes", "u1")))
    if len(rows):
        doc, begin, size = joined(rows["docs"], unpack_sorted), read(rows, "starts", "u4"), read(rows, "sizes", "u1")
        lengths = [int(np.frombuffer(x, "u1").sum()) for x in rows["sizes"].to_pylist()]
        texts = [pa.decompress(x, n, "zstd") for x, n in zip(rows["texts"].to_pylist(), lengths, strict=True)]
        data, start = np.concatenate([np.frombuffer(x, np.uint8) for x in texts]), np.cumsum(size) - size
        parts = -(-len(data) // SORTED_BYTES)
        part = read(rows, "keys", "u4") % parts  # texts with the same anchor stay together
        for i in range(parts):
            own = np.flatnonzero(part == i)
            if len(own):
                length = size[own]
                begins = np.cumsum(length) - length
                spot = np.repeat(start[own] - begins, length) + np.arange(length.sum())
                found += _marks(doc[own], begin[own], begins, length, data[spot])
    doc, begin, size = (np.concatenate(x) for x in zip(*found, strict=True))
    return _by_bucket(doc, buckets, starts=begin.astype("u4"), sizes=size.astype("u1"))


def _cut(docs: pa.Table, marks: pa.Table, with_text: bool) -> pa.Table:
    """The documents of a bucket without the marked bytes."""
    ids, texts = _texts(docs)
    place = start = size = np.zeros(0, np.int64)
    if len(marks):
        place = np.searchsorted(ids, joined(marks["docs"], unpack_sorted))
        order = np.argsort(place, kind="stable")
        place = place[order]
        start, size = joined(marks["starts"], lambda x: np.frombuffer(x, "u4"))[order], joined(marks["sizes"], lambda x: np.frombuffer(x, "u1"))[order]
    n_bytes, n_removed, n_spans, digests, kept = [], [], [], [], []
    for row, data, off in chunks(texts):
        own = slice(*np.searchsorted(place, [row, row + len(off) - 1]))
        begin = off[place[own] - row] + start[own]
        edge = np.zeros(len(data) + 1, np.int32)
        np.add.at(edge, begin, 1)
        np.add.at(edge, begin + size[own], -1)
        gone = np.cumsum(edge[:-1]) > 0
        for a, b in zip(off[:-1], off[1:], strict=True):
            lost = gone[a:b]
            rest = data[a:b][~lost].tobytes()
            n_bytes.append(int(b - a))
            n_removed.append(int(b - a) - len(rest))
            n_spans.append(int((lost[1:] & ~lost[:-1]).sum()) + int(lost[:1].sum()))
            digests.append(sha256(rest).hexdigest())
            if with_text:
                kept.append(rest.decode(errors="ignore"))
    out = {"doc_id": pa.array(ids, pa.int64())}
    out |= {k: pa.array(v, pa.int64()) for k, v in (("n_bytes", n_bytes), ("n_removed", n_removed), ("n_spans", n_spans))}
    out["kept_sha256"] = pa.array(digests, pa.string())
    if with_text:
        out["kept"] = pa.array(kept, pa.string())
    return pa.table(out)


def without_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Removes every byte covered by 50 bytes that also start in a document with a smaller doc_id.

    ``docs``: doc_id (long) and text, as UTF-8; a null text is empty.  Returns doc_id, n_bytes, n_removed,
    n_spans (maximal removed runs), kept_sha256 (of the bytes left) and, if asked for, kept, the text
    left without characters that lost a byte.  Passages that only one document repeats stay, as do
    texts shorter than 50 bytes.  Rows without doc_id are left out; a repeated doc_id counts once.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where("doc_id IS NOT NULL")
    n_ranges = max(RANGES, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // RANGE_BYTES)
    buckets = n_ranges + 1 - n_ranges % 2  # odd, so that ids with a common step spread too

    def shared(rows: pa.Table) -> pa.Table:
        found = rows.filter(rows["starts"].is_null())
        own = rows.filter(rows["starts"].is_valid())
        doc, key = [joined(found["docs"], unpack_sorted)] if len(found) else [], [joined(found["keys"], lambda x: np.frombuffer(x, "u4"))] if len(found) else []
        if len(own):
            d, k = joined(own["docs"], unpack_sorted), joined(own["keys"], lambda x: np.frombuffer(x, "u4"))
            order = np.lexsort((d, k))
            d, k = d[order], k[order]
            same = np.append(False, (k[1:] == k[:-1]))
            other = np.append(False, same[1:] & (d[1:] != d[:-1]))  # a new document of the same anchor
            group = np.cumsum(~same) - 1
            several = np.bincount(group, other, minlength=int(group[-1]) + 1)[group] > 0
            doc.append(d[several])
            key.append(k[several])
        if not doc:
            return _by_bucket(np.zeros(0, np.int64), buckets, keys=np.zeros(0, "u4"))
        return _by_bucket(np.concatenate(doc), buckets, keys=np.concatenate(key))

    def contexts(texts: pa.Table, found: pa.Table) -> pa.Table:
        return _contexts(texts, found, n_ranges)

    def repeats(rows: pa.Table) -> pa.Table:
        return _repeats(rows, buckets)

    def cut(texts: pa.Table, marks: pa.Table) -> pa.Table:
        return _cut(texts, marks, with_text)

    dealt = docs.mapInArrow(lambda batches: _anchor_rows(batches, n_ranges), _DEALT)
    found = dealt.groupBy("part").applyInArrow(shared, "bucket int, docs binary, keys binary")
    texts = docs.withColumn("bucket", F.pmod("doc_id", F.lit(buckets)).cast("int"))
    around = texts.groupBy("bucket").cogroup(found.groupBy("bucket")).applyInArrow(contexts, _DEALT)
    marks = around.groupBy("part").applyInArrow(repeats, "bucket int, docs binary, starts binary, sizes binary")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept string" * with_text
    return texts.groupBy("bucket").cogroup(marks.groupBy("bucket")).applyInArrow(cut, schema)
