"""Exact n-gram Jaccard join: groups of documents whose word shingles overlap enough.

1. Equal shingle sets are found by their hash; one document stands for each set.
2. Every set writes PartEnum signatures (``partenum``).  Similar sets share one.  Signatures are
   dealt to hash ranges as packed arrays; each task combines its own equal signatures first, so
   that a very common one arrives once from each batch.  They name the set by its hash, so copies
   in different batches are one node and need no links.
3. Sets connected by shared signatures form candidate groups.  Only their texts are read from here on.  A passage that many documents have can connect
   thousands of sets that are not similar.  So a large group is divided: similar sets also share one of
   their rarest shingles, of which a set with only that passage in common has none.
4. What is left of a group is cut into blocks.  Each is
   compared exactly within itself and with the group's first set, in a task of its own.  Sets that this links to the
   first one need no more; only the rest is compared with all blocks.  So a large group of near copies
   takes work in proportion to its size.
5. Components of the links that held are the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kempt.llm.components import components, local_components
from kempt.llm.hashing import U64, mix, shingle_sets
from kempt.llm.membership import divided_by_ids
from kempt.llm.packed import joined, range_bounds, ranges
from kempt.llm.partenum import signatures
from kempt.session import materialize
from kempt.stored import stored, stored_for

#: Documents in a block of a candidate group.
BLOCK = 256
#: Signatures combined at once in a task.
FLUSH = 1_500_000
#: Hash ranges in which shingles are counted, and the counts kept of each: together they tell common from rare ones.
COUNTED = 16
COUNTS = 1 << 14
#: Bytes moved of a signature.  Its hash range tells more of it; the few sets that still meet by chance are compared and found apart.
SIGNATURE_BYTES = 6
#: The signatures of one hash range by set, the sets' hashes, and a bit for each signature that
#: is the first of its set.
PACKED = "part int, sigs binary, sets binary, new binary"


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n, one, two = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
        for row, features in shingle_sets(batch.column("text"), width):
            n[row] = len(features)
            one[row] = mix(features).sum(dtype=np.uint64).astype(np.int64)
            two[row] = mix(features ^ U64(77)).sum(dtype=np.uint64).astype(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(one), pa.array(two)], ["doc_id", "n_shingles", "one", "two"])


def _shortened(sigs: np.ndarray) -> bytes:
    return sigs.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SIGNATURE_BYTES].tobytes()


def _combined(sigs: list[np.ndarray], ids: list[int], n_ranges: int) -> pa.RecordBatch:
    """Packed rows of one (signature, set) for each signature.

    Sets connected within the batch all go by the name of one of them.  Each other one is tied to
    that name by one signature of its own, so that a group meets other batches as a single node.
    """
    sig = np.concatenate(sigs)
    doc = np.repeat(np.arange(len(ids)), [len(s) for s in sigs])
    order = np.argsort(sig, kind="stable")
    sig, doc = sig[order], doc[order]
    first = np.append(True, sig[1:] != sig[:-1])
    head = doc[first][np.cumsum(first) - 1]
    nodes, low = local_components(head[~first], doc[~first])
    label = np.arange(len(ids))
    label[nodes] = low
    tied = nodes[nodes != low]
    name = np.array(ids, np.int64)
    own = mix(name[tied].astype(np.uint64) ^ U64(0xA5A5A5A5))
    sig = np.concatenate([sig[first], own, own])
    doc = np.concatenate([name[label[doc[first]]], name[label[tied]], name[tied]])
    order = np.argsort(sig, kind="stable")
    sig, doc = sig[order], doc[order]
    bound = range_bounds(sig, n_ranges)
    rows = []
    for part, (a, b) in enumerate(zip(bound[:-1], bound[1:], strict=True)):
        if a < b:
            order = np.argsort(doc[a:b], kind="stable")
            ids = doc[a:b][order]
            new = np.append(True, ids[1:] != ids[:-1])
            rows.append((part, _shortened(sig[a:b][order]), ids[new].tobytes(), np.packbits(new).tobytes()))
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary(), pa.binary()), strict=True)], ["part", "sigs", "sets", "new"])


def _sign(batches: Iterator[pa.RecordBatch], width: int, percent: int, n_ranges: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen = set()
        sigs, ids, held = [], [], 0
        for _, features in shingle_sets(batch.column("text"), width):
            whole = int(mix(features).sum(dtype=np.uint64).astype(np.int64))
            if whole in seen or not len(features):
                continue  # an equal set of this batch stands for it
            seen.add(whole)
            found = signatures(features, percent)
            if len(found):
                sigs.append(found)
                ids.append(whole)
                held += len(found)
            if held > FLUSH:
                yield _combined(sigs, ids, n_ranges)
                sigs, ids, held = [], [], 0
        if sigs:
            yield _combined(sigs, ids, n_ranges)


def _links(nodes: np.ndarray, low: np.ndarray) -> pa.Table:
    keep = nodes != low
    return pa.table({"a": pa.array(nodes[keep], pa.int64()), "b": pa.array(low[keep], pa.int64())})


def _meet(rows: pa.Table) -> pa.Table:
    """Links sets of one hash range that share a signature."""
    short = joined(rows["sigs"], lambda x: np.frombuffer(x, np.uint8)).reshape(-1, SIGNATURE_BYTES)
    sig = np.pad(short, ((0, 0), (0, 8 - SIGNATURE_BYTES))).view("<u8")[:, 0]
    doc = []
    for sigs, sets, new in zip(*(rows[c].to_pylist() for c in ("sigs", "sets", "new")), strict=True):
        first = np.unpackbits(np.frombuffer(new, np.uint8), count=len(sigs) // SIGNATURE_BYTES)
        doc.append(np.frombuffer(sets, np.int64)[np.cumsum(first, dtype=np.int64) - 1])
    doc = np.concatenate(doc)
    order = np.argsort(sig, kind="stable")
    sig, doc = sig[order], doc[order]
    same = np.flatnonzero(sig[1:] == sig[:-1])
    return _links(*local_components(doc[same], doc[same + 1]))


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every left and right set of distinct features."""
    out = np.zeros((len(left), len(right)), np.float32)
    every, index = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    row = np.repeat(np.arange(len(left) + len(right)), [len(x) for x in [*left, *right]])
    is_left = row < len(left)
    shared = np.bincount(index[is_left], minlength=len(every)).astype(bool) & np.bincount(index[~is_left], minlength=len(every)).astype(bool)
    place = np.where(shared, np.cumsum(shared) - 1, -1)[index]
    order = np.argsort(place, kind="stable")
    place, row = place[order], row[order]
    step = 4096
    for at in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(place, [at, at + step])
        held = np.zeros((len(left) + len(right), step), np.float32)
        held[row[a:b], place[a:b] - at] = 1
        out += held[: len(left)] @ held[len(left) :].T
    return out


def _compare(rows: pa.Table, width: int, percent: int) -> pa.Table:
    """Exact links between the two sides of a cell, or within its only one."""
    side, ids = rows["side"].to_numpy(), rows["doc_id"].to_numpy()
    sets = [x for _, x in shingle_sets(rows["text"].combine_chunks(), width)]
    first = np.flatnonzero(side != 1)
    second = np.flatnonzero(side == 1) if (side == 1).any() else first
    both = overlaps([sets[i] for i in first], [sets[i] for i in second]).astype(np.int64)
    size = np.array([len(x) for x in sets])
    union = size[first][:, None] + size[second][None, :] - both
    i, j = np.nonzero(100 * both >= percent * union)
    return _links(*local_components(ids[first[i]], ids[second[j]]))


def _counts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """How many sets hold the shingles of each small hash range."""
    held = np.zeros(COUNTED * COUNTS, np.int64)
    for batch in batches:
        for _, features in shingle_sets(batch.column("text"), width):
            np.add.at(held, _place(features), 1)
    if held.any():
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNTED), pa.int32()), pa.array([x.tobytes() for x in np.split(held, COUNTED)])], ["part", "held"])


def _place(features: np.ndarray) -> np.ndarray:
    return (features % U64(COUNTED * COUNTS)).astype(np.int64)


def _total(rows: pa.Table) -> pa.Table:
    held = sum(np.frombuffer(x, np.int64) for x in rows["held"].to_pylist())
    return pa.table({"part": rows["part"][:1], "held": pa.array([held.tobytes()], pa.binary())})


def _sign_rarest(batches: Iterator[pa.RecordBatch], width: int, percent: int, n_ranges: int, held: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each set's rarest shingles, as signatures that only sets of the same group share."""
    sigs, ids, size = [], [], 0
    for batch in batches:
        group = mix(batch.column("component").to_numpy().astype(np.uint64))
        node = batch.column("node").to_pylist()
        for row, features in shingle_sets(batch.column("text"), width):
            lacking = len(features) * (100 - percent) // 100
            rarest = features[np.lexsort((features, held[_place(features)]))[: lacking + 1]]
            sigs.append(mix(rarest ^ group[row]))
            ids.append(node[row])
            size += len(rarest)
            if size > FLUSH:
                yield _combined(sigs, ids, n_ranges)
                sigs, ids, size = [], [], 0
    if size:
        yield _combined(sigs, ids, n_ranges)


def _divided(docs: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """``groups`` (node and component) with those larger than a block divided; sets without a possible partner are left out.

    With the shingles in any fixed order, here about the rarest first, two similar sets share one
    of their first ones: as many as a set can lack of the other, and one more.
    """
    n = groups.groupBy("component").agg(F.count("*").alias("n"))
    sized = materialize(groups.join(n, "component"))
    large = sized.where(F.col("n") > BLOCK)
    texts = docs.join(large, docs.doc_id == large.node).select("node", "component", "text")
    counts = texts.mapInArrow(partial(_counts, width=width), "part int, held binary").groupBy("part").applyInArrow(_total, "part int, held binary")
    held = [np.frombuffer(r["held"], np.int64) for r in sorted(counts.collect(), key=lambda r: r["part"])]  # 2 MB for any corpus
    if not held:
        return groups
    n_ranges = ranges(docs.sparkSession, 1)
    signed = texts.mapInArrow(partial(_sign_rarest, width=width, percent=percent, n_ranges=n_ranges, held=np.concatenate(held)), PACKED)
    found = components(signed.groupBy("part").applyInArrow(_meet, "a long, b long"))
    return sized.where(F.col("n") <= BLOCK).select("node", "component").union(found)


@stored_for()
def near_duplicates(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    ``docs``: doc_id (long) and text; other columns are ignored.  Words are runs without ASCII white
    space, A-Z lower-cased; a document's set is its distinct shingles of ``width`` words, or its whole
    word sequence if that is shorter.  Returns for each document doc_id, n_shingles and component_id, the smallest
    doc_id that links reach.  A null, empty or blank text has no shingles and stays alone.  Rows
    without doc_id are left out; repeated rows give one row.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    n_ranges = ranges(spark, 1)  # similar sets meet in most ranges, so more of them repeat the same links
    described = docs.mapInArrow(partial(_describe, width=width), "doc_id long, n_shingles long, one long, two long")
    described = materialize(described.dropDuplicates(["doc_id"]))
    same = ["n_shingles", "one", "two"]
    heads = materialize(described.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("head"), F.count("*").alias("n")))
    copies = described.join(heads.where("n > 1"), same).where("doc_id != head").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    copies = materialize(copies)

    signed = docs.select("text").mapInArrow(partial(_sign, width=width, percent=percent, n_ranges=n_ranges), PACKED)
    met = signed.groupBy("part").applyInArrow(_meet, "a long, b long")
    groups = components(met).join(heads, F.col("node") == F.col("one"))
    groups = materialize(groups.select(F.col("head").alias("node"), "component"))
    candidates = groups.select(F.col("node").alias("doc_id"))
    texts = stored(divided_by_ids(docs, candidates)[0].join(candidates, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    groups = materialize(_divided(texts, groups, width, percent))
    blocks = groups.groupBy("component").agg(F.count("*").alias("n")).where("n > 1").select("component", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    members = groups.join(blocks, "component").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))

    def compare(cells: DataFrame) -> DataFrame:
        both = texts.join(cells, texts.doc_id == cells.node).select("component", "i", "j", "side", "doc_id", "text")
        return both.groupBy("component", "i", "j").applyInArrow(lambda rows: _compare(rows, width, percent), "a long, b long")

    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    zero, one = F.lit(0), F.lit(1)
    first = members.groupBy("component", "blocks").agg(F.min("node").alias("node"))
    guests = first.select("node", "component", each("blocks").alias("i")).join(members.select("node", F.col("own").alias("i")), ["node", "i"], "left_anti")
    within = members.select("node", "component", F.col("own").alias("i")).unionByName(guests)
    near = materialize(compare(within.select("node", "component", "i", zero.alias("j"), zero.alias("side"))))

    settled = near.join(first.select(F.col("node").alias("b")), "b", "left_semi").select(F.col("a").alias("node"))
    rest = members.where("blocks > 1").join(settled.union(first.select("node")).distinct(), "node", "left_anti")
    rest_blocks = rest.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("rests"))
    rest = materialize(rest.join(rest_blocks, "component").withColumn("j", F.pmod(F.xxhash64("node", one), F.col("rests")).cast("int")))
    others = members.join(rest_blocks, "component").select("node", "component", F.col("own").alias("i"), each("rests").alias("j"), zero.alias("side"))
    compared = near.union(compare(others.union(rest.select("node", "component", each("blocks").alias("i"), "j", one.alias("side")))))
    found = components(compared.union(copies))
    return described.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
