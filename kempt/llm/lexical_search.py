"""Exact ranked search of documents by the words of many queries, with a sparse ball tree.

1. One pass over the texts counts words and keeps, for each document, how often it has the words that
   any query asks for: a sparse vector much smaller than the text.
2. Document frequencies and lengths give integer weights, so a score is the inner product of a query's
   word weights and a document's word values.
3. Each task arranges its documents in ball trees.  A node's radius is measured for each word on its own,
   as documents lie so far apart that one radius for all words would rule out next to none.  Centre plus
   radius bounds the value of every document below, in whole numbers and so without a rounding error.
   A query opens the node with the highest bound first and stops when no bound reaches its worst
   result so far.  That result also holds for the task's next trees.
4. The tasks' results are ranked in two steps, so that no task gets all results of a query.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from heapq import heappop, heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kempt.llm.stretches import stretches
from kempt.session import materialize

#: Queries of one pass over the texts, and of one tree.
ITEMS = 5000
ITEMS_OF_TREE = 256
#: Documents of a tree and of its leaves.
TREE = 4096
LEAF = 16
#: Width of the sketches by which documents are put together.
SKETCH = 64
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_BETWEEN = re.compile(rb"[^0-9A-Za-z\x80-\xff]")


def terms(text: str | None) -> Counter[bytes]:
    """How often a text has each term: letters, digits and all of non-ASCII, A-Z in small letters."""
    found: Counter[bytes] = Counter()
    for part in stretches((text or "").encode(), _BETWEEN):
        found.update(_TERM.findall(part.lower()))
    return found


class Tree:
    """A ball tree over sparse vectors, given as (row, word, value) with a value or more in each row."""

    def __init__(self, ids: np.ndarray, row: np.ndarray, word: np.ndarray, value: np.ndarray, words: int):
        n = len(ids)
        sketch = np.bincount(row * SKETCH + word % SKETCH, value, n * SKETCH).reshape(n, SKETCH)
        self.children: dict[int, tuple[int, int]] = {}
        self.leaves: dict[int, tuple[int, int]] = {}
        order: list[int] = []
        pending, nodes = [(0, np.arange(n))], 1
        while pending:
            node, rows = pending.pop()
            if len(rows) <= LEAF:
                self.leaves[node] = len(order), len(order) + len(rows)
                order += rows.tolist()
                continue
            points = sketch[rows]  # shared out between two that are far apart
            one = points[((points - points.mean(0)) ** 2).sum(1).argmax()]
            two = points[((points - one) ** 2).sum(1).argmax()]
            further = ((points - one) ** 2).sum(1) - ((points - two) ** 2).sum(1)
            near = min(max(int((further < 0).sum()), len(rows) // 8), len(rows) - len(rows) // 8)
            rows = rows[np.argsort(further, kind="stable")]
            self.children[node] = nodes, nodes + 1
            pending += [(nodes, rows[:near]), (nodes + 1, rows[near:])]
            nodes += 2
        self.ids = ids[order]
        place = np.empty(n, np.int64)
        place[order] = np.arange(n)
        row = place[row]
        by_row = np.argsort(row, kind="stable")
        self.word, self.value = word[by_row], value[by_row]
        self.start = np.searchsorted(row[by_row], np.arange(n + 1))

        #: By node and word, centre plus radius: in whole numbers, the highest value of a document below.
        self.reach = np.zeros((nodes, words), np.int32)
        for node, (a, b) in self.leaves.items():
            held = np.zeros((b - a, words), np.int32)
            at = slice(self.start[a], self.start[b])
            held[row[by_row[at]] - a, self.word[at]] = self.value[at]
            self.reach[node] = held.max(0)
        for node, (a, b) in reversed(self.children.items()):  # a node is numbered before those below
            np.maximum(self.reach[a], self.reach[b], out=self.reach[node])

    def search(self, words: np.ndarray, weight: np.ndarray, best: list[tuple[int, int]], k: int) -> int:
        """Updates ``best``, a heap of at most ``k`` (score, -id), for a query of ``words``.

        ``weight`` has the weight of all words, 0 for those that the query lacks.  Returns the number of documents scored.
        """
        weights, scored = weight[words], 0
        bound = lambda node: int(self.reach[node].take(words).dot(weights))
        nodes = [(-bound(0), 0)]
        while nodes:
            most, node = heappop(nodes)
            if not most or len(best) == k and -most < best[0][0]:
                break
            if node in self.children:
                for child in self.children[node]:
                    heappush(nodes, (-bound(child), child))
                continue
            a, b = self.leaves[node]
            at = slice(self.start[a], self.start[b])
            scores = np.add.reduceat(weight.take(self.word[at]) * self.value[at], self.start[a:b] - self.start[a])
            scored += b - a
            hit = scores >= (best[0][0] if len(best) == k else 1)
            for score, i in zip(scores[hit].tolist(), self.ids[a:b][hit].tolist(), strict=True):
                if len(best) < k:
                    heappush(best, (score, -i))
                elif (score, -i) > best[0]:
                    heappushpop(best, (score, -i))
        return scored


def _vectors(docs: DataFrame, words: dict[bytes, int]) -> DataFrame:
    """The number of terms of every text, and which of ``words`` it has how often, as packed integers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, held, often = [], [], []
            for text in batch.column("text"):
                found = terms(text.as_py())
                length.append(found.total())
                asked = sorted((words[t], n) for t, n in found.items() if t in words)
                held.append(np.array([w for w, _ in asked], np.int32).tobytes())
                often.append(np.array([n for _, n in asked], np.int32).tobytes())
            columns = [batch.column("doc_id"), pa.array(length, pa.int64()), pa.array(held, pa.binary()), pa.array(often, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "words", "often"])

    return docs.mapInArrow(count, "doc_id long, length long, words binary, often binary")


def _frequencies(vectors: DataFrame, n: int) -> np.ndarray:
    """In how many documents each of ``n`` words is."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n, np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch.column("words").to_pylist()), np.int32)
            total += np.bincount(held, minlength=n)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], ["word", "docs"])

    out = np.zeros(n, np.int64)
    for word, docs in vectors.select("words").mapInArrow(count, "word int, docs long").groupBy("word").agg(F.sum("docs")).collect():
        out[word] = docs
    return out


def _search(docs: DataFrame, queries: list[tuple[int, set[bytes]]], k: int) -> DataFrame:
    """Each task's best documents for each query: item_id, doc_id and score."""
    every = sorted(set().union(*(found for _, found in queries)))
    numbers = {t: i for i, t in enumerate(every)}
    vectors = materialize(_vectors(docs, numbers))
    n_docs, n_terms = vectors.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in _frequencies(vectors, len(every)).tolist()], np.int64)
    items = [(i, np.array(sorted(numbers[t] for t in found), np.int64)) for i, found in queries if found]

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results: dict[int, list[tuple[int, int]]] = {i: [] for i, _ in items}
        for batch in batches:
            for at in range(0, batch.num_rows, TREE):
                rows = batch.slice(at, TREE)
                word, often = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.int32).astype(np.int64) for c in ("words", "often"))
                row = np.repeat(np.arange(rows.num_rows), [len(x) // 4 for x in rows.column("words").to_pylist()])
                room = np.array([50 + 50 * n * n_docs // n_terms for n in rows.column("length").to_pylist()], np.int64)
                value = 1_000_000_000 * often // (1000 * often + 20 * room[row])
                ids = rows.column("doc_id").to_numpy()
                for group in range(0, len(items), ITEMS_OF_TREE):
                    asked = items[group : group + ITEMS_OF_TREE]
                    used = np.unique(np.concatenate([x for _, x in asked]))
                    own = np.full(len(every), -1)
                    own[used] = np.arange(len(used))
                    here = own[word] >= 0
                    if not here.any():
                        continue
                    having, dense = np.unique(row[here], return_inverse=True)
                    tree = Tree(ids[having], dense, own[word[here]], value[here], len(used))
                    for item, x in asked:
                        weight = np.zeros(len(used), np.int64)
                        weight[own[x]] = weights[x]
                        tree.search(own[x], weight, results[item], k)
        rows = [(item, -i, score) for item, found in results.items() for score, i in found]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * 3)], ["item_id", "doc_id", "score"])

    return vectors.where("length > 0").mapInArrow(best, "item_id long, doc_id long, score long")


def ranked(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that match each item best: item_id, rank (from 1), doc_id and score.

    ``docs``: doc_id (long) and text; ``items``: item_id (long) and text; other columns are ignored.  Terms that few
    documents have count most, and often in a short text more than once in a long one.  Equal scores go by doc_id, and only
    documents with a score above 0 are listed.  Null and empty texts match nothing.  Rows without an id are
    left out, repeated documents are listed each, and rows with the same item_id are one query with all their
    terms.  Items are searched for in blocks, each in one pass over the texts, so any number will do.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    items = items.select("item_id", "text").where("item_id IS NOT NULL")
    blocks = max(1, -(-items.count() // ITEMS))
    found = None
    for block in range(blocks):
        queries: dict[int, set[bytes]] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            queries.setdefault(item, set()).update(terms(text))
        part = _search(docs, list(queries.items()), k)
        found = part if found is None else found.union(part)
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("score"), F.asc("doc_id")]
    for key in (["item_id", F.pmod(F.xxhash64("doc_id"), F.lit(slices))], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order))).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")
