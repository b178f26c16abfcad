"""What each of five quality filters removes, in every order and on its own account.

1. Each document is reduced to five bits, one for each filter that it fails, and counted by part,
   bits and label.  A text that an earlier document has is not looked up among its copies: all
   documents are counted, then those that come first with their text, and the difference are copies.
2. For each part the counts give, for all 32 coalitions of filters, how many documents a coalition
   removes.
3. The Shapley values are the additive model that fits these 32 numbers best: least squares with the
   Shapley kernel as weights, under the constraint that the values add up to what all filters
   remove.  The normal equations are solved in fractions, so the result is exact.
4. What a filter removes at some step of an order is the difference of two coalitions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kempt.llm.stretches import stretches
from kempt.session import materialize

#: The filters: too few words, too few distinct words, too many capitals, markup characters, a copy.
FILTERS = "ABCDE"
COALITIONS = 1 << len(FILTERS)
_CAPITALS = bytes(range(65, 91))
_CONTINUED = bytes(range(0x80, 0xC0))  # bytes of a character after its first
_MARKUP = re.compile(rb"[#$%&*|]")
_BLANK = re.compile(rb"[ \t-\r]")


def failed(raw: bytes) -> int:
    """Bits of the first four filters that a text fails, the first filter lowest."""
    words, distinct = 0, set()
    for part in stretches(raw, _BLANK):
        found = part.split()  # bytes: at ASCII white space only
        words += len(found)
        distinct.update(found)
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    characters = len(raw.translate(None, _CONTINUED))
    fails = (words < 200, 100 * len(distinct) < 50 * words, 100 * capitals > 3 * characters, _MARKUP.search(raw) is not None)
    return sum(bit << i for i, bit in enumerate(fails))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary())
        bits, digests = [], []
        for text in texts:
            raw = text.as_py() or b""
            bits.append(failed(raw))
            digests.append(blake2b(raw, digest_size=16).digest())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("part"), pa.array(bits, pa.int32()), pa.array(digests, pa.binary())],
            ["doc_id", "part", "bits", "digest"],
        )


def shapley(removed: list[int]) -> list[Fraction]:
    """Shapley values of the filters, from what each coalition removes."""
    n = len(FILTERS)
    rows = [[Fraction(0)] * (n + 2) for _ in range(n + 1)]  # unknowns: the values and a multiplier
    for c in range(1, COALITIONS - 1):
        size = c.bit_count()
        weight = Fraction(n - 1, comb(n, size) * size * (n - size))
        for i in range(n):
            if c >> i & 1:
                for j in range(n):
                    rows[i][j] += weight * (c >> j & 1)
                rows[i][-1] += weight * removed[c]
    for i in range(n):
        rows[i][n] = rows[n][i] = Fraction(1)
    rows[n][-1] = Fraction(removed[-1])
    for i in range(n + 1):  # elimination
        pivot = next(k for k in range(i, n + 1) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(n + 1):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i], strict=True)]
    return [row[-1] for row in rows[:n]]


_SCHEMA = """part string, filter_order string, step int, kept long, removed long, redundant long,
    unique_fails long, good_lost long, toxic_lost long, shapley long"""


def _audit(counts: pa.Table) -> pa.Table:
    """All orders and steps of one part."""
    bits = counts["bits"].to_numpy()
    hit = (bits & np.arange(COALITIONS)[:, None]) != 0  # by coalition
    removed, good, toxic = ((hit * counts[c].to_numpy()).sum(1).tolist() for c in ("n", "good", "toxic"))
    total = int(counts["n"].to_numpy().sum())
    orders = factorial(len(FILTERS))
    values = [int(v * orders) for v in shapley(removed)]
    out = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = removed[after] - removed[before]
            alone = removed[-1] - removed[COALITIONS - 1 - (1 << i)]
            lost = (good[after] - good[before], toxic[after] - toxic[before])
            out.append((counts["part"][0].as_py(), "".join(FILTERS[k] for k in order), step, total - removed[after], here, removed[1 << i] - here, alone, *lost, values[i]))
            before = after
    kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
    names = [c.split()[0] for c in _SCHEMA.split(",")]
    return pa.table([pa.array(c, kind) for c, kind in zip(zip(*out, strict=True), kinds, strict=True)], names=names)


def audit(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Counts of kept and removed documents for every part, order of the filters and step.

    ``docs``: doc_id (long), text and the column ``part``; ``labels``: doc_id, quality and toxic; other columns are
    ignored.  A null text is empty, a null part an empty string.  Words are separated by ASCII white
    space.  Filter A fails a text of under 200 words, B one whose distinct words are under half, C one
    with over 3 % A-Z, D one with any of ``#$%&*|`` and E one that a smaller doc_id has too.  Of rows with the same
    doc_id and text, one comes first and the others are its copies; a null doc_id comes before all.

    Each row has the number of documents kept after the step, removed by it, failing its filter but removed
    earlier (redundant), failing only its filter (unique_fails), removed by it with label quality 1
    (good_lost) or toxic 1 (toxic_lost), and the filter's Shapley value times the number of orders.
    An empty table has no parts and gives no rows.
    """
    labelled = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    texts = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), "text")
    found = texts.mapInArrow(_features, "doc_id long, part string, bits int, digest binary").join(labelled, F.col("doc_id") == F.col("id"), "left")
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    found = materialize(found.select("doc_id", "part", "bits", "digest", zero("good"), zero("toxic")))
    first = found.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "bits", "good", "toxic")).alias("first")).select("first.*")
    copy = 1 << FILTERS.index("E")

    def counted(rows: DataFrame, sign: int, more: int) -> DataFrame:
        sums = [F.sum(F.lit(sign) * F.col(c)).alias(c) for c in ("good", "toxic")]
        return rows.groupBy("part", (F.col("bits") + more).alias("bits")).agg((F.lit(sign) * F.count("*")).alias("n"), *sums)

    # everything is a copy, but for the first with each text
    counts = counted(found, 1, copy).union(counted(first, -1, copy)).union(counted(first, 1, 0))
    return counts.groupBy("part").applyInArrow(_audit, _SCHEMA)
