"""Language identification by compression: prediction by partial matching over bytes.

Every language has a tree of byte contexts up to three bytes long with the counts of the bytes
that followed.  A byte is coded in the longest context that has seen it; each longer one costs an
escape, whose probability is the share of distinct followers (method C).  A text is in the language whose
frozen tree gives it the shortest code.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kempt.llm.hashing import chunks

#: Different labelled texts per language that the trees are grown from, on average; chosen by hash.
SAMPLE_DOCUMENTS = 1000
#: Most frequent four-byte strings of each language kept in the trees; rarer ones are coded in shorter contexts.
STRINGS = 150_000
UNDETERMINED = "und"
_TABLE_BITS = 21
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


def byte_strings(data: np.ndarray, off: np.ndarray) -> np.ndarray:
    """Each byte with the three before it in its text, as one number; spaces stand before a text."""
    low = _LOWER[data]
    out = low.copy()
    for i in (1, 2, 3):
        out[i:] |= low[:-i] << np.uint32(8 * i)
    for i in range(3):
        at = off[:-1][np.diff(off) > i] + i
        keep = np.uint32((1 << 8 * (i + 1)) - 1)
        out[at] = (out[at] & keep) | (np.uint32(0x20202020) & ~keep)
    return out


@dataclass
class Trees:
    """Code lengths in nats, one column per language."""

    languages: list[str]
    strings: list[np.ndarray]  # known strings of 1 to 4 bytes, ascending
    costs: list[np.ndarray]  # of their last byte in the context of the others
    escapes: list[np.ndarray]  # of leaving the context that the string itself is; 0 if it is new
    table: np.ndarray

    def cost(self, s: np.ndarray, size: int = 4) -> np.ndarray:
        """Code length of the last byte of each string in every language."""
        if not size:
            return np.full((len(s), len(self.languages)), np.log(256), np.float32)
        known = self.strings[size - 1]
        at = self.table[_slot(s)] if size == 4 else np.minimum(np.searchsorted(known, s), len(known) - 1)
        out = self.costs[size - 1][at]
        odd = np.flatnonzero(known[at] != s)
        if size == 4 and len(odd):  # another string has the slot, or it is new
            at = np.minimum(np.searchsorted(known, s[odd]), len(known) - 1)
            out[odd] = self.costs[3][at]
            odd = odd[known[at] != s[odd]]
        if len(odd):
            rest = self.cost(s[odd] & np.uint32((1 << 8 * (size - 1)) - 1), size - 1)
            out[odd] = rest + self.escape(s[odd] >> np.uint32(8), size - 1)
        return out

    def escape(self, context: np.ndarray, size: int) -> np.ndarray:
        if not size:
            return self.escapes[0][np.zeros(len(context), np.int64)]
        known = self.strings[size - 1]
        at = np.minimum(np.searchsorted(known, context), len(known) - 1)
        return np.where((known[at] == context)[:, None], self.escapes[size][at], np.float32(0))


def _slot(s: np.ndarray) -> np.ndarray:
    return (s * np.uint32(2654435761)) >> np.uint32(32 - _TABLE_BITS)


def grow(languages: list[str], strings: np.ndarray, counts: np.ndarray) -> Trees:
    """Trees from distinct four-byte strings and their counts by language (strings x languages)."""
    tree = Trees(languages, [], [], [], np.zeros(1 << _TABLE_BITS, np.int32))
    below = np.zeros((1, len(languages)))
    below += np.log(256)
    parents = np.zeros(1, np.uint32)
    for size in (1, 2, 3, 4):
        known, at = np.unique(strings & np.uint32((1 << 8 * size) - 1 if size < 4 else 0xFFFFFFFF), return_inverse=True)
        n = np.zeros((len(known), len(languages)))
        np.add.at(n, at, counts)
        contexts, inside = np.unique(known >> np.uint32(8), return_inverse=True)
        total, kinds = np.zeros((len(contexts), len(languages))), np.zeros((len(contexts), len(languages)))
        np.add.at(total, inside, n)
        np.add.at(kinds, inside, n > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            leave = np.where(total > 0, -np.log(kinds / (total + kinds)), 0)
            coded = -np.log(n / (total + kinds)[inside])
        shorter = below[np.searchsorted(parents, known & np.uint32((1 << 8 * (size - 1)) - 1))]
        below = np.where(n > 0, coded, leave[inside] + shorter)
        parents = known
        tree.strings.append(known.astype(np.uint32))
        tree.costs.append(below.astype(np.float32))
        # contexts are a subset of the strings one byte shorter, which start texts with spaces too
        if size == 1:
            tree.escapes.append(leave.astype(np.float32))
        else:
            held = np.zeros((len(tree.strings[-2]), len(languages)), np.float32)
            place = np.searchsorted(tree.strings[-2], contexts)
            fits = (place < len(held)) & (tree.strings[-2][np.minimum(place, len(held) - 1)] == contexts)
            held[place[fits]] = leave[fits]
            tree.escapes.append(held)
    tree.table[_slot(tree.strings[3])] = np.arange(len(tree.strings[3]))
    return tree


def fit(labelled: DataFrame) -> Trees | None:
    """Trees from rows of text and lang; rows without either take no part.  None without rows.

    Copies of a text in a language count once.
    """
    labelled = labelled.select("text", "lang", F.xxhash64("text").alias("hash")).where("text IS NOT NULL AND lang IS NOT NULL AND text != ''")
    sizes = {r["lang"]: r["count"] for r in labelled.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, SAMPLE_DOCUMENTS / n))])
    chosen = labelled.where(F.pmod("hash", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).dropDuplicates(["lang", "hash"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang = np.searchsorted(languages, np.array(batch.column("lang").to_pylist(), object).astype(str))
            for row, data, off in chunks(batch.column("text")):
                both = byte_strings(data, off).astype(np.int64) | np.repeat(lang[row : row + len(off) - 1], np.diff(off)) << 32
                kinds, n = np.unique(both, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(n.astype(np.int64))], ["string", "n"])

    seen = chosen.mapInArrow(count, "string long, n long").groupBy("string").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy(F.shiftright("string", 32)).orderBy(F.desc("n"), "string"))
    seen = seen.withColumn("place", place).where(F.col("place") <= STRINGS).toPandas()
    strings, at = np.unique((seen["string"].to_numpy() & 0xFFFFFFFF).astype(np.uint32), return_inverse=True)
    counts = np.zeros((len(strings), len(languages)))
    counts[at, seen["string"].to_numpy() >> 32] = seen["n"].to_numpy()
    return grow(languages, strings, counts)


def predict(texts: pa.Array, trees: Trees | None) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, its probability among the learned ones and its code length in nats a byte."""
    lang, score, rate = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
    for row, data, off in chunks(texts) if trees else ():
        full = np.flatnonzero(np.diff(off))
        if not len(full):
            continue
        cost = np.add.reduceat(trees.cost(byte_strings(data, off)), off[:-1][full], axis=0, dtype=np.float64)
        latin = np.add.reduceat((_LOWER[data] >= 97) & (_LOWER[data] <= 122), off[:-1][full], dtype=np.int64)
        for i, c, letters in zip(full, cost, latin, strict=True):
            if letters or any(x.isalpha() for x in texts[row + int(i)].as_py()):
                best = int(c.argmin())
                lang[row + i] = trees.languages[best]
                score[row + i] = 1 / np.exp(np.maximum(c[best] - c, -700)).sum()
                rate[row + i] = c[best] / (off[i + 1] - off[i])
    return lang, score, rate


def identify(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """The language of every text: doc_id, lang_pred, score (0 to 1) and nats_per_byte.

    A null text or one without any letter is ``und`` with score 0, as is every text if nothing was
    learned.  Every row of ``docs`` gives a row; ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, score, rate = predict(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lang, pa.string()), pa.array(score), pa.array(rate)], ["doc_id", "lang_pred", "score", "nats_per_byte"])

    return docs.select("doc_id", "text").mapInArrow(label, "doc_id long, lang_pred string, score double, nats_per_byte double")


def in_learned_languages(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """Rows of ``docs`` whose text some learned language codes in fewer bits than its plain bytes.

    Null texts, texts without letters and noise go.  If nothing was learned, all rows stay.
    """
    if trees is None:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, _, rate = predict(batch.column(batch.schema.get_field_index("text")), shared.value)
            yield batch.filter(pa.array([x != UNDETERMINED and r < np.log(256) for x, r in zip(lang, rate, strict=True)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """Documents never learned from: a quarter, by a checksum of the id.  A null id is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))
