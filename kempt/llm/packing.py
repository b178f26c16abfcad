"""Packing of tokenised documents into fixed-length training sequences.

Documents are cut into whole sequences and a rest.  The rests are packed by first-fit decreasing in
random groups of documents, each on its own; a tournament tree over the room left in each sequence
finds the first that a piece fits into.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE = 1024
#: Documents in a group, and bytes of text if documents are long.
GROUP = 8192
GROUP_BYTES = 1 << 26
END_OF_TEXT = "<|endoftext|>"
#: The vocabulary's own pattern, written so that no match is tried again with fewer characters.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def encoder(folder: str):
    """The byte-level vocabulary of 50,257 ids; the end-of-text mark in a text is its special id."""
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(folder: str) -> Callable[[str], list[int]]:
    """Reads the vocabulary and returns what encodes a text with it."""
    fast, slow = encoder(folder), []

    def ids(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:  # its pattern gives up on some hundred thousand blanks in a row
            if not slow:
                import tokenizers

                slow.append(tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")))
                slow[0].no_truncation()
                slow[0].no_padding()
            return slow[0].encode(text, add_special_tokens=False).ids

    return ids


def first_fit_decreasing(lengths: np.ndarray, room: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each piece (1 to ``room`` long); longer pieces go first, ties in order."""
    size = 1 << max(0, int(len(lengths) - 1).bit_length())
    tree = [room] * (2 * size)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < size:
            node *= 2
            node += tree[node] < need
        bins[i], offsets[i] = node - size, room - tree[node]
        tree[node] -= need
        while node := node // 2:
            left, right = tree[2 * node], tree[2 * node + 1]
            best = left if left > right else right
            if tree[node] == best:
                break
            tree[node] = best
    return bins, offsets


def pieces(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Every document's ids and a closing 0, cut after each full sequence.

    The column ids has two bytes for each id, which the vocabulary fits into, little end first.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer_dir)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.array([*encode(text.as_py() or ""), 0], "<u2")
                for start in range(0, len(ids), SEQUENCE):
                    piece = ids[start : start + SEQUENCE]
                    rows.append((doc_id, start, len(piece), piece.tobytes(), len(ids)))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows, strict=True) if rows else [[]] * 5, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids", "doc_tokens"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, start long, length long, ids binary, doc_tokens long")


def pack(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Places every id of every document in a sequence of at most 1024.

    Returns a row per piece: doc_id, start, length, ids, doc_tokens, sequence_id and offset.  The column ids
    has four bytes for each id, little end first; a sequence is its pieces' ids in the order of offset.  A
    null or empty text is its closing id alone.  Repeated rows are packed each.
    """
    n, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = max(1, -(-n // GROUP), -(-size // GROUP_BYTES))

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending"), ("ids", "ascending")])
        length = rows["length"].to_numpy()
        rest = length < SEQUENCE
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        if rest.any():
            sequence[rest], offset[rest] = first_fit_decreasing(length[rest])
        sequence[~rest] = (sequence[rest].max() + 1 if rest.any() else 0) + np.arange((~rest).sum())
        sequence += rows["pack"].to_numpy() << 32
        ids = pa.chunked_array([pa.array([np.frombuffer(x, "<u2").astype("<u4").tobytes() for x in part.to_pylist()], pa.binary()) for part in rows["ids"].chunks], pa.binary())
        rows = rows.drop_columns("pack").set_column(3, "ids", ids)
        return rows.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    dealt = pieces(docs, tokenizer_dir).withColumn("pack", F.pmod(F.xxhash64(F.coalesce("doc_id", F.lit(-1)), F.lit(5)), F.lit(groups)))
    return dealt.groupBy("pack").applyInArrow(
        place, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
