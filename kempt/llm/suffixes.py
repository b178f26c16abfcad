"""Two-stage suffix sorting of byte strings up to a fixed depth."""

from __future__ import annotations

import numpy as np

from kempt.llm.hashing import U64


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number; zeros follow the text."""
    out = text.astype(np.uint64)
    for n in (1, 2, 4):
        out = (out << U64(8 * n)) | np.append(out[n:] if n < len(out) else out[:0], np.zeros(min(n, len(out)), np.uint64))
    return out


def suffix_array(text: np.ndarray, depth: int, words: np.ndarray | None = None) -> np.ndarray:
    """Positions of ``text`` in the order of the suffixes there, exact for ``depth`` bytes.

    Suffixes smaller than their successor are sorted directly.  Every other one follows from its
    successor, which comes earlier: a scan over the buckets of first bytes puts it in its place.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    words = words_at(text) if words is None else words
    # type by the next different byte; the last suffix is greater than the empty one
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    smaller = np.append(text[1:] > text[:-1], False)[change]
    smaller = np.repeat(smaller, np.diff(np.append(-1, change)))

    direct = np.flatnonzero(smaller)
    direct = direct[np.argsort(words[direct], kind="stable")]
    tied = np.zeros(len(direct) + 1, bool)
    tied[1:-1] = words[direct[1:]] == words[direct[:-1]]
    for at in range(8, depth, 8):  # only runs of equal beginnings are sorted further
        open_ = np.flatnonzero(tied[1:] | tied[:-1])
        if not len(open_):
            break
        rows = direct[open_]
        group = np.cumsum(~tied[:-1][open_])
        key = np.where(rows + at < n, words[np.minimum(rows + at, n - 1)], U64(0))
        order = np.lexsort((key, group))
        direct[open_], key = rows[order], key[order]
        tied[open_[1:]] &= key[1:] == key[:-1]

    first = text[direct]
    bound = np.searchsorted(first, np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in np.unique(text).tolist():
        layer = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(layer):  # runs of this byte follow from the suffixes just placed
            bucket.append(layer)
            before = layer[layer > 0] - 1
            layer = before[(text[before] == byte) & ~smaller[before]]
        bucket.append(direct[bound[byte] : bound[byte + 1]])
        placed = np.concatenate(bucket)
        out.append(placed)
        before = placed[placed > 0] - 1
        before = before[(text[before] > byte) & ~smaller[before]]
        before = before[np.argsort(text[before], kind="stable")]
        kinds, begin = np.unique(text[before], return_index=True)
        for kind, part in zip(kinds.tolist(), np.split(before, begin[1:]), strict=False):
            waiting[kind].append(part)
    return np.concatenate(out)


def share_prefix(words: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the suffixes at ``a`` and ``b`` have a common prefix of ``length`` (8 or more) bytes."""
    same = np.ones(len(a), bool)
    for at in [*range(0, length - 7, 8), length - 8]:
        left = np.flatnonzero(same)
        same[left] = words[a[left] + at] == words[b[left] + at]
    return same
