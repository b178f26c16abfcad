"""Licence texts in documents, found through a positional index of rare words.

The index holds, for the rarest words of every template, their place in it.  Where a document has such a
word, the template would begin that many words before.  A template is a candidate where its rare
words agree on one beginning; it is reported if the phrase that it can't do without stands there
too and enough of the rest agrees.  How rare a word is comes from its frequency in all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kempt.llm.hashing import ALPHANUMERIC, chunks, word_hashes

#: Short mentions, which have to stand word for word, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Openings of licence texts, their labels, and the words in them that are mandatory.
TEXTS = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": ("mit-text", "permission is hereby granted free of charge"),
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license": ("apache-text", "you may not use this file except in compliance with the license"),
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": ("gpl-text", "you can redistribute it and or modify it"),
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": ("bsd-text", "redistribution and use in source and binary forms"),
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": ("isc-text", "for any purpose with or without fee"),
    "this source code form is subject to the terms of the mozilla public license": ("mpl-text", "subject to the terms of the mozilla public license"),
    "this is free and unencumbered software released into the public domain": ("unlicense-text", "released into the public domain"),
}
#: Rare words that a template is indexed by, and the share of its words that must agree.
RARE_WORDS = 3
AGREEMENT = 0.8


@dataclass
class Template:
    label: str
    words: list[str]
    mandatory: slice
    least: float


def templates() -> list[Template]:
    out = [Template(label, text.split(), slice(None), 1.0) for text, label in PHRASES.items()]
    for text, (label, key) in TEXTS.items():
        at = len(text[: text.index(key)].split())
        out.append(Template(label, text.split(), slice(at, at + len(key.split())), AGREEMENT))
    return out


def _hashes(words: list[str]) -> np.ndarray:
    text = " ".join(words).encode()
    return word_hashes(np.frombuffer(text, np.uint8), np.array([0, len(text)]), ALPHANUMERIC)[0]


def document_frequencies(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """In how many documents each of the given words stands."""
    wanted = _hashes(words)
    order = np.argsort(wanted)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(words), np.int64)
        for batch in batches:
            for _, data, off in chunks(batch.column("text")):
                found, first = word_hashes(data, off, ALPHANUMERIC)
                at = np.minimum(np.searchsorted(wanted[order], found), len(words) - 1)
                hit = np.flatnonzero(wanted[order][at] == found)
                doc = np.searchsorted(first, hit, "right") - 1
                total += np.bincount(np.unique(doc * len(words) + order[at[hit]]) % len(words), minlength=len(words))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(words))), pa.array(total)], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    return {words[r["word"]]: r["n"] for r in rows}


def licenses(docs: DataFrame) -> DataFrame:
    """Licence mentions and texts in every document.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.  Returns doc_id, n_words,
    n_base (places of the short mentions), first_word and last_word (the smallest and largest of
    them, from 0; null without any), base_labels, labels (with those of licence texts) and score,
    the best agreement with a template.  A null text is empty; every row of ``docs`` gives a row.
    """
    known = templates()
    seen = document_frequencies(docs, sorted({w for t in known for w in t.words}))
    hashes = [_hashes(t.words) for t in known]
    rare = [sorted(range(len(t.words)), key=lambda i: (seen.get(t.words[i], 0), i))[:RARE_WORDS] for t in known]
    postings: dict[int, list[tuple[int, int]]] = {}
    for k, places in enumerate(rare):
        for i in places:
            postings.setdefault(int(hashes[k][i]), []).append((k, i))
    index = np.array(sorted(postings), np.uint64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            n_words, places, scores = np.zeros(n, np.int64), [[] for _ in range(n)], np.zeros(n)
            base, every = [set() for _ in range(n)], [set() for _ in range(n)]
            for row, data, off in chunks(batch.column("text")):
                words, first = word_hashes(data, off, ALPHANUMERIC)
                n_words[row : row + len(off) - 1] = np.diff(first)
                at = np.minimum(np.searchsorted(index, words), len(index) - 1)
                hits = np.flatnonzero(index[at] == words)
                begins: list[list[np.ndarray]] = [[] for _ in known]
                for j, word in enumerate(index.tolist()):
                    for k, i in postings[word]:
                        begins[k].append(hits[at[hits] == j] - i)
                for k, t in enumerate(known):
                    start, votes = np.unique(np.concatenate(begins[k]), return_counts=True)
                    start = start[votes >= min(len(rare[k]), 2 if t.least < 1 else RARE_WORDS)]
                    doc = np.searchsorted(first, start, "right") - 1
                    fits = (start >= 0) & (start + len(t.words) <= first[np.minimum(doc + 1, len(first) - 1)])
                    start, doc = start[fits], doc[fits]
                    same = words[start[:, None] + np.arange(len(t.words))] == hashes[k] if len(start) else np.zeros((0, 1), bool)
                    agreed = same.mean(1) if len(start) else np.zeros(0)
                    for s, d, a in zip(start, doc, agreed, strict=True) if len(start) else ():
                        if a >= t.least and same[np.searchsorted(start, s)][t.mandatory].all():
                            every[row + d].add(t.label)
                            scores[row + d] = max(scores[row + d], a)
                            if t.least == 1:
                                base[row + d].add(t.label)
                                places[row + d].append(int(s - first[d]))
            columns = [
                batch.column("doc_id"), pa.array(n_words), pa.array([len(p) for p in places], pa.int64()),
                pa.array([min(p, default=None) for p in places], pa.int64()), pa.array([max(p, default=None) for p in places], pa.int64()),
                pa.array([",".join(sorted(x)) for x in base]), pa.array([",".join(sorted(x)) for x in every]), pa.array(scores),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
