"""Byte-pair encoding and decoding with a lexicon of the corpus's frequent words.

Words are counted over all documents.  The most frequent ones are encoded once and compiled into a
shared-suffix transducer (``lexicon``), which every task maps into memory.  Other words are merged
pair by pair, exactly, once in each batch of documents.
"""

from __future__ import annotations

import json
import os
import tempfile
import unicodedata
import uuid
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kempt.llm.hashing import chunks
from kempt.llm.lexicon import Lexicon, compile_lexicon
from kempt.stored import stored, stored_for

VOCABULARY = "word_bpe_49k.json"
#: Words in the lexicon.
WORDS = 150_000
#: Bytes of text whose words are looked up at once.
BATCH = 16_000_000


class WordPieces:
    """The parts of a tokenizer file: splitting into words, merging, and the tokens' strings."""

    def __init__(self, folder: str):
        import regex
        from tokenizers import Tokenizer

        path = os.path.join(folder, VOCABULARY)
        with open(path, encoding="utf-8") as f:
            described = json.load(f)
        pattern = described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}")).findall
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        whole = Tokenizer.from_file(path)
        vocabulary = {i: t for t, i in whole.get_vocab(with_added_tokens=True).items()}
        self.tokens = pa.array([vocabulary.get(i, "") for i in range(max(vocabulary) + 1)], pa.string())
        self.model = whole.model
        # bytes as the printable characters that stand for them in the vocabulary
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        self.shown = {**{b: b for b in plain}, **{b: 256 + i for i, b in enumerate(others)}}

    def split(self, text: str) -> list[str]:
        """Words of a text, and special tokens as they are."""
        if text.isascii() and text.isalpha():
            return [text.lower()]
        if "<|" not in text:
            return self.words(self.folded(text))
        out = []
        for part in self.marks.split(text):
            out += [part] if part in self.special else self.words(self.folded(part))
        return out

    @staticmethod
    def folded(text: str) -> str:
        text = unicodedata.normalize("NFC", text)
        # a final capital sigma becomes an ordinary small one
        return "σ".join(part.lower() for part in text.split("Σ")) if "Σ" in text else text.lower()

    def merge(self, word: str) -> list[int]:
        if word in self.special:
            return [self.special[word]]
        return [t.id for t in self.model.tokenize(word.encode().decode("latin-1").translate(self.shown))]


def stretches(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, pa.DictionaryArray]]:
    """Texts cut at blanks and line ends, which no word or special token spans.

    Most stretches recur, so that only the different ones need to be split into words.  For runs of
    whole texts of about ``BATCH`` bytes: the first row, where each text begins, and the stretches.
    """
    for row, _, off in chunks(texts, BATCH):
        cut = pc.split_pattern(pc.replace_substring(texts.slice(row, len(off) - 1).fill_null(""), "\n", " "), " ")
        begins = cut.offsets.to_numpy().astype(np.int64)
        yield row, begins - begins[0], cut.flatten().dictionary_encode()


def runs(values: np.ndarray, bound: np.ndarray, pick: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The picked runs of values end to end, and where each begins; run i is ``bound[i]`` to ``bound[i + 1]``."""
    size = bound[pick + 1] - bound[pick]
    begins = np.append(0, np.cumsum(size))
    return values[np.arange(begins[-1]) + np.repeat(bound[pick] - begins[:-1], size)], begins


def frequent_words(docs: DataFrame, tokenizer_dir: str, n: int = WORDS) -> list[str]:
    """At most ``n`` words: all that recur often enough in all documents.

    Words are first counted by how often they occur, in steps of a sixteenth of a doubling.  That gives the least
    count with no more than ``n`` words at or above it, so that only those words reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = WordPieces(tokenizer_dir)
        seen: Counter = Counter()

        def rows() -> pa.RecordBatch:
            words: Counter = Counter()
            for stretch, times in seen.items():
                for word in pieces.split(stretch):
                    words[word] += times
            return pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for _, _, found in stretches(batch.column("text")):
                times = np.bincount(found.indices.to_numpy(), minlength=len(found.dictionary))
                for stretch, more in zip(found.dictionary.to_pylist(), times.tolist(), strict=True):
                    seen[stretch] += more
                if len(seen) > 500_000:
                    yield rows()
                    seen.clear()
        yield rows()

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    with stored_for():
        recurring = stored(counts.where("n > 1").withColumn("step", F.floor(F.log2("n") * 16).cast("int")))
        least, words = 1 << 30, 0
        for step, more in recurring.groupBy("step").count().orderBy(F.desc("step")).collect():  # at most 16 steps for each doubling
            words += more
            if words > n:
                break
            least = step
        return [r["word"] for r in recurring.where(F.col("step") >= least).select("word").collect()]


def ship_lexicon(docs: DataFrame, tokenizer_dir: str, words: list[str]) -> str:
    """Compiles the words' encodings and hands the file to all executors; returns its name."""
    pieces = WordPieces(tokenizer_dir)
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    compile_lexicon({w.encode(): pieces.merge(w) for w in words}).tofile(path)
    docs.sparkSession.sparkContext.addFile(path)  # later executors fetch it too
    return name


def encode(docs: DataFrame, tokenizer_dir: str, lexicon_words: int = WORDS) -> DataFrame:
    """The token ids of every text: doc_id and ids.

    A null text is empty, with no ids.  Every row of ``docs`` gives a row.
    """
    docs = docs.select("doc_id", "text")
    name = ship_lexicon(docs, tokenizer_dir, frequent_words(docs, tokenizer_dir, lexicon_words))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, lexicon = WordPieces(tokenizer_dir), Lexicon.open(SparkFiles.get(name))

        def token_ids(begins: np.ndarray, found: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
            """Token ids of all texts end to end, and where each text begins."""
            parts = [pieces.split(stretch) for stretch in found.dictionary.to_pylist()]
            number: dict[str, int] = {}
            words = np.array([number.setdefault(word, len(number)) for part in parts for word in part], np.int64)
            place = lexicon.places([word.encode() for word in number])
            listed = len(lexicon.bound) - 1
            merged = [pieces.merge(word) for word, at in zip(number, place.tolist(), strict=True) if at < 0]
            place[place < 0] = listed + np.arange(len(merged))
            ids = np.concatenate([lexicon.ids, np.array([i for own in merged for i in own], np.int32)])
            bound = np.append(lexicon.bound, lexicon.bound[-1] + np.cumsum([len(own) for own in merged], dtype=np.int64))
            words, first_word = runs(words, np.cumsum([0, *map(len, parts)]), found.indices.to_numpy())
            ids, first_id = runs(ids, bound, place[words])
            return ids, first_id[first_word[begins]]

        for batch in batches:
            for row, begins, found in stretches(batch.column("text")):
                ids, bound = token_ids(begins, found)
                columns = [batch.column("doc_id").slice(row, len(bound) - 1), pa.ListArray.from_arrays(pa.array(bound, pa.int32()), pa.array(ids, pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids"])

    return docs.mapInArrow(look_up, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, tokenizer_dir: str) -> DataFrame:
    """The text of every list of token ids: doc_id, ids and text.

    The text is the tokens joined by spaces, as this vocabulary has no decoder.  Unknown ids are skipped; null
    ids give a null text.  Every row of ``encoded`` gives a row.
    """
    tokens = F.split(F.lit("\n".join(WordPieces(tokenizer_dir).tokens.to_pylist())), "\n")  # a constant, split once
    return encoded.select("doc_id", "ids", F.array_join(F.transform("ids", lambda i: F.get(tokens, i)), " ").alias("text"))
