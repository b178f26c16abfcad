"""Text operators against brute force, on rows made up for these tests."""

import os
import random
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kempt.llm import bpe, language, licenses, packing, personal_data, queries, repeated_passages, resharding
from kempt.llm.components import components
from kempt.llm.near_duplicates import _divided, near_duplicates
from kempt.llm.packed import pack_sorted, range_bounds
from kempt.llm.suffixes import suffix_array
from kempt.session import materialize

SCHEMA = "doc_id long, text string, component_id string, part int, length string"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, null, empty, blank, short, long and non-ASCII texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß漢") for _ in range(rng.randint(2, 7)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 150))) for _ in range(40)]
    for text in texts[:12]:
        words = text.split()
        for edits in (0, 1, 2, 6):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    texts += [texts[0][:200] + " " + texts[1], texts[2] * 40, None, "", "  \n", "one two", "ONE  two", "one two three", "x" * 60, "x" * 70, "1 + 1 = 2"]
    rng.shuffle(texts)
    return [(i * 3 - 20, t) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "c", 1, "l") for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize(("percent", "width", "block"), [(85, 4, 256), (80, 5, 256), (60, 1, 3)])
def test_near_duplicates_equal_all_pairs(docs, empty, rows, percent, width, block, monkeypatch):
    monkeypatch.setattr("kempt.llm.near_duplicates.BLOCK", block)
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[j : j + width]) for j in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = by_id(near_duplicates(docs, percent, width))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(set(group.values())) < len(group) - 20
    assert near_duplicates(empty).count() == 0


@pytest.mark.parametrize("alone", [0, 1 << 20])
def test_components_of_chains_and_stars(spark, alone, monkeypatch):
    monkeypatch.setattr("kempt.llm.components.LINKS", alone)
    links = [(i, i + 1) for i in range(-5, 20)] + [(100, i) for i in range(90, 130)] + [(7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, -5) for i in range(-5, 21)} | {(i, 90) for i in range(90, 130)} and len(found) == 66
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_large_groups_are_divided_without_a_row_for_each_shingle(spark, monkeypatch):
    """Sets that only share a passage part; near copies among them stay together."""
    plans = []
    monkeypatch.setattr("kempt.llm.near_duplicates.BLOCK", 8)
    monkeypatch.setattr("kempt.llm.near_duplicates.materialize", lambda df: plans.append(df._jdf.queryExecution().toString()) or materialize(df))
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [f"{passage} " + " ".join(f"w{i // 2}x{j}" for j in range(60)) + f" end{i}" for i in range(40)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = _divided(docs, docs.select(F.col("doc_id").alias("node"), F.lit(0).cast("long").alias("component")), 5, 80)
    assert {(r["node"], r["component"]) for r in found.collect()} == {(i, i - i % 2) for i in range(40)}
    assert plans and not any("explode" in plan for plan in plans)


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(1)
    for _ in range(100):
        text = bytes(rng.choice(b"aab \x00") for _ in range(rng.randint(1, 90)))
        got = suffix_array(np.frombuffer(text, np.uint8), 96).tolist()
        assert got == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_passages_equal_all_windows(docs, empty, rows):
    seen, want = set(), {}
    for i, text in rows:
        raw = (text or "").encode()
        windows = [raw[j : j + 50] for j in range(len(raw) - 49)]
        gone = np.zeros(len(raw), bool)
        for j, w in enumerate(windows):
            if w in seen:
                gone[j : j + 50] = True
        seen.update(windows)
        starts = int((gone & ~np.append(False, gone[:-1])[: len(gone)]).sum())
        want[i] = (len(raw), int(gone.sum()), starts, sha256(np.frombuffer(raw, np.uint8)[~gone].tobytes()).hexdigest())
    got = by_id(repeated_passages.without_repeats(docs))
    assert {i: tuple(r)[1:] for i, r in got.items()} == want
    assert repeated_passages.without_repeats(empty).count() == 0


def test_anchors_spread_over_all_ranges():
    """Otherwise a few tasks would hold most of a large corpus."""
    data = np.random.default_rng(3).integers(97, 123, 500_000).astype(np.uint8)
    *_, hashes = repeated_passages.anchors(data, np.array([0, 200_000, 500_000]))
    held = np.diff(range_bounds(np.sort(hashes), 16))
    assert held.min() > 0.8 * held.mean() and held.max() < 1.2 * held.mean()


def test_a_bucket_is_cut_in_parts_of_bounded_size(monkeypatch):
    """The arrays for each byte are made for one part at a time, and marks find their part."""
    sizes = []
    cumsum = np.cumsum
    texts = [chr(97 + i) * 400_000 for i in range(12)]
    docs = pa.table({"doc_id": list(range(12)), "text": texts})
    marks = pa.table({"docs": [pack_sorted(np.array([0, 7, 11]))], "starts": [np.array([0, 10, 399_900], "u4").tobytes()], "sizes": [np.array([50, 60, 100], "u1").tobytes()]})
    monkeypatch.setattr(np, "cumsum", lambda x, *a, **k: sizes.append(len(x)) or cumsum(x, *a, **k))
    got = repeated_passages._cut(docs, marks, True).to_pylist()
    assert max(sizes) <= 1 << 20
    assert {r["doc_id"]: r["n_removed"] for r in got if r["n_removed"]} == {0: 50, 7: 60, 11: 100}
    assert [r["n_spans"] for r in got] == [1, 0, 0, 0, 0, 0, 0, 1, 0, 0, 0, 1] and [len(r["kept"]) for r in got] == [400_000 - r["n_removed"] for r in got]


def test_personal_data_equals_plain_patterns(spark, empty):
    rng = random.Random(2)
    texts = ["".join(rng.choice("1234567890.+-@ ()ab%é") for _ in range(rng.randint(0, 60))) for _ in range(4000)]
    texts += ["mail a.b@c.de, card 4111 1111 1111 1111, +49 (30) 1234567 from 10.0.0.256 or 10.0.0.25"]  # made up
    digits = lambda s: re.sub("[^0-9]", "", s)
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) < 256 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and personal_data.luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    df = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    got = by_id(personal_data.personal_data(df))
    for i, text in enumerate(texts):
        spans = [(m.start(), n, f"{k}:{m.start()}:{m.end()}") for n, (k, (p, ok)) in enumerate(checks.items()) for m in re.finditer(p, text) if ok(m[0])]
        assert got[i]["base_sha256"] == sha256(",".join(s for *_, s in sorted(spans)).encode()).hexdigest(), text
    assert got[-1]["spans"] == "" and got[len(texts) - 1]["n_ip"] == 1
    assert personal_data.personal_data(empty).count() == 0
    cleaned = {r["doc_id"]: r["text"] for r in personal_data.redact(df).collect()}
    assert cleaned[len(texts) - 1] == "mail [email], card [card], [phone] from 10.0.0.256 or [ip]" and cleaned[-1] is None


def test_account_numbers_after_cues_in_any_case():
    automaton = personal_data.anchors()
    # numbers made up for this test
    texts = ["Social Security Number: 123-45-6789", "Customer ID: 12345678", "İİ cUsToMeR iD 12345678", "SSN 123456789", "Iban DE00123412341234123412"]
    assert [personal_data.redacted(t, automaton) for t in texts] == [
        "Social Security Number: [account]", "Customer ID: [account]", "İİ cUsToMeR iD [account]", "SSN [account]", "Iban [account]"
    ]


def test_licences_by_phrase_and_by_text(spark, empty):
    long = "x. Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
    texts = ["The MIT License, the mit license", "GNU General-Public_License CC BY", "mit  lizenz", long, None, "apache", "Apache\nLicense"]
    got = by_id(licenses.licenses(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")))
    values = lambda i: tuple(got[i][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels"))
    assert values(0) == (6, 2, 1, 4, "mit", "mit")
    assert values(1) == (6, 2, 0, 4, "cc-by,gpl", "cc-by,gpl")
    assert values(2) == (2, 0, None, None, "", "")
    assert values(3)[1:] == (0, None, None, "", "mit-text")
    assert values(4) == (0, 0, None, None, "", "") and values(5)[1] == 0 and values(6)[4] == "apache"
    assert licenses.licenses(empty).count() == 0


def test_packing_places_every_id_once(docs, empty, rows):
    from tokenizers import Tokenizer

    tokens = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    pieces = packing.pack(docs, TOKENIZERS).toPandas()
    for i, text in rows:
        ids = np.array([*tokens.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = pieces[pieces.doc_id == i].sort_values("start")
        assert own.start.tolist() == np.cumsum([0, *own.length])[:-1].tolist() and own.length.sum() == len(ids) == own.doc_tokens.iloc[0]
        assert b"".join(own.ids) == ids.tobytes() and own.ids.map(len).tolist() == (4 * own.length).tolist()
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == np.cumsum([0, *sequence.length])[:-1].tolist() and sequence.length.sum() <= 1024
    assert packing.pack(empty, TOKENIZERS).count() == 0


def test_packed_sequences_sum_up_the_ids(spark, docs, scratch, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", TOKENIZERS)
    docs.write.parquet(f"{scratch}/documents.parquet")
    want = {(r["doc_id"], r["start"]): crc32(r["ids"]) for r in packing.pack(docs, TOKENIZERS).collect()}
    assert {(r["doc_id"], r["start"]): r["ids_crc32"] for r in queries.packed_sequences(spark, scratch).collect()} == want


def test_ids_and_decoded_texts_equal_the_tokenizer(docs, empty, rows, spark, scratch, monkeypatch):
    from tokenizers import Tokenizer

    tokens = Tokenizer.from_file(f"{TOKENIZERS}/{bpe.VOCABULARY}")
    odd = ["a  b\t c <|endoftext|> d's I'LL ½² ٣ \x1c\x1d ý ΣΑΣ İI", "É é ﬁ \x85z 12 3.4", "<|startoftext|><|foo|> 'S"]
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    both = docs.select("doc_id", "text").union(more)
    both.write.parquet(f"{scratch}/documents.parquet")
    monkeypatch.setenv("TOKENIZER_DIR", TOKENIZERS)
    got = by_id(bpe.decode(bpe.encode(both, TOKENIZERS, lexicon_words=50), TOKENIZERS))
    sums = by_id(queries.token_round_trip(spark, scratch))
    for i, text in [*rows, *((1000 + i, t) for i, t in enumerate(odd))]:
        ids = tokens.encode(text or "", add_special_tokens=False).ids
        decoded = tokens.decode(ids, skip_special_tokens=False)
        digest = lambda s: sha256(s.encode()).hexdigest()
        assert (got[i]["ids"], got[i]["text"]) == (ids, decoded)
        assert tuple(sums[i])[1:] == (len(ids), digest(" ".join(map(str, ids))), digest(decoded))
    assert bpe.decode(bpe.encode(empty, TOKENIZERS), TOKENIZERS).count() == 0


def test_decoding_keeps_null_ids(spark):
    tokens = bpe.WordPieces(TOKENIZERS).tokens.to_pylist()
    lists = [[300, 301], None, [], [302, 303, 304, 305], [306], None, [307]]
    got = by_id(bpe.decode(spark.createDataFrame([*enumerate(lists)], "doc_id long, ids array<int>"), TOKENIZERS))
    assert [got[i]["text"] for i in range(len(lists))] == [x if x is None else " ".join(tokens[t] for t in x) for x in lists]


def test_resharding_is_even_and_moves_little(docs, empty, rows, spark):
    many = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 37).cast("int")).alias("text"))
    placed = resharding.reshard(many, F.col("doc_id") % 5, 8).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() - sizes.min() <= 80
    before, share = placed.groupby("old_shard")["size"].sum(), placed["size"].sum() / 8
    moved = placed[placed.old_shard != placed.shard]["size"].sum()
    assert moved <= (before - share).clip(lower=0).sum() * 1.01 + 80
    for _, own in placed.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    few = by_id(resharding.reshard(docs, F.lit(0), 4))
    assert {i: (r["size"], r["text_crc32"]) for i, r in few.items()} == {i: (len((t or "").encode()) + 1, crc32((t or "").encode())) for i, t in rows}
    assert resharding.reshard(empty, F.lit(0), 4).count() == 0


@pytest.mark.parametrize(("old", "new"), [(12, 8), (12, 1), (3, [1, 2, 0.5]), (5, [3, 1]), (2, [1, 0, 1])])
def test_fewer_shards_and_given_capacities_move_the_fewest_bytes(spark, old, new):
    docs = spark.range(20000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 37).cast("int")).alias("text"))
    placed = resharding.reshard(docs, F.col("doc_id") % old, new).toPandas()
    weights = [1] * new if isinstance(new, int) else new
    total, before, after = placed["size"].sum(), placed.groupby("old_shard")["size"].sum(), placed.groupby("shard")["size"].sum()
    capacity = [total * w / sum(weights) for w in weights]
    assert len(placed) == 20000 and set(placed.shard) <= set(range(len(weights)))
    assert all(abs(after.get(i, 0) - c) <= 1000 for i, c in enumerate(capacity))  # a block has about 400 bytes
    fewest = sum(max(0, size - (capacity[i] if i < len(capacity) else 0)) for i, size in before.items())
    assert placed[placed.old_shard != placed.shard]["size"].sum() <= fewest + 1000 * len(weights)


def test_resharding_keeps_columns_with_names_of_its_own(spark, scratch):
    names = ["doc_id", "text", "_size", "_crc32", "_block", "_begin", "_row", "_id", "a.b"]
    docs = spark.createDataFrame([(i, "x" * i, *["own"] * 7) for i in range(50)], names)
    after = resharding.rewrite(docs, F.lit(0), f"{scratch}/a", 2)
    assert after.columns == [*names, "_old_shard", "_slot", "_shard"]
    assert sorted(tuple(r)[:9] for r in after.collect()) == [tuple(r) for r in docs.collect()]


def test_rewritten_shards_hold_every_row(spark, scratch):
    rows = [(None if i % 50 == 0 else i // 2, None if i % 31 == 0 else "é" * (i % 37), f"s{i}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(4)
    old = F.when(F.col("doc_id") % 2 == 0, 0).otherwise(1)
    after = resharding.rewrite(docs, old, f"{scratch}/a", 4)
    assert sorted(after.select(docs.columns).collect(), key=lambda r: r["shard"]) == sorted(docs.collect(), key=lambda r: r["shard"])
    stored = spark.read.parquet(f"{scratch}/a").toPandas()
    assert len(stored) == len(rows)
    for _, own in stored.groupby("_shard"):
        assert sorted(own._slot) == list(range(len(own)))
    again = resharding.rewrite(after, F.col("_shard"), f"{scratch}/b", 4)
    assert again.columns == after.columns and again.count() == len(rows)


def test_shards_that_keep_their_documents_are_not_written(spark, scratch):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("abc").alias("text"))
    old = F.when(F.col("doc_id") < 1000, 0).when(F.col("doc_id") < 2800, 1).otherwise(2)
    after = resharding.rewrite(docs.where("doc_id < 3000"), old, f"{scratch}/a", 3)
    assert {r["_shard"] for r in spark.read.parquet(f"{scratch}/a").select("_shard").distinct().collect()} == {1, 2}
    assert after.select("doc_id").distinct().count() == after.count() == 3000


def test_language_of_held_out_documents(spark, data_root, empty):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = language.held_out(F.col("doc_id"))
    trees = language.fit(docs.where(~held))
    found = language.identify(docs, trees).join(docs.where(held).select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = by_id(language.identify(spark.createDataFrame([(1, None), (2, ""), (3, "12 ?!")], "doc_id long, text string"), trees))
    assert {r["lang_pred"] for r in odd.values()} == {"und"}
    assert language.fit(empty.withColumn("lang", F.lit("en"))) is None
    assert {r["lang_pred"] for r in language.identify(docs.limit(3), None).collect()} == {"und"}


def test_a_text_with_many_copies_leaves_room_for_its_language(spark):
    rng = random.Random(8)
    text = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(5)) for _ in range(30))
    rows = [(text("abcde"), "one") for _ in range(300)] + [(text("vwxyz"), "two") for _ in range(300)]
    copies = spark.range(3_000_000).select(F.lit("12345 " * 20).alias("text"), F.lit("one").alias("lang"))
    trees = language.fit(spark.createDataFrame(rows, "text string, lang string").union(copies))
    assert trees.languages == ["one", "two"]
    new = [(i, text("abcde" if i % 2 else "vwxyz")) for i in range(20)]
    found = by_id(language.identify(spark.createDataFrame(new, "doc_id long, text string"), trees))
    assert all(found[i]["lang_pred"] == ("one" if i % 2 else "two") and found[i]["nats_per_byte"] < 2.5 for i, _ in new)


def test_long_digit_runs_after_a_cue_end():
    automaton = personal_data.anchors()
    assert personal_data.find("account " + "1" * 10_000 + "a", automaton) == []
    assert personal_data.find("account " + "12 " * 5000 + "x", automaton) == [(8, 15_007, "account")]


def test_long_white_space_is_encoded():
    ids = packing.token_ids(TOKENIZERS)
    blanks = ids("a" + " " * 1_000_000 + "b")
    assert blanks == [64, *[blanks[1]] * 999_999, blanks[-1]] and len(blanks) == 1_000_001


def test_trailing_white_space_needs_no_second_encoder():
    assert len(packing.encoder(TOKENIZERS).encode("a" + " " * 1_000_000)) > 1
