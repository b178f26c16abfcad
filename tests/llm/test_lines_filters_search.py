"""Common lines, the filter audit and ranked search against brute force, on rows made up for these tests."""

import math
import random
import re
from collections import Counter
from itertools import permutations

import pytest

from kempt.llm import filter_audit, lexical_search, line_dedup

SCHEMA = "doc_id long, text string, lang string, n long, score string, rank int, high string, part string, docs int"


def frame(spark, rows):
    """(doc_id, text, lang) rows, with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, 7, "s", 1, "h", "p", 2) for i, t, lang in rows], SCHEMA).repartition(6)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_common_lines(spark):
    rng = random.Random(3)
    common = [f"Menu {i}" for i in range(30)]  # in 0 to about 60 documents
    rows = []
    for i in range(120):
        lines = [c for k, c in enumerate(common) if rng.random() < k / 60] + [f"only {i}", "", "  "]
        lines += rng.choice([[], ["the footer"], ["\t The FOOTER\r"] * 3, ["Éa", "éa"]])
        rng.shuffle(lines)
        rows.append((i - 5, "\n".join(lines), "en"))
    rows += [(500, None, "en"), (501, "", "en"), (502, "the footer\n" * 50_000, None), (503, "the footer", "en"), (503, "another text\nthe footer", "en"), (None, "the footer\nx", "en")]
    rows += [(600, "nine times\nx", "en")] * 3 + [(600 + i, "nine times", "en") for i in range(1, 9)]  # repeated rows are one document

    key = lambda line: lowered(line).strip(" \t\n\v\f\r")
    seen = Counter(k for _, text, _ in set(rows) for k in {key(line) for line in (text or "").split("\n")} if k)
    want = []
    for i, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if seen[key(line)] < 10]
        want.append((str(i), "\n".join(kept), len(lines), len(lines) - len(kept)))
    got = line_dedup.without_common_lines(frame(spark, rows)).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(want)
    assert seen["nine times"] == 9 and seen["the footer"] > 10
    assert line_dedup.without_common_lines(frame(spark, [])).collect() == []


def test_a_key_spread_over_tasks_and_batches():
    """Every way to cut sorted rows into tasks and batches gives the same lines."""
    import numpy as np
    import pyarrow as pa

    docs_of = {1: 3, 2: 12, 3: 9, 4: 10, 5: 1, 6: 25}
    rows = [(0, k, d, 0, line) for k, n in docs_of.items() for d in range(n) for line in range(1 + d % 2)]
    batch = lambda part: pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in np.array(part).T], line_dedup.LINE)
    documents = [i for i in range(1, len(rows)) if rows[i][:4] != rows[i - 1][:4]]
    rng = random.Random(1)
    for _ in range(300):
        cuts = [0, *sorted(rng.sample(documents, rng.randint(0, 4))), len(rows)]
        found, total = [], Counter()
        for a, b in zip(cuts, cuts[1:], strict=False):
            inner = [a, *sorted(rng.sample(range(a + 1, b), min(b - a - 1, rng.randint(0, 5)))), b] if b - a > 1 else [a, b]
            for out in line_dedup._common((batch(rows[x:y]) for x, y in zip(inner, inner[1:], strict=False)), 10):
                for r in out.to_pylist():
                    if r["line"] < 0:
                        total[r["low"]] += r["docs"]
                    else:
                        found.append((r["docs"], r["low"], r["doc_id"], r["line"]))
        got = sorted(x[1:] for x in found if x[0] == 0 or total[x[1]] >= 10)
        assert got == sorted((k, d, line) for _, k, d, _, line in rows if docs_of[k] >= 10)


def test_filter_audit(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(150):
        text = " ".join(rng.choices(words[: rng.choice([40, 400])], k=rng.choice([50, 199, 200, 300])))
        text += rng.choice(["", " #", " ABCDEFGHIJKLMNOPQRSTUVWXYZ" * 2])
        rows.append((i, text, rng.choice(["en", "de", None])))
    rows += [(200 + i, rng.choice(rows)[1], "en") for i in range(60)]
    rows += [(300, None, "fr"), (301, "", "fr"), (None, "one", "de"), (302, "one", "de"), (302, "one", "de"), (303, "É" * 97 + "ABC", "xx")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 260, 2)] + [(4, 1, 1), (None, 1, 1), (999, 1, 1)]

    fails, first = [], {}
    for i, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        first.setdefault(text or "", i)
    once = set()
    for i, text, lang in rows:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        found = {"A"} if len(w) < 200 else set()
        found |= {"B"} if 100 * len(set(w)) < 50 * len(w) else set()
        found |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 3 * len(text) else set()
        found |= {"D"} if re.search(r"[#$%&*|]", text) else set()
        found |= {"E"} if first[text] != i or (i, text) in once else set()
        once.add((i, text))
        fails.append((lang or "", found, any(x[0] == i and x[1] == 1 for x in labels) and i is not None, any(x[0] == i and x[2] == 1 for x in labels) and i is not None))
    want, shares = {}, Counter()
    for part in {f[0] for f in fails}:
        for order in permutations("ABCDE"):
            left = [f for f in fails if f[0] == part]
            for step, letter in enumerate(order, 1):
                gone = [f for f in left if letter in f[1]]
                left = [f for f in left if letter not in f[1]]
                failing = sum(letter in f[1] for f in fails if f[0] == part)
                alone = sum({letter} == f[1] for f in fails if f[0] == part)
                shares[part, letter] += len(gone)
                want[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), alone, sum(f[2] for f in gone), sum(f[3] for f in gone))
    got = filter_audit.audit(frame(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r[:3]): tuple(r[3:9]) for r in got} == want
    assert len(got) == len(want)
    assert all(r["shapley"] == shares[r["part"], r["filter_order"][r["step"] - 1]] for r in got)
    assert filter_audit.audit(frame(spark, []), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect() == []


@pytest.mark.parametrize(("tree", "leaf", "per_pass", "per_tree"), [(4096, 16, 5000, 256), (64, 4, 7, 3)])
def test_ranked_search(spark, monkeypatch, tree, leaf, per_pass, per_tree):
    for name, value in (("TREE", tree), ("LEAF", leaf), ("ITEMS", per_pass), ("ITEMS_OF_TREE", per_tree)):
        monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["Été", "漢字", "A1"]
    pick = lambda n: rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n)
    rows = [(i - 9, " ".join(pick(rng.randint(1, 200))), "en") for i in range(300)]
    rows += [(400 + i, rows[i % 3][1], "en") for i in range(90)]  # equal scores
    rows += [(600, None, "en"), (601, "", "en"), (602, "---", "en"), (603, "w5." * 30_000, "en"), (None, "w1 w2", "en")]
    items = [(i, ", ".join(pick(rng.randint(1, 12)))) for i in range(20)] + [(50, None), (51, "unknown"), (52, "W7 w7 w8"), (None, "w1")]

    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = {i: Counter(term.findall(lowered(t))) for i, t, _ in rows if i is not None}
    counts = {i: c for i, c in counts.items() if c}
    n_docs, n_terms = len(counts), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    want = []
    for item, text in items:
        found = []
        for i, c in counts.items():
            m = 100 - 50 + 50 * c.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(term.findall(lowered(text))) if t in c)
            found += [(-score, i)] if score else []
        want += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(found)[:50], 1) if item is not None]
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    got = lexical_search.ranked(frame(spark, rows), benchmark).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert lexical_search.ranked(frame(spark, []), benchmark).collect() == []
    assert lexical_search.ranked(frame(spark, rows), benchmark.limit(0)).collect() == []


def test_the_tree_leaves_documents_out():
    import numpy as np

    rng = np.random.default_rng(2)
    n, words, common = 2000, 4000, 5
    held = [np.append(np.arange(common), common + rng.choice(words - common, 12, False)) for _ in range(n)]
    row, word = np.repeat(np.arange(n), common + 12), np.concatenate(held)
    value = rng.integers(100_000, 900_000, len(row))
    tree = lexical_search.Tree(np.arange(n), row, word, value, words)
    weight = np.zeros(words, np.int64)
    query = np.append(np.arange(common), held[7][common:])
    weight[query] = np.where(query < common, 100, 5000)
    best = []
    assert tree.search(query, weight, best, 5) < n / 2
    scores = np.bincount(row, weight[word] * value).astype(np.int64)
    assert sorted(best, reverse=True) == sorted(((int(s), -i) for i, s in enumerate(scores)), reverse=True)[:5]
