"""Ranked search against a plain loop over all documents, on small invented rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from kmerflow.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, top=20):
    """Score every document for every item."""
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(b) for _, b in bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    rows = []
    for item, text in items:
        scores = []
        for i, bag in bags:
            m = 100 - 25 + (25 * sum(bag.values()) * n_docs) // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * ((1_000_000_000 * bag[t]) // (1000 * bag[t] + 12 * m)) for t in terms(text) if bag[t])
            if score > 0:
                scores.append((-score, i))
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: many copies, texts of equal words in another order, odd letters, blanks and a very long one."""
    rng = np.random.default_rng(4)
    words = np.array([*(f"w{i}" for i in range(60)), "É", "Éa", "x_y", "don't", "A1", "日本 語"])
    texts = [" ".join(rng.choice(words, rng.integers(1, 30))) for _ in range(120)]
    texts += [texts[0]] * 50 + [" ".join(reversed(texts[1].split(" ")))] * 3 + [None, "", " -- ", "w1 " * 40_000, "W2,w2;w3"]
    return [(int(i), t, "x", "y", "z") for i, t in zip(rng.permutation(len(texts)), texts, strict=True)]


@pytest.mark.parametrize("cells", [search.BLOCK_CELLS, 50])
def test_search_equals_scoring_every_document(spark, rows, cells):
    items = [(1, rows[0][1]), (2, "w5 w5 É a1"), (3, None), (4, "--"), (5, "unknown words"), (6, "w2 w3 w1"), (6, "x y DON'T 語")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, bag string, class string").repartition(5)
    found = search.search(docs, spark.createDataFrame(items, "item_id long, text string"), block_cells=cells)
    assert sorted(map(tuple, found.collect())) == ranked([r[:2] for r in rows], items)


def test_search_of_empty_tables_finds_nothing(spark, rows):
    docs = spark.createDataFrame(rows[:3], "doc_id long, text string, a string, b string, c string")
    items = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert search.search(docs.limit(0), items).collect() == search.search(docs, items.limit(0)).collect() == []


def test_documents_without_an_id_come_first(spark):
    docs = spark.createDataFrame([(5, "a b"), (None, "b a"), (5, "a b"), (2, "c")], "doc_id long, text string")
    found = search.search(docs, spark.createDataFrame([(1, "a")], "item_id long, text string")).collect()
    assert {r.rank: r.id for r in found} == {1: None, 2: 5, 3: 5}
