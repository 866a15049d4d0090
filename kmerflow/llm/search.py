"""Ranked lexical search: the best documents of a whole corpus for each of a set of query texts.

1. Only terms of the queries can score, so every document shrinks to a bag: how
   often it holds each of them, and its length class ``m``.
2. Documents with equal bags and ``m`` score alike for every query. They are
   grouped by a hash, compared in full, and scored once.
3. Every task keeps the best classes of its own rows for each query; the best of
   all are expanded to their documents by ascending id.

Queries are taken in blocks whose table of terms by queries has at most
``BLOCK_CELLS`` cells, which bounds what a task holds; every block runs over all
documents.

Terms are runs of letters and digits, and of all characters beyond ASCII; only
A-Z are lower-cased. Null texts have no terms. A query without terms finds
nothing. Repeated queries and documents each count; documents that share an id
are told apart only by their texts, and documents without an id come first.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kmerflow.config import stored
from kmerflow.llm.text_arrays import lower_ascii, span_hashes, text_parts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Cells of the table of terms by queries that every task holds.
BLOCK_CELLS = 1 << 22
#: Cells of the table of documents by terms that a task fills at once.
CELLS = 1 << 21

_IN_TERM = np.ones(256, bool)
_IN_TERM[:128] = [chr(i).isalnum() for i in range(128)]


def terms_of(text: str | None) -> list[str]:
    """The terms of a text in order."""
    return [t.translate(_LOWER) for t in TERM.findall(text or "")]


_LOWER = {i: i + 32 for i in range(65, 91)}


def _term_hashes(terms: list[str]) -> np.ndarray:
    raw = [t.encode() for t in terms]
    ends = np.cumsum([len(r) for r in raw], dtype=np.int64)
    return span_hashes(np.frombuffer(b"".join(raw), np.uint8), np.append(0, ends)[:-1], ends)


def _bags(terms: list[str]):
    """``id, n, bag``: all terms of a text and a row ``(term, count)`` for each of ``terms`` in it, as bytes."""
    hashes = _term_hashes(terms)
    order = np.argsort(hashes)
    known = hashes[order]
    sizes = np.array([len(t.encode()) for t in terms], np.int64)

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_parts(batch.column(1)):
                data = lower_ascii(data)
                inside = np.concatenate(([False], _IN_TERM[data], [False]))
                cut = np.zeros(len(data) + 1, bool)
                cut[bounds] = True
                starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
                ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
                text = np.searchsorted(bounds, starts, "right") - 1
                found = span_hashes(data, starts, ends)
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                term = order[at]
                hit = (known[at] == found) & (sizes[term] == ends - starts)
                keys, counts = np.unique(text[hit] * len(terms) + term[hit], return_counts=True)
                pairs = np.stack([keys % len(terms), counts], axis=1).astype("<i4").tobytes()
                at = 8 * np.searchsorted(keys, np.arange(len(bounds)) * len(terms))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(bounds) - 1),
                     pa.array(np.bincount(text, minlength=len(bounds) - 1)),
                     pa.array([pairs[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)], pa.binary())],
                    names=["id", "n", "bag"])
    return bags


def _documents_with(terms: int):
    """How many documents hold each term."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4")[::2], minlength=terms)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(terms)), pa.array(held)], names=["term", "df"])
    return counted


def _best_classes(weights: np.ndarray, items: list[Counter], top: int):
    """``item, class, least, score`` of the ``top`` best classes among a task's rows for each item."""
    asked = np.zeros((len(weights), len(items)))
    for i, wanted in enumerate(items):
        for term, times in wanted.items():
            asked[term, i] = times * weights[term]
    # Counts score below 10^6, so sums below 2^53 are exact as floating-point numbers in any order.
    if asked.sum(axis=0).max(initial=0) * 1e6 >= 2 ** 53:
        raise ValueError("a query is too long for exact scores")

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros((0, 3), np.int64) for _ in items]  # score, smallest id, class
        rows = max(1, CELLS // max(1, len(weights)))
        for whole in batches:
            for batch in (whole.slice(i, rows) for i in range(0, whole.num_rows, rows)):
                bags = batch.column("bag").to_pylist()
                row = np.repeat(np.arange(len(bags)), [len(b) // 8 for b in bags])
                term, tf = np.frombuffer(b"".join(bags), "<i4").astype(np.int64).reshape(-1, 2).T
                table = np.zeros((len(bags), len(weights)))
                table[row, term] = 1_000_000_000 * tf // (1000 * tf + 12 * batch.column("m").to_numpy()[row])
                scores = (table @ asked).astype(np.int64)
                least, classes = batch.column("least").to_numpy(), batch.column("class").to_numpy()
                for i in range(len(items)):
                    mine, limit = scores[:, i], kept[i][-1, 0] if len(kept[i]) == top else 1
                    at = np.flatnonzero(mine >= limit)
                    if len(at):
                        both = np.concatenate((kept[i], np.stack([mine[at], least[at], classes[at]], axis=1)))
                        kept[i] = both[np.lexsort((both[:, 2], both[:, 1], -both[:, 0]))[:top]]
        found = np.concatenate([np.zeros((0, 3), np.int64), *kept])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(items)), [len(k) for k in kept])), *map(pa.array, found.T[::-1])],
            names=["item", "class", "least", "score"])
    return best


def _search_block(texts: DataFrame, items: list[tuple[int, list[str]]], top: int) -> DataFrame:
    terms = sorted({t for _, asked in items for t in asked})
    number = {t: i for i, t in enumerate(terms)}
    bags = stored(texts.mapInArrow(_bags(terms), "id long, n long, bag binary")
                  .withColumn("row", F.monotonically_increasing_id()), "query_bags")
    n_docs, n_terms = bags.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(terms), np.int64)
    for term, df in (bags.select("bag").mapInArrow(_documents_with(len(terms)), "term long, df long")
                     .groupBy("term").agg(F.sum("df")).collect()):  # a row for each term of the block
        held[term] = df
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()])

    # Grouping compares bags in full, so different ones stay apart even if they share a hash. A class of
    # copies can only show its first documents, so the others are left behind before the rows are shuffled.
    m = F.expr(f"75 + (25 * n * {n_docs}L) div {max(1, n_terms)}L")
    same = (Window.partitionBy("hash", "m", "bag").orderBy("id", "row")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    members = (bags.filter("length(bag) > 0").select("id", "row", m.alias("m"), "bag")
               .withColumn("hash", F.xxhash64("m", "bag"))
               .withColumn("place", F.row_number().over(same)).filter(F.col("place") <= top)
               .withColumn("class", F.first("row").over(same)))
    members = stored(members.select("class", "id", "m", F.when(F.col("place") == 1, F.col("bag")).alias("bag")), "bag_classes")
    classes = members.filter("bag IS NOT NULL").select("class", F.coalesce("id", F.lit(-1 << 63)).alias("least"), "m", "bag")

    asked = [Counter(number[t] for t in wanted) for _, wanted in items]
    order = Window.partitionBy("item").orderBy(F.desc("score"), "least", "class")
    # Each class before a document's own in this order holds a better document, so the first ones are enough.
    best = (classes.mapInArrow(_best_classes(weights, asked, top), "item long, class long, least long, score long")
            .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= top).select("item", "class", "score"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "id"))
    names = texts.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(items)], "item long, query long")
    return (best.join(members.select("class", "id"), "class").withColumn("rank", rank).filter(F.col("rank") <= top)
            .join(names, "item").select("query", "rank", "id", "score"))


def search(docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id",
           query_text_col: str = "text", top: int = 20, block_cells: int = BLOCK_CELLS) -> DataFrame:
    """``query, rank, id, score``: each query's ``top`` best documents, equal scores by ascending id."""
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    found, block, terms = [], [], set()
    for item, text in queries.select(F.col(f"`{query_col}`").cast("long"), F.col(f"`{query_text_col}`")).toLocalIterator():
        asked = terms_of(text)
        if block and len(terms.union(asked)) * (len(block) + 1) > block_cells:
            found.append(_search_block(texts, block, top))
            block, terms = [], set()
        if asked:
            block.append((item, asked))
            terms.update(asked)
    if block:
        found.append(_search_block(texts, block, top))
    return reduce(DataFrame.unionByName, found,
                  texts.sparkSession.createDataFrame([], "query long, rank int, id long, score long"))
