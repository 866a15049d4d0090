"""Align the tokens of a byte-level and a sentencepiece tokenizer on the same texts.

Both read a text with a space before it. Where tokens of both end at the same
byte, a cut parts the text into groups, and the two tokens are linked.

Texts are cut at word starts, where both tokenizers end a token, into lanes of up
to ``LANE_PIECES`` words. One pointer for each lane and tokenizer says which token
is next; all lanes of a batch advance together, and lanes that are done leave.

Tokens that end together are suffixes of one another, so however large a corpus
is, it can't link more pairs of ids than the vocabularies have suffixes. This
bounds the table of counts that every task gets.

Null and empty texts, and texts that a tokenizer doesn't give back byte by byte,
have no tokens. Repeated rows and rows without an id are aligned like all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kmerflow.llm.text_arrays import small_batches, text_parts
from kmerflow.llm.token_table import (LOST, ByteLevelPieces, SentencePieces, drop_tables, kept_table, packed,
                                      piece_starts, unpacked)

LANE_PIECES = 64
#: A task holds two tables of words.
TABLE_PIECES = 250_000
#: How ids are stored, and for each of them whether it ends a group.
ID_TYPE, CUT_TYPE = "<u2", "u1"
TYPES = {"a": ID_TYPE, "b": ID_TYPE, "a_cuts": CUT_TYPE, "b_cuts": CUT_TYPE}
#: Different pairs that a task gathers before it hands their counts on.
PAIRS_AT_ONCE = 500_000


def common_ends(a_ends: np.ndarray, b_ends: np.ndarray, a_firsts: np.ndarray, b_firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of either side end where one of the other side ends.

    Lane ``i`` starts at the tokens ``a_firsts[i]`` and ``b_firsts[i]`` and ends, on both
    sides at the same byte, before those of the next lane or with the last tokens.
    """
    a_cut, b_cut = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    a, b, last = a_firsts, b_firsts, np.append(a_firsts, len(a_ends))[1:]
    going = a < last
    while True:
        if not going.all():
            a, b, last = a[going], b[going], last[going]
        if not len(a):
            return a_cut, b_cut
        a_end, b_end = a_ends[a], b_ends[b]
        together = a_end == b_end
        a_cut[a[together]] = b_cut[b[together]] = True
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        going = a < last


def align_tokens(docs: DataFrame, tokenizer_json: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, a, b, a_cuts, b_cuts`` of every text: both tokenizers' ids, and whether each one ends a group.

    All but ``id`` are binary values that hold numbers of ``TYPES``.
    """
    if max(len(ByteLevelPieces(tokenizer_json).sizes()), len(SentencePieces(model).sizes())) > np.iinfo(ID_TYPE).max:
        raise ValueError("a vocabulary is too large")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_table = kept_table(ByteLevelPieces, tokenizer_json, True, TABLE_PIECES)
        b_table = kept_table(SentencePieces, model, True, TABLE_PIECES)
        a_size, b_size = a_table.encode.sizes(), np.append(b_table.encode.sizes(), 0)  # the last one is for lost pieces
        for batch in batches:
            for first, data, bounds in text_parts(batch.column(1)):
                a_starts = piece_starts(data, bounds, marks=a_table.encode.marks)
                b_starts = piece_starts(data, bounds, blanks=b" ")
                b_ends = np.append(b_starts, len(data))[1:]
                a, a_counts = a_table.lookup(data, a_starts, np.append(a_starts, len(data))[1:])
                b, b_counts = b_table.lookup(data, b_starts, b_ends)
                a_before, b_before = np.append(0, np.cumsum(a_counts)), np.append(0, np.cumsum(b_counts))
                sizes, lost = b_size[b], b == LOST
                sizes[lost] = np.repeat(b_ends - b_starts, b_counts)[lost]

                piece = np.arange(len(b_starts)) - np.searchsorted(b_starts, bounds)[np.searchsorted(bounds, b_starts, "right") - 1]
                lanes = np.flatnonzero(piece % LANE_PIECES == 0)
                a_cut, b_cut = common_ends(np.cumsum(a_size[a]), np.cumsum(sizes),
                                           a_before[np.searchsorted(a_starts, b_starts[lanes])], b_before[lanes])

                a_bounds = a_before[np.searchsorted(a_starts, bounds)]
                b_bounds = b_before[np.searchsorted(b_starts, bounds)]
                # One byte is the space before an empty text.
                kept = (np.diff(bounds) > 1) & (np.diff(np.append(0, np.cumsum(lost))[b_bounds]) == 0)
                columns = []
                for ids, cut, ends in ((a, a_cut, a_bounds), (b, b_cut, b_bounds)):
                    counts = np.diff(ends)
                    rows = np.repeat(kept, counts)
                    columns += [packed(ids[rows], counts * kept, ID_TYPE), packed(cut[rows], counts * kept, CUT_TYPE)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(kept)), *columns],
                                                 names=["id", "a", "a_cuts", "b", "b_cuts"])

    return docs.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                       F.concat(F.lit(" "), F.coalesce(F.col(f"`{text_col}`"), F.lit(""))).alias("text")).mapInArrow(
        align, "id long, a binary, a_cuts binary, b binary, b_cuts binary")


def _numbers(batch: pa.RecordBatch) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """The numbers of each column and how many each row has."""
    return {c: unpacked(batch.column(c), kind) for c, kind in TYPES.items()}


def _links(rows: dict[str, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """A number for the pair of ids of each link, larger for larger ids of ``b``."""
    a, b = (rows[c][0][rows[f"{c}_cuts"][0] > 0].astype(np.int64) for c in "ab")
    return b << 32 | a


def count_links(aligned: DataFrame) -> DataFrame:
    """``a int, b int, n long``: how often each pair of ids is linked in all texts."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_tables()
        pairs = n = np.zeros(0, np.int64)

        def gathered() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array((pairs >> 32).astype(np.int32)), pa.array(n)],
                names=["a", "b", "n"])

        for batch in small_batches(batches):
            new, counts = np.unique(_links(_numbers(batch)), return_counts=True)
            pairs, place = np.unique(np.concatenate((pairs, new)), return_inverse=True)
            n = np.bincount(place, np.concatenate((n, counts)), len(pairs)).astype(np.int64)
            if len(pairs) > PAIRS_AT_ONCE:
                yield gathered()
                pairs = n = pairs[:0]
        yield gathered()

    return aligned.select(*TYPES).mapInArrow(counted, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def _group_texts(rows: dict[str, tuple[np.ndarray, np.ndarray]], shown: pa.Array) -> pa.Array:
    """Each row's groups as ``a1,a2|b1;a3|b2,b3``, joined from the written form of every id with what follows it."""
    (a, a_counts), (b, b_counts), (a_cuts, _), (b_cuts, _) = (rows[c] for c in ("a", "b", "a_cuts", "b_cuts"))
    a_last, b_last, ends = np.flatnonzero(a_cuts) + 1, np.flatnonzero(b_cuts) + 1, np.cumsum(b_counts)
    a_sizes, b_sizes = np.diff(a_last, prepend=0), np.diff(b_last, prepend=0)
    codes = np.zeros(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.repeat(b_last - b_sizes, a_sizes)] = len(FOLLOWING) * a.astype(np.int64) + a_cuts
    mark = 2 * b_cuts
    mark[ends[b_counts > 0] - 1] = 3
    codes[np.arange(len(b)) + np.repeat(a_last, b_sizes)] = len(FOLLOWING) * b.astype(np.int64) + mark
    joined = shown.take(pa.array(codes))
    offsets = np.frombuffer(joined.buffers()[1], np.int64, len(joined) + 1)
    bounds = np.append(0, ends + np.cumsum(a_counts))
    texts = pa.LargeStringArray.from_buffers(len(ends), pa.py_buffer(offsets[bounds].tobytes()), joined.buffers()[2])
    return texts.cast(pa.string())


#: What may stand behind an id: another one of its group, the group's ids of the other side, another group, nothing.
FOLLOWING = (",", "|", ";", "")


def judge_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """``id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups`` of every text.

    ``n_best`` counts links that no other id of ``a`` has more often with the same id
    of ``b``; ``count_sum`` adds up how often each link's pair occurs in ``counts``.
    """
    table = counts.select((F.shiftleft(F.col("b").cast("long"), 32) + F.col("a")).alias("pair"), "n").toArrow().sort_by("pair")
    pairs, n = table["pair"].to_numpy(), table["n"].to_numpy()
    firsts = np.flatnonzero(np.diff(pairs >> 32, prepend=-1))
    best = n == np.repeat(np.maximum.reduceat(n, firsts), np.diff(np.append(firsts, len(n)))) if len(n) else n

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drop_tables()
        shown = pa.array([f"{i}{mark}" for i in range(1 + np.iinfo(ID_TYPE).max) for mark in FOLLOWING], pa.large_string())
        for batch in small_batches(batches, 128):
            rows = _numbers(batch)
            cuts, tokens = rows["a_cuts"]
            at, ends = np.searchsorted(pairs, _links(rows)), np.append(0, np.cumsum(cuts, dtype=np.int64))[np.append(0, np.cumsum(tokens))]
            groups = np.diff(ends)
            good, total = (np.append(0, np.cumsum(x[at])) for x in (best, n))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(x, pa.int64()) for x in (
                    rows["a"][1], rows["b"][1], groups, groups, np.diff(good[ends]), np.diff(total[ends]))),
                 _group_texts(rows, shown)],
                names=["id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])

    return aligned.mapInArrow(judged, "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                      "count_sum long, groups string")
