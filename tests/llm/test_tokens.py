"""Token files and token tables against whole texts and plain codes, on small invented rows."""

import heapq
import itertools
import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from kmerflow.llm import queries, token_files
from kmerflow.llm.token_table import ByteLevelPieces, TokenTable, piece_starts

SCHEMA = "doc_id long, text string, id string, tokens string"
# Made-up texts: white space of all kinds, special tokens, other scripts, marks and very long rows.
TEXTS = ["Hello, world. It's  we'll\n\n go<|endoftext|> on", "", None, "   ", "a", "word   x", "x　 y   z  ",
         "你好 世界。 Да, привет мир!", "tab\t\tand\r\nlines \n end ", "1,000.50 a.b?c:d;e! f", "\U0001f600 ok \U0001f600\U0001f600",
         "same text here", "same text here", "don't <|endof text|> .<|endoftext|>.", "café été́ naïve’s",
         " ".join(f"w{i % 977}" for i in range(60_000)), "x" * 5_000, "\x00\x1c odd\x85 \x7f bytes"]


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    t.no_truncation()
    t.no_padding()
    return t


def rows():
    """Extra columns clash with names that the operators use; the last rows have no id or share one."""
    return ([(7 * i % 101, t, "x", "y") for i, t in enumerate(TEXTS)]
            + [(None, "no id", None, None), (500, "twice", "a", "b"), (500, "twice", "a", "b")])


def test_pieces_give_the_ids_of_whole_texts(tokenizer):
    pieces = ByteLevelPieces(queries.byte_tokenizer())
    table = TokenTable(pieces, most=10)
    for texts in (TEXTS, TEXTS[::-1]):
        raw = [(t or "").encode() for t in texts]
        data, bounds = np.frombuffer(b"".join(raw), np.uint8), np.append(0, np.cumsum([len(r) for r in raw]))
        starts = piece_starts(data, bounds, marks=pieces.marks)
        ids, counts = table.lookup(data, starts, np.append(starts, len(data))[1:])
        ends = np.append(0, np.cumsum(counts))[np.searchsorted(starts, bounds)]
        for t, a, b in zip(texts, ends[:-1], ends[1:], strict=True):
            assert ids[a:b].tolist() == tokenizer.encode(t or "", add_special_tokens=False).ids


@pytest.mark.parametrize("parts", [(1 << 24, 1 << 16), (5_000, 300)])
def test_token_files_give_back_every_document_in_order(spark, tmp_out, tokenizer, parts):
    docs = spark.createDataFrame(rows(), SCHEMA).repartition(3)
    token_files.write_tokens(token_files.encode_texts(docs, queries.byte_tokenizer(), end_id=0), tmp_out + "/t", *parts)
    got = sorted(((-1 if r.id is None else r.id, r.start, r.n_tokens, zlib.crc32(r.tokens))
                  for r in token_files.read_tokens(spark, tmp_out + "/t").collect()))
    expected, start = [], 0
    for i, text in sorted((-1 if r[0] is None else r[0], r[1] or "") for r in rows()):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == expected


def test_token_files_of_an_empty_table(spark, tmp_out):
    none = spark.createDataFrame([], SCHEMA)
    token_files.write_tokens(token_files.encode_texts(none, queries.byte_tokenizer()), tmp_out + "/t")
    assert token_files.read_tokens(spark, tmp_out + "/t").collect() == []


def test_code_lengths_are_the_shortest():
    rng = np.random.default_rng(3)
    for n in (2, 3, 17, 300):
        counts = (rng.pareto(0.7, n) * 10).astype(int) + 1
        heap = counts.tolist()
        heapq.heapify(heap)
        least = 0
        while len(heap) > 1:
            pair = heapq.heappop(heap) + heapq.heappop(heap)
            least += pair
            heapq.heappush(heap, pair)
        bits = token_files.code_lengths(counts, 40)
        assert (counts * bits).sum() == least and (0.5 ** bits).sum() == 1
    for counts in ([1, 1, 2, 4, 8, 90], [5, 1, 0, 40, 7]):
        bits = token_files.code_lengths(np.array(counts), 3)
        possible = [sum(c * b for c, b in zip(counts, lengths, strict=True))
                    for lengths in itertools.product(*[(1, 2, 3) if c else (0,) for c in counts])
                    if sum(0.5 ** b for b in lengths if b) <= 1]
        assert (np.array(counts) * bits).sum() == min(possible) and bits.max() <= 3


def test_coded_ids_decode_from_any_mark():
    rng = np.random.default_rng(5)
    ids = (rng.pareto(0.5, 20_000)).astype(int) % 3_000
    code = token_files.Code(token_files.code_lengths(np.bincount(ids), 14))
    bounds = np.array([0, 0, 1, 700, 20_000])
    coded, at, offsets = code.encode(ids, bounds)
    for a, b, first in zip(bounds[:-1], bounds[1:], at[:-1], strict=True):
        for mark in range(a, b, 997):
            run = token_files.decode(coded, np.array([8 * first + offsets[mark]]), np.array([b - mark]), code.width, code.table())
            assert (run == ids[mark:b]).all()
