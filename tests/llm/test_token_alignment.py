"""Aligned tokens of two tokenizers against a plain loop over whole texts, on small invented rows."""

import bisect
import itertools
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from kmerflow.llm import queries, token_alignment

# Made-up texts: special tokens, odd white space, marks that one tokenizer can't give back, other scripts, a long row.
TEXTS = ["Hello, world. It's  we'll\n\n go<|endoftext|> on </s><s>", "", None, " ", "   ", "a", "word   x ", "ab▁cd ef",
         "你好 世界。 Да, привет мир!", "tab\t\tand\r\nlines \n end ", "1,000.50 a.b?c", "\U0001f600 ok \U0001f600\U0001f600",
         "same text here", "same text here", "<0x41> é café’s", "x" * 3_000, " ".join(f"Wort{i % 377}" for i in range(20_000))]


def brute_force(texts):
    """Groups of both tokenizers' ids in each text."""
    one = Tokenizer.from_file(queries.tokenizer_path("byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_path("piece_bpe_32k.model"))
    groups = []
    for text in texts:
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = two.encode(text) if text else []
        pieces = [two.id_to_piece(i) for i in b]
        written = [bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, pieces, strict=True)]
        found = []
        if b"".join(written) == (" " + (text or "")).encode():
            a_ends = list(itertools.accumulate(len(one.id_to_token(i)) for i in a))
            b_ends = list(itertools.accumulate(map(len, written)))
            i = j = 0
            for end in sorted({*a_ends} & {*b_ends}):
                p, q = bisect.bisect(a_ends, end), bisect.bisect(b_ends, end)
                found.append((a[i:p], b[j:q]))
                i, j = p, q
        groups.append(found)
    return groups


def test_alignment_equals_a_loop_over_whole_texts(spark):
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, a string, b string, id string").repartition(3)
    with open(queries.tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        aligned = token_alignment.align_tokens(docs, queries.byte_tokenizer(), f.read())
    counts = token_alignment.count_links(aligned)
    groups = brute_force(TEXTS)
    linked = Counter((a[-1], b[-1]) for g in groups for a, b in g)
    assert {(r.a, r.b): r.n for r in counts.collect()} == linked
    most = Counter()
    for (_, b), n in linked.items():
        most[b] = max(most[b], n)
    expected = {}
    for i, found in enumerate(groups):
        pairs = [(a[-1], b[-1]) for a, b in found]
        expected[i] = (sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(found),
                       sum(linked[p] == most[p[1]] for p in pairs), sum(linked[p] for p in pairs),
                       ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found))
    assert {r.id: tuple(r)[1:] for r in token_alignment.judge_links(aligned, counts).collect()} == expected
    assert not groups[7] and groups[0]


@pytest.mark.parametrize("texts", [[], [None], ["", None]])
def test_alignment_without_tokens(spark, texts):
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    with open(queries.tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        aligned = token_alignment.align_tokens(docs, queries.byte_tokenizer(), f.read())
    rows = token_alignment.judge_links(aligned, token_alignment.count_links(aligned)).collect()
    assert [tuple(r) for r in rows] == [(None, 0, 0, 0, 0, 0, 0, "")] * len(texts)
