"""Corpus operators against brute force on small invented rows, odd ones included."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kmerflow.llm import (bpe, fingerprints, language_id, mixing, near_dedup, passages, quality, queries, sharding,
                          toxicity, url_reputation)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, size string"


def invented(n=60, seed=1):
    """Made-up documents: random words, copies, edited copies, shared passages, nulls and blanks.

    The last two columns clash with names that operators use.
    """
    rng = np.random.default_rng(seed)
    words = np.array([f"w{i}" for i in range(400)])
    passage = " ".join(rng.choice(words, 70))
    texts = [" ".join(rng.choice(words, rng.integers(1, 120))) for _ in range(n)]
    for i in range(0, n - 4, 6):
        texts[i + 1] = texts[i]
        edited = texts[i].split(" ")
        edited[len(edited) // 2] = "new"
        texts[i + 2] = " ".join(edited)
        texts[i + 3] += " " + passage
    texts += [None, "", " \n\t ", "ab", "ab", "der " * 300, "é" * 150, "Line!\nLine!\n"]
    return [(3 * i, t, ("en", "de", None)[i % 3], (None, "b", "a")[i % 3], None if t is None else len(t), "x", "y")
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return invented()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def shingles(text):
    w = WORD.findall((text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}


def near_groups(texts):
    """Each text's number of shingles, smallest linked id and whether it is that one, from all pairs."""
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    return {i: (len(sets[i]), root[i], root[i] == i) for i in sets}


def edited_copies(n):
    """Made-up texts: copies with one other word each, and a chain in which each text changes one more word."""
    base = [f"w{i}" for i in range(80)]
    copies = [" ".join([*base[:i % 80], f"new{i}", *base[i % 80 + 1:]]) for i in range(n)]
    return dict(enumerate(copies + [" ".join([*(f"chain{j}" for j in range(i)), *base[i:]]) for i in range(40)]))


def test_large_buckets_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    linked, sent = near_dedup._linked, []
    monkeypatch.setattr(near_dedup, "_linked", lambda texts, signatures, filled: (
        sent.append(filled.count()), linked(texts, signatures, filled))[1])

    def found(texts):
        sent.clear()
        docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
        got = {r.doc_id: tuple(r)[1:] for r in near_dedup.near_duplicate_groups(docs).collect()}
        return got, sum(sent), len(sent)

    texts = edited_copies(60)
    got, _, passes = found(texts)
    assert got == near_groups(texts) and passes == 2
    # Twice as many near copies send about twice as many rows.
    (_, few, _), (_, many, _) = (found({i: t for i, t in edited_copies(n).items() if i < n}) for n in (80, 160))
    assert many < 2.6 * few


def test_near_duplicates_equal_all_pairs(docs, rows):
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert got == near_groups({r[0]: r[1] for r in rows})


def test_one_document_of_each_group_stays(spark, docs):
    again = docs.unionByName(docs.limit(5)).unionByName(docs.limit(2).withColumn("doc_id", F.lit(None).cast("long")))
    kept = near_dedup.without_near_duplicates(again)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(None) == 2 and len(set(ids)) == len(ids) - 1


def test_a_passage_of_many_texts_is_found_by_small_groups(spark):
    """A made-up passage stands in hundreds of texts, with other words around it and slightly changed in some."""
    rng = np.random.default_rng(9)
    passage = "".join(rng.choice(list("abcdefgh "), 230))
    texts = [f"{rng.integers(1 << 60)} {passage[:100]}{'x' if i % 5 == 0 else passage[100]}{passage[101:]} {rng.integers(1 << 60)}"
             for i in range(700)]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in passages.remove_repeats(docs, group_bytes=20_000).select("row.doc_id", "kept").collect():
        t = texts[r.doc_id]
        gone = {j for i in range(len(t) - 199) if seen[t[i:i + 200]] > 1 for j in range(i, i + 200)}
        assert bytes(r.kept).decode() == "".join(c for j, c in enumerate(t) if j not in gone)


@pytest.mark.parametrize("group_bytes", [passages.GROUP_BYTES, 0])
def test_repeated_passages_equal_all_windows(docs, rows, group_bytes):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    again = docs.unionByName(docs.filter("doc_id = 3"))
    assert passages.remove_repeats(again, group_bytes=group_bytes).count() == len(rows) + 1
    for r in passages.remove_repeats(docs, group_bytes=group_bytes).select("row.doc_id", "kept", "n_removed", "n_spans").collect():
        text, gone = texts[r.doc_id], set()
        for i in range(len(text) - 199):
            if seen[text[i:i + 200]] > 1:
                gone.update(range(i, i + 200))
        assert bytes(r.kept) == bytes(b for i, b in enumerate(text) if i not in gone)
        assert (r.n_removed, r.n_spans) == (len(gone), sum(i - 1 not in gone for i in gone))


def test_suffix_array_sorts_suffixes():
    rng = np.random.default_rng(5)
    for text in [b"", b"a", b"aaaa", b"banana", b"mississippi", *(bytes(rng.integers(0, 3, 200, dtype=np.uint8)) for _ in range(20))]:
        order = passages.suffix_array(np.frombuffer(text, np.uint8), 250)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_tokens_equal_the_library(docs, rows):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for r in bpe.encode_texts(docs, path).collect():
        text = next(x[1] for x in rows if x[0] == r.doc_id) or ""
        assert r.ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert r.decoded == tokenizer.decode(r.ids, skip_special_tokens=False)
    table = bpe.WordTable(open(path, encoding="utf-8").read())
    for text in ["a  b\r\n\tc", "ΑΣ ΟΔΟΣ", "x<|endoftext|>y <|ENDOFTEXT|>", "DON'T 's!!", "a\x85b\xa0c\x1cd", "é ́a. İ ß", "日本 12 👩‍👧 \x00"]:
        encoded = table.encode([text])[0]
        assert encoded.ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert encoded.decoded == tokenizer.decode(encoded.ids, skip_special_tokens=False)


def test_mix_meets_targets(docs, rows):
    got = mixing.mix_to_targets(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "copies").collect()
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        assert r.size == len(WORD.findall(next(x[1] for x in rows if x[0] == r.doc_id) or "")) and 0 <= r.copies <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.copies * r.size
        largest[r.source] = max(largest[r.source], r.size)
    total, want = sum(sizes.values()), {}
    weights = dict(zip(["a", "b", None], [3, 1, 2], strict=True))
    free, left = dict(weights), 1.5 * total
    while free:
        full = [s for s in free if left * free[s] / sum(free.values()) > 2 * sizes[s]]
        if not full:
            want |= {s: left * w / sum(free.values()) for s, w in free.items()}
            break
        for s in full:
            want[s] = 2 * sizes[s]
            left -= want[s]
            del free[s]
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 2 * largest[s] for s in sizes)
    again = mixing.mix_to_targets(docs.repartition(3)).select("row.doc_id", "copies").collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in got}


def test_shards_are_even_and_gapless(docs, rows):
    sized = docs.select("doc_id", F.lit(100).alias("size"))
    got = sharding.shuffle_into_shards(sized, shards=7, bucket_bytes=1000).select("row.doc_id", "shard", "slot").collect()
    assert sorted(r.doc_id for r in got) == [r[0] for r in rows]
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def shard_files(shards):
    """Records of each shard in the order of its files."""
    folders = defaultdict(list)
    for file in sorted(shards.inputFiles()):
        folders[int(re.search(r"/shard=(\d+)/", file)[1])] += shards.sparkSession.read.parquet(file).select("slot", "row.*").collect()
    assert all([r.slot for r in part] == list(range(len(part))) for part in folders.values())
    return folders


def test_shards_hold_whole_records(spark, tmp_out, docs, rows):
    docs.write.parquet(f"{tmp_out}/documents.parquet")
    said = queries.shard_documents(spark, tmp_out)
    folders = shard_files(said)
    assert sorted(tuple(r)[1:] for part in folders.values() for r in part) == sorted(rows)
    at = {r.doc_id: (shard, r.slot, (r.text or "").encode()) for shard, part in folders.items() for r in part}
    assert {r.doc_id: (r.shard, r.slot, r.size, r.text_crc32) for r in said.collect()} == {
        i: (shard, slot, len(text) + 8, zlib.crc32(text)) for i, (shard, slot, text) in at.items()}


def test_shards_of_many_tasks_are_in_order(spark, tmp_out, docs, rows):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered = sharding.shuffle_into_shards(docs, size_col=F.lit(100), shards=2, bucket_bytes=500)
        shards = sharding.write_shards(numbered, f"{tmp_out}/shards")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(shards.inputFiles()) > 2 and sum(map(len, shard_files(shards).values())) == len(rows)
    assert sharding.write_shards(sharding.shuffle_into_shards(docs.limit(0), size_col=F.lit(1)), f"{tmp_out}/none").count() == 0


def test_fingerprints_estimate_resemblance(spark, tmp_out, docs, rows):
    docs.write.parquet(f"{tmp_out}/documents.parquet")
    got = {r.doc_id: r for r in queries.fingerprint_documents(spark, tmp_out).collect()}
    for i, (doc_id, text, *_) in enumerate(rows):
        text, after = text or "", rows[(i + 1) % len(rows)][1] or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        for said, other in ((got[doc_id].near_edited, edited), (got[doc_id].near_next, after)):
            a, b = shingles(text), shingles(other)
            assert abs(said - (len(a & b) / len(a | b) if a | b else 1.0)) < 0.2


def test_sketches_merge(spark):
    parts = spark.createDataFrame([(1, " ".join(f"a{i}" for i in range(300))), (1, " ".join(f"b{i}" for i in range(300)))], "g int, t string")
    merged = fingerprints.merge_sketches(parts.select("g", fingerprints.sketch(F.col("t")).alias("s")), ["g"], "s")
    assert abs(merged.select(fingerprints.distinct_shingles(F.col("s"))).first()[0] - 592) < 200


def test_url_rules_and_reputation(spark):
    pages = spark.createDataFrame([(1, "http://X.example.net/en/1"), (2, "http://a.net/b"), (3, "http://bad.com/1"),
                                   (4, "http://good.com/1"), (5, None), (6, "no url"), (7, "http://a.org/fr/?x"), (8, "http://q.net?z")],
                                  "page_id long, url string")
    judged = spark.createDataFrame([(f"http://{h}.com/{i}", int(h == "bad")) for h in ("bad", "good") for i in range(40)], "url string, bad int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_reputation.judge_urls(pages, judged, queries.URL_RULES).collect()}
    assert got == {1: ("x.example.net", "/en/1", "example.net/en/", "allow"), 2: ("a.net", "/b", "net/", "block"),
                   3: ("bad.com", "/1", None, "block"), 4: ("good.com", "/1", None, "allow"), 5: ("", "", None, "allow"),
                   6: ("", "", None, "allow"), 7: ("a.org", "/fr/", "org/fr/", "allow"), 8: ("q.net", "", None, "allow")}


def test_sites_under_a_long_suffix_are_judged_apart(spark):
    judged = spark.createDataFrame([(f"http://{h}.co.uk/{i}", int(h == "www.bad")) for h in ("www.bad", "a.good", "b.fine") for i in range(40)],
                                   "url string, bad int")
    pages = spark.createDataFrame([(1, "http://new.bad.co.uk/"), (2, "http://new.good.co.uk/"), (3, "http://other.co.uk/")], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_reputation.judge_urls(pages, judged, []).collect()}
    assert got == {1: "block", 2: "allow", 3: "allow"}


def test_languages_are_told_apart(spark, data_dir):
    got = queries.document_languages(spark, f"{data_dir}/sf0.01")
    held = got.filter("held_out").join(spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet"), "doc_id")
    assert held.filter("lang_pred = lang").count() > 0.97 * held.count()
    assert held.filter("rejected").count() < 0.05 * held.count()
    strange = spark.createDataFrame([(1, "xqzjk wvxqz " * 40, "en"), (2, None, "en"), (3, "12 !", "en"), (4, "the and of " * 50, "en")], "doc_id long, text string, lang string")
    said = {r.doc_id: r for r in language_id.identify_languages(strange, F.col("doc_id") == 4).collect()}
    assert said[1].rejected and said[2].language == said[3].language == "und" and said[4].language == "en"


def test_toxic_texts_are_found(spark):
    # Made-up words stand for insults.
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(rng.choice([f"w{k}" for k in range(300)], 40)) + (" grumf blargh" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", None)], "id long, text string, toxic int")
    machine = toxicity.fit_on_labels(docs.filter("id < 400").select("id", "text"), docs.filter("id < 400").select("id", "toxic"))
    scores = {r.id: r.score for r in toxicity.score_toxicity(docs, machine, "id").collect()}
    assert len(scores) == 602 and all((scores[i] >= 0.5) == bool(t) for i, _, t in rows[400:])
    assert toxicity.without_toxic(docs, machine).count() == 602 - 120


def test_words_that_are_toxic_only_together():
    # Made-up words: "grumf" stands for an insult, "plim" and "dorv" are harmless unless both are there.
    rng = np.random.default_rng(4)
    texts, labels = [], np.array([i % 20 in (0, 5, 10, 11) for i in range(1600)], float)
    for i in range(len(labels)):
        more = ["grumf"] * (i % 20 in (0, 10, 11)) + ["plim"] * (1 <= i % 20 <= 5) + ["dorv"] * (5 <= i % 20 <= 9)
        texts.append(" ".join([*rng.choice([f"w{k}" for k in range(300)], 40), *more]))
    sets = list(toxicity.term_bins(pa.array(texts)))
    scores = toxicity.FactorizationMachine.fit(sets[:1200], labels[:1200]).scores(sets[1200:])
    assert ((scores >= 0.5) == (labels[1200:] == 1)).all()


def test_quality_counts_and_verdict(spark, docs, rows, data_dir):
    for r in quality.judge_quality(docs, quality.LineField(np.eye(len(quality.FEATURES))[0], np.zeros((2, 2)))).collect():
        text = next(x[1] for x in rows if x[0] == r.doc_id) or ""
        words, at = WORD.findall(text), defaultdict(list)
        for i in range(len(words) - 2):
            at[tuple(words[i:i + 3])].append(i)
        repeated = {i + k for v in at.values() if len(v) > 1 for i in v for k in range(3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
    judged = queries.document_quality(spark, f"{data_dir}/sf0.01").filter("NOT base_failed").join(
        spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet"), "doc_id")
    assert judged.filter("kept = (quality = 1)").count() > 0.95 * judged.count()


def test_pipeline_stages_take_odd_and_empty_tables(spark, docs, tmp_out):
    spark.createDataFrame([(0, 1, 0), (3, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_out}/labels.parquet")
    for given in (docs, docs.limit(0)):
        current = given
        for name, stage in corpus_pipeline.STAGES[:-1]:
            current = stage(spark, current, tmp_out)
            assert current.columns == docs.columns, name
        assert corpus_pipeline.STAGES[-1][1](spark, current, tmp_out).count() == current.count()


def test_spans_of_a_string_are_joined_into_one_row(spark):
    spans = [(1, 7, a, a + 200) for a in range(0, 150)] + [(1, 7, 900, 1100), (1, 8, 5, 205)]
    found = passages.joined_spans(spark.createDataFrame(spans, "least long, content long, from long, to long")).collect()
    assert sorted((r.content, [tuple(s) for s in r.spans]) for r in found) == [(7, [(0, 349), (900, 1100)]), (8, [(5, 205)])]
