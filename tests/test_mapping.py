"""Mapping properties on a small made-up assembly with planted reads."""

import random

import pytest

from pyspark.sql import functions as F

from conftest import lines_df
from kmerflow.operators.index import index_genome
from kmerflow.operators.mapping import map_reads
from kmerflow.sources.fastx import read_sequences, validate_records
from kmerflow.sources.paf import parse_paf
from kmerflow.plans.mapping import paf_rows

RC = str.maketrans("ACGT", "TGCA")


def _genome(seed=5, n=6, length=3000):
    rng = random.Random(seed)
    seqs = ["".join(rng.choice("ACGT") for _ in range(length)) for _ in range(n)]
    seqs.append(seqs[0])  # an identical copy in another file
    return seqs


def _setup(spark, shards_of, reads):
    seqs = _genome()
    files = {f"ref/g{i}.fa": f">t{i} made up\n" + "\n".join(s[j:j + 60] for j in range(0, len(s), 60))
             for i, s in enumerate(seqs)}
    genome = lines_df(spark, files)
    shard_files = spark.createDataFrame(
        [(f, shards_of(i), f"idx/shard_{shards_of(i)}.midx", 15, 10, None) for i, f in enumerate(files)],
        "fasta_file string, shard_id int, index_path string, k int, w int, built_at timestamp")
    read_text = "\n".join(f"@{name}\n{s}\n+\n{'I' * len(s)}" for name, s in reads)
    recs, _ = read_sequences(lines_df(spark, {"in/reads.fastq": read_text}))
    clean, _ = validate_records(recs, "drop")
    return genome, shard_files, clean, seqs


def _reads():
    seqs = _genome()
    fwd = seqs[2][500:900]
    return [("fwd", fwd), ("rev", fwd.translate(RC)[::-1]), ("dup", seqs[0][100:400]),
            ("junk", "G" * 200), ("tiny", "ACGT")]


def _hits(spark, shards_of, scope="global"):
    genome, shard_files, clean, _ = _setup(spark, shards_of, _reads())
    tg, _, idx = index_genome(genome, shard_files, scope=scope)
    return map_reads(clean, tg, idx, scope=scope)


def _key_rows(df):
    cols = ["query_name", "target_name", "strand", "query_start", "query_end", "target_start",
            "target_end", "n_match", "score", "mapq", "is_primary"]
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_planted_reads_map_to_their_source(spark):
    hits = _hits(spark, lambda i: i % 2)
    prim = hits.filter(F.col("is_primary")).collect()
    by = {}
    for r in prim:
        by.setdefault(r["query_name"], []).append(r)
    assert {r["target_name"] for r in by["fwd"]} == {"t2"}
    f, r = by["fwd"][0], by["rev"][0]
    assert f["strand"] == "+" and r["strand"] == "-"
    assert (f["target_start"], f["target_end"]) == (r["target_start"], r["target_end"])
    assert 500 <= f["target_start"] < f["target_end"] <= 900
    assert "junk" not in by and "tiny" not in by
    # The read from the duplicated target: one primary, the copy secondary with mapq 0.
    dup = hits.filter(F.col("query_name") == "dup").collect()
    assert sorted(h["target_name"] for h in dup) == ["t0", "t6"]
    assert sorted((h["is_primary"], h["mapq"]) for h in dup) == [(False, 0), (True, 0)]


def test_global_scope_ignores_sharding(spark):
    assert _key_rows(_hits(spark, lambda i: 0)) == _key_rows(_hits(spark, lambda i: i % 3))


def test_shard_scope_allows_a_primary_per_shard(spark):
    hits = _hits(spark, lambda i: 0 if i == 0 else 1, scope="shard")
    dup = hits.filter(F.col("query_name") == "dup").collect()
    assert sorted((h["target_name"], h["is_primary"]) for h in dup) == [("t0", True), ("t6", True)]
    one = _hits(spark, lambda i: 0, scope="shard")
    assert _key_rows(one) == _key_rows(_hits(spark, lambda i: 0))


def test_paf_round_trip(spark):
    hits = _hits(spark, lambda i: i % 2)
    lines = paf_rows(hits).select(F.lit(1).alias("k"), "line")
    parsed, bad = parse_paf(lines, "line", ["k"])
    assert bad.count() == 0
    cols = ["query_name", "query_len", "query_start", "query_end", "strand", "target_name",
            "target_len", "target_start", "target_end", "n_match", "block_len", "mapq",
            "is_primary", "n_anchors", "score", "second_score"]
    assert sorted(tuple(r[c] for c in cols) for r in parsed.collect()) == \
        sorted(tuple(r[c] for c in cols) for r in hits.collect())
    assert all(r["tags"] == [] for r in parsed.collect())


def test_paf_parse_edge_cases(spark):
    # Made-up aligner output lines: good, short, non-numeric, reordered tags.
    rows = [(0, "q1\t90\t0\t65\t+\tt1\t10000\t100\t170\t55\t70\t60\ttp:A:P\tcm:i:4\ts1:i:54\ts2:i:0"),
            (1, ""), (2, "q\t1\t2\t3\t+\tt\t5"), (3, "q\tx\t0\t1\t+\tt\t5\t0\t1\t1\t1\t0"),
            (4, "q2\t90\t0\t65\t-\tt1\t10000\t100\t170\t55\t70\t3\tdv:f:0.1\ts1:i:9\ttp:A:S\tzz:Z:a\r")]
    df = spark.createDataFrame(rows, "line_no long, line string")
    hits, bad = parse_paf(df, "line", ["line_no"])
    assert sorted((r["line_no"], r["reason"]) for r in bad.collect()) == [
        (2, "too_few_fields"), (3, "bad_number")]
    got = {r["line_no"]: r for r in hits.collect()}
    assert (got[0]["is_primary"], got[0]["n_anchors"], got[0]["score"], got[0]["tags"]) == (True, 4, 54, [])
    assert (got[4]["is_primary"], got[4]["score"], got[4]["second_score"], got[4]["tags"]) == (
        False, 9, None, ["dv:f:0.1", "zz:Z:a"])


def test_tiled_minimizers_match_untiled(spark):
    from kmerflow.operators.sketch import minimizers
    rng = random.Random(9)
    rows = [(f"t{i}", "".join(rng.choice("ACGTN" if i % 3 else "ACGT") for _ in range(rng.randint(0, 900))))
            for i in range(12)]
    df = spark.createDataFrame(rows, "name string, seq string")
    cols = ["name", "seq_len", "pos", "hash", "rev"]
    whole = sorted(tuple(r) for r in minimizers(df, ["name"]).select(*cols).collect())
    for tile in (1, 37, 250):
        tiled = minimizers(df, ["name"], tile_rows=tile).select(*cols).collect()
        assert sorted(tuple(r) for r in tiled) == whole


def test_mapping_from_written_index(spark, data_dir, tmp_out):
    import os

    from kmerflow.plans import assembly, mapping
    d = os.path.join(data_dir, "sf0.001")
    index_dir = os.path.join(tmp_out, "index")
    assembly.index_genome(spark, d, dest=index_dir)
    from_disk = mapping.map_fastq_files(spark, d, dest=os.path.join(tmp_out, "a"), index_dir=index_dir)
    built = mapping.map_fastq_files(spark, d, dest=os.path.join(tmp_out, "b"))
    assert from_disk.count() > 0
    assert from_disk.exceptAll(built).count() == 0 and built.exceptAll(from_disk).count() == 0
    bad = os.path.join(tmp_out, "other")
    assembly.write_index(spark, assembly.table(spark, d, "genome_lines"),
                         assembly.table(spark, d, "shard_files"), bad, max_occ=50)
    with pytest.raises(ValueError):
        assembly.indexed_assembly(spark, bad)


def test_one_contig_is_chained_in_several_tasks(spark):
    """A contig made of all targets: its anchors are spread over tasks, and each part maps to its source."""
    from kmerflow.operators import mapping as mp
    contig = "".join(_genome()[:6])
    genome, shard_files, clean, _ = _setup(spark, lambda i: 0, [("contig", contig)])
    tg, _, idx = index_genome(genome, shard_files)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        chains = mp.chain_and_select(mp.seed_anchors(mp.query_minimizers(clean), idx), scope=None)
        assert chains.select(F.spark_partition_id().alias("p")).distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    named = mp.map_reads(clean, tg, idx)
    numbered = mp.map_reads(clean, tg, idx, files=mp.file_numbers(clean))
    best = {r["target_name"]: r["query_start"] // 3000 for r in named.filter("is_primary AND score > 1000").collect()}
    assert {k: v for k, v in best.items() if k not in ("t0", "t6")} == {f"t{i}": i for i in range(1, 6)}
    assert _key_rows(named) == _key_rows(numbered)


def test_mapping_settings_reach_the_chaining(spark, data_dir):
    import os

    from kmerflow.plans import mapping
    strict = mapping.map_sequences(spark, os.path.join(data_dir, "sf0.001"), k=13, w=8, min_score=100).select("score").collect()
    assert strict and min(r["score"] for r in strict) >= 100


def test_both_scopes_share_one_index(spark, data_dir, monkeypatch):
    from kmerflow.plans import common, mapping
    calls, index_genome = [], common.index_genome
    monkeypatch.setattr(common, "index_genome", lambda *a, **b: calls.append(a) or index_genome(*a, **b))
    mapping.multi_shard_primaries(spark, f"{data_dir}/sf0.001")
    assert len(calls) == 1


def test_equal_query_minimizers_are_not_sorted_together(spark):
    from kmerflow.operators.mapping import seed_anchors
    queries = spark.range(1000).selectExpr("'q' AS query_file", "id AS query_line", "100L AS query_len",
                                           "7 + id div 1000 AS hash", "id % 80 AS pos", "0 AS rev")
    index = spark.range(7, 9).selectExpr("id AS hash", "0 AS shard_id", "'t' AS target_file", "1L AS target_line", "1L AS tid",
                                         "5L AS pos", "0 AS rev")
    anchors = seed_anchors(queries, index)
    assert anchors.count() == 1000
    plan = anchors._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
