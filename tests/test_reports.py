"""Hit reports against brute-force computations over the collected hits."""

import os

import pytest

from kmerflow.operators import coverage as cv
from kmerflow.operators.index import target_catalog
from kmerflow.plans import mapping, reports
from kmerflow.plans.common import assembly, clean_queries


@pytest.fixture(scope="module")
def small(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    hits = [r.asDict() for r in mapping.map_sequences(spark, d).collect()]
    tg, _, _ = assembly(spark, d)
    cat = [r.asDict() for r in target_catalog(tg).collect()]
    return d, hits, cat


def _covered(spans, lo, hi):
    pos = set()
    for s, e in spans:
        pos.update(range(max(s, lo), min(e, hi)))
    return len(pos)


def test_target_coverage(spark, small):
    d, hits, cat = small
    got = {(r["target_file"], r["target_line"]): r for r in reports.target_coverage(spark, d).collect()}
    assert len(got) == len(cat)
    for t in cat:
        key = (t["target_file"], t["target_line"])
        spans = [(h["target_start"], h["target_end"]) for h in hits
                 if h["is_primary"] and (h["target_file"], h["target_line"]) == key]
        r = got[key]
        assert r["n_hits"] == len(spans)
        assert r["covered_bases"] == _covered(spans, 0, t["target_len"])
        assert r["mean_depth"] == pytest.approx(sum(e - s for s, e in spans) / t["target_len"])


def test_coverage_windows(spark, small):
    d, hits, cat = small
    rows = reports.coverage_windows(spark, d).collect()
    got = {(r["target_file"], r["target_line"], r["window_start"]): r for r in rows}
    n = 0
    for t in cat:
        key = (t["target_file"], t["target_line"])
        spans = [(h["target_start"], h["target_end"]) for h in hits
                 if h["is_primary"] and (h["target_file"], h["target_line"]) == key]
        for ws in range(0, t["target_len"], 10000):
            we = min(ws + 10000, t["target_len"])
            r = got[key + (ws,)]
            n += 1
            assert r["window_len"] == we - ws
            assert r["covered_bases"] == _covered(spans, ws, we)
            ov = sum(max(0, min(e, we) - max(s, ws)) for s, e in spans)
            assert r["mean_depth"] == pytest.approx(ov / (we - ws))
    assert n == len(rows)


def test_best_hit_and_strand_balance(spark, small):
    d, hits, _ = small
    best = {(r["query_file"], r["query_line"]): r for r in reports.best_hit_per_read(spark, d).collect()}
    prim = [h for h in hits if h["is_primary"]]
    by = {}
    for h in prim:
        by.setdefault((h["query_file"], h["query_line"]), []).append(h)
    assert set(best) == set(by)
    for q, hs in by.items():
        b = min(hs, key=lambda h: (-h["score"], -h["mapq"], h["target_file"], h["target_line"],
                                   h["target_start"], h["strand"], h["query_start"]))
        r = best[q]
        assert (r["target_file"], r["target_line"], r["target_start"], r["strand"], r["n_primaries"]) == (
            b["target_file"], b["target_line"], b["target_start"], b["strand"], len(hs))
    sb = {(r["target_file"], r["target_line"]): r for r in reports.strand_balance(spark, d).collect()}
    for key, r in sb.items():
        on = [h for h in prim if (h["target_file"], h["target_line"]) == key]
        assert (r["n_plus"], r["n_minus"]) == (sum(h["strand"] == "+" for h in on),
                                              sum(h["strand"] == "-" for h in on))


def test_mapping_rate_and_unmapped(spark, small):
    d, hits, _ = small
    clean = [r.asDict() for r in clean_queries(spark, d).select("file", "first_line", "seq").collect()]
    rate = {r["file"]: r for r in reports.mapping_rate(spark, d).collect()}
    mapped = {(h["query_file"], h["query_line"]) for h in hits if h["is_primary"]}
    any_hit = {(h["query_file"], h["query_line"]) for h in hits}
    for f, r in rate.items():
        mine = [c for c in clean if c["file"] == f]
        assert r["n_reads"] == len(mine)
        assert r["n_mapped"] == sum((f, c["first_line"]) in mapped for c in mine)
    un = mapping.unmapped_reads(spark, d).collect()
    assert {(r["file"], r["first_line"]) for r in un} == {
        (c["file"], c["first_line"]) for c in clean} - any_hit
    assert all(r["reason"] == "short" for r in un if r["seq_len"] < 24)
    assert all(r["reason"] in ("no_seed", "no_chain") for r in un if r["seq_len"] >= 24)


def test_read_mapping_flags(spark):
    clean = spark.createDataFrame([("f", 0), ("f", 4), ("g", 0)], "file string, first_line long")
    hits = spark.createDataFrame(
        [("f", 0, True, 60), ("f", 0, False, 0), ("f", 4, False, 0)],
        "query_file string, query_line long, is_primary boolean, mapq int")
    rows = {r["file"]: r for r in cv.mapping_rate(clean, hits).collect()}
    assert (rows["f"]["n_reads"], rows["f"]["n_mapped"], rows["f"]["n_mapq60"]) == (2, 1, 1)
    assert (rows["g"]["n_reads"], rows["g"]["n_mapped"]) == (1, 0)


def test_coverage_indexes_the_assembly_once(spark, data_dir, monkeypatch):
    from kmerflow.plans import common, reports
    calls, index_genome = [], common.index_genome
    monkeypatch.setattr(common, "index_genome", lambda *a, **b: calls.append(a) or index_genome(*a, **b))
    assert reports.target_coverage(spark, f"{data_dir}/sf0.001").count()
    assert len(calls) == 1


def test_containment_finds_read_minimizers_only_once(spark, data_dir):
    from kmerflow.plans import reports
    plan = reports.file_containment(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 1
