"""Approximate, sampled and graph queries against exact brute-force results."""

import collections
import math
import os

import pytest
from pyspark.sql import functions as F

from kmerflow.plans import assembly, mapping, records, reports


@pytest.fixture(scope="module")
def d(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_hash_frequency_bounds(spark, d):
    raw = [r["hash"] for r in assembly.build_index(spark, d).select("hash").collect()]
    exact = collections.Counter(raw)
    est = {r["hash"]: r["est_count"] for r in assembly.approx_hash_frequency(spark, d).collect()}
    n = len(raw)
    assert {h for h, c in exact.items() if c >= 50} <= set(est)
    for h, e in est.items():
        assert exact[h] <= e <= exact[h] + 0.0005 * n + 1e-9
        assert e >= 50


def test_distinct_hash_estimates(spark, d):
    got = {(r["scope"], r["name"]): r["approx_distinct"]
           for r in reports.approx_distinct_hashes(spark, d).collect()}
    idx = assembly.build_index(spark, d)
    for r in idx.groupBy("shard_id").agg(F.countDistinct("hash").alias("n")).collect():
        assert abs(got[("shard", str(r["shard_id"]))] - r["n"]) <= 0.02 * r["n"]
    qm = records.read_minimizers(spark, d)
    for r in qm.groupBy("query_file").agg(F.countDistinct("hash").alias("n")).collect():
        assert abs(got[("file", r["query_file"])] - r["n"]) <= 0.02 * r["n"]


def test_length_quantile_ranks(spark, d):
    clean = records.clean_records(spark, d).select("file", F.length("seq").alias("n")).collect()
    by = collections.defaultdict(list)
    for r in clean:
        by[r["file"]].append(r["n"])
    for r in records.approx_length_quantiles(spark, d).collect():
        lens = sorted(by[r["file"]])
        n = len(lens)
        lo = sum(x < r["length"] for x in lens)
        hi = sum(x <= r["length"] for x in lens)
        # Some rank of the returned length lies within 0.01 n of q n.
        assert lo - 0.01 * n - 1 <= r["q"] * n <= hi + 0.01 * n + 1


def test_sample_is_repeatable_and_sized(spark, d):
    a = records.sample_reads(spark, d)
    rows = sorted((r["file"], r["first_line"]) for r in a.collect())
    again = sorted((r["file"], r["first_line"]) for r in records.sample_reads(spark, d).repartition(7).collect())
    assert rows == again and len(set(rows)) == len(rows)
    n = records.clean_records(spark, d).count()
    assert abs(len(rows) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_target_families_match_brute_force(spark, d):
    idx = assembly.filter_repeats(spark, d).select("hash", "target_file", "target_line").distinct().collect()
    by_hash = collections.defaultdict(set)
    for r in idx:
        by_hash[r["hash"]].add((r["target_file"], r["target_line"]))
    shared = collections.Counter()
    for ts in by_hash.values():
        ts = sorted(ts)
        for i in range(len(ts)):
            for j in range(i + 1, len(ts)):
                shared[(ts[i], ts[j])] += 1
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), c in shared.items():
        if c >= 20:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    fam = collections.defaultdict(list)
    for x in list(parent):
        fam[find(x)].append(x)
    want = {x: (min(m), len(m)) for m in fam.values() if len(m) >= 2 for x in m}
    got = {(r["target_file"], r["target_line"]): ((r["component_file"], r["component_line"]), r["component_size"])
           for r in assembly.target_components(spark, d).collect()}
    assert got == want


def test_shard_scope_reports(spark, d):
    key = ["query_file", "query_line", "target_file", "target_line", "strand", "query_start",
           "query_end", "target_start", "target_end"]
    g = {tuple(r[c] for c in key): r for r in mapping.map_sequences(spark, d).collect()}
    s = {tuple(r[c] for c in key): r for r in mapping.map_sharded(spark, d).collect()}
    want = {}
    for k_ in set(g) | set(s):
        if k_ not in s:
            want[k_] = "global_only"
        elif k_ not in g:
            want[k_] = "shard_only"
        elif (g[k_]["is_primary"], g[k_]["mapq"]) != (s[k_]["is_primary"], s[k_]["mapq"]):
            want[k_] = "changed"
    got = {tuple(r[c] for c in key): r["side"] for r in mapping.shard_scope_diff(spark, d).collect()}
    assert got == want
    per = collections.defaultdict(set)
    for r in s.values():
        if r["is_primary"]:
            per[(r["query_file"], r["query_line"])].add(r["shard_id"])
    multi = {q for q, shards in per.items() if len(shards) >= 2}
    got = {(r["query_file"], r["query_line"]): r for r in mapping.multi_shard_primaries(spark, d).collect()}
    assert set(got) == multi
    for q, r in got.items():
        assert r["n_shards"] == len(per[q])
        assert r["n_global_primaries"] == sum(1 for v in g.values()
                                              if v["is_primary"] and (v["query_file"], v["query_line"]) == q)
