"""Read overlaps, rescued reads and coverage gaps against plain searches on invented sequences."""

import os
import random
from collections import Counter, defaultdict

from kmerflow.functions.chaining import brute_force_chains
from kmerflow.functions.kmers import minimizers_of_strings
from kmerflow.operators.index import coverage_gaps
from kmerflow.plans import overlaps
from kmerflow.plans.assembly import build_index, index_coverage_gaps
from kmerflow.plans.mapping import map_sequences, unmapped_reads

RC = str.maketrans("ACGT", "TGCA")


def invented_reads():
    """Made-up reads of one invented genome from both strands, an exact copy and a shared repeat among them."""
    rng = random.Random(6)
    genome = "".join(rng.choice("ACGT") for _ in range(6000)) + "ACGTTGCA" * 100
    reads = []
    for i in range(24):
        a = rng.randint(0, len(genome) - 1500)
        seq = genome[a:a + rng.randint(1000, 1500)]
        reads.append((f"f{i % 3}", 4 * (23 - i), seq.translate(RC)[::-1] if i % 2 else seq))
    return [*reads, ("f9", 0, reads[0][2])]


def seeds_of(seq):
    for _, pos, hashes, rev in minimizers_of_strings([seq], 15, 10):
        yield from zip(pos.tolist(), hashes.tolist(), rev.tolist(), strict=True)


def test_overlaps_equal_comparing_every_pair(spark):
    reads = invented_reads()
    seeds = {r[:2]: list(seeds_of(r[2])) for r in reads}
    counts = Counter(h for s in seeds.values() for _, h, _ in s)
    want = []
    for q, _, query in ((r[:2], 0, r[2]) for r in reads):
        for t, target in ((r[:2], r[2]) for r in reads):
            anchors = defaultdict(list)
            for x, h, rev in seeds[t] if q < t else ():
                for y, other, qrev in seeds[q]:
                    if h == other and counts[h] <= 100:
                        anchors["+-"[rev != qrev]].append((x, y if rev == qrev else len(query) - y - 15))
            for strand, found in anchors.items():
                for x0, x1, y0, y1, n, score, match in brute_force_chains(found):
                    a, b = (y0, y1) if strand == "+" else (len(query) - y1, len(query) - y0)
                    want.append((*q, len(query), *t, len(target), strand, a, b, x0, x1, match, max(x1 - x0, b - a), n, score))
    df = spark.createDataFrame(reads, "file string, first_line long, seq string").repartition(4)
    assert len(want) > 20 and sorted(map(tuple, overlaps.read_overlaps(df).collect())) == sorted(want)


def test_gaps_equal_marking_every_position(spark):
    rng = random.Random(3)
    targets, index = [], []
    for t in range(12):
        size = rng.randint(0, 400)
        at = sorted(rng.sample(range(max(0, size - 14)), min(max(0, size - 14), rng.choice([0, 1, 3, 12]))))
        targets.append(("f", t, f"t{t}", size, t))
        index += [(t, p) for p in at]
    want = []
    for _, t, name, size, _ in targets:
        covered = {p + i for o, p in index if o == t for i in range(15)}
        start = 0
        for p in range(size + 1):
            if p == size or p in covered:
                if p - start >= 20:
                    want.append((t, start, p, p - start))
                start = p + 1
    tg = spark.createDataFrame(targets, "target_file string, target_line long, target_name string, target_len long, tid long")
    got = coverage_gaps(tg, spark.createDataFrame(index, "tid long, pos long"), 15, 20).collect()
    assert sorted((r.target_line, r.gap_start, r.gap_end, r.gap_len) for r in got) == sorted(want)


def test_gaps_of_both_assemblies(spark, data_dir):
    rows = index_coverage_gaps(spark, os.path.join(data_dir, "sf0.001"), min_gap=500).collect()
    assert {r.assembly for r in rows} == {"current", "draft"}
    assert all(0 <= r.gap_start < r.gap_end <= r.target_len and r.gap_len == r.gap_end - r.gap_start >= 500 for r in rows)


def test_rescued_reads_are_those_that_mapping_leaves_out(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    rescued = overlaps.rescue_repeat_reads(spark, d).collect()
    lost = {(r.file, r.first_line) for r in unmapped_reads(spark, d).filter("reason <> 'short'").collect()}
    keys = {(r.query_file, r.query_line) for r in rescued}
    assert keys and len(keys) == len(rescued) and keys <= lost
    assert all(r.n_places >= 1 and r.n_anchors >= 3 for r in rescued)
