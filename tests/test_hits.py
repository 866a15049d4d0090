"""Settled primaries, hits in order of their place and duplicate reads, against plain loops on invented rows."""

import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from kmerflow.functions.chaining import mapq_value, primary_owners
from kmerflow.functions.quality import quality_sum
from kmerflow.operators.settle import in_order, settle_hits
from kmerflow.plans import hits as jobs


def owners_by_loop(spans):
    """The first earlier primary that shares a position and half of the shorter span."""
    primaries, owners = [], []
    for i, (a, b) in enumerate(spans):
        owner = next((p for p in primaries if (o := min(b, spans[p][1]) - max(a, spans[p][0])) > 0
                      and 2 * o >= min(b - a, spans[p][1] - spans[p][0])), -1)
        owners.append(owner)
        if owner < 0:
            primaries.append(i)
    return owners


def test_owners_equal_a_loop_over_all_primaries():
    rng = random.Random(2)
    for n in [1, 2, 3, 8, 40, 200] * 60:
        room, longest = rng.choice([(20, 9), (300, 30), (1000, 1000)])
        spans = [(a, a + rng.randint(0, longest)) for a in (rng.randint(0, room) for _ in range(n))]
        assert primary_owners(*map(list, zip(*spans, strict=True))) == owners_by_loop(spans)


def test_a_name_with_very_many_hits_is_settled_in_seconds():
    # Half of the hits lie side by side, the others each cover thousands of them.
    starts = [*range(0, 5_000_000, 100), *range(0, 50_000)]
    ends = [a + 100 for a in starts[:50_000]] + [a + 900_000 for a in starts[50_000:]]
    began = time.process_time()
    owners = primary_owners(starts, ends)
    assert time.process_time() - began < 20
    assert owners[:50_000] == [-1] * 50_000 and owners[50_000] == 0 and owners[50_150] == 1


HITS = ("file string, line_no long, query_name string, query_start long, query_end long, target_name string, strand string, "
        "target_start long, target_end long, mapq int, is_primary boolean, n_anchors int, score long, second_score long")


@pytest.mark.parametrize("min_rows", [1, 1 << 16])
def test_settled_hits_equal_a_loop(spark, min_rows):
    # Made-up hits: equal scores, missing scores and anchor counts, empty and turned spans.
    rng = random.Random(8)
    rows = []
    for i in range(400):
        a, t = rng.randint(0, 60), rng.randint(0, 5)
        rows.append((f"f{i % 2}", i, f"q{rng.randint(0, 9)}", a, a + rng.randint(-2, 30), f"t{rng.randint(0, 2)}", rng.choice("+-"),
                     t, t + 9, 7, None, rng.choice([None, 0, 3, 20]), rng.choice([None, -4, 0, 30, 50, 90]), 5))
    ties = ["target_name", "strand", "target_start", "query_start", "target_end", "query_end", "line_no"]
    got = settle_hits(spark.createDataFrame(rows, HITS).repartition(3), ["file", "query_name"], ties, min_rows).collect()
    want = {}
    for key in {(r[0], r[2]) for r in rows}:
        mine = sorted((r for r in rows if (r[0], r[2]) == key), key=lambda r: (
            r[12] is None, -(r[12] or 0), r[5], r[6], r[7], r[3], r[8], r[4], r[1]))
        owners = owners_by_loop([(r[3], r[4]) for r in mine])
        for i, r in enumerate(mine):
            second = max([0, *((s[12] or 0) for s, o in zip(mine, owners, strict=True) if o == i)])
            scored = (r[12] or 0) >= 1 and (r[11] or 0) >= 1
            want[r[:2]] = ((True, mapq_value(r[12], second, r[11]) if scored else 0, second) if owners[i] < 0 else (False, 0, None))
    assert {(r.file, r.line_no): (r.is_primary, r.mapq, r.second_score) for r in got} == want
    assert {(r.given_primary, r.given_mapq) for r in got} == {(None, 7)}


def test_merged_runs_keep_every_good_line(spark, data_dir, tmp_out):
    d = os.path.join(data_dir, "sf0.001")
    rows = jobs.merge_shard_hits(spark, d, tmp_out + "/m")
    lines = spark.read.parquet(os.path.join(d, "run_outputs.parquet")).dropDuplicates(["file", "line_no"])
    full = lines.filter("trim(BOTH '\r' FROM line) <> ''").count()
    assert rows.count() + spark.read.parquet(tmp_out + "/m/bad_lines").count() == full
    assert spark.read.text(tmp_out + "/m/paf").count() == rows.count()


def test_row_numbers_do_not_depend_on_the_pieces(spark):
    rng = np.random.default_rng(1)
    rows = [(int(a), int(b)) for a, b in zip(rng.integers(0, 9, 3000), rng.permutation(3000), strict=True)]
    want = {r: i for i, r in enumerate(sorted(rows))}
    df = spark.createDataFrame(rows, "a long, b long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for pieces in (1, 7):
            spark.conf.set("spark.sql.shuffle.partitions", str(pieces))
            got = in_order(df, ["a", "b"]).collect()
            assert {(r.a, r.b): r.row_no for r in got} == want and len({r.piece for r in got}) == pieces
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_a_region_is_read_from_its_pieces(spark, data_dir, tmp_out):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = jobs.sort_hits(spark, os.path.join(data_dir, "sf0.001"), tmp_out + "/s").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    keys = [(r.target_file, r.target_line, r.target_start, r.target_end, r.query_file, r.query_line, r.strand, r.query_start,
             r.query_end) for r in sorted(rows, key=lambda r: r.hit_no)]
    assert keys == sorted(keys) and [r.hit_no for r in sorted(rows, key=lambda r: r.hit_no)] == list(range(len(rows)))
    index = spark.read.parquet(tmp_out + "/s/pieces").collect()
    all_pieces = {r.piece for r in index}
    busiest = max(index, key=lambda r: r.n_hits)
    start, end = busiest.first_start, busiest.first_start + 500
    names = {(r.target_file, r.target_line) for r in index if r.target_name == busiest.target_name}
    want = sorted((r.target_start, r.target_end, r.query_start) for r in rows
                  if (r.target_file, r.target_line) in names and r.target_start < end and r.target_end > start)
    found = jobs.hits_of_region(spark, tmp_out + "/s", busiest.target_name, start, end).collect()
    assert want and sorted((r.target_start, r.target_end, r.query_start) for r in found) == want
    assert set(jobs.pieces_of_region(spark, tmp_out + "/s", busiest.target_name, start, end)) < all_pieces


def test_duplicates_are_marked_once_in_each_set(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, "s1", "s2"]), rng.randint(0, 3), rng.randint(0, 4), i) for i in range(300)]
    marked = jobs.mark_duplicates(spark.createDataFrame(rows, "sample string, place int, q int, id int"),
                                  ["sample", "place"], [(-F.col("q")).alias("q"), "id"]).collect()
    for r in marked:
        mine = [x for x in rows if x[:2] == (r.sample, r.place)]
        assert r.set_size == len(mine) and r.is_duplicate == (r.id != min(mine, key=lambda x: (-x[2], x[3]))[3])
    assert len(marked) == len(rows)


def test_quality_sums(spark):
    df = spark.createDataFrame([("IIII",), ("",), (None,), ("!5é",)], "q string")
    assert [r[0] for r in df.select(quality_sum("q")).collect()] == [160, 0, None, 0 + 20 + ord("é") - 33]
