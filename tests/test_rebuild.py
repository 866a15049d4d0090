"""Rebuilding single index shards on a small made-up assembly."""

import os
import random

import pytest

from conftest import lines_df
from kmerflow.plans import assembly


def _genome(spark, extra_copy: bool):
    rng = random.Random(21)
    seqs = ["".join(rng.choice("ACGT") for _ in range(400)) for _ in range(3)]
    files = {f"ref/p{i}.fa": f">c{i}\n{s}" for i, s in enumerate(seqs)}
    files["ref/p2.fa"] += f"\n>c0copy\n{seqs[0]}"
    if extra_copy:
        files["ref/p1.fa"] += f"\n>c0again\n{seqs[0]}"
    shard_files = spark.createDataFrame(
        [(f"ref/p{i}.fa", i, f"idx/shard_{i}.midx", 15, 10, None) for i in range(3)],
        "fasta_file string, shard_id int, index_path string, k int, w int, built_at timestamp")
    return lines_df(spark, files), shard_files


def _partition_files(path, shard):
    d = os.path.join(path, "index", f"shard_id={shard}")
    return {f: os.stat(os.path.join(d, f)).st_mtime_ns for f in os.listdir(d)}


def test_rebuild_keeps_other_shards_and_refuses_threshold_moves(spark, tmp_out):
    genome, shard_files = _genome(spark, extra_copy=False)
    dest = os.path.join(tmp_out, "idx")
    cols = ["shard_id", "hash", "target_file", "target_line", "pos", "rev"]
    full = sorted(map(tuple, assembly.write_index(spark, genome, shard_files, dest, max_occ=2)
                      .select(*cols).collect()))
    before = {s: _partition_files(dest, s) for s in (0, 2)}
    rows = assembly.rebuild_index_shards(spark, genome, shard_files, dest, [1], max_occ=2)
    assert {r["shard_id"] for r in rows.collect()} == {1}
    assert {s: _partition_files(dest, s) for s in (0, 2)} == before
    again = assembly.load_index(spark, dest, max_occ=2)[0].select(*cols)
    assert sorted(map(tuple, again.collect())) == full
    # A third copy of c0 in shard 1 lifts its hashes from 2 to 3 rows, over max_occ.
    changed, _ = _genome(spark, extra_copy=True)
    with pytest.raises(ValueError, match="whole index"):
        assembly.rebuild_index_shards(spark, changed, shard_files, dest, [1], max_occ=2)
    assert {s: _partition_files(dest, s) for s in (0, 2)} == before
