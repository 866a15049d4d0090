"""Releases of a stored index against indexes built anew, on a small made-up assembly."""

import os
import random

import pytest

from conftest import lines_df
from kmerflow.plans import assembly, releases

SHARDS = "fasta_file string, shard_id int"


def sequence(seed: int, size: int = 300) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice("ACGT") for _ in range(size))


def rows(df):
    return sorted(map(tuple, df.select(*assembly.INDEX_COLUMNS).collect()))


def stored_shards(path):
    return {d for d in os.listdir(os.path.join(path, "index")) if d.startswith("shard_id=")}


def test_releases_equal_an_index_built_anew(spark, tmp_out):
    files = {"a.fa": f">a\n{sequence(1)}", "b.fa": f">b\n{sequence(2)}\n>b2\n{sequence(1)}",
             "c.fa": f">c\n{sequence(3)}", "d.fa": f">d\n{sequence(4)}"}
    shards = [("a.fa", 0), ("b.fa", 1), ("c.fa", 2), ("d.fa", 2)]
    # A third copy of a's sequence lifts its hashes over the limit; the last record has no sequence.
    later = {"c.fa": f">c\n{sequence(5)}", "e.fa": f">e\n{sequence(1)}\n>bad"}
    genome, draft = lines_df(spark, files), lines_df(spark, later)
    shard_files = spark.createDataFrame(shards, SHARDS)
    path = [os.path.join(tmp_out, str(i)) for i in range(6)]
    assembly.write_index(spark, genome, shard_files, path[0], max_occ=2)
    added = releases.new_shards(draft, shard_files)
    assert sorted(map(tuple, added.collect())) == [("c.fa", 3), ("e.fa", 4)]

    def anew(names, dest):
        both = {n: (files | later)[n] for n in names}
        where = dict(shards) | {"c.fa": 3, "e.fa": 4}
        return rows(assembly.write_index(spark, lines_df(spark, both), spark.createDataFrame(
            [(n, where[n]) for n in names], SHARDS), dest, max_occ=2))

    # Repeated lines change nothing.
    first = rows(releases.write_release(spark, path[0], path[1], draft.unionByName(draft), added))
    assert first == anew(["a.fa", "b.fa", "c.fa", "d.fa", "e.fa"], path[2])
    assert not [r for r in first if r[2] == "a.fa"]
    assert spark.read.parquet(os.path.join(path[1], "quarantine")).select("file").collect() == [("e.fa",)]

    second = rows(releases.write_release(spark, path[1], path[3], withdrawn=["b.fa", "unknown.fa"]))
    assert second == anew(["a.fa", "c.fa", "d.fa", "e.fa"], path[4])
    assert [r for r in second if r[2] == "a.fa"]
    assert stored_shards(path[3]) == {"shard_id=0", "shard_id=4"}
    index, catalog = assembly.load_index(spark, path[3], max_occ=2)
    assert rows(index) == second
    assert {r.target_file for r in catalog.collect()} == {"a.fa", "c.fa", "d.fa", "e.fa"}

    both = releases.write_release(spark, path[0], path[5], draft, added, ["b.fa"])
    assert rows(both) == second


def test_release_refuses_a_shard_in_use(spark, tmp_out):
    one, two = (lines_df(spark, {f"{n}.fa": f">{n}\n{sequence(7)}"}) for n in "ab")
    base = os.path.join(tmp_out, "0")
    assembly.write_index(spark, one, spark.createDataFrame([("a.fa", 0)], SHARDS), base)
    with pytest.raises(ValueError, match="shards of their own"):
        releases.write_release(spark, base, os.path.join(tmp_out, "1"), two, spark.createDataFrame([("b.fa", 0)], SHARDS))
