"""The sharded minimizer index of an assembly and its target catalog.

Targets are the clean FASTA records of the assembly lines, keyed by
``(target_file, target_line)``. Each also gets a compact ``tid``: the rank
of its file among the assembly's files times 2**40 plus its line, so the
ordering of ``tid`` is the ordering of the key and it travels through
shuffles as one long instead of a file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kmerflow.config import K, MAX_OCC, W, stored
from kmerflow.operators.sketch import TILE, minimizers
from kmerflow.sources.fastx import fasta_records

TID_SHIFT = 1 << 40


def targets(genome_lines: DataFrame, shard_files: DataFrame) -> DataFrame:
    """Clean assembly records with name, seq, length, shard and ``tid``."""
    recs = fasta_records(genome_lines).filter(F.col("error").isNull())
    # One row per assembly file: a small table, ranked on one task.
    files = genome_lines.select(F.col("file").alias("target_file")).distinct()
    files = files.withColumn("_fidx", F.row_number().over(Window.orderBy("target_file")) - 1)
    shards = shard_files.select(F.col("fasta_file").alias("target_file"), "shard_id")
    return (recs.select(F.col("file").alias("target_file"), F.col("first_line").alias("target_line"),
                        F.col("name").alias("target_name"), "seq", "description")
            .join(files, "target_file")
            .join(shards, "target_file", "left")
            .select("target_file", "target_line", "target_name",
                    F.length("seq").cast("long").alias("target_len"), "shard_id",
                    (F.col("_fidx") * F.lit(TID_SHIFT) + F.col("target_line")).alias("tid"),
                    "seq"))


def target_catalog(tg: DataFrame) -> DataFrame:
    return tg.select("target_file", "target_line", "target_name", "target_len", "shard_id")


def build_index(tg: DataFrame, k: int = K, w: int = W) -> DataFrame:
    """Minimizer rows of every target that belongs to a shard (no repeat filter)."""
    mz = minimizers(tg.filter(F.col("shard_id").isNotNull()),
                    ["target_file", "target_line", "shard_id", "tid"], k=k, w=w, tile_rows=TILE)
    return mz.select("shard_id", "hash", "target_file", "target_line", "pos", "rev", "tid")


def repeat_counts(index: DataFrame, scope: str = "global") -> DataFrame:
    """Rows per hash (``global``) or per (shard_id, hash) (``shard``)."""
    keys = ["hash"] if scope == "global" else ["shard_id", "hash"]
    if scope not in ("global", "shard"):
        raise ValueError(f"unknown scope {scope!r}")
    return index.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"))


def filter_repeats(index: DataFrame, max_occ: int = MAX_OCC, scope: str = "global") -> DataFrame:
    """Drop every row of a hash whose count in its scope exceeds ``max_occ``.

    Counting is a partially aggregated group-by, so a hash holding a large
    share of all rows costs one combined count per task; the frequent hashes
    then leave by an anti-join whose small side is sized at run time.
    """
    keys = ["hash"] if scope == "global" else ["shard_id", "hash"]
    frequent = repeat_counts(index, scope).filter(F.col("n_rows") > max_occ).select(*keys)
    return index.join(frequent, keys, "left_anti")


def coverage_gaps(tg: DataFrame, index: DataFrame, k: int = K, min_gap: int = 10_000) -> DataFrame:
    """Maximal stretches of ``min_gap`` or more target positions without an index row over them.

    A stretch that long leaves a whole block of half its length empty, so the first
    and last row of each block are enough to find it, whatever the target's length.
    """
    block = F.expr(f"pos div {max(1, min_gap // 2)}").alias("_block")
    blocks = index.groupBy("tid", block).agg(F.min("pos").alias("_first"), F.max("pos").alias("_last"))
    ends = tg.select("tid", F.lit(-1).cast("long").alias("_block"), F.lit(None).cast("long").alias("_first"),
                     F.lit(-k).cast("long").alias("_last")).unionByName(
        tg.select("tid", F.lit((1 << 62)).alias("_block"), F.col("target_len").alias("_first"),
                  F.lit(None).cast("long").alias("_last")))
    before = F.lag("_last").over(Window.partitionBy("tid").orderBy("_block"))
    gaps = (blocks.unionByName(ends).select("tid", (before + k).alias("gap_start"), F.col("_first").alias("gap_end"))
            .withColumn("gap_len", F.col("gap_end") - F.col("gap_start")).filter(F.col("gap_len") >= min_gap))
    return tg.select("tid", "target_file", "target_line", "target_name", "target_len").join(gaps, "tid").drop("tid")


def index_genome(genome_lines: DataFrame, shard_files: DataFrame, k: int = K, w: int = W,
                 max_occ: int = MAX_OCC, scope: str = "global", store: bool = False):
    """Targets, unfiltered index and repeat-filtered index of an assembly.

    Filtering reads the index twice, and hits need the targets' names and lengths again,
    so ``store`` writes both to the shared folder first.
    """
    tg = targets(genome_lines, shard_files)
    tg = stored(tg, "targets") if store else tg
    raw = build_index(tg, k, w)
    raw = stored(raw, "unfiltered_index") if store else raw
    return tg, raw, filter_repeats(raw, max_occ, scope)
