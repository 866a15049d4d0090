"""Carry a stored index over to new releases of an assembly.

A release adds and withdraws files. It goes into a folder of its own, beside the
one it starts from, and holds only the shards whose rows changed; its settings name
the folders that hold the others. So nothing stored is changed or deleted, unchanged
files are not indexed again, and earlier releases stay readable while they are kept.

The repeat filter counts hashes over the whole assembly. A release can therefore
lift a hash of an unchanged file over the limit, or bring it back below; the shards
that hold such hashes are filtered again from their stored minimizers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kmerflow.config import job_dir, stored, table
from kmerflow.operators import index as ix
from kmerflow.plans.assembly import INDEX_COLUMNS, index_layers, read_layers, read_settings, write_index, write_settings
from kmerflow.sources.fastx import fasta_records


def new_shards(lines: DataFrame, shard_files: DataFrame) -> DataFrame:
    """``fasta_file, shard_id``: a shard of its own for each file of ``lines``, after the largest one in use."""
    last = shard_files.agg(F.coalesce(F.max("shard_id"), F.lit(-1)).alias("last"))
    # One row for each assembly file: a small table, ranked in one task.
    place = F.row_number().over(Window.orderBy("fasta_file"))
    return (lines.select(F.col("file").alias("fasta_file")).distinct().withColumn("place", place)
            .join(last).select("fasta_file", (F.col("last") + F.col("place")).cast("int").alias("shard_id")))


def _shards(rows: DataFrame) -> set[int]:
    """The shards that occur in ``rows``; there are never more of them than files."""
    return {r[0] for r in rows.select("shard_id").distinct().collect()}


def write_release(spark: SparkSession, base: str, dest: str, added: DataFrame | None = None,
                  shard_files: DataFrame | None = None, withdrawn: list[str] | None = None) -> DataFrame:
    """Write the release that follows the index in ``base`` to the new folder ``dest``; all rows of its index.

    ``added`` holds the lines of new files and ``shard_files`` the shard of each; an added
    file replaces a stored one of the same name. Names in ``withdrawn`` that aren't stored
    change nothing. Bad records of added files go to ``quarantine/``.
    """
    settings = read_settings(spark, base)
    k, w, max_occ = settings["k"], settings["w"], settings["max_occ"]
    if settings["scope"] != "global":
        raise ValueError("only an index whose repeats are counted over all shards can be carried over")
    layers = index_layers(spark, base)
    old_raw, old_index, old_counts = (read_layers(spark, layers, part) for part in ("raw_index", "index", "hash_counts"))
    catalog = spark.read.parquet(os.path.join(base, "catalog"))
    raw, new, gone = old_raw.limit(0), set(), set(withdrawn or [])
    if added is not None:
        files = shard_files.select("fasta_file", "shard_id").distinct().collect()
        added = added.filter(F.col("file").isin([f.fasta_file for f in files]))
        gone |= {f.fasta_file for f in files}
        new = {f.shard_id for f in files}
        if new & _shards(catalog.filter(~F.col("target_file").isin(list(gone)))):
            raise ValueError("added files need shards of their own")
        targets = ix.targets(added, shard_files)
        raw = ix.build_index(targets, k, w).select(*INDEX_COLUMNS)
        (fasta_records(added).filter(F.col("error").isNotNull()).select("file", "first_line", "error", "raw_lines")
         .write.parquet(os.path.join(dest, "quarantine")))
    leaves = F.col("target_file").isin(list(gone))
    catalog = catalog.filter(~leaves)
    if added is not None:
        catalog = catalog.unionByName(ix.target_catalog(targets))
    catalog.write.partitionBy("shard_id").parquet(os.path.join(dest, "catalog"))

    cut = _shards(old_raw.filter(leaves))
    left = old_raw.filter(F.col("shard_id").isin(list(cut)) & ~leaves)
    raw.unionByName(left).write.partitionBy("shard_id").parquet(os.path.join(dest, "raw_index"))
    written = {"raw_index": sorted(cut | new), "hash_counts": sorted(cut | new)}
    layers = [*layers, [dest, written]]
    own = [[dest, {}]]
    ix.repeat_counts(read_layers(spark, own, "raw_index"), "shard").write.partitionBy("shard_id").parquet(
        os.path.join(dest, "hash_counts"))

    # Only hashes whose number of rows changed can cross the limit.
    change = (read_layers(spark, own, "hash_counts").unionByName(
        old_counts.filter(F.col("shard_id").isin(written["hash_counts"])).withColumn("n_rows", -F.col("n_rows")))
        .groupBy("hash").agg(F.sum("n_rows").alias("change")).filter("change != 0"))
    before = old_counts.groupBy("hash").agg(F.sum("n_rows").alias("n"))
    n = F.coalesce("n", F.lit(0))
    crossed = stored(change.join(before, "hash", "left").filter((n > max_occ) != (n + F.col("change") > max_occ))
                     .select("hash"), "crossed_hashes")
    counts = read_layers(spark, layers, "hash_counts")
    refiltered = new | _shards(old_index.filter(leaves)) | _shards(counts.join(crossed, "hash", "left_semi"))
    frequent = counts.groupBy("hash").agg(F.sum("n_rows").alias("n")).filter(F.col("n") > max_occ)
    (read_layers(spark, layers, "raw_index").filter(F.col("shard_id").isin(list(refiltered)))
     .join(frequent, "hash", "left_anti").select(*INDEX_COLUMNS)
     .write.partitionBy("shard_id").parquet(os.path.join(dest, "index")))
    written["index"] = sorted(refiltered)
    # Settings come last: a folder without them is no index, so a release that was broken off is never read.
    write_settings(spark, dest, settings | {"layers": layers})
    return read_layers(spark, layers, "index")


def update_index(spark: SparkSession, tables_dir: str, leaving_shards: tuple[int, int] = (2, 7)) -> DataFrame:
    """Index the assembly, add the draft's files in one release and withdraw a range of shards in the next."""
    path = job_dir(spark, "update_index")
    shard_files, draft = table(spark, tables_dir, "shard_files"), table(spark, tables_dir, "draft_lines")
    write_index(spark, table(spark, tables_dir, "genome_lines"), shard_files, os.path.join(path, "0"))
    write_release(spark, os.path.join(path, "0"), os.path.join(path, "1"), draft, new_shards(draft, shard_files))
    # Files of the draft got later shards, so the shard list still names all files of these.
    leaving = shard_files.filter(F.col("shard_id").between(*leaving_shards)).select("fasta_file").distinct().collect()
    return write_release(spark, os.path.join(path, "1"), os.path.join(path, "2"), withdrawn=[r[0] for r in leaving])
