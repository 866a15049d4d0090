"""Jobs over hits: settle them across shards, write them in order of their place, mark duplicate reads."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kmerflow.config import job_dir, stored, table
from kmerflow.functions.quality import quality_sum
from kmerflow.operators import coverage as cv
from kmerflow.operators import mapping as mp
from kmerflow.operators.settle import in_order, settle_hits
from kmerflow.plans.common import native_hits
from kmerflow.sources import fastx
from kmerflow.sources.paf import HIT_FIELDS, paf_line, parse_paf
from kmerflow.sources.writers import write_text

PLACE_ORDER = ["target_file", "target_line", "target_start", "target_end", "query_file", "query_line", "strand",
               "query_start", "query_end"]


def merge_shard_hits(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Settle the concatenated output of sharded runs, so that shards no longer each have a primary for one read.

    Malformed lines go to ``dest/bad_lines`` with their reason, the settled hits
    as text to ``dest/paf``.
    """
    path = dest or job_dir(spark, "merge_shard_hits")
    lines = table(spark, tables_dir, "run_outputs").dropDuplicates(["file", "line_no"])
    hits, bad = parse_paf(lines, "line", ["file", "line_no"])
    bad.write.parquet(os.path.join(path, "bad_lines"))
    settled = stored(settle_hits(hits, ["file", "query_name"], [
        "target_name", "strand", "target_start", "query_start", "target_end", "query_end", "line_no"]), "settled_hits")
    settled.select(paf_line(settled).alias("line")).write.text(os.path.join(path, "paf"))
    return settled.select("file", "line_no", *HIT_FIELDS, "given_primary", "given_mapq")


def sort_hits(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Number all hits by their place on the assembly and write them so that a region can be read alone.

    ``dest/paf/piece=N`` holds the hits as text, one piece after the other;
    ``dest/pieces`` tells from where to where each piece covers each target.
    """
    hits = stored(native_hits(spark, tables_dir), "hits")
    return write_in_order(hits, dest or job_dir(spark, "sort_hits"))


def write_in_order(hits: DataFrame, path: str) -> DataFrame:
    """Write hits below ``path`` in order of their place; returns each hit's key and number."""
    rows = in_order(hits, PLACE_ORDER).withColumnRenamed("row_no", "hit_no")
    write_text(rows.select("piece", "hit_no", paf_line(rows).alias("line")), os.path.join(path, "paf"), ["piece"], "hit_no",
               one_file_per_part=True)
    (rows.groupBy("piece", "target_file", "target_line").agg(
        F.first("target_name").alias("target_name"), F.min("target_start").alias("first_start"),
        F.max("target_end").alias("last_end"), F.count(F.lit(1)).alias("n_hits"))
     .write.parquet(os.path.join(path, "pieces")))
    return rows.select("hit_no", "query_file", "query_line", "target_file", "target_line", "strand", "query_start",
                       "query_end", "target_start", "target_end")


def pieces_of_region(spark: SparkSession, path: str, target_name: str, start: int, end: int) -> list[int]:
    """Pieces that hold hits overlapping ``[start, end)`` of a target, by the index that ``write_in_order`` wrote."""
    index = spark.read.parquet(os.path.join(path, "pieces"))
    found = index.filter((F.col("target_name") == target_name) & (F.col("first_start") < end) & (F.col("last_end") > start))
    return sorted(r[0] for r in found.select("piece").distinct().collect())


def hits_of_region(spark: SparkSession, path: str, target_name: str, start: int, end: int) -> DataFrame:
    """Hits that overlap ``[start, end)`` of a target, read from the pieces that can hold them only."""
    lines = (spark.read.schema("line string, piece int").text(os.path.join(path, "paf"))
             .filter(F.col("piece").isin(pieces_of_region(spark, path, target_name, start, end))))
    hits, _ = parse_paf(lines)
    return hits.filter((F.col("target_name") == target_name) & (F.col("target_start") < end) & (F.col("target_end") > start))


def mark_duplicates(reads: DataFrame, group: list[str], best: list[str | Column]) -> DataFrame:
    """Add ``set_size`` and ``is_duplicate`` (false for the first row by ``best``) within rows of equal ``group``.

    Null equals null. Sets are summed up before they are shuffled, so very many
    reads at one place need no task of their own.
    """
    sets = reads.groupBy(*[F.col(c).alias(f"_{c}") for c in group]).agg(
        F.count(F.lit(1)).alias("set_size"), F.min(F.struct(*best)).alias("_kept"))
    same = F.lit(True)
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return reads.join(sets, same).withColumn("is_duplicate", F.struct(*best) != F.col("_kept")).drop(
        "_kept", *[f"_{c}" for c in group])


def mark_duplicate_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark reads of one sample that start at the same place on the same strand, over both deliveries."""
    def delivered(delivery: str, lines: str, notices: str) -> DataFrame:
        records, _ = fastx.read_sequences(table(spark, tables_dir, lines))
        clean, _ = fastx.validate_records(records, "drop")
        notes = table(spark, tables_dir, notices).groupBy("file").agg(F.first("sample").alias("sample"))
        return (clean.join(notes, "file", "left")
                .select(F.lit(delivery).alias("delivery"), "file", "first_line", "name", "seq", "quality", "sample"))

    both = stored(delivered("first", "read_lines", "read_files").unionByName(
        delivered("later", "later_lines", "later_files")), "delivered_reads")
    # A file of the same name in another delivery is another file.
    told_apart = both.withColumn("file", F.concat("delivery", F.lit("/"), "file"))
    best = cv.best_hits(native_hits(spark, tables_dir, clean=told_apart).filter("is_primary"))
    start = F.when(F.col("strand") == "+", F.col("target_start") - F.col("query_start")).otherwise(
        F.col("target_end") + F.col("query_start"))
    reads = both.select("delivery", F.col("file").alias("query_file"), F.col("first_line").alias("query_line"), "sample",
                        F.coalesce(quality_sum("quality"), F.lit(0)).alias("quality_sum"))
    best = best.select(F.substring_index("query_file", "/", 1).alias("delivery"),
                       F.expr("substring(query_file, instr(query_file, '/') + 1)").alias("query_file"), "query_line",
                       "target_file", "target_line", "strand", start.alias("fragment_start"))
    placed = stored(reads.join(best, ["delivery", "query_file", "query_line"]), "placed_reads")
    marked = mark_duplicates(placed, ["sample", "target_file", "target_line", "strand", "fragment_start"],
                             [(-F.col("quality_sum")).alias("q"), "delivery", "query_file", "query_line"])
    return marked.select("delivery", "query_file", "query_line", "sample", "target_file", "target_line", "strand",
                         "fragment_start", "quality_sum", "set_size", "is_duplicate")
