"""Reports over native hits, targets and delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kmerflow.config import K, W, materialize, stored, table
from kmerflow.operators import coverage as cv
from kmerflow.operators import mapping as mp
from kmerflow.operators.index import target_catalog
from kmerflow.plans.common import assembly, clean_queries, hits_on, native_hits
from kmerflow.plans.records import sample_records


def _primaries(spark, tables_dir):
    return native_hits(spark, tables_dir, "global").filter(F.col("is_primary"))


def _targets_and_spans(spark, tables_dir):
    """The target catalog, and the target spans of the primary hits, computed once for the several uses of coverage."""
    tg, _, index = assembly(spark, tables_dir, store=True)
    primaries = hits_on(spark, tables_dir, tg, index).filter(F.col("is_primary"))
    return target_catalog(tg), materialize(primaries.select(*cv.TKEY, "target_start", "target_end"))


def target_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.target_coverage(*_targets_and_spans(spark, tables_dir))


def coverage_windows(spark: SparkSession, tables_dir: str, size: int = 10000) -> DataFrame:
    return cv.coverage_windows(*_targets_and_spans(spark, tables_dir), size)


def strand_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.strand_balance(_primaries(spark, tables_dir))


def mapq_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _primaries(spark, tables_dir).groupBy("query_file", "mapq").agg(
        F.count(F.lit(1)).alias("n_hits"))


def best_hit_per_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.best_hit_per_read(_primaries(spark, tables_dir))


def mapping_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cv.mapping_rate(clean_queries(spark, tables_dir), native_hits(spark, tables_dir))


def _notices(spark, tables_dir):
    """One notice per file (repeated notices are copies)."""
    return (table(spark, tables_dir, "read_files").groupBy("file")
            .agg(F.first("run_name").alias("run_name"), F.first("sample").alias("sample")))


def target_abundance(spark: SparkSession, tables_dir: str) -> DataFrame:
    best = cv.best_hit_per_read(_primaries(spark, tables_dir))
    notes = _notices(spark, tables_dir).withColumnRenamed("file", "query_file")
    per = (best.join(notes, "query_file", "left")
           .groupBy("sample", "target_file", "target_line")
           .agg(F.first("target_name").alias("target_name"), F.count(F.lit(1)).alias("n_reads")))
    total = F.sum("n_reads").over(Window.partitionBy("sample"))
    return per.withColumn("share", F.col("n_reads") / total)


def sample_mapping_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_read = cv.read_mapping(clean_queries(spark, tables_dir), native_hits(spark, tables_dir))
    per_file = per_read.groupBy(F.col("query_file").alias("file")).agg(
        F.count(F.lit(1)).alias("n_reads"), F.count(F.when(F.col("mapped"), 1)).alias("n_mapped"))
    return (per_file.join(_notices(spark, tables_dir), "file", "left")
            .groupBy("run_name", "sample").agg(
                F.count(F.lit(1)).alias("n_files"), F.sum("n_reads").alias("n_reads"),
                F.sum("n_mapped").alias("n_mapped"))
            .withColumn("mapped_fraction", F.col("n_mapped") / F.col("n_reads")))


def file_containment(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, _, idx = assembly(spark, tables_dir, store=True)
    clean = stored(clean_queries(spark, tables_dir).select("file", "first_line", "seq"), "clean_reads")
    files = mp.file_numbers(clean)
    qh = mp.query_minimizers(clean, K, W, files).select("query_no", "hash").distinct()
    ih = idx.select("hash").distinct().withColumn("_found", F.lit(1))
    per = qh.join(ih, "hash", "left").groupBy("query_no").agg(
        F.count(F.lit(1)).alias("n_hashes"), F.count("_found").alias("n_found"))
    return (files.join(per, "query_no", "left")
            .select("file", F.coalesce("n_hashes", F.lit(0)).alias("n_hashes"),
                    F.coalesce("n_found", F.lit(0)).alias("n_found"))
            .withColumn("containment", F.when(F.col("n_hashes") > 0, F.col("n_found") / F.col("n_hashes"))))


def approx_distinct_hashes(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct-hash estimates per shard and per query file."""
    _, raw, _ = assembly(spark, tables_dir)
    clean = clean_queries(spark, tables_dir)
    shards = raw.groupBy("shard_id").agg(F.approx_count_distinct("hash", rsd).alias("_a")).select(
        F.lit("shard").alias("scope"), F.col("shard_id").cast("string").alias("name"),
        F.col("_a").cast("double").alias("approx_distinct"))
    files = clean.select(F.col("file").alias("query_file")).distinct()
    per = mp.query_minimizers(clean, K, W).groupBy("query_file").agg(
        F.approx_count_distinct("hash", rsd).alias("_a"))
    fs = files.join(per, "query_file", "left").select(
        F.lit("file").alias("scope"), F.col("query_file").alias("name"),
        F.coalesce("_a", F.lit(0)).cast("double").alias("approx_distinct"))
    return shards.unionByName(fs)


def sampled_mapping_rate(spark: SparkSession, tables_dir: str, p: float = 0.01, seed: int = 42) -> DataFrame:
    """Mapped share per file estimated by mapping only a Bernoulli sample of reads."""
    clean = clean_queries(spark, tables_dir)
    files = clean.select("file").distinct()
    sample = sample_records(clean, p, seed)
    tg, _, idx = assembly(spark, tables_dir)
    hits = mp.map_reads(sample, tg, idx)
    per = cv.read_mapping(sample, hits).groupBy(F.col("query_file").alias("file")).agg(
        F.count(F.lit(1)).alias("n_sampled"), F.count(F.when(F.col("mapped"), 1)).alias("n_mapped"))
    return (files.join(per, "file", "left")
            .select("file", F.coalesce("n_sampled", F.lit(0)).alias("n_sampled"),
                    F.coalesce("n_mapped", F.lit(0)).alias("n_mapped"))
            .withColumn("est_mapped_fraction",
                        F.when(F.col("n_sampled") > 0, F.col("n_mapped") / F.col("n_sampled"))))


def _file_containment_sql() -> str:
    from kmerflow.plans.assembly import FILTER_REPEATS_SQL
    from kmerflow.plans.mapping import READ_MINIMIZERS_SQL
    from kmerflow.plans.records import VALIDATE_RECORDS_SQL
    return f"""
WITH f AS (SELECT DISTINCT file FROM ({VALIDATE_RECORDS_SQL})),
q AS (SELECT DISTINCT query_file AS file, hash FROM ({READ_MINIMIZERS_SQL})),
i AS (SELECT DISTINCT hash FROM ({FILTER_REPEATS_SQL})),
c AS (SELECT q.file, count(*) AS n_hashes, count(i.hash) AS n_found FROM q LEFT JOIN i USING (hash)
      GROUP BY q.file)
SELECT f.file, coalesce(n_hashes, 0) AS n_hashes, coalesce(n_found, 0) AS n_found,
       CASE WHEN coalesce(n_hashes, 0) > 0 THEN n_found / n_hashes END AS containment
FROM f LEFT JOIN c USING (file)"""


# Reference SQL (DuckDB): share of each file's distinct read minimizer
# hashes present in the repeat-filtered index.
FILE_CONTAINMENT_SQL = _file_containment_sql()
