"""Shared building blocks of the jobs: inputs, clean queries, index and hits.

Every job takes the folder that holds its input tables (one Parquet table
per name) and builds one lazy plan from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kmerflow.config import K, MAX_OCC, W, table
from kmerflow.operators.index import index_genome
from kmerflow.operators.mapping import file_numbers, map_reads
from kmerflow.sources.fastx import read_sequences, validate_records


def query_records(spark: SparkSession, tables_dir: str):
    """All records of the delivered read files and the rejected-file list."""
    return read_sequences(table(spark, tables_dir, "read_lines"))


def clean_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean query records (error null) with their format."""
    records, _ = query_records(spark, tables_dir)
    clean, _ = validate_records(records, "drop")
    return clean


def assembly(spark: SparkSession, tables_dir: str, scope: str = "global", k: int = K,
             w: int = W, max_occ: int = MAX_OCC, store: bool = False):
    """``(targets, unfiltered index, filtered index)`` of the assembly.

    With ``store`` the minimizers are computed once now, for jobs that read the filtered index.
    """
    return index_genome(table(spark, tables_dir, "genome_lines"),
                        table(spark, tables_dir, "shard_files"), k, w, max_occ, scope, store)


def native_hits(spark: SparkSession, tables_dir: str, scope: str = "global", k: int = K, w: int = W,
                max_occ: int = MAX_OCC, clean: DataFrame | None = None, **chaining) -> DataFrame:
    """Hits of every clean query read, or of the records ``clean``, against the assembly.

    ``chaining`` changes ``CHAIN_DEFAULTS``.
    """
    tg, _, index = assembly(spark, tables_dir, scope, k, w, max_occ, store=True)
    return hits_on(spark, tables_dir, tg, index, scope, k, w, clean, **chaining)


def hits_on(spark: SparkSession, tables_dir: str, tg: DataFrame, index: DataFrame, scope: str = "global", k: int = K,
            w: int = W, clean: DataFrame | None = None, **chaining) -> DataFrame:
    """``native_hits`` against targets and a filtered index that the caller has and may use again."""
    files = file_numbers(table(spark, tables_dir, "read_lines") if clean is None else clean)
    records = query_records(spark, tables_dir)[0] if clean is None else None
    clean = validate_records(records, "drop")[0] if clean is None else clean
    return map_reads(clean, tg, index, k, w, scope, files, records, **chaining)


def with_each_shard(df: DataFrame, shard_files: DataFrame) -> DataFrame:
    """Repeat each row once per index shard, adding shard_id and index_path.

    Every row with every shard is the wanted result, so this is a product.
    """
    return df.crossJoin(shard_files.groupBy(F.col("shard_id").cast("int").alias("shard_id"))
                        .agg(F.min("index_path").alias("index_path")))


def primaries(hits: DataFrame) -> DataFrame:
    return hits.filter(F.col("is_primary"))


def materialized_assembly(spark: SparkSession, tables_dir: str, dest: str, scope: str = "global"):
    """Write the catalog (with ``tid``) and filtered index once and read them
    back, so repeated uses scan Parquet instead of rebuilding the index."""
    import os
    tg, _, idx = assembly(spark, tables_dir, scope, store=True)
    tg.drop("seq").write.mode("errorifexists").parquet(os.path.join(dest, "targets"))
    idx.write.mode("errorifexists").parquet(os.path.join(dest, "index"))
    return (spark.read.parquet(os.path.join(dest, "targets")),
            spark.read.parquet(os.path.join(dest, "index")))
