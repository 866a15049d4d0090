"""Mapping jobs: anchors, chains, hits in both scopes, and their exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kmerflow.config import K, MAX_OCC, N_CHUNKS, W, job_dir, materialize, stored, table
from kmerflow.functions.text import cut_name
from kmerflow.operators import mapping as mp
from kmerflow.operators.chunks import balanced_parts, rank_in_order
from kmerflow.operators.index import filter_repeats, index_genome
from kmerflow.plans.common import (assembly, clean_queries, hits_on, native_hits, query_records,
                                   with_each_shard)
from kmerflow.sources import fastx
from kmerflow.sources.files import numbered_lines
from kmerflow.sources.paf import paf_line
from kmerflow.sources.writers import RECORD_LINES, record_lines, write_text

CHAIN_COLUMNS = ["query_file", "query_line", "query_len", "shard_id", "target_file", "target_line",
                 "strand", "query_start", "query_end", "target_start", "target_end", "n_match",
                 "block_len", "n_anchors", "score"]


def _anchors(spark, tables_dir, scope="global"):
    tg, _, idx = assembly(spark, tables_dir, scope, store=True)
    files = mp.file_numbers(table(spark, tables_dir, "read_lines"))
    return tg, files, mp.seed_anchors(mp.query_minimizers(clean_queries(spark, tables_dir), K, W, files), idx, K)


def seed_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, files, anchors = _anchors(spark, tables_dir)
    return mp.with_query_files(anchors, files).select("query_file", "query_line", "query_len", "shard_id", "target_file",
                          "target_line", "strand", "x", "y")


def chain_gap_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of the chaining work: per query, target and strand, the largest run of anchors without a gap."""
    tg, files, anchors = _anchors(spark, tables_dir)
    runs = mp.with_query_files(mp.gap_runs(anchors), files)
    return (runs.join(tg.select("tid", "target_file", "target_line"), "tid")
            .select(*mp.QUERY_KEY, "target_file", "target_line", "strand", "n_anchors", "n_runs", "max_run_anchors"))


def compare_assemblies(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Matching blocks of a draft assembly's scaffolds on the current assembly, in order along each scaffold.

    Bad draft records, scaffolds without a primary hit and the hits as PAF text
    go to ``quarantine``, ``unplaced`` and ``paf`` below ``dest``.
    """
    path = dest or job_dir(spark, "compare_assemblies")
    draft = fastx.fasta_records(table(spark, tables_dir, "draft_lines")).withColumn("format", F.lit("fasta"))
    clean, bad = fastx.validate_records(draft, "drop")
    bad.write.mode("errorifexists").parquet(os.path.join(path, "quarantine"))
    tg, _, idx = assembly(spark, tables_dir, store=True)
    hits = materialize(mp.map_reads(clean, tg, idx).filter("is_primary"))
    placed = hits.select(F.col("query_file").alias("file"), F.col("query_line").alias("first_line"))
    (clean.select("file", "first_line", "name").join(placed, ["file", "first_line"], "left_anti")
     .write.mode("errorifexists").parquet(os.path.join(path, "unplaced")))
    hits.select(paf_line(hits).alias("line")).write.mode("errorifexists").text(os.path.join(path, "paf"))
    return mp.linked_blocks(hits).select(
        "query_file", "query_line", "block_no", "query_name", "query_len", "query_start", "query_end", "strand",
        "target_file", "target_line", "target_name", "target_len", "target_start", "target_end", "n_match", "mapq",
        "score", "link")


def _chains(spark, tables_dir, scope):
    tg, files, anchors = _anchors(spark, tables_dir)
    chains = mp.with_query_files(mp.chain_and_select(anchors, K, scope), files)
    return chains.join(tg.select("tid", "target_file", "target_line"), "tid")


def chain_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chains(spark, tables_dir, None).select(*CHAIN_COLUMNS)


def select_primary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chains(spark, tables_dir, "global").select(*CHAIN_COLUMNS, "is_primary", "mapq",
                                                        "second_score")


def map_sequences(spark: SparkSession, tables_dir: str, **settings) -> DataFrame:
    """Hits of every clean read against the whole assembly (global scope).

    ``settings`` are ``k``, ``w``, ``max_occ`` and the chaining thresholds.
    """
    return native_hits(spark, tables_dir, "global", **settings)


def map_sharded(spark: SparkSession, tables_dir: str, **settings) -> DataFrame:
    """Every read against each shard on its own: repeat counts and primary
    selection are per shard, as when each shard is mapped separately."""
    return native_hits(spark, tables_dir, "shard", **settings)


def shard_scope_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = map_sequences(spark, tables_dir).select(
        *mp.HIT_KEY, F.col("is_primary").alias("is_primary_global"), F.col("mapq").alias("mapq_global"),
        F.lit(True).alias("_g"))
    s = map_sharded(spark, tables_dir).select(
        *mp.HIT_KEY, F.col("is_primary").alias("is_primary_shard"), F.col("mapq").alias("mapq_shard"),
        F.lit(True).alias("_s"))
    side = (F.when(F.col("_s").isNull(), F.lit("global_only"))
            .when(F.col("_g").isNull(), F.lit("shard_only"))
            .when((F.col("is_primary_global") != F.col("is_primary_shard"))
                  | (F.col("mapq_global") != F.col("mapq_shard")), F.lit("changed")))
    return (g.join(s, mp.HIT_KEY, "full").withColumn("side", side).filter(F.col("side").isNotNull())
            .select(*mp.HIT_KEY, "side", "is_primary_global", "is_primary_shard", "mapq_global",
                    "mapq_shard"))


def multi_shard_primaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Both scopes map the same reads against the same minimizers; only the repeat filter differs.
    tg, raw, index = assembly(spark, tables_dir, store=True)
    clean = stored(clean_queries(spark, tables_dir).select("file", "first_line", "name", "seq"), "clean_reads")
    by_shard = filter_repeats(raw, MAX_OCC, "shard")
    s = hits_on(spark, tables_dir, tg, by_shard, "shard", clean=clean).filter(F.col("is_primary"))
    per = (s.groupBy("query_file", "query_line").agg(
        F.first("query_name").alias("query_name"),
        F.countDistinct("shard_id").cast("int").alias("n_shards"),
        F.count(F.lit(1)).alias("n_primaries"), F.max("score").alias("best_score"))
        .filter(F.col("n_shards") >= 2))
    g = (hits_on(spark, tables_dir, tg, index, clean=clean).filter(F.col("is_primary"))
         .groupBy("query_file", "query_line").agg(F.count(F.lit(1)).alias("n_global_primaries")))
    return (per.join(g, ["query_file", "query_line"], "left")
            .select("query_file", "query_line", "query_name", "n_shards", "n_primaries", "best_score",
                    F.coalesce("n_global_primaries", F.lit(0)).alias("n_global_primaries")))


def hits_in_region(spark: SparkSession, tables_dir: str, target_name: str = "ctg000001",
                   start: int = 0, end: int = 10000) -> DataFrame:
    """Hits on targets named ``target_name`` overlapping ``[start, end)``."""
    if not 0 <= start < end:
        raise ValueError("need 0 <= start < end")
    tg, _, idx = assembly(spark, tables_dir, store=True)
    clean = clean_queries(spark, tables_dir)
    named = tg.filter(cut_name(F.col("target_name")) == target_name).select("tid")
    hashes = idx.join(named, "tid", "left_semi").select("hash").distinct()
    # A read without a seed on the target has no hit there and need not be mapped.
    seeded = materialize(_seeded(clean, hashes))
    h = mp.map_reads(clean.join(seeded, ["file", "first_line"], "left_semi"), tg, idx)
    return h.filter((F.col("target_name") == target_name) & (F.col("target_start") < end)
                    & (F.col("target_end") > start))


def _seeded(clean: DataFrame, hashes: DataFrame) -> DataFrame:
    """``(file, first_line)`` of the reads with a minimizer among ``hashes``."""
    return (mp.query_minimizers(clean, K, W).join(hashes.hint("shuffle_hash"), "hash", "left_semi")
            .select(F.col("query_file").alias("file"), F.col("query_line").alias("first_line")).distinct())


def paf_rows(hits: DataFrame) -> DataFrame:
    return hits.select(*mp.HIT_KEY, paf_line(hits).alias("line"))


def write_paf(spark: SparkSession, tables_dir: str, dest: str | None = None,
              single_file: bool = False) -> DataFrame:
    """PAF text of the native hits, written unsorted; one file on request."""
    rows = materialize(paf_rows(map_sequences(spark, tables_dir)))
    path = dest or job_dir(spark, "write_paf")
    out = rows.repartition(1) if single_file else rows
    out.select("line").write.mode("errorifexists").text(path)
    return rows


def _map_and_write(spark, tables_dir, records, clean, path, index_dir=None, k=K, w=W, max_occ=MAX_OCC, **chaining):
    """Map clean reads, write hits as a table and as PAF text. With
    ``index_dir`` the index written by ``index_genome`` there is used."""
    if index_dir:
        from kmerflow.plans.assembly import indexed_assembly
        tg, idx = indexed_assembly(spark, index_dir, k, w, max_occ)
    else:
        tg, _, idx = assembly(spark, tables_dir, "global", k, w, max_occ, store=True)
    files = mp.file_numbers(table(spark, tables_dir, "read_lines"))
    return _write_hits(mp.map_reads(clean, tg, idx, k, w, files=files, records=records, **chaining), path)


def _write_hits(hits: DataFrame, path: str) -> DataFrame:
    """Write hits as a table and as PAF text, and read the table again."""
    hits.write.mode("errorifexists").partitionBy("query_file").parquet(os.path.join(path, "hits"))
    # The file names in the folders' names stay text, whatever they look like.
    written = hits.sparkSession.read.schema(hits.schema).parquet(os.path.join(path, "hits")).select(*mp.HIT_COLUMNS)
    written.select(paf_line(written).alias("line")).write.mode("errorifexists").text(os.path.join(path, "paf"))
    return written


def map_fastq_files(spark: SparkSession, tables_dir: str, dest: str | None = None,
                    index_dir: str | None = None, **settings) -> DataFrame:
    """Validate delivered FASTQ files, map their clean reads, write hits and PAF.

    ``settings`` are those of ``map_sequences``.
    """
    path = dest or job_dir(spark, "map_fastq_files")
    records, _ = query_records(spark, tables_dir)
    fq = records.filter(F.col("format") == "fastq")
    clean, bad = fastx.validate_records(fq, "drop")
    bad.write.mode("errorifexists").parquet(os.path.join(path, "quarantine"))
    return _map_and_write(spark, tables_dir, fq, clean, path, index_dir, **settings)


def map_fasta_queries(spark: SparkSession, tables_dir: str, dest: str | None = None,
                      index_dir: str | None = None, **settings) -> DataFrame:
    """Map the reads of delivered FASTA query files and write the hits; ``settings`` are those of ``map_sequences``."""
    path = dest or job_dir(spark, "map_fasta_queries")
    records, _ = query_records(spark, tables_dir)
    fasta = records.filter(F.col("format") == "fasta")
    clean, bad = fastx.validate_records(fasta, "drop")
    bad.write.mode("errorifexists").parquet(os.path.join(path, "quarantine"))
    return _map_and_write(spark, tables_dir, fasta, clean, path, index_dir, **settings)


def map_files(spark: SparkSession, reads_dir: str, assembly_dir: str, shard_files: DataFrame, dest: str | None = None,
              k: int = K, w: int = W, max_occ: int = MAX_OCC, **chaining) -> DataFrame:
    """Map the reads of all FASTA, FASTQ and gzip files of one folder against the assembly files of another.

    Assembly files are FASTA whatever their suffix; ``shard_files`` names those to
    index, by their path below the folder. Hits go to ``dest/hits`` and as text to
    ``dest/paf``, bad records to ``dest/quarantine`` and files of unknown kind to
    ``dest/rejected``. The settings are those of ``map_sequences``.
    """
    path = dest or job_dir(spark, "map_files")
    lines = numbered_lines(spark, reads_dir)
    records, rejected = fastx.read_sequences(lines)
    rejected.write.mode("errorifexists").parquet(os.path.join(path, "rejected"))
    clean, bad = fastx.validate_records(records, "drop")
    bad.write.mode("errorifexists").parquet(os.path.join(path, "quarantine"))
    tg, _, idx = index_genome(numbered_lines(spark, assembly_dir), shard_files, k, w, max_occ, store=True)
    files = mp.file_numbers(lines)
    return _write_hits(mp.map_reads(clean, tg, idx, k, w, files=files, records=records, **chaining), path)


def map_run_sharded(spark: SparkSession, tables_dir: str, n_chunks: int = N_CHUNKS, dest: str | None = None,
                    k: int = K, w: int = W, max_occ: int = MAX_OCC, **chaining) -> DataFrame:
    """The sharded run natively: chunk clean reads, map every (chunk, shard)
    unit with per-shard scope, write one PAF output and a per-unit log."""
    path = dest or job_dir(spark, "map_run_sharded")
    records, _ = query_records(spark, tables_dir)
    # Parse once: the quarantine, the chunking and the mapping all read these.
    # Raw lines are kept only where the quarantine needs them.
    records = materialize(records.withColumn(
        "raw_lines", F.when(F.col("error").isNotNull(), F.col("raw_lines"))))
    clean, bad = fastx.validate_records(records, "drop")
    bad.write.mode("errorifexists").parquet(os.path.join(path, "quarantine"))
    chunked = materialize(balanced_parts(clean, ["file"], "first_line", "record_bytes", n_chunks))
    chunk_of = chunked.select(F.col("file").alias("query_file"), F.col("first_line").alias("query_line"),
                              "chunk_id")
    tg, _, idx = assembly(spark, tables_dir, "shard", k, w, max_occ, store=True)
    hits = mp.map_reads(clean, tg, idx, k, w, "shard", mp.file_numbers(chunked), **chaining).join(chunk_of, ["query_file", "query_line"])
    hits.write.mode("errorifexists").parquet(os.path.join(path, "hits"))
    out = spark.read.parquet(os.path.join(path, "hits"))
    out.select(paf_line(out).alias("line")).write.mode("errorifexists").text(os.path.join(path, "paf"))
    units = with_each_shard(chunked.select("file", "chunk_id").distinct(),
                            table(spark, tables_dir, "shard_files")).drop("index_path")
    n_hits = out.groupBy(F.col("query_file").alias("file"), "shard_id", "chunk_id").agg(
        F.count(F.lit(1)).alias("n_hits"))
    log = (units.join(n_hits, ["file", "shard_id", "chunk_id"], "left")
           .select("file", "shard_id", "chunk_id", F.coalesce("n_hits", F.lit(0)).alias("n_hits")))
    log.write.mode("errorifexists").parquet(os.path.join(path, "log"))
    return out.select(*mp.HIT_COLUMNS, "chunk_id")


def unmapped_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reads without any hit, with the reason and their record fields."""
    _, _, idx = assembly(spark, tables_dir, store=True)
    clean = clean_queries(spark, tables_dir)
    key = ["file", "first_line"]
    files = mp.file_numbers(table(spark, tables_dir, "read_lines"))
    chains = mp.chain_and_select(mp.seed_anchors(mp.query_minimizers(clean, K, W, files), idx, K), K, None)
    mapped = mp.with_query_files(chains.select(*mp.NUMBERED_KEY).distinct(), files).select(F.col("query_file").alias("file"), F.col("query_line").alias("first_line"))
    seq_len = F.length("seq").cast("long")
    un = materialize(clean.select(*key, "name", "format", "description", "seq", "quality").join(mapped, key, "left_anti"))
    seeded_flag = _seeded(un, idx.select("hash").distinct()).withColumn("_seeded", F.lit(True))
    reason = (F.when(seq_len < K + W - 1, F.lit("short"))
              .when(F.col("_seeded").isNull(), F.lit("no_seed")).otherwise(F.lit("no_chain")))
    return (un.join(seeded_flag, key, "left")
            .select("file", "first_line", "name", seq_len.alias("seq_len"), reason.alias("reason"),
                    "format", "description", "seq", "quality"))


def unmapped_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean reads that got no hit: short, no seed in the index, or no chain."""
    return unmapped_records(spark, tables_dir).select("file", "first_line", "name", "seq_len", "reason")


def write_unmapped_reads(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    un = materialize(unmapped_records(spark, tables_dir))
    ranked = rank_in_order(un, ["file"], "first_line", "_r")
    lines = materialize(record_lines(ranked, "_r", ["file"]))
    path = dest or job_dir(spark, "write_unmapped_reads")
    write_text(lines, path, ["file"], "line_no", lines_together=RECORD_LINES)
    return lines


# Reference SQL (DuckDB) for the seeding queries; tests compare the Spark
# jobs with these over the same tables.
def _read_minimizers_sql() -> str:
    from kmerflow.plans.assembly import minimizers_sql
    from kmerflow.plans.records import VALIDATE_RECORDS_SQL
    seqs = f"SELECT file AS query_file, first_line AS query_line, seq FROM ({VALIDATE_RECORDS_SQL})"
    return minimizers_sql(seqs, ("query_file", "query_line"), "query_len")


def _seed_anchors_sql() -> str:
    from kmerflow.plans.assembly import FILTER_REPEATS_SQL
    return f"""
SELECT q.query_file, q.query_line, q.query_len, i.shard_id, i.target_file, i.target_line,
       CASE WHEN q.rev = i.rev THEN '+' ELSE '-' END AS strand, i.pos AS x,
       CASE WHEN q.rev = i.rev THEN q.pos ELSE q.query_len - q.pos - 15 END AS y
FROM ({_read_minimizers_sql()}) q JOIN ({FILTER_REPEATS_SQL}) i USING (hash)"""


READ_MINIMIZERS_SQL = _read_minimizers_sql()
SEED_ANCHORS_SQL = _seed_anchors_sql()
