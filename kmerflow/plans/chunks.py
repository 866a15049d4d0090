"""Work units of a sharded run: byte-balanced chunks of each query file
paired with every index shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kmerflow.config import N_CHUNKS, table
from kmerflow.operators.chunks import balanced_parts
from kmerflow.plans.common import query_records, with_each_shard


def chunk_records(records: DataFrame, n_chunks: int = N_CHUNKS) -> DataFrame:
    return balanced_parts(records, ["file"], "first_line", "record_bytes", n_chunks)


def assign_chunks(spark: SparkSession, tables_dir: str, n_chunks: int = N_CHUNKS) -> DataFrame:
    records, _ = query_records(spark, tables_dir)
    return chunk_records(records, n_chunks).select("file", "first_line", "record_bytes", "chunk_id")


def chunk_sizes(chunked: DataFrame) -> DataFrame:
    return chunked.groupBy("file", "chunk_id").agg(F.count(F.lit(1)).alias("n_records"),
                                                   F.sum("record_bytes").alias("n_bytes"))


def all_chunks(files: DataFrame, n_chunks: int) -> DataFrame:
    return files.select("file", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1))).alias("chunk_id"))


def work_units(spark: SparkSession, tables_dir: str, n_chunks: int = N_CHUNKS) -> DataFrame:
    records, _ = query_records(spark, tables_dir)
    chunked = chunk_records(records, n_chunks)
    files = records.select("file").distinct()
    units = with_each_shard(all_chunks(files, n_chunks), table(spark, tables_dir, "shard_files"))
    return (units.join(chunk_sizes(chunked), ["file", "chunk_id"], "left")
            .select("file", "shard_id", "chunk_id", "index_path",
                    F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
                    F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes")))


def chunk_balance(spark: SparkSession, tables_dir: str, n_chunks: int = N_CHUNKS) -> DataFrame:
    records, _ = query_records(spark, tables_dir)
    sizes = chunk_sizes(chunk_records(records, n_chunks))
    per = sizes.groupBy("file").agg(
        F.sum("n_records").alias("n_records"), F.sum("n_bytes").alias("total_bytes"),
        F.max("n_bytes").alias("_max"), F.min("n_bytes").alias("_min"),
        F.count(F.lit(1)).alias("_filled"))
    full = F.col("_filled") >= n_chunks
    return per.select(
        "file", F.col("n_records").cast("long"), F.col("total_bytes").cast("long"),
        F.col("_max").cast("long").alias("max_chunk_bytes"),
        F.when(full, F.col("_min")).otherwise(F.lit(0)).cast("long").alias("min_chunk_bytes"),
        (F.lit(n_chunks) - F.col("_filled")).cast("int").alias("n_empty_chunks"),
        (F.col("_max") * n_chunks / F.col("total_bytes")).alias("imbalance"))


# Reference SQL (DuckDB) for the chunking queries (n_chunks = 4): record
# bytes from the de-duplicated raw lines, then the closed-form chunk rule.
def _record_bytes_sql() -> str:
    from kmerflow.plans.records import _FORMAT
    return f"""
WITH l AS (SELECT DISTINCT file, line_no, line, ({_FORMAT}) AS fmt FROM read_lines),
q AS (SELECT file, (line_no // 4) * 4 AS first_line, sum(strlen(line) + 1) AS record_bytes
      FROM l WHERE fmt = 'fastq' GROUP BY file, line_no // 4),
a AS (SELECT file, line_no, line,
             coalesce(max(CASE WHEN line LIKE '>%' THEN line_no END) OVER (PARTITION BY file ORDER BY line_no
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -1) AS rs
      FROM l WHERE fmt = 'fasta'),
fa AS (SELECT file, min(line_no) AS first_line, sum(strlen(line) + 1) AS record_bytes FROM a GROUP BY file, rs)
SELECT * FROM q UNION ALL SELECT * FROM fa"""


ASSIGN_CHUNKS_SQL = f"""
WITH b AS ({_record_bytes_sql()}),
o AS (SELECT *, row_number() OVER (PARTITION BY file ORDER BY first_line) - 1 AS r,
             coalesce(sum(record_bytes) OVER (PARTITION BY file ORDER BY first_line
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS st,
             sum(record_bytes) OVER (PARTITION BY file) AS tot FROM b),
v AS (SELECT *, (st * 4) // tot - r AS d FROM o)
SELECT file, first_line, record_bytes::BIGINT AS record_bytes,
       (r + min(d) OVER (PARTITION BY file ORDER BY first_line
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INT AS chunk_id
FROM v
"""

WORK_UNITS_SQL = f"""
WITH c AS ({ASSIGN_CHUNKS_SQL}),
s AS (SELECT file, chunk_id, count(*) AS n_records, sum(record_bytes) AS n_bytes FROM c GROUP BY ALL),
u AS (SELECT f.file, sh.shard_id, sh.index_path, k.chunk_id
      FROM (SELECT DISTINCT file FROM c) f
      CROSS JOIN (SELECT shard_id, min(index_path) AS index_path FROM shard_files GROUP BY shard_id) sh
      CROSS JOIN range(0, 4) k(chunk_id))
SELECT u.file, u.shard_id, u.chunk_id::INT AS chunk_id, u.index_path,
       coalesce(s.n_records, 0)::BIGINT AS n_records, coalesce(s.n_bytes, 0)::BIGINT AS n_bytes
FROM u LEFT JOIN s ON s.file = u.file AND s.chunk_id = u.chunk_id
"""

CHUNK_BALANCE_SQL = f"""
WITH c AS ({ASSIGN_CHUNKS_SQL}),
s AS (SELECT file, chunk_id, sum(record_bytes) AS b, count(*) AS n FROM c GROUP BY ALL)
SELECT file, sum(n)::BIGINT AS n_records, sum(b)::BIGINT AS total_bytes, max(b)::BIGINT AS max_chunk_bytes,
       CASE WHEN count(*) >= 4 THEN min(b) ELSE 0 END::BIGINT AS min_chunk_bytes,
       (4 - count(*))::INT AS n_empty_chunks, max(b) * 4 / sum(b) AS imbalance
FROM s GROUP BY file
"""
