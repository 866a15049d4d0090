"""Jobs over an external aligner farm's raw stdout and logs."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kmerflow.config import job_dir, table
from kmerflow.operators import farm
from kmerflow.operators.mapping import map_reads
from kmerflow.plans.common import assembly, clean_queries
from kmerflow.sources.paf import HIT_FIELDS, parse_paf

INGEST_COLUMNS = farm.LINE_KEY + HIT_FIELDS
INGEST_SCHEMA = ("run_id long, shard_id int, chunk_id int, attempt int, line_no long, "
                 "query_name string, query_len long, query_start long, query_end long, strand string, "
                 "target_name string, target_len long, target_start long, target_end long, "
                 "n_match long, block_len long, mapq int, is_primary boolean, n_anchors int, "
                 "score long, second_score long, tags array<string>")


def read_hits_table(spark: SparkSession, path: str) -> DataFrame:
    """A written hits table; an empty one (no data files yet) reads as empty.

    Rows without an attempt only mark that a run's partition was rewritten."""
    return spark.read.schema(INGEST_SCHEMA).parquet(path).select(*INGEST_COLUMNS).filter("attempt IS NOT NULL")


def _tables(spark, tables_dir):
    return table(spark, tables_dir, "aligner_output"), table(spark, tables_dir, "unit_runs")


def read_paf(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Typed hits of the aligner's raw output; malformed lines go to ``dest/bad_lines`` with their reason."""
    out, _ = _tables(spark, tables_dir)
    hits, bad = parse_paf(out, "line", farm.LINE_KEY)
    bad.write.mode("errorifexists").parquet(os.path.join(dest or job_dir(spark, "read_paf"), "bad_lines"))
    return hits


def bad_paf_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out, _ = _tables(spark, tables_dir)
    _, bad = parse_paf(out, "line", farm.LINE_KEY)
    return bad


def hit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_paf(spark, tables_dir).select(
        *farm.LINE_KEY, "query_name", "query_len", "query_start", "query_end", "target_name",
        "n_match", "block_len", "score")


def write_ingest(spark: SparkSession, aligner_output: DataFrame, unit_runs: DataFrame, dest: str,
                 mode: str = "errorifexists") -> DataFrame:
    """Write chosen-attempt hits (partitioned by run_id), bad lines and the
    units left without a successful attempt."""
    hits, bad, unresolved = farm.ingest(aligner_output, unit_runs)
    hits.select(*INGEST_COLUMNS).write.mode(mode).partitionBy("run_id").parquet(os.path.join(dest, "hits"))
    bad.write.mode(mode).parquet(os.path.join(dest, "bad_lines"))
    unresolved.write.mode(mode).parquet(os.path.join(dest, "unresolved_units"))
    return read_hits_table(spark, os.path.join(dest, "hits"))


def ingest_aligner_output(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    out, runs = _tables(spark, tables_dir)
    return write_ingest(spark, out, runs, dest or job_dir(spark, "ingest_aligner_output"))


def merge_unit_hits(spark: SparkSession, aligner_output: DataFrame, unit_runs: DataFrame,
                    dest: str) -> DataFrame:
    """Bring a written hits table up to date with ``unit_runs``.

    Units whose chosen attempt changed (or that are new) get all their rows
    replaced by the new attempt's rows; other units are untouched. Only the
    run partitions holding changed units are rewritten: their new content is
    staged first, then swapped in by dynamic partition overwrite, so a unit
    never shows rows of two attempts.
    """
    hits_path = os.path.join(dest, "hits")
    current = read_hits_table(spark, hits_path)
    have = current.select(*farm.UNIT, F.col("attempt").alias("_old")).distinct()
    want = farm.chosen_attempts(unit_runs)
    changed = (want.join(have, farm.UNIT, "left")
               .filter(F.col("_old").isNull() | (F.col("_old") != F.col("attempt")))
               .select(*farm.ATTEMPT))
    runs = changed.select("run_id").distinct()
    if not runs.take(1):
        return current.select(*INGEST_COLUMNS)
    lines = aligner_output.join(changed, farm.ATTEMPT, "left_semi")
    fresh, _ = parse_paf(lines, "line", farm.LINE_KEY)
    kept = (current.join(runs, "run_id", "left_semi")
            .join(changed.select(*farm.UNIT), farm.UNIT, "left_anti"))
    stage = os.path.join(dest, "_stage", uuid.uuid4().hex)
    # A run whose units have no hits left still replaces its partition.
    marks = runs.select([F.col(c) if c == "run_id" else F.lit(None).cast(fresh.schema[c].dataType).alias(c)
                         for c in INGEST_COLUMNS])
    kept.select(*INGEST_COLUMNS).unionByName(fresh.select(*INGEST_COLUMNS)).unionByName(marks) \
        .write.mode("errorifexists").partitionBy("run_id").parquet(stage)
    spark.read.schema(INGEST_SCHEMA).parquet(stage).select(*INGEST_COLUMNS).write.option(
        "partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy("run_id").parquet(hits_path)
    return read_hits_table(spark, hits_path)


def upsert_unit_hits(spark: SparkSession, tables_dir: str, cut=None, dest: str | None = None) -> DataFrame:
    """Load hits as of a cut time, then merge the log rows that came later.

    Without an explicit cut the midpoint of the logged_at range is used.
    """
    out, runs = _tables(spark, tables_dir)
    path = dest or job_dir(spark, "upsert_unit_hits")
    if cut is None:
        r = runs.agg(F.min("logged_at").alias("a"), F.max("logged_at").alias("b")).first()
        cut = r["a"] + (r["b"] - r["a"]) / 2 if r["a"] is not None else None
    early = runs.filter(F.col("logged_at") <= F.lit(cut)) if cut is not None else runs.limit(0)
    write_ingest(spark, out, early, path)
    return merge_unit_hits(spark, out, runs, path)


def unit_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return farm.unit_status(*_tables(spark, tables_dir))


def unit_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return farm.unit_timing(_tables(spark, tables_dir)[1])


def worker_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return farm.worker_load(_tables(spark, tables_dir)[1])


def slowest_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return farm.slowest_units(_tables(spark, tables_dir)[1])


def failed_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return farm.failed_units(_tables(spark, tables_dir)[1])


def log_output_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return farm.log_output_mismatch(*_tables(spark, tables_dir))


def run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return farm.run_report(*_tables(spark, tables_dir))


def aligner_concordance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (run, read): external and native primary counts and whether a
    primary of each agrees on target, strand and half-overlapping span."""
    out, runs = _tables(spark, tables_dir)
    hits, _, _ = farm.ingest(out, runs)
    ext = hits.filter(F.col("is_primary")).select("run_id", "query_name", "target_name", "strand",
                                                  "target_start", "target_end")
    run_files = runs.select("run_id", F.col("query_file")).distinct()
    # Only the runs' own files are mapped.
    reads = clean_queries(spark, tables_dir).join(run_files.select(F.col("query_file").alias("file")), "file", "left_semi")
    targets, _, index = assembly(spark, tables_dir)
    nat = (map_reads(reads, targets, index).filter(F.col("is_primary"))
           .join(run_files, "query_file")
           .select("run_id", "query_name", "target_name", "strand", "target_start", "target_end"))
    key = ["run_id", "query_name"]
    ne = ext.groupBy(*key).agg(F.count(F.lit(1)).alias("n_external"))
    nn = nat.groupBy(*key).agg(F.count(F.lit(1)).alias("n_native"))
    e = ext.select(*key, "target_name", "strand", F.col("target_start").alias("es"),
                   F.col("target_end").alias("ee"))
    n = nat.select(*key, "target_name", "strand", F.col("target_start").alias("ns"),
                   F.col("target_end").alias("ne"))
    ov = F.least("ee", "ne") - F.greatest("es", "ns")
    shorter = F.least(F.col("ee") - F.col("es"), F.col("ne") - F.col("ns"))
    agree = (e.join(n, key + ["target_name", "strand"])
             .filter((ov > 0) & (ov * 2 >= shorter)).select(*key).distinct()
             .withColumn("agree", F.lit(True)))
    return (ne.join(nn, key, "full").join(agree, key, "left")
            .select(*key, F.coalesce("n_external", F.lit(0)).alias("n_external"),
                    F.coalesce("n_native", F.lit(0)).alias("n_native"),
                    F.coalesce("agree", F.lit(False)).alias("agree")))


# Reference SQL (DuckDB) stating what the farm queries return; tests compare
# the Spark jobs with these over the same tables.
_ELAPSED = "floor((epoch_us(finished_at) - epoch_us(started_at)) / 1000.0)::BIGINT"

UNIT_TIMING_SQL = f"""
WITH u AS (SELECT DISTINCT ON (log_id) * FROM unit_runs)
SELECT run_id, shard_id, count(DISTINCT chunk_id) AS n_units, count(*) AS n_attempts,
       count(*) FILTER (WHERE exit_code IS NULL OR exit_code <> 0) AS n_failed,
       coalesce(sum({_ELAPSED}), 0)::BIGINT AS total_ms,
       coalesce(max({_ELAPSED}), 0)::BIGINT AS max_ms,
       min(started_at) AS first_start, max(finished_at) AS last_finish
FROM u GROUP BY run_id, shard_id
"""

WORKER_LOAD_SQL = f"""
WITH u AS (SELECT DISTINCT ON (log_id) *, {_ELAPSED} AS ms FROM unit_runs),
p AS (SELECT run_id, worker, count(*) AS n_attempts, count(*) FILTER (WHERE exit_code = 0) AS n_ok,
             coalesce(sum(ms), 0)::BIGINT AS busy_ms FROM u GROUP BY run_id, worker)
SELECT run_id, worker, n_attempts, n_ok, busy_ms,
       CASE WHEN sum(busy_ms) OVER (PARTITION BY run_id) <> 0
            THEN busy_ms / sum(busy_ms) OVER (PARTITION BY run_id) END AS busy_share
FROM p
"""

SLOWEST_UNITS_SQL = f"""
WITH u AS (SELECT DISTINCT ON (log_id) *, {_ELAPSED} AS elapsed_ms FROM unit_runs WHERE exit_code = 0),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id
                                   ORDER BY elapsed_ms DESC, shard_id, chunk_id, attempt) AS rnk FROM u)
SELECT run_id, rnk::INT AS rank, shard_id, chunk_id, attempt, worker, elapsed_ms FROM r WHERE rnk <= 10
"""

FAILED_UNITS_SQL = """
WITH u AS (SELECT DISTINCT ON (log_id) * FROM unit_runs),
ok AS (SELECT run_id, shard_id, chunk_id, max(attempt) AS ok FROM unit_runs WHERE exit_code = 0
       GROUP BY run_id, shard_id, chunk_id)
SELECT u.run_id, u.shard_id, u.chunk_id, u.attempt, u.worker, u.exit_code,
       u.finished_at IS NULL AS killed,
       list_filter(list_transform(string_split(u.stderr, chr(10)),
                                  lambda s: regexp_replace(s, '^\\s+|\\s+$', '', 'g')), lambda s: s <> '')[-1]
         AS last_error_line,
       coalesce(ok.ok > u.attempt, false) AS retried_ok
FROM u LEFT JOIN ok USING (run_id, shard_id, chunk_id)
WHERE u.exit_code IS NULL OR u.exit_code <> 0
"""

_NONEMPTY = """SELECT run_id, shard_id, chunk_id, attempt, count(*) AS n_lines FROM aligner_output
       WHERE regexp_replace(line, '\\r$', '') <> '' GROUP BY run_id, shard_id, chunk_id, attempt"""

LOG_OUTPUT_MISMATCH_SQL = f"""
WITH l AS ({_NONEMPTY}),
u AS (SELECT DISTINCT ON (log_id) * FROM unit_runs),
j AS (SELECT run_id, shard_id, chunk_id, attempt, coalesce(l.n_lines, 0) AS n_lines,
             u.log_id IS NOT NULL AS logged, u.exit_code, u.started_at, u.finished_at, u.logged_at
      FROM l FULL JOIN u USING (run_id, shard_id, chunk_id, attempt))
SELECT run_id, shard_id, chunk_id, attempt, 'output_without_log' AS kind, n_lines FROM j
  WHERE NOT logged AND n_lines > 0
UNION ALL
SELECT run_id, shard_id, chunk_id, attempt, 'failed_with_output', n_lines FROM j
  WHERE logged AND (exit_code IS NULL OR exit_code <> 0) AND n_lines > 0
UNION ALL
SELECT run_id, shard_id, chunk_id, attempt, 'late_log', n_lines FROM j
  WHERE logged AND CASE WHEN finished_at IS NOT NULL THEN logged_at > finished_at + INTERVAL 1 HOUR
                        ELSE logged_at > started_at + INTERVAL 1 HOUR END
"""

UNIT_STATUS_SQL = f"""
WITH lg AS (SELECT run_id, shard_id, chunk_id, max(attempt) AS max_log,
                   count(DISTINCT attempt) AS n_logged,
                   max(CASE WHEN exit_code = 0 THEN attempt END) AS ok,
                   bool_or(exit_code IS NOT NULL) AS any_exit
            FROM unit_runs GROUP BY run_id, shard_id, chunk_id),
lx AS (SELECT DISTINCT r.run_id, r.shard_id, r.chunk_id, r.exit_code FROM unit_runs r
       JOIN lg ON r.run_id = lg.run_id AND r.shard_id = lg.shard_id AND r.chunk_id = lg.chunk_id
              AND r.attempt = lg.max_log),
mo AS (SELECT run_id, shard_id, chunk_id, max(attempt) AS max_out FROM aligner_output
       GROUP BY run_id, shard_id, chunk_id),
nl AS ({_NONEMPTY}),
un AS (SELECT * FROM lg FULL JOIN mo USING (run_id, shard_id, chunk_id))
SELECT un.run_id, un.shard_id, un.chunk_id, greatest(max_log, max_out)::INT AS n_attempts,
       coalesce(n_logged, 0)::INT AS n_logged,
       CASE WHEN ok IS NOT NULL THEN 'ok' WHEN coalesce(any_exit, false) THEN 'failed'
            ELSE 'unknown' END AS status,
       ok::INT AS chosen_attempt, lx.exit_code::INT AS last_exit_code,
       coalesce(nl.n_lines, 0)::BIGINT AS n_lines
FROM un
LEFT JOIN lx USING (run_id, shard_id, chunk_id)
LEFT JOIN nl ON nl.run_id = un.run_id AND nl.shard_id = un.shard_id AND nl.chunk_id = un.chunk_id
            AND nl.attempt = un.ok
"""


def _paf_sql(source: str) -> str:
    ints = " AND ".join(
        f"regexp_full_match(f[{i}], '[+-]?[0-9]+') AND TRY_CAST(f[{i}] AS {'INT' if i == 12 else 'BIGINT'}) IS NOT NULL"
        for i in (2, 3, 4, 7, 8, 9, 10, 11, 12))
    return f"""
WITH l AS (SELECT run_id, shard_id, chunk_id, attempt, line_no,
                  regexp_replace(line, '\\r$', '') AS t FROM ({source})),
f AS (SELECT *, string_split(t, chr(9)) AS f FROM l WHERE t <> ''),
g AS (SELECT *, f[13:] AS tg FROM f WHERE len(f) >= 12 AND {ints}),
p AS (SELECT *,
        coalesce(list_position(list_transform(tg, lambda s: starts_with(s, 'tp:A:')), true), 0) AS p_tp,
        coalesce(list_position(list_transform(tg, lambda s: starts_with(s, 'cm:i:')), true), 0) AS p_cm,
        coalesce(list_position(list_transform(tg, lambda s: starts_with(s, 's1:i:')), true), 0) AS p_s1,
        coalesce(list_position(list_transform(tg, lambda s: starts_with(s, 's2:i:')), true), 0) AS p_s2
      FROM g)
SELECT run_id, shard_id, chunk_id, attempt, line_no,
       f[1] AS query_name, f[2]::BIGINT AS query_len, f[3]::BIGINT AS query_start,
       f[4]::BIGINT AS query_end, f[5] AS strand, f[6] AS target_name, f[7]::BIGINT AS target_len,
       f[8]::BIGINT AS target_start, f[9]::BIGINT AS target_end, f[10]::BIGINT AS n_match,
       f[11]::BIGINT AS block_len, f[12]::INT AS mapq,
       CASE WHEN p_tp > 0 AND substr(tg[p_tp], 6) = 'P' THEN true
            WHEN p_tp > 0 AND substr(tg[p_tp], 6) = 'S' THEN false END AS is_primary,
       CASE WHEN p_cm > 0 THEN TRY_CAST(substr(tg[p_cm], 6) AS INT) END AS n_anchors,
       CASE WHEN p_s1 > 0 THEN TRY_CAST(substr(tg[p_s1], 6) AS BIGINT) END AS score,
       CASE WHEN p_s2 > 0 THEN TRY_CAST(substr(tg[p_s2], 6) AS BIGINT) END AS second_score,
       list_transform(list_filter(list_transform(tg, lambda s, i: {{'s': s, 'i': i}}),
                                  lambda e: e.i NOT IN (p_tp, p_cm, p_s1, p_s2)), lambda e: e.s) AS tags
FROM p
"""


READ_PAF_SQL = _paf_sql("SELECT * FROM aligner_output")

INGEST_ALIGNER_OUTPUT_SQL = _paf_sql("""
  SELECT o.* FROM aligner_output o SEMI JOIN (
    SELECT run_id, shard_id, chunk_id, max(attempt) AS attempt FROM unit_runs WHERE exit_code = 0
    GROUP BY run_id, shard_id, chunk_id) c
  ON o.run_id = c.run_id AND o.shard_id = c.shard_id AND o.chunk_id = c.chunk_id
     AND o.attempt = c.attempt""")

HIT_SUMMARY_SQL = f"""
SELECT run_id, shard_id, chunk_id, attempt, line_no, query_name, query_len, query_start, query_end,
       target_name, n_match, block_len, score FROM ({READ_PAF_SQL})
"""
