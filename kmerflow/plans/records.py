"""Jobs over the delivered read files: parsing, validation, export, file stats.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that
write files put them in a fresh folder under the session's shared work
folder and also return the written rows.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kmerflow.config import K, N_CHUNKS, W, job_dir, materialize, table
from kmerflow.functions.text import file_format
from kmerflow.operators.chunks import balanced_parts
from kmerflow.plans.common import query_records
from kmerflow.sources import fastx
from kmerflow.sources.writers import RECORD_LINES, record_lines, write_text

SEQ_COLUMNS = ["file", "first_line", "name", "description", "seq", "quality", "error"]
CLEAN_COLUMNS = ["file", "first_line", "format", "name", "description", "seq", "quality"]


def _read_lines(spark, tables_dir):
    return table(spark, tables_dir, "read_lines")


def read_fastq(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FASTQ records of the files named .fastq/.fq (optionally .gz)."""
    lines = _read_lines(spark, tables_dir).filter(F.col("file").rlike(r"(?i)\.(fastq|fq)(\.gz)?$"))
    return fastx.fastq_records(lines).select(*SEQ_COLUMNS)


def read_fasta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FASTA records of the assembly and of FASTA query files."""
    genome = table(spark, tables_dir, "genome_lines")
    reads = fastx.fasta_lines(_read_lines(spark, tables_dir))
    return fastx.fasta_records(genome.unionByName(reads)).select(*SEQ_COLUMNS)


def read_sequences(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    """Records of all query files; files of other kinds are listed in ``dest/rejected_files``."""
    records, rejected = query_records(spark, tables_dir)
    rejected.write.mode("errorifexists").parquet(os.path.join(dest or job_dir(spark, "read_sequences"), "rejected_files"))
    return records.select(*SEQ_COLUMNS, "format")


def rejected_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, rejected = query_records(spark, tables_dir)
    return rejected


def assemble_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fastx.assemble_records(fastx.fastq_lines(_read_lines(spark, tables_dir)), 4)


def validate_records(spark: SparkSession, tables_dir: str, mode: str = "drop",
                     dest: str | None = None) -> DataFrame:
    """Well-formed query records; bad ones go to ``dest/quarantine`` with reason and raw lines."""
    records, _ = query_records(spark, tables_dir)
    kept, bad = fastx.validate_records(records, mode)
    bad.write.mode("errorifexists").parquet(os.path.join(dest or job_dir(spark, "validate_records"), "quarantine"))
    cols = CLEAN_COLUMNS + (["error"] if mode == "permissive" else [])
    return kept.select(*cols)


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, _ = query_records(spark, tables_dir)
    _, bad = fastx.validate_records(records, "permissive")
    return bad


def clean_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, _ = query_records(spark, tables_dir)
    clean, _ = fastx.validate_records(records, "drop")
    return clean


def flatten_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fastx.flatten_records(clean_records(spark, tables_dir))


def chunked_clean(spark: SparkSession, tables_dir: str, n_chunks: int = N_CHUNKS) -> DataFrame:
    """Clean records with chunk_id from byte-balanced chunking of each file's
    clean records, plus ``_rank`` (the record's 0-based rank in its file)."""
    clean = clean_records(spark, tables_dir)
    return balanced_parts(clean, ["file"], "first_line", "record_bytes", n_chunks)


def write_sequences(spark: SparkSession, tables_dir: str, n_chunks: int = N_CHUNKS,
                    dest: str | None = None) -> DataFrame:
    """Clean records as FASTA/FASTQ text, one output per (file, chunk_id)."""
    recs = materialize(chunked_clean(spark, tables_dir, n_chunks))
    first = recs.groupBy("file", "chunk_id").agg(F.min("_rank").alias("_r0"))
    recs = recs.join(first, ["file", "chunk_id"]).withColumn("_r", F.col("_rank") - F.col("_r0"))
    lines = record_lines(recs, "_r", ["file", "chunk_id"])
    path = dest or job_dir(spark, "write_sequences")
    write_text(lines, path, ["file", "chunk_id"], "line_no", lines_together=RECORD_LINES)
    return lines


def prepare_chunks(spark: SparkSession, tables_dir: str, n_chunks: int = N_CHUNKS,
                   dest: str | None = None) -> DataFrame:
    """Validate, chunk and write clean records as text for an external aligner;
    bad records go to a quarantine table beside the chunks."""
    path = dest or job_dir(spark, "prepare_chunks")
    records, _ = query_records(spark, tables_dir)
    _, bad = fastx.validate_records(records, "permissive")
    bad.write.mode("errorifexists").parquet(os.path.join(path, "quarantine"))
    recs = materialize(balanced_parts(records.filter(F.col("error").isNull()), ["file"], "first_line",
                                      "record_bytes", n_chunks))
    first = recs.groupBy("file", "chunk_id").agg(F.min("_rank").alias("_r0"))
    ranked = recs.join(first, ["file", "chunk_id"]).withColumn("_r", F.col("_rank") - F.col("_r0"))
    # An aligner reads each chunk as one file.
    write_text(record_lines(ranked, "_r", ["file", "chunk_id"]), os.path.join(path, "chunks"),
               ["file", "chunk_id"], "line_no", one_file_per_part=True)
    return recs.select("file", "first_line", "chunk_id", "name")


def stage_sequences(spark: SparkSession, tables_dir: str, dest: str | None = None,
                    overwrite: bool = False) -> DataFrame:
    """Write every record (with its error) as a Parquet table partitioned by
    format, and the rejected-file list beside it."""
    path = dest or job_dir(spark, "stage_sequences")
    records, rejected = query_records(spark, tables_dir)
    out = records.select(*SEQ_COLUMNS, "format",
                         F.length("seq").cast("long").alias("seq_len"))
    mode = "overwrite" if overwrite else "errorifexists"
    out.write.mode(mode).partitionBy("format").parquet(os.path.join(path, "sequences"))
    rejected.write.mode(mode).parquet(os.path.join(path, "rejected"))
    staged = spark.read.parquet(os.path.join(path, "sequences"))
    return staged.select(*SEQ_COLUMNS, "format", "seq_len")


def duplicate_read_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_records(spark, tables_dir)
    return (clean.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.countDistinct("file").alias("n_files"),
        F.min(F.struct("file", "first_line")).alias("_first"))
        .filter(F.col("n_records") >= 2)
        .select("name", "n_records", "n_files", F.col("_first.file").alias("first_file"),
                F.col("_first.first_line").alias("first_line")))


def name_collisions(reads: DataFrame) -> DataFrame:
    """Repeated names per run and sample from ``(delivery, file, run_name, sample, name)``, one row for each read.

    A file of the same name in another delivery is another file.
    """
    group = ["run_name", "sample"]
    in_file = reads.groupBy(*group, "name", "delivery", "file").agg(F.count(F.lit(1)).alias("n"))
    names = in_file.groupBy(*group, "name").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_files"))
    totals = (reads.groupBy(*group, "delivery", "file").agg(F.count(F.lit(1)).alias("n"))
              .groupBy(*group).agg(F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n_reads")))
    repeated = names.groupBy(*group).agg(F.count(F.when(F.col("n") >= 2, 1)).alias("n_repeated_names"),
                                         F.count(F.when(F.col("n_files") >= 2, 1)).alias("n_shared_names"))

    def joined(a: DataFrame, b: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
        """Join on keys where null equals null."""
        b = b.withColumnsRenamed({c: f"_{c}" for c in keys})
        same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys])
        return a.join(b, same, how).drop(*[f"_{c}" for c in keys])

    shared = names.filter("n_files >= 2").select(*group, "name")
    files = (joined(in_file, shared, [*group, "name"], "left_semi").select(*group, "file").distinct()
             .groupBy(*group).agg(F.sort_array(F.collect_list("file")).alias("shared_files")))
    return joined(joined(totals, repeated, group), files, group, "left").select(
        *group, "n_files", "n_reads", "n_repeated_names", "n_shared_names",
        F.coalesce("shared_files", F.array().cast("array<string>")).alias("shared_files"))


def read_name_collisions_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated read names per run and sample over both deliveries, as lanes delivered again leave them."""
    def delivered(delivery: str, lines: str, notices: str) -> DataFrame:
        clean, _ = fastx.validate_records(fastx.read_sequences(table(spark, tables_dir, lines))[0], "drop")
        notes = table(spark, tables_dir, notices).groupBy("file").agg(
            F.first("run_name").alias("run_name"), F.first("sample").alias("sample"))
        return (clean.select("file", "name").join(notes, "file", "left")
                .select(F.lit(delivery).alias("delivery"), "file", "run_name", "sample", "name"))

    # Stored once: names, files and totals are counted from the same rows.
    return name_collisions(materialize(delivered("first", "read_lines", "read_files").unionByName(
        delivered("later", "later_lines", "later_files"))))


def sample_records(clean: DataFrame, p: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample decided by a hash of (seed, file, first_line) alone."""
    u = F.xxhash64(F.lit(seed), "file", "first_line").bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return clean.filter(u < F.lit(p))


def sample_reads(spark: SparkSession, tables_dir: str, p: float = 0.01, seed: int = 42) -> DataFrame:
    return sample_records(clean_records(spark, tables_dir), p, seed).select(*CLEAN_COLUMNS)


def sequence_stats_of(records: DataFrame) -> DataFrame:
    """Per file: record counts, bases, length spread, N50, GC and N content.

    Records are summed up by length first, so they are read once and N50 comes
    from a few rows for each file.
    """
    seq = F.col("seq")
    ln = F.length(seq)
    clean = F.col("error").isNull()

    def n_of(letters: str):
        # Whole runs are removed at once, since each match has its cost.
        return F.when(clean, ln - F.length(F.regexp_replace(seq, f"[{letters}]+", "")))

    by_length = (records.select("file", clean.alias("_clean"), F.when(clean, ln).alias("_len"), n_of("ACGTacgt").alias("_acgt"),
                                n_of("GCgc").alias("_gc"), n_of("Nn").alias("_nn"))
                 .groupBy("file", "_clean", "_len")
                 .agg(F.count(F.lit(1)).alias("_n"), F.sum("_len").alias("_bases"),
                      *[F.sum(c).alias(c) for c in ("_acgt", "_gc", "_nn")]))
    longest_first = Window.partitionBy("file").orderBy(F.col("_len").desc()).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("_bases").over(Window.partitionBy("file"))
    half = (total > 0) & (F.sum("_bases").over(longest_first) * 2 >= total)
    per = by_length.withColumn("_half", half).groupBy("file").agg(
        F.sum("_n").alias("n_records"),
        F.coalesce(F.sum(F.when(~F.col("_clean"), F.col("_n"))), F.lit(0)).alias("n_bad"),
        F.coalesce(F.sum(F.when(F.col("_clean"), F.col("_n"))), F.lit(0)).alias("n_clean"),
        F.coalesce(F.sum("_bases"), F.lit(0)).cast("long").alias("n_bases"),
        F.min("_len").cast("long").alias("min_len"), F.max("_len").cast("long").alias("max_len"),
        F.max(F.when(F.col("_half"), F.col("_len"))).cast("long").alias("n50"),
        *[F.sum(c).alias(c) for c in ("_acgt", "_gc", "_nn")])
    return per.select("file", "n_records", "n_bad", "n_clean", "n_bases", "min_len", "max_len",
                      F.when(F.col("n_clean") > 0, F.col("n_bases") / F.col("n_clean")).alias("mean_len"), "n50",
                      F.when(F.col("_acgt") > 0, F.col("_gc") / F.col("_acgt")).alias("gc_fraction"),
                      F.when(F.col("n_bases") > 0, F.col("_nn") / F.col("n_bases")).alias("n_fraction"))


def sequence_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    records, _ = query_records(spark, tables_dir)
    return sequence_stats_of(records)


def quality_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_records(spark, tables_dir).filter(F.col("format") == "fastq")
    q = F.col("quality")
    ln = F.length(q)
    total = F.aggregate(F.split(q, ""), F.lit(0).cast("long"), lambda acc, c: acc + F.ascii(c))
    score = total - ln * 33
    # Characters scoring at least 20 / 30 are those above '4' / '>'.
    q20 = F.length(F.regexp_replace(q, "[\\x00-\\x34]", ""))
    q30 = F.length(F.regexp_replace(q, "[\\x00-\\x3e]", ""))
    per = clean.select("file", ln.alias("_n"), F.when(ln > 0, score).otherwise(0).alias("_s"),
                       q20.alias("_q20"), q30.alias("_q30"))
    return (per.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("_n").cast("long").alias("n_bases"),
        F.sum("_s").alias("_ssum"), F.sum("_q20").alias("_q20"), F.sum("_q30").alias("_q30"),
        F.count(F.when((F.col("_n") > 0) & (F.col("_s") < F.col("_n") * 20), 1)).alias("n_low_reads"))
        .select("file", "n_records", "n_bases",
                F.when(F.col("n_bases") > 0, F.col("_ssum") / F.col("n_bases")).alias("mean_q"),
                F.when(F.col("n_bases") > 0, F.col("_q20") / F.col("n_bases")).alias("q20_fraction"),
                F.when(F.col("n_bases") > 0, F.col("_q30") / F.col("n_bases")).alias("q30_fraction"),
                "n_low_reads"))


def read_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_records(spark, tables_dir)
    n = F.length("seq").cast("long")
    b = F.when(n == 0, F.lit(0)).otherwise(F.pow(F.lit(2), F.floor(F.log2(n)))).cast("long")
    return (clean.select("file", n.alias("_n"), b.alias("bin_start"))
            .groupBy("file", "bin_start").agg(F.count(F.lit(1)).alias("n_records"),
                                              F.sum("_n").cast("long").alias("n_bases")))


def approx_length_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    qs = [0.1, 0.5, 0.9, 0.99]
    clean = clean_records(spark, tables_dir)
    agg = clean.groupBy("file").agg(
        F.percentile_approx(F.length("seq"), qs, accuracy).alias("_v"))
    return agg.select("file", F.posexplode("_v").alias("_i", "_len")).select(
        "file", F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("_i") + 1).alias("q"),
        F.col("_len").cast("long").alias("length"))


def manifest_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = (_read_lines(spark, tables_dir).groupBy("file")
             .agg(F.countDistinct("line_no").alias("n_lines")))
    notes = (table(spark, tables_dir, "read_files").groupBy("file").agg(
        F.count(F.lit(1)).alias("n_notices"), F.first("run_name").alias("run_name"),
        F.first("sample").alias("sample"), F.first("arrived_at").alias("arrived_at")))
    j = lines.join(notes, "file", "full")
    status = (F.when(F.col("n_lines").isNotNull() & F.col("n_notices").isNotNull(), F.lit("ok"))
              .when(F.col("n_lines").isNotNull(), F.lit("no_notice")).otherwise(F.lit("missing")))
    return j.select("file", status.alias("status"),
                    F.when(F.col("n_lines").isNotNull(), file_format(F.col("file")).isNotNull()).alias("accepted"),
                    F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
                    F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
                    "run_name", "sample", "arrived_at")


def late_files(spark: SparkSession, tables_dir: str, hours: int = 48) -> DataFrame:
    notes = table(spark, tables_dir, "read_files").dropDuplicates(["file"])
    first = notes.groupBy("run_name").agg(F.min("arrived_at").alias("run_first_arrival"))
    delay = (F.unix_micros("arrived_at") - F.unix_micros("run_first_arrival")) / F.lit(3.6e9)
    return (notes.join(first, "run_name")
            .select("file", "run_name", "arrived_at", "run_first_arrival", delay.alias("delay_hours"))
            .filter(F.col("delay_hours") > hours))


def read_minimizers(spark: SparkSession, tables_dir: str, k: int = K, w: int = W) -> DataFrame:
    from kmerflow.operators.mapping import query_minimizers
    return query_minimizers(clean_records(spark, tables_dir), k, w)


# Reference SQL (DuckDB) stating what the record queries return; tests
# compare the Spark jobs with these over the same tables.
_FASTA_RE = "'\\.(fa|fasta)(\\.gz)?$'"
_FASTQ_RE = "'\\.(fastq|fq)(\\.gz)?$'"
_FORMAT = (f"CASE WHEN regexp_matches(lower(file), {_FASTA_RE}) THEN 'fasta' "
           f"WHEN regexp_matches(lower(file), {_FASTQ_RE}) THEN 'fastq' "
           "WHEN regexp_matches(lower(file), '\\.gz$') THEN 'fastq' END")
_STRIP = "regexp_replace({c}, '\\r$', '')"
_NAME = "split_part(substr({h}, 2), ' ', 1)"
_DESC = ("CASE WHEN strpos(substr({h}, 2), ' ') > 0 "
         "THEN substr(substr({h}, 2), strpos(substr({h}, 2), ' ') + 1) END")


def _fastq_sql(lines: str) -> str:
    slots = ",\n".join(
        f"max(CASE WHEN line_no % 4 = {i} THEN {_STRIP.format(c='line')} END) AS s{i}" for i in range(4))
    return f"""
WITH l AS (SELECT DISTINCT file, line_no, line FROM ({lines})),
r AS (SELECT file, line_no // 4 AS rec, {slots} FROM l GROUP BY file, line_no // 4)
SELECT file, rec * 4 AS first_line,
       CASE WHEN s0 LIKE '@%' THEN {_NAME.format(h='s0')} END AS name,
       CASE WHEN s0 LIKE '@%' THEN {_DESC.format(h='s0')} END AS description,
       s1 AS seq, s3 AS quality,
       CASE WHEN s0 IS NULL OR s1 IS NULL OR s2 IS NULL OR s3 IS NULL THEN 'missing_line'
            WHEN NOT (s0 LIKE '@%') THEN 'bad_header'
            WHEN NOT (s2 LIKE '+%') THEN 'bad_separator'
            WHEN length(s3) <> length(s1) THEN 'length_mismatch' END AS error
FROM r"""


def _fasta_sql(lines: str) -> str:
    return f"""
WITH l AS (SELECT DISTINCT file, line_no, line FROM ({lines})),
m AS (SELECT file, line_no, {_STRIP.format(c='line')} AS t,
             coalesce(max(CASE WHEN line LIKE '>%' THEN line_no END) OVER (
               PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), -1) AS rs
      FROM l),
g AS (SELECT file, rs, min(line_no) AS first_line, max(CASE WHEN line_no = rs THEN t END) AS h,
             string_agg(CASE WHEN line_no <> rs AND t <> '' THEN t END, '' ORDER BY line_no) AS body
      FROM m GROUP BY file, rs)
SELECT file, first_line,
       CASE WHEN rs >= 0 THEN {_NAME.format(h='h')} END AS name,
       CASE WHEN rs >= 0 THEN {_DESC.format(h='h')} END AS description,
       CASE WHEN rs >= 0 THEN body END AS seq, CAST(NULL AS VARCHAR) AS quality,
       CASE WHEN rs < 0 THEN 'bad_header' WHEN body IS NULL THEN 'missing_line' END AS error
FROM g"""


READ_FASTQ_SQL = _fastq_sql(
    f"SELECT * FROM read_lines WHERE regexp_matches(lower(file), {_FASTQ_RE})")
READ_FASTA_SQL = _fasta_sql(
    "SELECT file, line_no, line FROM genome_lines UNION ALL "
    f"SELECT file, line_no, line FROM read_lines WHERE regexp_matches(lower(file), {_FASTA_RE})")
READ_SEQUENCES_SQL = f"""
SELECT *, 'fasta' AS format FROM ({_fasta_sql(f"SELECT * FROM read_lines WHERE ({_FORMAT}) = 'fasta'")})
UNION ALL
SELECT *, 'fastq' AS format FROM ({_fastq_sql(f"SELECT * FROM read_lines WHERE ({_FORMAT}) = 'fastq'")})
"""
ASSEMBLE_RECORDS_SQL = f"""
WITH l AS (SELECT DISTINCT file, line_no, line FROM read_lines WHERE ({_FORMAT}) = 'fastq')
SELECT file, line_no // 4 AS record_no,
       {", ".join(f"max(CASE WHEN line_no % 4 = {i} THEN line END) AS line_{i}" for i in range(4))}
FROM l GROUP BY file, line_no // 4
"""
_CLEAN = f"SELECT * FROM ({READ_SEQUENCES_SQL}) WHERE error IS NULL"
VALIDATE_RECORDS_SQL = f"""
SELECT file, first_line, format, name, description, seq, quality FROM ({_CLEAN})
"""
FLATTEN_RECORDS_SQL = f"""
SELECT file, first_line,
       CASE WHEN format = 'fastq' THEN '@' || name || ' ' || seq || ' ' || quality
            ELSE '>' || name || ' ' || seq END AS record
FROM ({_CLEAN})
"""
DUPLICATE_READ_NAMES_SQL = f"""
WITH c AS ({_CLEAN}),
r AS (SELECT name, file, first_line,
             row_number() OVER (PARTITION BY name ORDER BY file, first_line) AS rn,
             count(*) OVER (PARTITION BY name) AS n_records,
             count(DISTINCT file) OVER (PARTITION BY name) AS n_files FROM c)
SELECT name, n_records, n_files, file AS first_file, first_line FROM r WHERE rn = 1 AND n_records >= 2
"""
SEQUENCE_STATS_SQL = f"""
WITH s AS (SELECT file, error IS NULL AS ok,
                  CASE WHEN error IS NULL THEN length(seq) END AS len,
                  CASE WHEN error IS NULL THEN length(seq) - length(regexp_replace(seq, '[ACGTacgt]', '', 'g')) END AS acgt,
                  CASE WHEN error IS NULL THEN length(seq) - length(regexp_replace(seq, '[GCgc]', '', 'g')) END AS gc,
                  CASE WHEN error IS NULL THEN length(seq) - length(regexp_replace(seq, '[Nn]', '', 'g')) END AS nn
           FROM ({READ_SEQUENCES_SQL})),
c AS (SELECT file, len, sum(len) OVER (PARTITION BY file ORDER BY len DESC
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(len) OVER (PARTITION BY file) AS tot FROM s WHERE ok),
n AS (SELECT file, max(len) AS n50 FROM c WHERE tot > 0 AND cum * 2 >= tot GROUP BY file)
SELECT file, count(*) AS n_records, count(*) FILTER (WHERE NOT ok) AS n_bad,
       count(*) FILTER (WHERE ok) AS n_clean, coalesce(sum(len), 0)::BIGINT AS n_bases,
       min(len)::BIGINT AS min_len, max(len)::BIGINT AS max_len, avg(len) AS mean_len,
       any_value(n.n50)::BIGINT AS n50,
       CASE WHEN sum(acgt) > 0 THEN sum(gc) / sum(acgt) END AS gc_fraction,
       CASE WHEN coalesce(sum(len), 0) > 0 THEN sum(nn) / sum(len) END AS n_fraction
FROM s LEFT JOIN n USING (file) GROUP BY file
"""
QUALITY_STATS_SQL = f"""
WITH c AS (SELECT file, quality, length(quality) AS n,
                  list_transform(string_split(quality, ''), lambda x: ascii(x) - 33) AS sc
           FROM ({_CLEAN}) WHERE format = 'fastq'),
p AS (SELECT file, n, CASE WHEN n > 0 THEN list_sum(sc) ELSE 0 END AS s,
             CASE WHEN n > 0 THEN len(list_filter(sc, lambda x: x >= 20)) ELSE 0 END AS q20,
             CASE WHEN n > 0 THEN len(list_filter(sc, lambda x: x >= 30)) ELSE 0 END AS q30 FROM c)
SELECT file, count(*) AS n_records, sum(n)::BIGINT AS n_bases,
       CASE WHEN sum(n) > 0 THEN sum(s) / sum(n) END AS mean_q,
       CASE WHEN sum(n) > 0 THEN sum(q20) / sum(n) END AS q20_fraction,
       CASE WHEN sum(n) > 0 THEN sum(q30) / sum(n) END AS q30_fraction,
       count(*) FILTER (WHERE n > 0 AND s < 20 * n) AS n_low_reads
FROM p GROUP BY file
"""
READ_LENGTH_HISTOGRAM_SQL = f"""
WITH c AS (SELECT file, length(seq) AS n FROM ({_CLEAN}))
SELECT file, CASE WHEN n = 0 THEN 0 ELSE CAST(pow(2, floor(log2(n))) AS BIGINT) END AS bin_start,
       count(*) AS n_records, sum(n)::BIGINT AS n_bases
FROM c GROUP BY ALL
"""
MANIFEST_CHECK_SQL = f"""
WITH l AS (SELECT file, count(DISTINCT line_no) AS n_lines FROM read_lines GROUP BY file),
n AS (SELECT file, count(*) AS n_notices, any_value(run_name) AS run_name, any_value(sample) AS sample,
             any_value(arrived_at) AS arrived_at FROM read_files GROUP BY file)
SELECT file,
       CASE WHEN l.n_lines IS NOT NULL AND n.n_notices IS NOT NULL THEN 'ok'
            WHEN l.n_lines IS NOT NULL THEN 'no_notice' ELSE 'missing' END AS status,
       CASE WHEN l.n_lines IS NOT NULL THEN ({_FORMAT}) IS NOT NULL END AS accepted,
       coalesce(l.n_lines, 0) AS n_lines, coalesce(n.n_notices, 0) AS n_notices,
       run_name, sample, arrived_at
FROM l FULL JOIN n USING (file)
"""
LATE_FILES_SQL = """
WITH n AS (SELECT DISTINCT file, run_name, arrived_at FROM read_files),
f AS (SELECT *, min(arrived_at) OVER (PARTITION BY run_name) AS run_first_arrival FROM n)
SELECT file, run_name, arrived_at, run_first_arrival,
       (epoch_us(arrived_at) - epoch_us(run_first_arrival)) / 3.6e9 AS delay_hours
FROM f WHERE (epoch_us(arrived_at) - epoch_us(run_first_arrival)) / 3.6e9 > 48
"""
