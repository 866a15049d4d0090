"""Jobs over the assembly: catalog, minimizer index, repeats, composition,
sharding and target families."""

from __future__ import annotations

import json
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kmerflow.config import K, MAX_OCC, W, job_dir, materialize, stored, table
from kmerflow.operators import index as ix
from kmerflow.operators.chunks import balanced_parts
from kmerflow.plans.common import assembly

INDEX_COLUMNS = ["shard_id", "hash", "target_file", "target_line", "pos", "rev"]
_INDEX_ROWS = "shard_id int, hash long, target_file string, target_line long, pos long, rev int"
STORED_PARTS = {"index": _INDEX_ROWS, "raw_index": _INDEX_ROWS, "hash_counts": "shard_id int, hash long, n_rows long"}


def target_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    tg, _, _ = assembly(spark, tables_dir)
    return ix.target_catalog(tg)


def minimizers(spark: SparkSession, tables_dir: str, k: int = K, w: int = W) -> DataFrame:
    """Window minimizers of every target of the catalog."""
    from kmerflow.operators.sketch import minimizers as mz
    tg, _, _ = assembly(spark, tables_dir)
    return mz(tg, ["target_file", "target_line"], k=k, w=w).select(
        "target_file", "target_line", "seq_len", "pos", "hash", "rev")


def build_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, raw, _ = assembly(spark, tables_dir)
    return raw.select(*INDEX_COLUMNS)


def filter_repeats(spark: SparkSession, tables_dir: str, scope: str = "global") -> DataFrame:
    _, _, idx = assembly(spark, tables_dir, scope, store=True)
    return idx.select(*INDEX_COLUMNS)


def index_coverage_gaps(spark: SparkSession, tables_dir: str, min_gap: int = 10_000) -> DataFrame:
    """Stretches where no read can map, for the current assembly and for the draft, each indexed on its own."""
    draft = table(spark, tables_dir, "draft_lines")
    every_file = draft.select(F.col("file").alias("fasta_file")).distinct().withColumn("shard_id", F.lit(0))

    def gaps(name: str, lines: DataFrame, shard_files: DataFrame) -> DataFrame:
        tg, _, idx = ix.index_genome(lines, shard_files, store=True)
        return ix.coverage_gaps(stored(tg.drop("seq"), "targets"), idx, K, min_gap).select(
            F.lit(name).alias("assembly"), "target_file", "target_line", "target_name", "target_len", "gap_start",
            "gap_end", "gap_len")

    return gaps("current", table(spark, tables_dir, "genome_lines"), table(spark, tables_dir, "shard_files")).unionByName(
        gaps("draft", draft, every_file))


def write_index(spark: SparkSession, genome_lines: DataFrame, shard_files: DataFrame, dest: str,
                k: int = K, w: int = W, max_occ: int = MAX_OCC, overwrite: bool = False) -> DataFrame:
    """Build, filter and write an index: ``index/`` (partitioned by shard_id),
    ``raw_index/`` (before repeat filtering), ``catalog/``, ``hash_counts/``
    (rows per shard and hash, used to rebuild single shards), ``quarantine/``
    and ``settings/``."""
    from kmerflow.sources.fastx import fasta_records
    mode = "overwrite" if overwrite else "errorifexists"
    tg = ix.targets(genome_lines, shard_files)
    bad = fasta_records(genome_lines).filter(F.col("error").isNotNull()).select(
        "file", "first_line", "error", "raw_lines")
    bad.write.mode(mode).parquet(os.path.join(dest, "quarantine"))
    ix.target_catalog(tg).write.mode(mode).partitionBy("shard_id").parquet(os.path.join(dest, "catalog"))
    # The unfiltered index is computed once and kept; counts and the filtered
    # index are read from it instead of re-deriving minimizers.
    ix.build_index(tg, k, w).select(*INDEX_COLUMNS).write.mode(mode).partitionBy("shard_id").parquet(
        os.path.join(dest, "raw_index"))
    raw = spark.read.parquet(os.path.join(dest, "raw_index"))
    ix.repeat_counts(raw, "shard").write.mode(mode).partitionBy("shard_id").parquet(
        os.path.join(dest, "hash_counts"))
    counts = spark.read.parquet(os.path.join(dest, "hash_counts"))
    frequent = (counts.groupBy("hash").agg(F.sum("n_rows").alias("n_rows"))
                .filter(F.col("n_rows") > max_occ).select("hash"))
    raw.join(frequent, "hash", "left_anti").select(*INDEX_COLUMNS).write.mode(mode) \
        .partitionBy("shard_id").parquet(os.path.join(dest, "index"))
    write_settings(spark, dest, {"k": k, "w": w, "max_occ": max_occ, "scope": "global"})
    return spark.read.parquet(os.path.join(dest, "index")).select(*INDEX_COLUMNS)


def write_settings(spark: SparkSession, dest: str, settings: dict) -> None:
    """Store index settings as a one-line JSON table beside the index."""
    spark.createDataFrame([(json.dumps(settings, sort_keys=True),)], "settings string") \
        .coalesce(1).write.mode("overwrite").text(os.path.join(dest, "settings"))


def read_settings(spark: SparkSession, dest: str) -> dict:
    rows = spark.read.text(os.path.join(dest, "settings")).take(1)
    return json.loads(rows[0][0])


def index_layers(spark: SparkSession, dest: str) -> list:
    """The folders that hold an index, oldest first, each with the shards that it has written anew."""
    return read_settings(spark, dest).get("layers", [[dest, {}]])


def read_layers(spark: SparkSession, layers: list, part: str) -> DataFrame:
    """One of ``STORED_PARTS``, every shard from the last folder that has written it."""
    found, newer = [], set()
    for folder, written in reversed(layers):
        rows = spark.read.schema(STORED_PARTS[part]).parquet(os.path.join(folder, part))
        found.append(rows.filter(~F.col("shard_id").isin(sorted(newer))) if newer else rows)
        newer |= set(written.get(part, ()))
    return reduce(DataFrame.unionByName, found).select(*[c.split()[0] for c in STORED_PARTS[part].split(", ")])


def load_index(spark: SparkSession, dest: str, k: int = K, w: int = W, max_occ: int = MAX_OCC):
    """Read a written index, refusing one built with other settings."""
    s = read_settings(spark, dest)
    want = {"k": k, "w": w, "max_occ": max_occ}
    if any(s.get(key) != v for key, v in want.items()):
        raise ValueError(f"index at {dest} was built with {s}, not {want}")
    return (read_layers(spark, s.get("layers", [[dest, {}]]), "index"),
            spark.read.parquet(os.path.join(dest, "catalog")))


def indexed_assembly(spark: SparkSession, dest: str, k: int = K, w: int = W, max_occ: int = MAX_OCC):
    """``(targets, index)`` of a written index, ready for mapping.

    Refuses an index built with other settings, and derives the compact
    target id from the stored catalog the same way building does.
    """
    index, catalog = load_index(spark, dest, k, w, max_occ)
    files = catalog.select("target_file").distinct()
    files = files.withColumn("_fidx", F.row_number().over(Window.orderBy("target_file")) - 1)
    tid = (F.col("_fidx") * F.lit(ix.TID_SHIFT) + F.col("target_line")).alias("tid")
    targets = catalog.join(files, "target_file").select(
        "target_file", "target_line", "target_name", "target_len", "shard_id", tid)
    idx = index.join(files, "target_file").select(*INDEX_COLUMNS, tid)
    return targets, idx


def index_genome(spark: SparkSession, tables_dir: str, dest: str | None = None) -> DataFrame:
    path = dest or job_dir(spark, "index_genome")
    return write_index(spark, table(spark, tables_dir, "genome_lines"),
                       table(spark, tables_dir, "shard_files"), path)


def rebuild_index_shards(spark: SparkSession, genome_lines: DataFrame, shard_files: DataFrame,
                         dest: str, shards: list[int], k: int = K, w: int = W,
                         max_occ: int = MAX_OCC) -> DataFrame:
    """Replace only the chosen shards' partitions of a written index.

    Global repeat filtering couples shards: the job refuses when the rebuilt
    shards would move any hash's global count across ``max_occ``, since then
    other shards' rows would change too.
    """
    load_index(spark, dest, k, w, max_occ)
    if len(index_layers(spark, dest)) > 1:
        raise ValueError("this index shares shards with earlier releases; write a new release instead")
    chosen = [int(s) for s in shards]
    # Only the chosen shards' files are parsed.
    files = shard_files.filter(F.col("shard_id").isin(chosen)).select(F.col("fasta_file").alias("file"))
    tg = ix.targets(genome_lines.join(files, "file", "left_semi"), shard_files)
    new_raw = materialize(ix.build_index(tg.filter(F.col("shard_id").isin(chosen)), k, w).select(*INDEX_COLUMNS))
    new_counts = ix.repeat_counts(new_raw, "shard")
    old_counts = spark.read.parquet(os.path.join(dest, "hash_counts"))
    kept_counts = old_counts.filter(~F.col("shard_id").isin(chosen))
    old_g = old_counts.groupBy("hash").agg(F.sum("n_rows").alias("old_n"))
    new_g = (kept_counts.unionByName(new_counts.select("hash", "n_rows", "shard_id"))
             .groupBy("hash").agg(F.sum("n_rows").alias("new_n")))
    flips = (old_g.join(new_g, "hash", "full")
             .filter((F.coalesce("old_n", F.lit(0)) > max_occ) != (F.coalesce("new_n", F.lit(0)) > max_occ)))
    if flips.take(1):
        raise ValueError("rebuilding these shards changes global repeat filtering; rebuild the whole index")
    frequent = new_g.filter(F.col("new_n") > max_occ).select("hash")
    rows = new_raw.join(frequent, "hash", "left_anti").select(*INDEX_COLUMNS)
    filled = {r[0] for r in rows.groupBy("shard_id").count().select("shard_id").collect()}
    empty = sorted(set(chosen) - filled)
    if empty:
        # Dynamic overwrite replaces only partitions present in the new rows.
        raise ValueError(f"shards {empty} would have no index rows; rebuild the whole index")
    over = {"partitionOverwriteMode": "dynamic"}
    rows.write.options(**over).mode("overwrite").partitionBy("shard_id").parquet(os.path.join(dest, "index"))
    new_raw.write.options(**over).mode("overwrite").partitionBy("shard_id").parquet(os.path.join(dest, "raw_index"))
    new_counts.write.options(**over).mode("overwrite").partitionBy("shard_id").parquet(
        os.path.join(dest, "hash_counts"))
    ix.target_catalog(tg.filter(F.col("shard_id").isin(chosen))).write.options(**over) \
        .mode("overwrite").partitionBy("shard_id").parquet(os.path.join(dest, "catalog"))
    return spark.read.parquet(os.path.join(dest, "index")).filter(
        F.col("shard_id").isin(chosen)).select(*INDEX_COLUMNS)


def rebuild_shards(spark: SparkSession, tables_dir: str, shards: tuple = (3,),
                   dest: str | None = None) -> DataFrame:
    """Write an index, then rebuild the chosen shards from the current lines."""
    path = dest or job_dir(spark, "rebuild_shards")
    genome = table(spark, tables_dir, "genome_lines")
    shard_files = table(spark, tables_dir, "shard_files")
    write_index(spark, genome, shard_files, path)
    return rebuild_index_shards(spark, genome, shard_files, path, list(shards))


def index_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    tg, _, idx = assembly(spark, tables_dir)
    shards = table(spark, tables_dir, "shard_files").select("shard_id").distinct()
    rows = idx.groupBy("shard_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("hash").alias("n_hashes"),
        F.countDistinct("tid").alias("n_targets"))
    cat = tg.groupBy("shard_id").agg(F.count(F.lit(1)).alias("n_targets_total"),
                                     F.sum("target_len").alias("total_bases"))
    z = F.lit(0).cast("long")
    return (shards.join(rows, "shard_id", "left").join(cat, "shard_id", "left")
            .select("shard_id", *[F.coalesce(c, z).cast("long").alias(c) for c in
                                  ("n_rows", "n_hashes", "n_targets", "n_targets_total", "total_bases")]))


def hot_hashes(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    _, raw, _ = assembly(spark, tables_dir)
    per = raw.groupBy("hash").agg(F.count(F.lit(1)).alias("n_rows"),
                                  F.countDistinct("tid").alias("n_targets"),
                                  F.countDistinct("shard_id").alias("n_shards"))
    best = per.orderBy(F.col("n_rows").desc(), "hash").limit(top)
    # The ranked rows are the top few hashes only.
    w = Window.orderBy(F.col("n_rows").desc(), "hash")
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "hash", "n_rows",
                       "n_targets", "n_shards")


def repeat_hashes(spark: SparkSession, tables_dir: str, max_occ: int = MAX_OCC) -> DataFrame:
    _, raw, _ = assembly(spark, tables_dir)
    g = (ix.repeat_counts(raw, "global").filter(F.col("n_rows") > max_occ)
         .select(F.lit("global").alias("scope"), F.lit(None).cast("int").alias("shard_id"), "hash", "n_rows"))
    s = (ix.repeat_counts(raw, "shard").filter(F.col("n_rows") > max_occ)
         .select(F.lit("shard").alias("scope"), "shard_id", "hash", "n_rows"))
    return g.unionByName(s)


def target_stats(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    tg, _, _ = assembly(spark, tables_dir)
    seq = F.col("seq")
    ln = F.length(seq)

    def count(pattern):
        return ln - F.length(F.regexp_replace(seq, pattern, ""))

    acgt = count("[ACGTacgt]")
    runs = F.split(seq, "[^ACGTacgt]+")
    kmers = F.aggregate(runs, F.lit(0).cast("long"),
                        lambda acc, r: acc + F.greatest(F.lit(0), F.length(r) - (k - 1)))
    return tg.select("target_file", "target_line", "target_name", "target_len",
                     acgt.cast("long").alias("n_acgt"), count("[Nn]").cast("long").alias("n_n"),
                     (ln - acgt - count("[Nn]")).cast("long").alias("n_other"),
                     count("[a-z]").cast("long").alias("n_masked"),
                     F.when(acgt > 0, count("[GCgc]") / acgt).alias("gc_fraction"),
                     kmers.cast("long").alias("n_kmers_valid"))


def auto_shard_targets(spark: SparkSession, tables_dir: str, n: int = 8) -> DataFrame:
    tg, _, _ = assembly(spark, tables_dir)
    parts = balanced_parts(tg.select("target_file", "target_line", "target_len", "tid"), [], "tid",
                           "target_len", n, out_col="auto_shard")
    return parts.select("target_file", "target_line", "target_len", "auto_shard")


def target_components(spark: SparkSession, tables_dir: str, min_shared: int = 20) -> DataFrame:
    from kmerflow.operators.components import linked_families
    tg, _, idx = assembly(spark, tables_dir)
    fam = linked_families(idx, min_shared)
    names = tg.select("tid", "target_file", "target_line", "target_name")
    roots = tg.select(F.col("tid").alias("component"), F.col("target_file").alias("component_file"),
                      F.col("target_line").alias("component_line"))
    return (fam.join(names, "tid").join(roots, "component")
            .select("target_file", "target_line", "target_name", "component_file", "component_line",
                    "component_size"))


def approx_hash_frequency(spark: SparkSession, tables_dir: str, min_count: int = 50,
                          eps: float = 0.0005, delta: float = 0.01) -> DataFrame:
    from kmerflow.operators.approx import heavy_hashes
    _, raw, _ = assembly(spark, tables_dir)
    return heavy_hashes(raw.select("hash"), min_count, eps, delta)


# Reference SQL (DuckDB) stating what the assembly queries return; tests
# compare the Spark jobs with these over the same tables. k = 15, w = 10.
def _targets_sql() -> str:
    from kmerflow.plans.records import _fasta_sql
    return f"""
SELECT r.file AS target_file, r.first_line AS target_line, r.name AS target_name,
       length(r.seq)::BIGINT AS target_len, s.shard_id, r.seq
FROM ({_fasta_sql("SELECT file, line_no, line FROM genome_lines")}) r
LEFT JOIN shard_files s ON s.fasta_file = r.file
WHERE r.error IS NULL"""


def minimizers_sql(seqs: str, key: tuple[str, str], len_name: str = "seq_len") -> str:
    """Window minimizers (k=15, w=10) of ``seqs`` rows ``(key..., seq)``."""
    a, b = key
    code = ("list_sum(list_transform(range(15), lambda j: "
            "(ascii(substr({s}, j + 1, 1)) - 48) * CAST(pow(4, 14 - j) AS BIGINT)))")
    return f"""
WITH s AS (SELECT {a}, {b}, upper(seq) AS u, length(seq)::BIGINT AS n FROM ({seqs}) WHERE length(seq) >= 24),
k AS (SELECT {a}, {b}, n, p AS pos, substr(u, p + 1, 15) AS km FROM s, range(0, n - 14) t(p)),
c AS (SELECT *, CASE WHEN regexp_full_match(km, '[ACGT]{{15}}') THEN
                  {code.format(s="translate(km, 'ACGT', '0123')")} END AS f,
                CASE WHEN regexp_full_match(km, '[ACGT]{{15}}') THEN
                  {code.format(s="reverse(translate(km, 'ACGT', '3210'))")} END AS r
      FROM k),
h AS (SELECT {a}, {b}, n, pos, (least(f, r) * 663608943 + 12345) % 1073741824 AS hash,
             CASE WHEN r < f THEN 1 ELSE 0 END AS rev FROM c),
w AS (SELECT *, CASE WHEN pos <= n - 24 THEN min(hash) OVER (PARTITION BY {a}, {b} ORDER BY pos
                 ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) END AS wm FROM h),
m AS (SELECT *, max(wm) OVER (PARTITION BY {a}, {b} ORDER BY pos
                 ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS mx FROM w)
SELECT {a}, {b}, n AS {len_name}, pos, hash, rev::INT AS rev FROM m WHERE hash IS NOT NULL AND hash = mx"""


TARGET_CATALOG_SQL = f"SELECT target_file, target_line, target_name, target_len, shard_id FROM ({_targets_sql()})"

TARGET_STATS_SQL = f"""
WITH t AS ({_targets_sql()}),
c AS (SELECT *, length(seq) - length(regexp_replace(seq, '[ACGTacgt]', '', 'g')) AS acgt,
             length(seq) - length(regexp_replace(seq, '[Nn]', '', 'g')) AS nn,
             length(seq) - length(regexp_replace(seq, '[a-z]', '', 'g')) AS masked,
             length(seq) - length(regexp_replace(seq, '[GCgc]', '', 'g')) AS gc,
             list_sum(list_transform(regexp_split_to_array(seq, '[^ACGTacgt]+'),
                                     lambda x: greatest(0, length(x) - 14))) AS kv
      FROM t)
SELECT target_file, target_line, target_name, target_len, acgt::BIGINT AS n_acgt, nn::BIGINT AS n_n,
       (target_len - acgt - nn)::BIGINT AS n_other, masked::BIGINT AS n_masked,
       CASE WHEN acgt > 0 THEN gc / acgt END AS gc_fraction, coalesce(kv, 0)::BIGINT AS n_kmers_valid
FROM c
"""

MINIMIZERS_SQL = minimizers_sql(f"SELECT target_file, target_line, seq FROM ({_targets_sql()})",
                                ("target_file", "target_line"))

BUILD_INDEX_SQL = f"""
SELECT t.shard_id, m.hash, m.target_file, m.target_line, m.pos, m.rev
FROM ({MINIMIZERS_SQL}) m JOIN ({TARGET_CATALOG_SQL}) t USING (target_file, target_line)
WHERE t.shard_id IS NOT NULL
"""

FILTER_REPEATS_SQL = f"""
WITH i AS ({BUILD_INDEX_SQL})
SELECT * FROM i WHERE hash NOT IN (SELECT hash FROM i GROUP BY hash HAVING count(*) > 100)
"""

REPEAT_HASHES_SQL = f"""
WITH i AS ({BUILD_INDEX_SQL})
SELECT 'global' AS scope, CAST(NULL AS INT) AS shard_id, hash, count(*) AS n_rows FROM i
GROUP BY hash HAVING count(*) > 100
UNION ALL
SELECT 'shard', shard_id, hash, count(*) FROM i GROUP BY shard_id, hash HAVING count(*) > 100
"""

HOT_HASHES_SQL = f"""
WITH i AS ({BUILD_INDEX_SQL}),
g AS (SELECT hash, count(*) AS n_rows, count(DISTINCT (target_file, target_line)) AS n_targets,
             count(DISTINCT shard_id) AS n_shards FROM i GROUP BY hash)
SELECT row_number() OVER (ORDER BY n_rows DESC, hash)::INT AS rank, hash, n_rows, n_targets, n_shards
FROM g ORDER BY n_rows DESC, hash LIMIT 20
"""

INDEX_STATS_SQL = f"""
WITH i AS ({FILTER_REPEATS_SQL}), t AS ({TARGET_CATALOG_SQL}),
r AS (SELECT shard_id, count(*) AS n_rows, count(DISTINCT hash) AS n_hashes,
             count(DISTINCT (target_file, target_line)) AS n_targets FROM i GROUP BY shard_id),
c AS (SELECT shard_id, count(*) AS n_targets_total, sum(target_len) AS total_bases FROM t GROUP BY shard_id)
SELECT s.shard_id, coalesce(n_rows, 0)::BIGINT AS n_rows, coalesce(n_hashes, 0)::BIGINT AS n_hashes,
       coalesce(n_targets, 0)::BIGINT AS n_targets, coalesce(n_targets_total, 0)::BIGINT AS n_targets_total,
       coalesce(total_bases, 0)::BIGINT AS total_bases
FROM (SELECT DISTINCT shard_id FROM shard_files) s LEFT JOIN r USING (shard_id) LEFT JOIN c USING (shard_id)
"""

AUTO_SHARD_TARGETS_SQL = f"""
WITH t AS (SELECT target_file, target_line, target_len FROM ({TARGET_CATALOG_SQL})),
o AS (SELECT *, row_number() OVER (ORDER BY target_file, target_line) - 1 AS r,
             coalesce(sum(target_len) OVER (ORDER BY target_file, target_line
                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS st,
             sum(target_len) OVER () AS tot FROM t),
v AS (SELECT *, (st * 8) // tot - r AS d FROM o)
SELECT target_file, target_line, target_len,
       (r + min(d) OVER (ORDER BY target_file, target_line
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::INT AS auto_shard
FROM v
"""
