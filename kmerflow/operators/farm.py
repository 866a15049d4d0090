"""Aligner-farm bookkeeping: attempts, logs, chosen output and run summaries.

A work unit is ``(run_id, shard_id, chunk_id)``; each try of it is an
attempt with raw stdout lines (``aligner_output``) and, usually, one log
row (``unit_runs``). Log rows can repeat (copies share ``log_id``), arrive
late, or be missing for attempts that still left partial output.

The chosen attempt of a unit is its largest attempt logged with exit code 0.
Maxima are insensitive to repeated log rows, so only row counts need the
log de-duplicated first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kmerflow.functions.text import strip_cr
from kmerflow.sources.paf import parse_paf

UNIT = ["run_id", "shard_id", "chunk_id"]
ATTEMPT = UNIT + ["attempt"]
LINE_KEY = ATTEMPT + ["line_no"]


def unique_logs(unit_runs: DataFrame) -> DataFrame:
    """One log row per log_id."""
    return unit_runs.dropDuplicates(["log_id"])


def elapsed_ms(started: str = "started_at", finished: str = "finished_at"):
    """Whole milliseconds from start to finish, rounded down; null if unfinished."""
    return F.floor((F.unix_micros(F.col(finished)) - F.unix_micros(F.col(started))) / 1000.0).cast("long")


def chosen_attempts(unit_runs: DataFrame) -> DataFrame:
    """Per unit with a successful log row: the largest such attempt."""
    return (unit_runs.filter(F.col("exit_code") == 0)
            .groupBy(*UNIT).agg(F.max("attempt").alias("attempt")))


def nonempty_lines(aligner_output: DataFrame) -> DataFrame:
    """Per attempt with output: its non-empty stdout lines."""
    return (aligner_output.filter(strip_cr(F.col("line")) != "")
            .groupBy(*ATTEMPT).agg(F.count(F.lit(1)).alias("n_lines")))


def ingest(aligner_output: DataFrame, unit_runs: DataFrame):
    """Hits of chosen attempts only. Returns ``(hits, bad_lines, unresolved)``.

    ``unresolved`` lists units without a chosen attempt, with their largest
    logged attempt and its exit code.
    """
    chosen = chosen_attempts(unit_runs)
    lines = aligner_output.join(chosen, ATTEMPT, "left_semi")
    hits, bad = parse_paf(lines, "line", LINE_KEY)
    logged = unit_runs.groupBy(*UNIT).agg(
        F.max("attempt").alias("last_logged_attempt"),
        F.max_by("exit_code", "attempt").alias("last_exit_code"))
    units = aligner_output.select(*UNIT).union(unit_runs.select(*UNIT)).distinct()
    unresolved = (units.join(chosen, UNIT, "left_anti").join(logged, UNIT, "left"))
    return hits, bad, unresolved


def unit_status(aligner_output: DataFrame, unit_runs: DataFrame) -> DataFrame:
    """Final state of every unit seen in either table."""
    logs = unit_runs.groupBy(*UNIT).agg(
        F.max("attempt").alias("_max_log"),
        F.countDistinct("attempt").alias("n_logged"),
        F.max(F.when(F.col("exit_code") == 0, F.col("attempt"))).alias("_ok"),
        F.max(F.col("exit_code").isNotNull()).alias("_any_exit"),
        F.max_by("exit_code", "attempt").alias("last_exit_code"))
    per_attempt = nonempty_lines(aligner_output)
    outs = aligner_output.groupBy(*UNIT).agg(F.max("attempt").alias("_max_out"))
    units = logs.join(outs, UNIT, "full")
    status = (F.when(F.col("_ok").isNotNull(), F.lit("ok"))
              .when(F.coalesce(F.col("_any_exit"), F.lit(False)), F.lit("failed"))
              .otherwise(F.lit("unknown")))
    lines = per_attempt.select(*UNIT, F.col("attempt").alias("_ok"), "n_lines")
    return (units.join(lines, UNIT + ["_ok"], "left")
            .select(*UNIT,
                    F.greatest("_max_log", "_max_out").cast("int").alias("n_attempts"),
                    F.coalesce("n_logged", F.lit(0)).cast("int").alias("n_logged"),
                    status.alias("status"),
                    F.col("_ok").cast("int").alias("chosen_attempt"),
                    F.col("last_exit_code").cast("int").alias("last_exit_code"),
                    F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines")))


def unit_timing(unit_runs: DataFrame) -> DataFrame:
    logs = unique_logs(unit_runs).withColumn("_ms", elapsed_ms())
    return logs.groupBy("run_id", "shard_id").agg(
        F.countDistinct("chunk_id").alias("n_units"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.count(F.when(F.col("exit_code").isNull() | (F.col("exit_code") != 0), 1)).alias("n_failed"),
        F.coalesce(F.sum("_ms"), F.lit(0)).cast("long").alias("total_ms"),
        F.coalesce(F.max("_ms"), F.lit(0)).cast("long").alias("max_ms"),
        F.min("started_at").alias("first_start"),
        F.max("finished_at").alias("last_finish"))


def worker_load(unit_runs: DataFrame) -> DataFrame:
    logs = unique_logs(unit_runs).withColumn("_ms", elapsed_ms())
    per = logs.groupBy("run_id", "worker").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.count(F.when(F.col("exit_code") == 0, 1)).alias("n_ok"),
        F.coalesce(F.sum("_ms"), F.lit(0)).cast("long").alias("busy_ms"))
    run_total = F.sum("busy_ms").over(Window.partitionBy("run_id"))
    return per.withColumn("busy_share", F.when(run_total != 0, F.col("busy_ms") / run_total))


def slowest_units(unit_runs: DataFrame, top: int = 10) -> DataFrame:
    ok = unique_logs(unit_runs).filter(F.col("exit_code") == 0).withColumn("elapsed_ms", elapsed_ms())
    w = Window.partitionBy("run_id").orderBy(F.col("elapsed_ms").desc(), "shard_id", "chunk_id", "attempt")
    return (ok.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
            .select("run_id", F.col("rank").cast("int"), "shard_id", "chunk_id", "attempt",
                    "worker", "elapsed_ms"))


def last_error_line(stderr: F.Column) -> F.Column:
    parts = F.filter(F.transform(F.split(stderr, "\n"),
                                 lambda s: F.regexp_replace(s, r"^\s+|\s+$", "")),
                     lambda s: s != "")
    return F.get(parts, F.size(parts) - 1)


def failed_units(unit_runs: DataFrame) -> DataFrame:
    logs = unique_logs(unit_runs)
    ok = chosen_attempts(unit_runs).withColumnRenamed("attempt", "_ok")
    bad = logs.filter(F.col("exit_code").isNull() | (F.col("exit_code") != 0))
    return (bad.join(ok, UNIT, "left")
            .select(*ATTEMPT, "worker", "exit_code",
                    F.col("finished_at").isNull().alias("killed"),
                    last_error_line(F.col("stderr")).alias("last_error_line"),
                    F.coalesce(F.col("_ok") > F.col("attempt"), F.lit(False)).alias("retried_ok")))


def log_output_mismatch(aligner_output: DataFrame, unit_runs: DataFrame) -> DataFrame:
    lines = nonempty_lines(aligner_output)
    logs = unique_logs(unit_runs).select(*ATTEMPT, "exit_code", "started_at", "finished_at",
                                         "logged_at", F.lit(True).alias("_logged"))
    j = lines.join(logs, ATTEMPT, "full").withColumn("n_lines", F.coalesce("n_lines", F.lit(0)))
    hour = F.expr("INTERVAL 1 HOUR")
    late = F.when(F.col("finished_at").isNotNull(), F.col("logged_at") > F.col("finished_at") + hour
                  ).otherwise(F.col("logged_at") > F.col("started_at") + hour)
    kinds = F.array(
        F.when(F.col("_logged").isNull() & (F.col("n_lines") > 0), F.lit("output_without_log")),
        F.when(F.col("_logged") & (F.col("exit_code").isNull() | (F.col("exit_code") != 0))
               & (F.col("n_lines") > 0), F.lit("failed_with_output")),
        F.when(F.col("_logged") & late, F.lit("late_log")))
    return (j.select(*ATTEMPT, "n_lines", F.explode(F.filter(kinds, lambda x: x.isNotNull())).alias("kind"))
            .select(*ATTEMPT, "kind", F.col("n_lines").cast("long"))
            .dropDuplicates(ATTEMPT + ["kind"]))


def run_report(aligner_output: DataFrame, unit_runs: DataFrame) -> DataFrame:
    status = unit_status(aligner_output, unit_runs)
    hits, bad, _ = ingest(aligner_output, unit_runs)
    per_run = status.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.count(F.when(F.col("status") == "ok", 1)).alias("n_ok"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("n_failed"),
        F.count(F.when(F.col("status") == "unknown", 1)).alias("n_unknown"))
    nh = hits.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_hits"))
    nb = bad.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_bad_lines"))
    wall = unit_runs.groupBy("run_id").agg(
        F.floor((F.unix_micros(F.max("finished_at")) - F.unix_micros(F.min("started_at"))) / 1000.0
                ).cast("long").alias("wall_ms"))
    return (per_run.join(nh, "run_id", "left").join(nb, "run_id", "left").join(wall, "run_id", "left")
            .select("run_id", "n_units", "n_ok", "n_failed", "n_unknown",
                    F.coalesce("n_hits", F.lit(0)).alias("n_hits"),
                    F.coalesce("n_bad_lines", F.lit(0)).alias("n_bad_lines"), "wall_ms"))
