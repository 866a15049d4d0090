"""Coverage of targets by hit spans, and per-read summaries of hits.

Covered bases are the length of the union of hit spans. Spans are first
clipped to fixed windows of the target (a span of a read touches only a
few), and each window keeps a difference array: a +1 at each clipped start
and a -1 at each clipped end, summed per position by a partially
aggregated group-by. A window then holds at most one event per position,
however many hits pile onto it, and its sweep is a bounded sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TKEY = ["target_file", "target_line"]
QKEY = ["query_file", "query_line"]


def target_windows(catalog: DataFrame, size: int) -> DataFrame:
    """All windows ``[i*size, min((i+1)*size, target_len))`` of every target."""
    n = F.greatest(F.lit(1), F.ceil(F.col("target_len") / F.lit(size))).cast("long")
    return (catalog.select(*TKEY, "target_len",
                           F.explode(F.sequence(F.lit(0).cast("long"), n - 1)).alias("_w"))
            .select(*TKEY, "target_len", (F.col("_w") * size).alias("window_start"),
                    (F.least(F.col("target_len"), (F.col("_w") + 1) * size)
                     - F.col("_w") * size).alias("window_len")))


def window_coverage(spans: DataFrame, size: int) -> DataFrame:
    """Per (target, window_start) touched by a span: covered bases and the
    summed overlap of spans with the window."""
    first = F.col("target_start").cast("long") / F.lit(size)
    last = (F.col("target_end") - 1) / F.lit(size)
    clipped = (spans.filter(F.col("target_end") > F.col("target_start"))
               .select(*TKEY, "target_start", "target_end",
                       F.explode(F.sequence(F.floor(first).cast("long"), F.floor(last).cast("long"))).alias("_w"))
               .select(*TKEY, (F.col("_w") * size).alias("window_start"),
                       F.greatest("target_start", F.col("_w") * size).alias("_s"),
                       F.least("target_end", (F.col("_w") + 1) * size).alias("_e")))
    overlap = clipped.groupBy(*TKEY, "window_start").agg(
        F.sum(F.col("_e") - F.col("_s")).alias("overlap"))
    events = (clipped.select(*TKEY, "window_start",
                             F.explode(F.array(F.struct(F.col("_s").alias("pos"), F.lit(1).alias("d")),
                                               F.struct(F.col("_e").alias("pos"), F.lit(-1).alias("d"))))
                             .alias("_ev"))
              .groupBy(*TKEY, "window_start", F.col("_ev.pos").alias("pos"))
              .agg(F.sum("_ev.d").alias("d"))
              .filter(F.col("d") != 0))
    w = Window.partitionBy(*TKEY, "window_start").orderBy("pos")
    swept = (events.withColumn("_depth", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_next", F.lead("pos").over(w)))
    covered = swept.groupBy(*TKEY, "window_start").agg(
        F.sum(F.when(F.col("_depth") > 0, F.col("_next") - F.col("pos")).otherwise(0)).alias("covered_bases"))
    return covered.join(overlap, TKEY + ["window_start"], "full")


def coverage_windows(catalog: DataFrame, primaries: DataFrame, size: int = 10000) -> DataFrame:
    cov = window_coverage(primaries, size)
    return (target_windows(catalog, size).join(cov, TKEY + ["window_start"], "left")
            .select(*TKEY, "window_start", "window_len",
                    F.coalesce("covered_bases", F.lit(0)).cast("long").alias("covered_bases"),
                    (F.coalesce("overlap", F.lit(0)) / F.col("window_len")).alias("mean_depth")))


def target_coverage(catalog: DataFrame, primaries: DataFrame, size: int = 1 << 16) -> DataFrame:
    cov = (window_coverage(primaries, size).groupBy(*TKEY)
           .agg(F.sum("covered_bases").alias("covered_bases")))
    per = primaries.groupBy(*TKEY).agg(
        F.count(F.lit(1)).alias("n_hits"),
        F.sum(F.col("target_end") - F.col("target_start")).alias("span_sum"))
    return (catalog.join(per, TKEY, "left").join(cov, TKEY, "left")
            .select(*TKEY, "target_name", "target_len",
                    F.coalesce("n_hits", F.lit(0)).cast("long").alias("n_hits"),
                    F.coalesce("covered_bases", F.lit(0)).cast("long").alias("covered_bases"),
                    (F.coalesce("covered_bases", F.lit(0)) / F.col("target_len")).alias("coverage_fraction"),
                    (F.coalesce("span_sum", F.lit(0)) / F.col("target_len")).alias("mean_depth")))


def best_hits(primaries: DataFrame) -> DataFrame:
    """One best primary per query: largest score, then larger mapq, then the
    smaller target key, target_start, strand and query_start. A struct
    minimum is a partially aggregated group-by, with no per-query sort."""
    best = F.min(F.struct(
        (-F.col("score")).alias("k1"), (-F.col("mapq")).alias("k2"), "target_file", "target_line",
        "target_start", "strand", "query_start", "query_name", "target_name", "target_end",
        "score", "mapq")).alias("b")
    return (primaries.groupBy(*QKEY).agg(best, F.count(F.lit(1)).alias("n_primaries"))
            .select(*QKEY, "b.query_name", "b.target_file", "b.target_line", "b.target_name",
                    "b.strand", "b.target_start", "b.target_end", "b.score", "b.mapq", "n_primaries", "b.query_start"))


def best_hit_per_read(primaries: DataFrame) -> DataFrame:
    """The best primary of every query, without its place on the query."""
    return best_hits(primaries).drop("query_start")


def strand_balance(primaries: DataFrame) -> DataFrame:
    return (primaries.groupBy(*TKEY).agg(
        F.first("target_name").alias("target_name"),
        F.count(F.when(F.col("strand") == "+", 1)).alias("n_plus"),
        F.count(F.when(F.col("strand") == "-", 1)).alias("n_minus"))
        .withColumn("plus_fraction", F.col("n_plus") / (F.col("n_plus") + F.col("n_minus"))))


def read_mapping(clean: DataFrame, hits: DataFrame) -> DataFrame:
    """Per clean read: mapped (has a primary) and its best primary mapq."""
    prim = (hits.filter(F.col("is_primary")).groupBy(*QKEY)
            .agg(F.max("mapq").alias("_best_mapq")))
    return (clean.select(F.col("file").alias("query_file"), F.col("first_line").alias("query_line"))
            .join(prim, QKEY, "left")
            .select(*QKEY, F.col("_best_mapq").isNotNull().alias("mapped"),
                    (F.col("_best_mapq") == 60).alias("mapq60")))


def mapping_rate(clean: DataFrame, hits: DataFrame) -> DataFrame:
    per = read_mapping(clean, hits)
    return (per.groupBy(F.col("query_file").alias("file")).agg(
        F.count(F.lit(1)).alias("n_reads"),
        F.count(F.when(F.col("mapped"), 1)).alias("n_mapped"),
        F.count(F.when(F.col("mapq60"), 1)).alias("n_mapq60"))
        .select("file", "n_reads", "n_mapped", (F.col("n_mapped") / F.col("n_reads")).alias("mapped_fraction"),
                "n_mapq60"))
