"""Jobs that compare reads beyond plain mapping: overlaps between long reads, and places for reads from repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kmerflow.config import K, MAX_OCC, W, stored
from kmerflow.operators import mapping as mp
from kmerflow.operators.index import TID_SHIFT, filter_repeats
from kmerflow.operators.sketch import minimizers
from kmerflow.plans.common import assembly, clean_queries
from kmerflow.plans.mapping import unmapped_records

OVERLAP_COLUMNS = ["query_file", "query_line", "query_len", "target_file", "target_line", "target_len", "strand",
                   "query_start", "query_end", "target_start", "target_end", "n_match", "block_len", "n_anchors", "score"]
RARE_STRETCH = 20


def read_overlaps(reads: DataFrame, k: int = K, w: int = W, max_occ: int = MAX_OCC, **chaining) -> DataFrame:
    """Chains between all pairs of records ``file, first_line, seq``, each pair compared once.

    The read that comes first by ``(file, first_line)`` is the query. Hashes that occur
    over ``max_occ`` times in the reads are left out, which bounds the pairs of any hash.
    """
    # One row for each file; their order makes the order of the numbers that stand for reads.
    files = reads.select("file").distinct().withColumn("_no", F.row_number().over(Window.orderBy("file")) - 1)
    numbered = reads.join(files, "file").select((F.col("_no") * F.lit(TID_SHIFT) + F.col("first_line")).alias("tid"), "seq")
    seeds = filter_repeats(stored(minimizers(numbered, ["tid"], k=k, w=w), "read_seeds"), max_occ)
    seeds = stored(seeds, "rarer_read_seeds")
    # Targets are known by their number alone until their names are added.
    as_index = seeds.select("hash", "tid", "pos", "rev", F.lit(0).alias("shard_id"), F.lit("").alias("target_file"),
                            F.lit(0).alias("target_line"))
    as_query = seeds.select(F.lit(0).cast("long").alias("query_no"), F.col("tid").alias("query_line"),
                            F.col("seq_len").alias("query_len"), "hash", "pos", "rev")
    anchors = mp.seed_anchors(as_query, as_index, k).filter("query_line < tid")
    chains = mp.chain_and_select(anchors, k, None, **chaining).withColumnRenamed("query_line", "query_id")
    lengths = numbered.select(F.col("tid"), F.length("seq").cast("long").alias("target_len"))

    def named(df: DataFrame, number: str, side: str) -> DataFrame:
        number_of = F.expr(f"{number} div {TID_SHIFT}L")
        return (df.withColumn("_no", number_of).join(files.withColumnRenamed("file", f"{side}_file"), "_no")
                .withColumn(f"{side}_line", F.col(number) % F.lit(TID_SHIFT)).drop("_no"))

    return named(named(chains.join(lengths, "tid"), "query_id", "query"), "tid", "target").select(*OVERLAP_COLUMNS)


def overlap_long_reads(spark: SparkSession, tables_dir: str, min_len: int = 1000) -> DataFrame:
    """Overlaps between all clean reads of ``min_len`` letters or more, the first step of an assembly without a reference."""
    clean = clean_queries(spark, tables_dir).select("file", "first_line", "seq").filter(F.length("seq") >= min_len)
    return read_overlaps(stored(clean, "long_reads"))


def rarest_seeds(seeds: DataFrame, counts: DataFrame, most: int, stretch: int = RARE_STRETCH) -> DataFrame:
    """Of each query's ``stretch`` positions, the seed whose hash has the fewest rows in ``counts``, if ``most`` at most.

    Ties go to the smallest position. A minimum of structs is summed up before the shuffle.
    """
    eligible = seeds.join(counts.filter(F.col("n_rows") <= most).hint("shuffle_hash"), "hash")
    rest = [c for c in seeds.columns if c not in (*mp.QUERY_KEY, "pos")]
    return (eligible.groupBy(*mp.QUERY_KEY, F.expr(f"pos div {stretch}").alias("_stretch"))
            .agg(F.min(F.struct("n_rows", "pos", *rest)).alias("_rarest"))
            .select(*mp.QUERY_KEY, "_rarest.pos", *[f"_rarest.{c}" for c in rest]))


def rescue_repeat_reads(spark: SparkSession, tables_dir: str, most: int = 1000) -> DataFrame:
    """A place for reads that the repeat filter leaves unmapped, by their rarest seeds on the unfiltered index."""
    _, raw, _ = assembly(spark, tables_dir, store=True)
    lost = unmapped_records(spark, tables_dir).filter("reason <> 'short'").select("file", "first_line", "seq")
    counts = raw.groupBy("hash").agg(F.count(F.lit(1)).alias("n_rows"))
    seeds = rarest_seeds(stored(mp.query_minimizers(stored(lost, "unmapped_reads"), K, W), "unmapped_seeds"), counts, most)
    # No seed has a more frequent hash, and the rows of one would all meet in one task.
    chains = mp.chain_and_select(mp.seed_anchors(seeds, filter_repeats(raw, most), K), K, None)
    places = raw.select("tid", "target_file", "target_line").distinct()
    # The first chain in the order in which primaries are chosen.
    order = [(-F.col("score")).alias("_s"), "tid", "strand", "target_start", "query_start", "target_end", "query_end"]
    rest = ["query_len", "shard_id", "n_match", "block_len", "n_anchors", "score"]
    by_score = chains.groupBy(*mp.QUERY_KEY, "score").agg(
        F.count(F.lit(1)).alias("n_places"), F.min(F.struct(*order, *[F.col(c).alias(f"_{c}") for c in rest])).alias("_first"))
    best = by_score.groupBy(*mp.QUERY_KEY).agg(F.max_by(F.struct("_first", "n_places"), "score").alias("b"))
    return (best.select(*mp.QUERY_KEY, "b._first.*", "b.n_places").join(places, "tid")
            .select(*mp.QUERY_KEY, F.col("_query_len").alias("query_len"), "query_start", "query_end", "strand",
                    F.col("_shard_id").alias("shard_id"), "target_file", "target_line", "target_start", "target_end",
                    F.col("_n_match").alias("n_match"), F.col("_block_len").alias("block_len"),
                    F.col("_n_anchors").alias("n_anchors"), F.col("_score").alias("score"), "n_places"))
