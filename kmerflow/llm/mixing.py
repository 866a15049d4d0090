"""Mix sources to target weights by systematic sampling.

Every source gets a target number of words. A source's documents are laid out
in a line, each as long as its expected number of copies (target over size),
and the line is cut at every integer after one random offset per source: a
document is taken once for each cut inside it. Documents of similar size lie
next to each other, so the words taken come close to the target.

The running sum is computed in two levels. Rows are grouped by source, size
class and a hash of the id, so even a source with a third of all documents is
spread over many groups; the groups' totals give each group its start.

Null texts count as no words; a null source is a source of its own, ordered
last. Repeated rows count as separate documents. An empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEAT = 2.0
SALTS = 64
SIZE_CLASSES_PER_DOUBLING = 8


def word_count(text: str) -> Column:
    """Number of runs of non-white-space characters; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights=SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE,
                   max_repeat: float = MAX_REPEAT) -> DataFrame:
    """Add ``target`` to a table with one row ``(source, source_size)`` for each source.

    Sources in code point order weigh ``weights`` in turn and share
    ``total_share`` of all sizes. A target stops at ``max_repeat`` times its
    source's size and the excess goes to the others by weight. That equals one
    common level: sorted by size over weight, the first sources take their
    maximum and the rest take ``level * weight``, where the level is the
    largest of "words left over weight left" along the order.
    """
    if max_repeat < total_share:
        raise ValueError("max_repeat must be at least total_share")
    in_order = Window.orderBy(F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    by_room = Window.orderBy(F.col("_most") / F.col("_weight"), "_place")
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (sources
            .withColumn("_place", F.row_number().over(in_order))
            .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                ((F.col("_place") - 1) % len(weights) + 1).cast("int")))
            .withColumn("_most", F.col("source_size") * F.lit(float(max_repeat)))
            .withColumn("_left", F.sum("source_size").over(everything) * total_share
                        - F.coalesce(F.sum("_most").over(before), F.lit(0.0)))
            .withColumn("_level", F.col("_left") / F.sum("_weight").over(after))
            .withColumn("target", F.least("_most", F.col("_weight") * F.max("_level").over(everything)))
            .select("source", "source_size", "target"))


def mix_to_targets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   source_col: str = "source", size_col: str | None = None, seed: int = 7,
                   weights=SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE, max_repeat: float = MAX_REPEAT) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns ``row`` (a struct of all input columns), ``size``, ``source_size``,
    ``target`` and ``copies``. The same rows and seed give the same copies.
    With ``size_col``, sizes come from that column and no text is read.
    """
    size_class = F.floor(F.log2(F.col("size") + 1) * SIZE_CLASSES_PER_DOUBLING).cast("int")
    key = F.xxhash64(F.lit(seed), F.col(f"row.`{id_col}`"))
    placed = (docs.select(F.struct("*").alias("row"), F.col(f"`{source_col}`").alias("source"),
                          (F.col(f"`{size_col}`") if size_col else word_count(f"`{text_col}`")).alias("size"))
              # Null sources group together here, but would not join.
              .withColumn("_source", F.to_json(F.struct("source")))
              .withColumn("_class", size_class)
              .withColumn("_key", key)
              .withColumn("_salt", F.pmod("_key", F.lit(SALTS)).cast("int"))
              .repartition("_source", "_class", "_salt"))
    group = ["_source", "_class", "_salt"]
    groups = placed.groupBy(*group).agg(F.first("source").alias("source"), F.count(F.lit(1)).alias("_n"),
                                        F.sum("size").alias("_words"))
    targets = source_targets(groups.groupBy("_source").agg(
        F.first("source").alias("source"), F.sum("_words").alias("source_size")).drop("_source"), weights,
        total_share, max_repeat).withColumn("_source", F.to_json(F.struct("source"))).drop("source")
    earlier = (Window.partitionBy("_source").orderBy("_class", "_salt")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (groups.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
              .drop("source", "_n", "_words").join(targets, "_source"))
    # A multiple of 2^-20, so that sums with whole numbers are exact.
    offset = F.pmod(F.xxhash64(F.lit(seed), F.lit("offset"), F.col("_source")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    within = Window.partitionBy(*group).orderBy("size", "_key")
    per_doc = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    place = F.col("_before") + F.row_number().over(within)
    return (placed.join(starts, group)
            .withColumn("_place", place).withColumn("_share", per_doc).withColumn("_offset", offset)
            .withColumn("copies", F.floor(F.col("_place") * F.col("_share") + F.col("_offset"))
                        - F.floor((F.col("_place") - 1) * F.col("_share") + F.col("_offset")))
            .select("row", "size", "source_size", "target", "copies"))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns."""
    taken = mix_to_targets(docs, **settings).filter("copies > 0")
    return (taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))
