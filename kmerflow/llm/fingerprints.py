"""Document fingerprints: bottom-k sketches of five-word shingles.

A fingerprint holds the ``k`` smallest of a text's distinct shingle hashes as
text, 16 hexadecimal digits each, in rising order. Sketches of the parts of a
collection merge into the sketch of the whole, and two sketches estimate
resemblance, containment and the number of distinct shingles.

A text of fewer than five words is one shingle; a null text or one without
words has the empty sketch. Two empty sketches count as alike (1.0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kmerflow.config import stored

SHINGLE_WORDS = 5
SKETCH_SIZE = 128
HASHES = float(2 ** 64)
ORDER_BLOCK = 256
BLOCKS_TOGETHER = 1 << 16
#: Up to so many first ids (16 bytes each) are sent to all executors; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def _words(text: Column) -> Column:
    # Only A-Z: lower() would also change letters of other scripts.
    plain = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(plain, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def sketch(text: Column, k: int = SKETCH_SIZE) -> Column:
    """The ``k`` smallest distinct shingle hashes of a text, rising."""
    words = F.transform(_words(text), lambda w: F.xxhash64(w))

    def shingles(w: Column) -> Column:
        return F.when(F.size(w) == 0, F.array().cast("array<bigint>")).when(
            F.size(w) < SHINGLE_WORDS, F.array(F.xxhash64(F.lit(-1), w))).otherwise(
            F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS),
                        lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(SHINGLE_WORDS)])))

    # One-element transform: names the word array, so it is computed once.
    found = F.element_at(F.transform(F.array(words), shingles), 1)
    return F.slice(F.sort_array(F.array_distinct(found)), 1, k)


def merged(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of common shingles among all shingles of both texts."""
    both = merged(a, b, k)
    return F.when(F.size(both) == 0, F.lit(1.0)).otherwise(
        F.size(F.array_intersect(both, F.array_intersect(a, b))) / F.size(both))


def distinct_shingles(a: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    largest = (F.element_at(a, -1) + F.lit(float(2 ** 63)) + 1) / F.lit(HASHES)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / largest)


def containment(a: Column, b: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too."""
    common = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def merge_sketches(parts: DataFrame, by: list[str], sketch_col: str, k: int = SKETCH_SIZE) -> DataFrame:
    """One sketch for each group of ``by`` from the sketches of its parts.

    Hashes are ranked after duplicates are gone; each group keeps ``k``.
    """
    hashes = parts.select(*by, F.explode(sketch_col).alias("_h")).distinct()
    salted = Window.partitionBy(*by, "_salt").orderBy("_h")
    least = (hashes.withColumn("_salt", F.pmod(F.xxhash64("_h"), F.lit(64)))
             .withColumn("_rank", F.row_number().over(salted)).filter(F.col("_rank") <= k))
    return least.groupBy(*by).agg(F.slice(F.sort_array(F.collect_list("_h")), 1, k).alias(sketch_col))


def with_next(rows: DataFrame, id_col: str, carried: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row with the next larger id, the first after the last.

    Ids fall into blocks of ``ORDER_BLOCK`` neighbours. The next row is found
    within the block; a block's last row gets the first row of the next block
    that has any, which a small table of first ids names. Rows without an id
    have no next row.
    """
    block = F.floor(F.col(id_col) / ORDER_BLOCK)
    firsts = (rows.filter(F.col(id_col).isNotNull()).select(block.alias("_block"), F.col(id_col).alias("_first"))
              .groupBy("_block").agg(F.min("_first").alias("_first"))
              .withColumn("_far", F.floor(F.col("_block") / BLOCKS_TOGETHER)))
    far = firsts.groupBy("_far").agg(F.min("_first").alias("_far_first"))
    far = far.select("_far", F.coalesce(F.lead("_far_first").over(Window.orderBy("_far")),
                                        F.min("_far_first").over(Window.partitionBy())).alias("_far_next"))
    # For each block's first row: the block whose last row it follows.
    ahead = stored(firsts.join(far, "_far").select(
        F.coalesce(F.lead("_first").over(Window.partitionBy("_far").orderBy("_block")), "_far_next").alias(id_col),
        F.col("_block").alias("_for")), "first_ids")
    if ahead.count() <= BROADCAST_ROWS:
        ahead = F.broadcast(ahead)
    # Rows without an id get blocks of their own, spread by content.
    own = F.coalesce(block, F.xxhash64(*[F.col(c) for c in carried]))
    places = F.array(F.struct(own.alias("block"), F.lit(0).alias("lent")),
                     F.struct(F.col("_for").alias("block"), F.lit(1).alias("lent")))
    every = (rows.join(ahead, id_col, "left")
             .withColumn("_place", F.explode(F.filter(places, lambda p: p["block"].isNotNull())))
             .select(*rows.columns, F.col("_place.block").alias("_block"), F.col("_place.lent").alias("_lent"),
                     F.col(id_col).isNotNull().alias("_known")))
    window = Window.partitionBy("_block", "_known").orderBy("_lent", id_col)
    following = [F.when(F.col("_known"), F.lead(c).over(window)).alias(f"next_{c}") for c in carried]
    return every.select(*rows.columns, "_lent", *following).filter("_lent = 0").drop("_lent")
