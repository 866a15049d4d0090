"""Put records into shards in random order by a two-pass external shuffle.

Pass one scatters the records uniformly over buckets that fit in memory,
by a seeded hash of their id. Pass two puts each bucket into random order
(Fisher-Yates, Spark's ``shuffle``). Bucket after bucket, this numbers all
records; number ``p`` of ``n`` shards goes to shard ``p mod n`` at slot
``p div n``, so the shards' row counts differ by at most one and slots have no gaps.

Copies of a text have ids of their own and are scattered like any records.
Null texts have no bytes; null ids are scattered by their text. An empty
table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 24
BUCKET_BYTES = 16 << 20


def shuffle_into_shards(records: DataFrame, id_col: str = "doc_id", size_col: str | Column = "size",
                        shards: int = SHARDS, seed: int = 7, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Number ``records`` at random: ``row`` (a struct of all columns), ``shard`` and ``slot``.

    ``size_col`` names or computes each record's bytes in the shard; buckets hold
    about ``bucket_bytes`` of them.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    size = F.col(f"`{size_col}`") if isinstance(size_col, str) else size_col
    total = records.agg(F.sum(size).alias("b")).first()["b"] or 0
    buckets = int(total) // bucket_bytes + 1
    others = [F.col(f"`{c}`") for c in records.columns if c != id_col]
    key = F.when(F.col(f"`{id_col}`").isNull(), F.xxhash64(F.lit(seed), *others)).otherwise(
        F.xxhash64(F.lit(seed), F.col(f"`{id_col}`")))
    scattered = records.select(key.alias("_key"), F.pmod(key, F.lit(buckets)).cast("long").alias("_bucket"),
                               F.struct("*").alias("row"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (scattered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
              .select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    # Neighbouring buckets share a task, so that tasks hold the numbers in order and can write shards at once.
    # Sorted first, so that a bucket built again after a lost executor gets the same order.
    filled = (scattered.repartitionByRange("_bucket").groupBy("_bucket")
              .agg(F.sort_array(F.collect_list(F.struct("_key", "row"))).alias("_rows"))
              .join(F.broadcast(starts), "_bucket").sortWithinPartitions("_bucket"))
    number = F.col("_start") + F.col("_at")
    return (filled.select("_start", F.posexplode(F.shuffle("_rows", seed)).alias("_at", "_record"))
            .select("_record.row", F.pmod(number, F.lit(shards)).cast("int").alias("shard"),
                    F.floor(number / shards).cast("long").alias("slot")))


def write_shards(numbered: DataFrame, path: str) -> DataFrame:
    """Write the result of ``shuffle_into_shards`` below ``path`` and read it again.

    Each shard has a folder, with records in slot order and files in order by
    name. The result has the columns of ``numbered``.
    """
    numbered.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return numbered.sparkSession.read.schema(numbered.schema).parquet(path).select(numbered.columns)
