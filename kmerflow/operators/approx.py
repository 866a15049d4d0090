"""Bounded-memory frequency estimates.

A count-min sketch of ``depth`` rows by ``width`` counters estimates how
often each value occurs: every value adds one to one counter per row (a
seeded hash picks the counter), and its estimate is the smallest of its
counters. Estimates never undercount, and with ``width = ceil(e / eps)`` and
``depth = ceil(ln(1 / delta))`` each exceeds the true count by at most
``eps * N`` with probability at least ``1 - delta``.

The sketch is built with a group-by over ``(row, counter)``, whose partial
aggregation keeps each task's state at ``depth * width`` counters; the
finished sketch has that fixed size whatever the data, so it is the small
side of the joins that read it back.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kmerflow.config import materialize


def sketch_shape(eps: float, delta: float) -> tuple[int, int]:
    return math.ceil(math.e / eps), math.ceil(math.log(1.0 / delta))


def _counter(col: str, row: int, width: int):
    return F.pmod(F.xxhash64(F.lit(row), F.col(col)), F.lit(width))


def count_min_sketch(values: DataFrame, col: str, eps: float, delta: float) -> DataFrame:
    """Sketch table ``(row, counter, count)`` of column ``col``."""
    width, depth = sketch_shape(eps, delta)
    cells = values.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("row"), _counter(col, r, width).alias("counter"))
        for r in range(depth)])).alias("c"))
    return cells.groupBy("c.row", "c.counter").agg(F.count(F.lit(1)).alias("count"))


def heavy_hashes(values: DataFrame, min_count: int, eps: float = 0.0005, delta: float = 0.01,
                 col: str = "hash") -> DataFrame:
    """Values whose sketch estimate is at least ``min_count``, with the estimate."""
    width, depth = sketch_shape(eps, delta)
    # Both are read once for each row of the sketch.
    values = materialize(values.select(col))
    sk = materialize(count_min_sketch(values, col, eps, delta))
    # Estimate every row map-side, then de-duplicate only the heavy candidates.
    est = values
    for r in range(depth):
        part = F.broadcast(sk.filter(F.col("row") == r)
                           .select(F.col("counter").alias(f"_k{r}"), F.col("count").alias(f"_c{r}")))
        est = est.withColumn(f"_k{r}", _counter(col, r, width)).join(part, f"_k{r}", "left")
    estimate = F.least(*[F.coalesce(F.col(f"_c{r}"), F.lit(0)) for r in range(depth)])
    return (est.select(F.col(col).alias("hash"), estimate.cast("long").alias("est_count"))
            .filter(F.col("est_count") >= min_count).distinct())
