"""Hits of finished runs: settle primaries anew, and order hits by their place.

Both work on many shards' hits at once. Settling needs a query's hits together
and in one order, which Spark's sort gives; the primaries found so far are kept
in a structure that is searched by place, so a name with very many hits takes
time in proportion to them. Ordering numbers all rows without a gap: rows are
dealt to pieces by ranges of their place, and the rows before each piece are
added up from one count for each piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kmerflow.config import stored
from kmerflow.functions.chaining import settle_primaries
from kmerflow.operators.mapping import group_starts, whole_groups

#: ``monotonically_increasing_id`` counts the rows of a task in these bits.
ROW_BITS = 33


def settle_hits(hits: DataFrame, query: list[str], tie_breakers: list[str], min_rows: int = 1 << 16) -> DataFrame:
    """Choose each query's primaries among all its hits and set ``is_primary``, ``mapq`` and ``second_score`` anew.

    Hits are visited by descending score (null last), then by ``tie_breakers``. The
    old flag and quality stay as ``given_primary`` and ``given_mapq``.
    """
    given = hits.withColumnsRenamed({"is_primary": "given_primary", "mapq": "given_mapq"}).drop("second_score")
    order = [*query, F.desc_nulls_last("score"), *tie_breakers]
    schema = T.StructType([*given.schema.fields, *T.StructType.fromDDL(
        "is_primary boolean, mapq int, second_score long").fields])

    def settled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, query, None, min_rows):
            score, anchors = (rows.column(c).combine_chunks().fill_null(0).to_numpy().astype(np.int64)
                              for c in ("score", "n_anchors"))
            primary, mapq, second = settle_primaries(
                np.cumsum(group_starts(rows, query, None)), score,
                *(rows.column(c).to_numpy() for c in ("query_start", "query_end")), anchors)
            rows = (rows.append_column("is_primary", pa.array(primary)).append_column("mapq", pa.array(mapq, pa.int32()))
                    .append_column("second_score", pa.array(second, mask=second < 0)))
            yield from rows.combine_chunks().to_batches()

    return given.repartition(*query).sortWithinPartitions(*order).mapInArrow(settled, schema)


def in_order(rows: DataFrame, order: list[str | Column]) -> DataFrame:
    """Add ``piece``, the number of the range that a row falls into, and ``row_no``, its 0-based place in all rows.

    ``order`` must tell all rows apart for ``row_no`` not to depend on the number of pieces.
    """
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("_at", F.monotonically_increasing_id()), "rows_in_order")
    piece = F.shiftright("_at", ROW_BITS).cast("int")
    counts = placed.groupBy(piece.alias("piece")).agg(F.count(F.lit(1)).alias("_n"))
    # One row for each piece.
    before = F.coalesce(F.sum("_n").over(Window.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = counts.select("piece", before.alias("_before"))
    row = F.col("_at").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return (placed.withColumn("piece", piece).join(counts, "piece")
            .withColumn("row_no", F.col("_before") + row).drop("_at", "_before"))
