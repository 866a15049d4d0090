"""Window minimizers of sequences as a distributed table.

The k-mer hashing and window selection run inside each task on Arrow
batches (see :mod:`kmerflow.functions.kmers`); Spark partitions the
sequences, so the work spreads over the cluster and no sequence is ever
materialized per base as rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kmerflow.config import K, W
from kmerflow.functions.kmers import PASS_LETTERS, check_params, minimizers_of_pieces

#: Positions of one tile. Python gets thousands of rows at a time, so they are short.
TILE = 1 << 11


def short_batches(batches: Iterable[pa.RecordBatch], column: str, most: int = PASS_LETTERS) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices with about ``most`` bytes of text in ``column``, or one longer text.

    Batches have a fixed number of rows, so what is made of a whole one grows with its texts.
    """
    for b in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(b.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < b.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield b.slice(start, stop - start)
            start = stop


def sequence_tiles(df: DataFrame, key_cols: list[str], seq_col: str, k: int, w: int, len_col: str, tile: int) -> DataFrame:
    """The key columns, length, first position ``_own`` and letters ``_piece`` of every tile.

    A tile decides on the ``tile`` positions from ``_own`` on, and has the letters of
    every window over them. Sequences without a whole window have none.
    """
    # One byte for each letter: a tile is cut out without a walk over the letters before it.
    letters = F.when(F.octet_length(seq_col) == F.length(seq_col), F.col(seq_col)).otherwise(
        F.regexp_replace(seq_col, r"[^\x00-\x7F]", "?")).cast("binary")

    def piece(text: Column, number: Column) -> Column:
        own = number * F.lit(tile)
        start = F.greatest(F.lit(0).cast("long"), own - (w - 1))
        return F.struct(F.length(text).cast("long").alias(len_col), own.alias("_own"), F.substring(
            text, (start + 1).cast("int"), (own + (tile + w + k - 2) - start).cast("int")).alias("_piece"))

    def pieces(text: Column) -> Column:
        last = F.floor((F.length(text) - 1) / F.lit(tile)).cast("long")
        return F.transform(F.sequence(F.lit(0).cast("long"), last), lambda number: piece(text, number))

    # As an element of an array, the text is converted once and not for each tile. All that is
    # taken from it stands in the tile, so that no row carries the whole text along.
    tiles = F.transform(F.array(letters), pieces)[0]
    return (df.filter(F.length(seq_col) >= k + w - 1).select(*key_cols, F.explode(tiles).alias("_tile"))
            .select(*key_cols, f"_tile.{len_col}", "_tile._own", "_tile._piece"))


def minimizers(df: DataFrame, key_cols: list[str], seq_col: str = "seq", k: int = K,
               w: int = W, len_col: str = "seq_len", tile_rows: int | None = None) -> DataFrame:
    """One row per kept (sequence, pos): the key columns, length, pos, hash, rev.

    Sequences are cut into tiles first, so Python never holds a whole long one. With
    ``tile_rows`` set, the tiles have that many positions and are shuffled, so one
    long sequence (a chromosome) is spread over many tasks.
    """
    check_params(k, w)
    tile = tile_rows or TILE
    tiles = sequence_tiles(df, key_cols, seq_col, k, w, len_col, tile)
    schema = T.StructType([f for f in tiles.schema.fields if f.name in key_cols] + [
        T.StructField(len_col, T.LongType(), False), T.StructField("pos", T.LongType(), False),
        T.StructField("hash", T.LongType(), False), T.StructField("rev", T.IntegerType(), False)])
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in short_batches(batches, "_piece"):
            pieces = b.column("_piece").to_pylist()
            sizes = np.array([len(p) for p in pieces], dtype=np.int64)
            own = b.column("_own").to_numpy().astype(np.int64)
            start = np.maximum(0, own - (w - 1))
            at, offset, hashes, rev = minimizers_of_pieces(
                np.frombuffer(b"".join(pieces), dtype=np.uint8), np.cumsum(sizes) - sizes, sizes, own - start,
                own - start + tile, k, w)
            if at.size:
                cols = [b.column(c).take(pa.array(at)) for c in (*key_cols, len_col)]
                cols += [pa.array(start[at] + offset), pa.array(hashes), pa.array(rev.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(cols, schema=arrow_schema)

    return (tiles.repartition(*key_cols, "_own") if tile_rows else tiles).mapInArrow(run, schema)


def _arrow_type(t):
    if isinstance(t, T.StringType):
        return pa.string()
    if isinstance(t, T.LongType):
        return pa.int64()
    if isinstance(t, T.IntegerType):
        return pa.int32()
    raise TypeError(f"unsupported key type {t}")
