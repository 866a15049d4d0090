"""Seed-and-chain mapping of query sequences against a minimizer index.

    query minimizers --join on hash--> anchors --group by query and target--> chains
    chains --group by query, primary selection--> hits --names--> typed hits

The join is an equi-join on hash. The repeat filter caps every hash at
``max_occ`` index rows, so each query minimizer meets a bounded number of
index rows; a hash that is frequent among the queries is spread by adaptive
skew-join splitting. Anchors are then chained per query, target and strand, so
a contig as query is spread over tasks by its targets, and a task holds one run
of anchors without a large gap at a time. Primaries are selected in a second
step from the far fewer chains. A table that numbers the query files can replace
their names in these shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kmerflow.config import K, materialize
from kmerflow.functions.chaining import chain_groups, select_primary
from kmerflow.functions.text import cut_name

CHAIN_DEFAULTS = dict(max_gap=5000, lookback=50, min_anchors=3, min_score=40)

QUERY_KEY = ["query_file", "query_line"]
HIT_KEY = ["query_file", "query_line", "target_file", "target_line", "strand",
           "query_start", "query_end", "target_start", "target_end"]
HIT_COLUMNS = ["query_file", "query_line", "query_name", "query_len", "query_start", "query_end",
               "strand", "target_file", "target_line", "target_name", "target_len",
               "target_start", "target_end", "n_match", "block_len", "mapq", "is_primary",
               "n_anchors", "score", "second_score", "shard_id"]


NUMBERED_KEY = ["query_no", "query_line"]


def file_numbers(files: DataFrame) -> DataFrame:
    """``(file, query_no)``: a number for each distinct file, fixed once for all uses."""
    return materialize(files.select("file").distinct().withColumn("query_no", F.monotonically_increasing_id()))


def _query_key(df: DataFrame) -> list[str]:
    return NUMBERED_KEY if "query_no" in df.columns else QUERY_KEY


def _numbered(clean: DataFrame, files: DataFrame) -> DataFrame:
    # One row for each file, so the reads stay where they are.
    return clean.join(F.broadcast(files), "file").withColumn("query_line", F.col("first_line"))


def with_query_files(numbered: DataFrame, files: DataFrame) -> DataFrame:
    """Put the file's name in place of ``query_no``."""
    return numbered.join(F.broadcast(files.withColumnRenamed("file", "query_file")), "query_no").drop("query_no")


def query_minimizers(clean: DataFrame, k: int = K, w: int = 10, files: DataFrame | None = None) -> DataFrame:
    """Minimizers of clean query records keyed by (query_file, query_line),
    or by (query_no, query_line) when a table of file numbers is given."""
    from kmerflow.operators.sketch import minimizers
    if files is not None:
        return minimizers(_numbered(clean, files).select(*NUMBERED_KEY, "seq"), NUMBERED_KEY, k=k, w=w,
                          len_col="query_len")
    q = clean.select(F.col("file").alias("query_file"), F.col("first_line").alias("query_line"), "seq")
    return minimizers(q, QUERY_KEY, k=k, w=w, len_col="query_len")


def seed_anchors(qmin: DataFrame, index: DataFrame, k: int = K) -> DataFrame:
    """Pairs of a query minimizer and an index row with equal hash.

    No hash may have many index rows. These go into a hash table, so that very
    many equal query minimizers pass by it and are never sorted together.
    """
    key = _query_key(qmin)
    q = qmin.select(*key, "query_len", "hash",
                    F.col("pos").alias("_qpos"), F.col("rev").alias("_qrev"))
    t = index.select("hash", "shard_id", "target_file", "target_line", "tid",
                     F.col("pos").alias("x"), F.col("rev").alias("_trev"))
    plus = F.col("_qrev") == F.col("_trev")
    return (q.join(t.hint("shuffle_hash"), "hash")
            .select(*key, "query_len", "shard_id", "target_file",
                    "target_line", "tid",
                    F.when(plus, F.lit("+")).otherwise(F.lit("-")).alias("strand"),
                    "x",
                    F.when(plus, F.col("_qpos"))
                    .otherwise(F.col("query_len") - F.col("_qpos") - k).alias("y")))


def gap_runs(anchors: DataFrame, max_gap: int = CHAIN_DEFAULTS["max_gap"]) -> DataFrame:
    """Per query, target and strand: anchors, runs that no gap over ``max_gap`` splits, and the largest run.

    Targets of numbered queries are named by their ``tid`` alone.
    """
    target = ["tid"] if "query_no" in anchors.columns else ["target_file", "target_line"]
    group = [*_query_key(anchors), *target, "strand"]
    in_order = Window.partitionBy(*group).orderBy("x")
    # Anchors at one place count together, which shortens the scan.
    places = anchors.groupBy(*group, "x").agg(F.count(F.lit(1)).alias("_n"))
    splits = (F.col("x") - F.lag("x").over(in_order) > max_gap).cast("int")
    runs = (places.withColumn("_split", F.coalesce(splits, F.lit(0)))
            .withColumn("_run", F.sum("_split").over(in_order))
            .groupBy(*group, "_run").agg(F.sum("_n").alias("_n")))
    return runs.groupBy(*group).agg(F.sum("_n").alias("n_anchors"), F.count(F.lit(1)).alias("n_runs"),
                                    F.max("_n").alias("max_run_anchors"))


def linked_blocks(primaries: DataFrame) -> DataFrame:
    """Number each query's primary hits along the query and compare each with the one before it.

    ``link`` is ``first``, ``other_target``, ``inverted``, ``colinear`` or ``moved``.
    """
    along = Window.partitionBy(*QUERY_KEY).orderBy("query_start", "query_end", "target_file", "target_line",
                                                   "target_start", "target_end", "strand")
    before = {c: F.lag(c).over(along) for c in ("target_file", "target_line", "strand", "target_start")}
    forward = F.col("target_start") >= before["target_start"]
    backward = F.col("target_start") <= before["target_start"]
    link = (F.when(before["strand"].isNull(), "first")
            .when((F.col("target_file") != before["target_file"]) | (F.col("target_line") != before["target_line"]),
                  "other_target")
            .when(F.col("strand") != before["strand"], "inverted")
            .when(F.when(F.col("strand") == "+", forward).otherwise(backward), "colinear").otherwise("moved"))
    return primaries.withColumn("block_no", F.row_number().over(along) - 1).withColumn("link", link)


def group_starts(rows: pa.Table, columns: list[str], max_gap: int | None) -> np.ndarray:
    """Whether a row differs from the one before in ``columns`` or lies over ``max_gap`` behind it."""
    new = np.ones(rows.num_rows, dtype=bool)
    new[1:] = False
    for c in columns:
        v = rows.column(c).combine_chunks()
        new[1:] |= pc.not_equal(v[1:], v[:-1]).to_numpy(zero_copy_only=False)
    if max_gap is not None:
        new[1:] |= np.diff(rows.column("x").to_numpy()) > max_gap
    return new


def whole_groups(batches: Iterator[pa.RecordBatch], columns: list[str], max_gap: int | None = None,
                 min_rows: int = 1 << 16) -> Iterator[pa.Table]:
    """Join sorted batches into tables of about ``min_rows`` rows that never cut a group.

    A group ends where ``columns`` change or, with ``max_gap``, where ``x`` jumps further.
    """
    waiting, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        size += batch.num_rows
        if size >= min_rows:
            last = [w.slice(w.num_rows - 1) for w in waiting[-1:]]
            starts = np.flatnonzero(group_starts(pa.Table.from_batches([*last, batch]), columns, max_gap))
            cut = int(starts[-1]) - len(last)
            if cut > 0 or (cut == 0 and waiting):
                yield pa.Table.from_batches([*waiting, batch.slice(0, cut)])
                waiting, batch = [], batch.slice(cut)
                size = batch.num_rows
        waiting.append(batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


_CHAIN_FIELDS = ("query_len long, tid long, shard_id int, strand string, query_start long, query_end long, "
                 "target_start long, target_end long, n_match long, block_len long, n_anchors int, score long")
_PRIMARY_FIELDS = "is_primary boolean, mapq int, second_score long"


def _ints(rows: pa.Table, column: str) -> np.ndarray:
    return rows.column(column).to_numpy().astype(np.int64)


def _chain(key: list[str], k: int, params: dict, min_rows: int = 1 << 16):
    """Chains of anchors that arrive sorted by query, target, strand and ``x``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, [*key, "tid", "strand"], params["max_gap"], min_rows):
            # Most anchors of a large assembly are chance matches, alone on their target.
            starts = np.flatnonzero(group_starts(rows, [*key, "tid", "strand"], params["max_gap"]))
            sizes = np.diff(np.append(starts, rows.num_rows))
            rows = rows.filter(pa.array(np.repeat(sizes >= params["min_anchors"], sizes))).combine_chunks()
            if not rows.num_rows:
                continue
            new_query = group_starts(rows, key, None)
            found = chain_groups(np.cumsum(new_query) - 1, *(_ints(rows, c) for c in ("tid", "shard_id", "strand", "x", "y")),
                                 k=k, **params)
            if not found["row"].size:
                continue
            at = np.flatnonzero(new_query)[found["row"]]
            query_len, minus = _ints(rows, "query_len")[at], found["strand"] == 1
            a, e = found["y0"], found["y1"] + k
            query = np.where(minus, query_len - e, a), np.where(minus, query_len - a, e)
            target = found["x0"], found["x1"] + k
            columns = {c: rows.column(c).take(pa.array(at)).combine_chunks() for c in key} | {
                "query_len": query_len, "tid": found["tid"], "shard_id": found["shard"].astype(np.int32),
                "strand": np.where(minus, "-", "+"), "query_start": query[0], "query_end": query[1],
                "target_start": target[0], "target_end": target[1], "n_match": found["n_match"],
                "block_len": np.maximum(target[1] - target[0], query[1] - query[0]),
                "n_anchors": found["n_anchors"].astype(np.int32), "score": found["score"]}
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))
    return run


def _mark_primaries(group: list[str], min_rows: int = 1 << 16):
    """Add primary flag, mapq and second score to chains that arrive sorted by ``group``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, group, None, min_rows):
            minus = pc.equal(rows.column("strand"), "-").to_numpy().astype(np.int64)
            primary, mapq, second = select_primary(
                np.cumsum(group_starts(rows, group, None)), _ints(rows, "score"), _ints(rows, "tid"), minus,
                *(_ints(rows, c) for c in ("target_start", "query_start", "target_end", "query_end", "n_anchors")))
            marked = (rows.append_column("is_primary", pa.array(primary))
                      .append_column("mapq", pa.array(mapq.astype(np.int32)))
                      .append_column("second_score", pa.array(second, mask=second < 0)))
            yield from marked.combine_chunks().to_batches()
    return run


def chain_and_select(anchors: DataFrame, k: int = K, scope: str | None = "global",
                     **params) -> DataFrame:
    """Chains of anchors per (query, target, strand), with primaries per query
    (``scope='global'``) or per (query, shard) (``scope='shard'``); ``scope=None``
    returns bare chains without the primary columns.
    """
    if scope not in (None, "global", "shard"):
        raise ValueError(f"unknown scope {scope!r}")
    key = _query_key(anchors)
    run = [*key, "tid", "strand"]
    sorted_anchors = (anchors.select(*key, "query_len", "tid", "shard_id",
                                     F.when(F.col("strand") == "+", 0).otherwise(1).alias("strand"), "x", "y")
                      .repartition(*run).sortWithinPartitions(*run, "x"))
    fields = T.StructType([sorted_anchors.schema[c] for c in key] + T.StructType.fromDDL(_CHAIN_FIELDS).fields)
    chains = sorted_anchors.mapInArrow(_chain(key, k, {**CHAIN_DEFAULTS, **params}), fields)
    if scope is None:
        return chains
    group = key if scope == "global" else [*key, "shard_id"]
    marked = T.StructType(fields.fields + T.StructType.fromDDL(_PRIMARY_FIELDS).fields)
    return chains.repartition(*group).sortWithinPartitions(*group).mapInArrow(_mark_primaries(group), marked)


def name_hits(chains: DataFrame, catalog_tid: DataFrame, clean: DataFrame,
              files: DataFrame | None = None) -> DataFrame:
    """Attach target and query keys, names (cut at whitespace) and lengths."""
    tg = catalog_tid.select("tid", "target_file", "target_line",
                            cut_name(F.col("target_name")).alias("target_name"), "target_len")
    if files is not None:
        qn = _numbered(clean, files).select(*NUMBERED_KEY, F.col("file").alias("query_file"),
                                            cut_name(F.col("name")).alias("query_name"))
        return chains.join(tg, "tid").join(qn, NUMBERED_KEY).select(*HIT_COLUMNS)
    qn = clean.select(F.col("file").alias("query_file"), F.col("first_line").alias("query_line"),
                      cut_name(F.col("name")).alias("query_name"))
    return chains.join(tg, "tid").join(qn, QUERY_KEY).select(*HIT_COLUMNS)


def map_reads(clean: DataFrame, tg: DataFrame, index: DataFrame, k: int = K, w: int = 10,
              scope: str = "global", files: DataFrame | None = None, records: DataFrame | None = None,
              **params) -> DataFrame:
    """Typed hits of clean query records against a filtered index. With a table
    of ``file_numbers``, queries travel without their files' names.

    Only clean records have hits, so names may come from ``records``, the table that
    ``clean`` was chosen from: telling clean ones apart again moves their whole text.
    """
    anchors = seed_anchors(query_minimizers(clean, k, w, files), index, k)
    chains = chain_and_select(anchors, k, scope, **params)
    return name_hits(chains, tg, clean if records is None else records, files)
