"""Find near-duplicate documents by b-bit MinHash.

A text's set is its distinct five-word shingles. Texts are linked if their
sets share at least 75% of all their shingles, and linked texts form a group.

1. One pass hashes every text to its set's size and hash, band keys over full
   minima, and a signature of the minima's two lowest bits.
2. Texts with equal sets become one class, so thousands of copies cost one row.
3. Classes that share a band key are candidates. In such a bucket, signatures
   estimate similarity by bit counts, corrected for chance agreement, and
   every pair that could reach the limit is checked on its full sets. Only
   links that join a text to the part already found leave the task, so a
   bucket of n texts gives fewer than n links. Large buckets are cut into
   blocks that all hold the bucket's first text too. What a block connects
   with that text is settled; only the rest is compared with other blocks, in
   a task for each pair of them. So a group of near copies costs rows in
   proportion to its size.
4. Groups are the connected components of these links.

32 bands of 4 minima miss a pair at exactly 75% with a chance of about 5 in a
million. Texts without words, null texts and rows without an id are linked
with nothing and kept. Repeated rows share their id and their group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kmerflow.config import materialize
from kmerflow.llm.text_arrays import mixed, shingle_sets, small_batches
from kmerflow.operators.components import connected_components

SHINGLE_WORDS = 5
MIN_PERCENT = 75
BANDS = 32
BAND_ROWS = 4
LOW_BITS = 2
BLOCK = 4096
#: A block's shingles take eight bytes each in a task.
BLOCK_SHINGLES = 1 << 22
#: How far an estimate may lie below the limit: five standard deviations of 128 minima.
ESTIMATE_MARGIN = 0.23

_MINIMA = BANDS * BAND_ROWS
_rng = np.random.default_rng(20)
_FLIPS = _rng.integers(0, 1 << 32, _MINIMA, dtype=np.uint32)[:, None]
_FACTORS = (_rng.integers(0, 1 << 32, _MINIMA, dtype=np.uint32) | np.uint32(1))[:, None]
_BAND_SEEDS = _rng.integers(0, 1 << 63, BANDS, dtype=np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set's shingles."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(_MINIMA, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 1024):
        np.minimum(least, ((low[i:i + 1024] ^ _FLIPS) * _FACTORS).min(axis=1), out=least)
    return least


def band_keys(least: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of minima."""
    h = _BAND_SEEDS.copy()
    for column in least.reshape(BANDS, BAND_ROWS).T:
        h = mixed(h + column)
    return h


def packed_low_bits(least: np.ndarray) -> bytes:
    """The lowest bits of all minima, one bit plane after the other."""
    # Products carry little into their lowest bits, so these come from a mixed copy.
    low = mixed(least.astype(np.uint64))
    return b"".join(np.packbits((low >> np.uint64(i) & np.uint64(1)).astype(np.uint8)).tobytes()
                    for i in range(LOW_BITS))


def estimated_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity of one signature to each of many, from packed 64-bit words ``(plane, word)``."""
    differ = np.bitwise_or.reduce(many ^ one, axis=1)
    agree = 1.0 - np.bitwise_count(differ).sum(axis=1) / _MINIMA
    chance = 0.5 ** LOW_BITS
    return (agree - chance) / (1.0 - chance)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sums, keys, signatures = [], [], [], []
        for shingles in shingle_sets(batch.column(1), SHINGLE_WORDS):
            least = minima(shingles)
            sizes.append(len(shingles))
            sums.append((int(shingles.sum()) & (2 ** 64 - 1), int(np.bitwise_xor.reduce(mixed(shingles))) if len(shingles) else 0))
            keys.append(band_keys(least).view(np.int64))
            signatures.append(packed_low_bits(least))
        two = np.array(sums, np.uint64).reshape(-1, 2).view(np.int64)
        flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(two[:, 0]), pa.array(two[:, 1]),
             pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, BANDS, dtype=np.int32), flat),
             pa.array(signatures, pa.binary())],
            names=["id", "n_shingles", "sum", "xor", "bands", "signature"])


def linked_members(sets: list[np.ndarray], signatures: np.ndarray, percent: int = MIN_PERCENT) -> list[tuple[int, int, int]]:
    """Links ``(member, earlier member, first member)`` that connect exactly what all links of a bucket connect.

    The last number is the first member of all that are connected with the two.
    """
    links, rest = [], np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    while len(rest) > 1:
        first = int(rest[0])
        reached, rest = [first], rest[1:]
        while reached and len(rest):
            x = reached.pop()
            likely = rest[(estimated_similarity(signatures[x], signatures[rest]) >= percent / 100 - ESTIMATE_MARGIN)
                          & (100 * np.minimum(sizes[x], sizes[rest]) >= percent * np.maximum(sizes[x], sizes[rest]))]
            if not len(likely):
                continue
            theirs = np.concatenate([sets[i] for i in likely])
            at = np.minimum(np.searchsorted(sets[x], theirs), sizes[x] - 1)
            firsts = np.concatenate(([0], np.cumsum(sizes[likely])[:-1]))
            common = np.add.reduceat((sets[x][at] == theirs).astype(np.int64), firsts)
            near = likely[100 * common >= percent * (sizes[x] + sizes[likely] - common)]
            links += [(int(i), x, first) for i in near]
            reached += near.tolist()
            rest = np.setdiff1d(rest, near, assume_unique=True)
    return links


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by bucket and id; a bucket cut by a batch's end waits for the next batch."""
    def settled(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        buckets, ids = rows["bucket"].to_numpy(), rows["id"].to_numpy()
        text = rows["text"].chunk(0) if rows.num_rows else pa.array([], pa.string())
        sets = list(shingle_sets(text, SHINGLE_WORDS))
        packed = np.frombuffer(b"".join(rows["signature"].to_pylist()), np.uint64).reshape(len(ids), LOW_BITS, -1)
        cuts = np.flatnonzero(np.diff(buckets, prepend=buckets[:1] - 1, append=buckets[-1:] + 1)) if len(ids) else []
        links = [(ids[a + i], ids[a + j], ids[a + first]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)
                 for i, j, first in linked_members(sets[a:b], packed[a:b])]
        columns = np.array(links, np.int64).reshape(-1, 3).T
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["src", "dst", "first"])

    waiting = None
    for batch in small_batches(batches):
        rows = pa.Table.from_batches([batch])
        rows = rows if waiting is None else pa.concat_tables([waiting, rows])
        buckets = rows["bucket"].to_numpy()
        if not len(buckets):
            continue
        last = int(np.searchsorted(buckets, buckets[-1]))
        waiting = rows.slice(last)
        if last:
            yield settled(rows.slice(0, last))
    if waiting is not None:
        yield settled(waiting)


def _blocks(members: Column | str, shingles: Column | str) -> Column:
    """How many blocks some members of a bucket take: none without members, at most one each."""
    n = F.col(members) if isinstance(members, str) else members
    size = F.col(shingles) if isinstance(shingles, str) else shingles
    return F.least(n, F.ceil(F.greatest(n / BLOCK, size / BLOCK_SHINGLES))).cast("int")


def _linked(texts: DataFrame, signatures: DataFrame, filled: DataFrame) -> DataFrame:
    """``src, dst, first``: links within each ``bucket`` of ``id``."""
    rows = (texts.filter("id IS NOT NULL").join(filled.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
            .join(signatures, "id").join(filled, "id").select("bucket", "id", "signature", "text"))
    return (rows.repartition("bucket").sortWithinPartitions("bucket", "id")
            .mapInArrow(_link, "src long, dst long, first long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_shingles, component_id, kept`` for every document.

    ``component_id`` is the smallest id in the document's group, and ``kept``
    is true for that document.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    signed = materialize(texts.mapInArrow(
        _sign, "id long, n_shingles long, sum long, xor long, bands array<long>, signature binary"))
    sets = signed.filter("n_shingles > 0 AND id IS NOT NULL")
    classes = sets.groupBy("n_shingles", "sum", "xor").agg(F.min("id").alias("class_id"))
    members = sets.select("id", "n_shingles", "sum", "xor").join(classes, ["n_shingles", "sum", "xor"]).select("id", "class_id")
    firsts = materialize(sets.join(classes.select(F.col("class_id").alias("id")), "id", "left_semi")
                         .select("id", "n_shingles", "bands", "signature").dropDuplicates(["id"]))

    keyed = firsts.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    # Bands that hold the same texts are one bucket.
    buckets = (keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least"),
                                           F.bit_xor(F.xxhash64("id")).alias("who"),
                                           F.sum("n_shingles").alias("shingles"))
               .filter("n > 1").groupBy("n", "least", "who", "shingles").agg(F.min("bucket").alias("bucket")))
    filled = materialize(keyed.join(buckets.select("bucket", "least", _blocks("n", "shingles").alias("blocks")), "bucket"))
    large = filled.filter("blocks > 1")
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    every_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first_pass = (filled.filter("blocks = 1").select("id", "bucket")
                  .unionByName(large.filter("id != least").select("id", F.xxhash64("bucket", mine).alias("bucket")))
                  .unionByName(large.filter("id = least").withColumn("block", every_block)
                               .select("id", F.xxhash64("bucket", "block").alias("bucket"))))
    signatures = firsts.select("id", "signature")
    links = materialize(_linked(texts, signatures, first_pass))

    # Texts that their block hasn't connected with the bucket's first one may have links into other blocks.
    settled = links.select(F.col("src").alias("id"), F.col("first").alias("least")).distinct().withColumn("settled", F.lit(True))
    members_of = (large.filter("id != least").join(settled, ["id", "least"], "left")
                  .select("bucket", "id", F.coalesce("settled", F.lit(False)).alias("settled"), "n_shingles"))
    open_blocks = members_of.groupBy("bucket").agg(
        *(_blocks(F.count_if(F.col("settled") == side), F.sum(F.when(F.col("settled") == side, F.col("n_shingles")))).alias(name)
          for name, side in (("n_open", False), ("n_settled", True)))).filter("n_open > 0")
    dealt = members_of.join(open_blocks, "bucket").withColumn("mine", F.when(
        F.col("settled"), F.col("n_open") + F.pmod(F.xxhash64("id"), F.greatest("n_settled", F.lit(1)))).otherwise(
        F.pmod(F.xxhash64("id"), F.greatest("n_open", F.lit(1)))).cast("int"))
    others = F.sequence(F.lit(0), F.when(F.col("settled"), F.col("n_open")).otherwise(F.col("n_open") + F.col("n_settled")) - 1)
    second_pass = materialize(dealt.withColumn("other", F.explode(others)).select("id", F.xxhash64(
        "bucket", F.least("mine", "other"), F.greatest("mine", "other")).alias("bucket")))
    if not second_pass.isEmpty():
        links = links.unionByName(_linked(texts, signatures, second_pass))
    links = links.select("src", "dst")
    found = connected_components(links).select(F.col("tid").alias("class_id"), "component")
    groups = (members.distinct().join(found, "class_id", "left")
              .select("id", F.coalesce("component", "class_id").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return signed.select("id", "n_shingles").join(groups, "id", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group, with its own columns; of repeated rows, one."""
    kept = (near_duplicate_groups(docs, id_col, text_col).filter("kept").select(id_col)
            .filter(F.col(id_col).isNotNull()).distinct())
    known = docs.filter(F.col(f"`{id_col}`").isNotNull()).join(kept, id_col, "left_semi").dropDuplicates([id_col])
    return known.unionByName(docs.filter(F.col(f"`{id_col}`").isNull()))
