"""Token ids in compact files: canonical, length-limited Huffman codes in independent blocks.

1. Ids are counted over the whole corpus. The counts give each id a code of at
   most ``MAX_BITS`` bits, shorter for common ids; the lengths alone define the
   codes, so only they are stored.
2. Every document is coded by itself, with the bit offset of each ``MARK``-th
   token. Documents are then dealt to parts by ranges of their ids and joined into
   blocks, so files hold them in ascending order.
3. A block is decoded without any other: all marked places advance together
   through a table that gives the id and the length for the next ``MAX_BITS`` bits.

``code`` holds ``token, bits``; ``blocks`` holds, for each block, its place, the ids
before it, its documents' ids, token counts and byte counts, the marks and the
coded bytes. Documents without tokens are kept. Documents without an id come
first, repeated rows follow each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kmerflow.llm.text_arrays import small_batches, text_parts
from kmerflow.llm.token_table import ByteLevelPieces, kept_table, packed, piece_starts, unpacked

MAX_BITS = 20
MARK = 128
BLOCK_TOKENS = 1 << 18
#: Tokens that one task joins into blocks.
PART_TOKENS = 1 << 24
#: How ids travel between steps: two bytes are enough for vocabularies of up to 65,536 tokens.
ID_TYPE = "<u2"


def encode_texts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
                 end_id: int | None = None) -> DataFrame:
    """``id long, tokens binary`` of every text: its ids as ``ID_TYPE`` numbers, with ``end_id`` behind them if given.

    Null texts are empty.
    """
    if max(len(ByteLevelPieces(tokenizer_json).sizes()), end_id or 0) > np.iinfo(ID_TYPE).max:
        raise ValueError("the vocabulary is too large")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = kept_table(ByteLevelPieces, tokenizer_json)
        for batch in batches:
            for first, data, bounds in text_parts(batch.column(1)):
                starts = piece_starts(data, bounds, marks=table.encode.marks)
                ids, counts = table.lookup(data, starts, np.append(starts, len(data))[1:])
                ends = np.append(0, np.cumsum(counts))[np.searchsorted(starts, bounds)]
                if end_id is not None:
                    ids = np.insert(ids, ends[1:], end_id)
                    ends = ends + np.arange(len(ends))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(bounds) - 1), packed(ids, np.diff(ends), ID_TYPE)],
                    names=["id", "tokens"])

    return docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(
        encode, "id long, tokens binary")


def count_tokens(tokens: DataFrame, column: str = "tokens") -> DataFrame:
    """``token int, n long`` over all rows; every task sums its own rows first."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            one = np.bincount(unpacked(batch.column(0), ID_TYPE)[0], minlength=len(total))
            one[:len(total)] += total
            total = one
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["token", "n"])

    return tokens.select(column).mapInArrow(counted, "token int, n long").groupBy("token").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray, most: int = MAX_BITS) -> np.ndarray:
    """Bits of each symbol's code, 0 for one that never occurs; no code over ``most`` bits is shorter in all.

    Package merging: symbols and pairs of the round before are sorted by weight
    in each round. Going back, a symbol gets one bit for each round that takes it.
    """
    used = np.flatnonzero(counts)
    order = used[np.argsort(counts[used], kind="stable")]
    weights, n = counts[order].astype(np.int64), len(order)
    if n > 1 << most:
        raise ValueError(f"{n} symbols don't fit codes of {most} bits")
    bits = np.zeros(len(counts), np.int64)
    bits[order[:1]] = 1
    if n < 2:
        return bits
    rounds, pairs = [], weights[:0]
    for _ in range(most):
        both = np.concatenate((weights, pairs))
        at = np.argsort(both, kind="stable")
        rounds.append(at < n)
        pairs = both[at][:len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    bits[order], taken = 0, 2 * n - 2
    for symbol in reversed(rounds):
        symbols = int(symbol[:taken].sum())
        bits[order[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return bits


class Code:
    """Canonical codes from their lengths: shorter codes first, equal lengths by symbol."""

    def __init__(self, bits: np.ndarray):
        self.bits = np.asarray(bits, np.int64)
        self.width = int(self.bits.max(initial=1))
        order = np.argsort(self.bits, kind="stable")
        self.order = order[self.bits[order] > 0]
        self.room = 1 << (self.width - self.bits[self.order])
        self.values = np.zeros(len(self.bits), np.uint64)
        self.values[self.order] = (np.cumsum(self.room) - self.room) >> (self.width - self.bits[self.order])

    def encode(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Code all texts ``ids[bounds[i]:bounds[i + 1]]``, each from a new byte on.

        Returns the bytes, the texts' bounds in them, and the bit offset of every token in its text.
        """
        bits = self.bits[ids]
        ends = np.append(0, np.cumsum(bits))
        sizes = (np.diff(ends[bounds]) + 7) // 8
        byte_bounds = np.append(0, np.cumsum(sizes))
        offsets = ends[:-1] - np.repeat(ends[bounds[:-1]], np.diff(bounds))
        at = offsets + np.repeat(8 * byte_bounds[:-1], np.diff(bounds))
        # A code touches two words of 32 bits at most; codes don't overlap, so sums join them exactly.
        shifted = self.values[ids] << (64 - (at & 31) - bits).astype(np.uint64)
        words = (int(byte_bounds[-1]) + 3) // 4 + 1
        joined = (np.bincount(at >> 5, shifted >> np.uint64(32), words)
                  + np.bincount((at >> 5) + 1, shifted & np.uint64(0xFFFFFFFF), words + 1)[:words])
        return joined.astype(">u4").tobytes()[:byte_bounds[-1]], byte_bounds, offsets

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and code length for every value of the next ``width`` bits."""
        symbols = np.zeros(1 << self.width, np.int32)
        symbols[:self.room.sum()] = np.repeat(self.order, self.room)
        return symbols, self.bits[symbols].astype(np.int64)


def decode(coded: bytes, starts: np.ndarray, counts: np.ndarray, width: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """``counts[i]`` symbols from each bit offset ``starts[i]`` on, one run after another."""
    data = np.frombuffer(coded + bytes(4), np.uint8).astype(np.int64)
    words = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
    symbols, bits = table
    order = np.argsort(-counts, kind="stable")
    at, left = starts[order].astype(np.int64), -counts[order]
    firsts = (np.cumsum(counts) - counts)[order]
    out = np.zeros(int(counts.sum()), np.int32)
    for step in range(int(counts.max(initial=0))):
        going = int(np.searchsorted(left, -step))
        at = at[:going]
        window = words[at >> 3] >> (32 - width - (at & 7)) & ((1 << width) - 1)
        out[firsts[:going] + step] = symbols[window]
        at = at + bits[window]
    return out


_CODED = "part int, id long, n_tokens int, marks array<int>, coded binary"
_BLOCKS = ("part int, block int, start long, ids array<long>, n_tokens array<int>, n_bytes array<int>, "
           "marks array<int>, coded binary")


def _code_documents(bits: np.ndarray, cuts: np.ndarray):
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(bits)
        for batch in small_batches(batches):
            tokens, counts = unpacked(batch.column("tokens"), ID_TYPE)
            bounds = np.append(0, np.cumsum(counts))
            data, sizes, offsets = code.encode(tokens, bounds)
            marked = (counts + MARK - 1) // MARK
            inside = np.arange(marked.sum()) - np.repeat(np.cumsum(marked) - marked, marked)
            marks = offsets[np.repeat(bounds[:-1], marked) + MARK * inside]
            yield pa.RecordBatch.from_arrays(
                [_parts(batch.column("id"), cuts), batch.column("id"), pa.array(counts, pa.int32()),
                 pa.ListArray.from_arrays(np.append(0, np.cumsum(marked)).astype(np.int32), pa.array(marks, pa.int32())),
                 pa.array([data[a:b] for a, b in zip(sizes[:-1].tolist(), sizes[1:].tolist(), strict=True)], pa.binary())],
                names=["part", "id", "n_tokens", "marks", "coded"])
    return coded


def _parts(ids: pa.Array, cuts: np.ndarray) -> pa.Array:
    """The part of each id; part ``i`` ends before ``cuts[i]``, and null belongs to the first."""
    return pa.array(np.searchsorted(cuts, ids.fill_null(np.iinfo(np.int64).min).to_numpy(), "right").astype(np.int32))


def _join_blocks(starts: np.ndarray, block_tokens: int):
    """Rows of one part arrive in order of their ids."""
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, start, waiting, size, part = 0, 0, [], 0, None

        def settled() -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting).combine_chunks()
            coded = rows["coded"].to_pylist()
            columns = {"part": [part], "block": [block], "start": [start], "ids": [rows["id"].to_pylist()],
                       "n_tokens": [rows["n_tokens"].to_numpy()], "n_bytes": [list(map(len, coded))],
                       "marks": [rows["marks"].combine_chunks().flatten().to_numpy()], "coded": [b"".join(coded)]}
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()),
                     pa.list_(pa.int32()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(columns.values(), kinds, strict=True)],
                                              names=list(columns))

        for batch in small_batches(batches, 64):
            if not batch.num_rows:
                continue
            if part is None:
                part = batch.column("part")[0].as_py()
                start = int(starts[part])
            waiting.append(batch)
            size += int(batch.column("n_tokens").to_numpy().sum())
            if size >= block_tokens:
                yield settled()
                block, start, waiting, size = block + 1, start + size, [], 0
        if waiting:
            yield settled()
    return joined


def write_tokens(tokens: DataFrame, path: str, part_tokens: int = PART_TOKENS, block_tokens: int = BLOCK_TOKENS) -> None:
    """Write what ``encode_texts`` gives as token files below ``path``, which must be new.

    The rows are read four times, so they should come from a stored table.
    """
    counts = count_tokens(tokens).toArrow()  # a row for each id of the vocabulary at most
    seen = np.zeros(1 + max(counts["token"].to_pylist(), default=0), np.int64)
    seen[counts["token"].to_numpy()] = counts["n"].to_numpy()
    bits = code_lengths(seen)
    spark = tokens.sparkSession
    used = np.flatnonzero(bits)
    spark.createDataFrame(pa.table({"token": used.astype(np.int32), "bits": bits[used].astype(np.int32)}),
                          "token int, bits int").coalesce(1).write.parquet(f"{path}/code")

    # The ids that cut the documents into parts, and the tokens before each part: one number for each task.
    n_parts = max(1, -(-int(seen.sum()) // part_tokens))
    cuts = np.zeros(0, np.int64)
    if n_parts > 1:
        found = tokens.agg(F.percentile_approx("id", [i / n_parts for i in range(1, n_parts)], 20 * n_parts)).first()[0]
        cuts = np.unique(np.array(found or [], np.int64))

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(cuts) + 1, np.int64)
        for batch in batches:
            np.add.at(total, _parts(batch.column(0), cuts).to_numpy(), batch.column(1).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["part", "n"])

    held = np.zeros(len(cuts) + 1, np.int64)
    for part, n in (tokens.select("id", (F.length("tokens") / np.dtype(ID_TYPE).itemsize).cast("long")).mapInArrow(sizes, "part int, n long")
                    .groupBy("part").agg(F.sum("n")).collect()):
        held[part] = n
    (tokens.mapInArrow(_code_documents(bits, cuts), _CODED)
     .repartitionById(len(held), F.col("part")).sortWithinPartitions("id")
     .mapInArrow(_join_blocks(np.cumsum(held) - held, block_tokens), _BLOCKS).write.parquet(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, n_tokens, tokens`` of every document in token files.

    ``start`` counts the tokens of all documents before it, and ``tokens`` holds
    its ids as unsigned little-endian numbers of four bytes.
    """
    lengths = spark.read.parquet(f"{path}/code").toArrow()
    bits = np.zeros(1 + max(lengths["token"].to_pylist(), default=0), np.int64)
    bits[lengths["token"].to_numpy()] = lengths["bits"].to_numpy()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(bits)
        table = code.table()
        for batch in small_batches(batches, 1):
            ids, counts, sizes, marks = (batch.column(c).flatten() for c in ("ids", "n_tokens", "n_bytes", "marks"))
            counts, sizes = counts.to_numpy().astype(np.int64), sizes.to_numpy().astype(np.int64)
            marked = (counts + MARK - 1) // MARK
            starts = marks.to_numpy() + 8 * np.repeat(np.cumsum(sizes) - sizes, marked)
            inside = np.arange(len(starts)) - np.repeat(np.cumsum(marked) - marked, marked)
            runs = np.minimum(np.repeat(counts, marked) - MARK * inside, MARK)
            tokens = decode(batch.column("coded")[0].as_py(), starts, runs, code.width, table).astype("<u4").tobytes()
            ends = np.append(0, np.cumsum(counts))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(batch.column("start")[0].as_py() + ends[:-1]), pa.array(counts),
                 pa.array([tokens[4 * a:4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)], pa.binary())],
                names=["id", "start", "n_tokens", "tokens"])

    return (spark.read.parquet(f"{path}/blocks").select("start", "ids", "n_tokens", "n_bytes", "marks", "coded")
            .mapInArrow(decoded, "id long, start long, n_tokens long, tokens binary"))
