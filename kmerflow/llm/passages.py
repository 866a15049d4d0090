"""Remove long passages that repeat anywhere in a corpus, found by suffix arrays.

A byte goes if a string of ``length`` bytes that covers it starts at another
place too, in the same text or in another.

1. Every such string (window) belongs to the smallest hash among its 32-byte
   grams. Equal windows have equal smallest hashes, so neighbouring windows
   with one hash form a stretch, and only stretches that share their hash can
   hold equal windows. Most hashes occur once and are dropped here, unless the
   stretch holds the hash twice, as periodic text does.
2. Where all stretches of a hash are the same string, they repeat as a whole.
3. Otherwise the distinct strings of a hash meet in one task. A suffix array
   by two-stage sorting orders their suffixes, and neighbours with a common
   prefix of ``length`` bytes are repeated windows. If a hash has more
   than ``GROUP_BYTES`` of such strings, as a phrase in very many texts has,
   the hashes of their windows are counted over all tasks instead.

Null texts are empty. Texts shorter than ``length`` stay as they are. Repeated
rows repeat each other, so both lose their text if it is long enough. Rows that
share an id are taken for copies of one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kmerflow.config import stored
from kmerflow.llm.text_arrays import mixed, small_batches, span_hashes, text_parts

LENGTH = 200
GRAM = 32
#: Hashing takes about 150 bytes of a task's memory for each byte of text.
PART_BYTES = 1 << 18
SORT_BYTES = 1 << 19
#: Sorting takes about 100 bytes of a task's memory for each byte.
GROUP_BYTES = 2 << 20
#: How many places of the smallest gram share a group when groups are too large, and when they still are.
WIDTHS = (13, 1)


def _rolling(least_or_most: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Smallest or largest value of each run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        values = least_or_most(values[:-done], values[done:])
        done *= 2
    return least_or_most(values[:len(values) - (width - done)], values[width - done:])


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of all strings of ``GRAM`` bytes."""
    h, width = data + np.uint64(1), 1
    while width < GRAM:
        h = h[:-width] * mixed(np.array([width], np.uint64)) + h[width:]
        width *= 2
    return mixed(h)


def _stretches(length: int):
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, data, bounds in text_parts(batch.column(1), PART_BYTES):
                if len(data) < length:
                    continue
                grams = length - GRAM + 1
                hashes = gram_hashes(data)
                least = _rolling(np.minimum, hashes, grams)
                room = np.maximum(np.diff(bounds) - length + 1, 0)
                inside = np.repeat(bounds[:-1] - np.concatenate(([0], np.cumsum(room)[:-1])), room) + np.arange(room.sum())
                if not len(inside):
                    continue
                values = least[inside]
                new = np.flatnonzero(np.concatenate(([True], (values[1:] != values[:-1]) | (np.diff(inside) != 1))))
                starts, windows = inside[new], np.diff(np.append(new, len(inside)))
                text = np.searchsorted(bounds, starts, "right") - 1
                # A stretch can repeat itself if its smallest hash occurs in it twice.
                chosen = np.zeros(len(hashes) + grams - 1, np.uint64)
                chosen[inside + grams - 1] = values
                ruling = hashes[_rolling(np.maximum, chosen, grams) == hashes]
                twice = np.isin(values[new], ruling[1:][ruling[1:] == ruling[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[first + text]), pa.array(starts - bounds[text]), pa.array(windows),
                     pa.array(values[new].view(np.int64)),
                     pa.array(span_hashes(data, starts, starts + windows + length - 1).view(np.int64)), pa.array(twice)],
                    names=["id", "start", "windows", "least", "content", "twice"])
    return found


def suffix_array(text: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Start positions of all suffixes, ordered by their first ``depth`` bytes at least.

    Suffixes smaller than their successor are sorted directly. The rest is
    induced: scanning the buckets of first bytes in order, each suffix puts the
    one that starts a byte earlier, if that is a larger one, at the next free
    place of its bucket. ``text`` must not hold the byte 255.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    turns = np.append(np.flatnonzero(text[1:] != text[:-1]), n - 1)
    rises = np.append(text[turns[:-1] + 1] > text[turns[:-1]], False)
    smaller = np.repeat(rises, np.diff(turns, prepend=-1))
    direct = np.flatnonzero(smaller)
    # Numpy drops trailing zero bytes when it compares, hence the 1 added.
    padded = np.concatenate((text + np.uint8(1), np.zeros(depth, np.uint8)))
    keys = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(keys.view(f"S{depth}").ravel(), kind="stable")]
    firsts = np.searchsorted(text[direct], np.arange(257))

    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[n - 1]].append(np.array([n - 1]))
    order = []
    for byte in np.flatnonzero(np.bincount(text, minlength=256)):
        scan = np.concatenate(waiting[byte]) if waiting[byte] else np.zeros(0, np.int64)
        sorted_ones = direct[firsts[byte]:firsts[byte + 1]]
        while True:
            induced = len(scan) > 0
            if not induced:
                scan = sorted_ones
            order.append(scan)
            before = scan[scan > 0] - 1
            before = before[~smaller[before]]
            into = text[before]
            again, into_later = before[into == byte], into > byte
            before, into = before[into_later], into[into_later]
            by_bucket = np.argsort(into, kind="stable")
            buckets, at = np.unique(into[by_bucket], return_index=True)
            for bucket, part in zip(buckets, np.split(before[by_bucket], at[1:]), strict=len(buckets) > 0):
                waiting[bucket].append(part)
            if not induced:
                break
            scan = again
    return np.concatenate(order)


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """For each suffix but the last in ``order``: the length of its common prefix with the next, up to ``depth``."""
    rows = np.lib.stride_tricks.sliding_window_view(np.concatenate((text, np.zeros(depth, np.uint8))), depth)
    found = np.zeros(max(0, len(order) - 1), np.int64)
    for i in range(0, len(found), 1 << 16):
        one, two = order[i:i + (1 << 16)], order[i + 1:i + 1 + (1 << 16)]
        differ = rows[one[:len(two)]] != rows[two]
        found[i:i + len(two)] = np.where(differ.any(axis=1), differ.argmax(axis=1), depth)
    return found


def repeated_windows(strings: list[bytes], length: int = LENGTH) -> list[np.ndarray]:
    """For each string the starts of its windows that start at another place in the strings too."""
    sizes = np.array([len(s) for s in strings])
    # Zero parts the strings; UTF-8 bytes stay below 255 with one added.
    text = np.frombuffer(b"\xff".join(strings) + b"\xff", np.uint8) + np.uint8(1)
    bounds = np.concatenate(([0], np.cumsum(sizes + 1)))
    whole = np.zeros(len(text), bool)
    for a, n in zip(bounds[:-1].tolist(), sizes.tolist(), strict=True):
        whole[a:a + n - length + 1] = True
    order = suffix_array(text, length)
    order = order[whole[order]]
    same = common_prefixes(text, order, length) >= length
    again = np.zeros(len(text), bool)
    again[order[:-1][same]] = again[order[1:][same]] = True
    return [np.flatnonzero(again[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def _spans(starts: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Joined ``(from, to)`` spans of windows at rising starts."""
    if not len(starts):
        return []
    cut = np.flatnonzero(np.diff(starts) > length)
    return list(zip(starts[np.append(0, cut + 1)].tolist(), (starts[np.append(cut, len(starts) - 1)] + length).tolist(),
                    strict=True))


def _cut_out(length: int, text_col: str):
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).field(text_col)
            for i in range(batch.num_rows):
                text, parts = (texts[i].as_py() or "").encode(), batch.column(1)[i].values
                start, windows = (parts.field(k).to_numpy() for k in ("start", "windows"))
                yield pa.RecordBatch.from_arrays(
                    [parts.field("least"), parts.field("content"),
                     pa.array([text[a:a + n + length - 1] for a, n in zip(start.tolist(), windows.tolist(), strict=True)],
                              pa.binary())], names=["least", "content", "string"])
    return strings


def _compare(length: int):
    """Rows arrive sorted by hash; a hash cut by a batch's end waits for the next batch."""
    def settled(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        # Rows that share an id have each given the same string.
        content = rows["content"].to_numpy()
        rows = rows.filter(pa.array(np.append(True, content[1:] != content[:-1])))
        least = rows["least"].to_numpy()
        sizes = np.cumsum([len(s) for s in rows["string"].to_pylist()])
        ends = np.append(np.flatnonzero(least[1:] != least[:-1]) + 1, len(least))
        first = 0
        while first < len(least):
            most = (sizes[first - 1] if first else 0) + SORT_BYTES
            fits = ends[(ends > first) & (sizes[ends - 1] <= most)]
            last = int(fits[-1]) if len(fits) else int(ends[ends > first][0])
            part = rows.slice(first, last - first)
            spans = [_spans(s, length) for s in repeated_windows(part["string"].to_pylist(), length)]
            kept = np.repeat(np.arange(len(spans)), [len(s) for s in spans])
            flat = np.array([x for s in spans for x in s], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [part["least"].combine_chunks().take(pa.array(kept)), part["content"].combine_chunks().take(pa.array(kept)),
                 pa.array(flat[:, 0]), pa.array(flat[:, 1])], names=["least", "content", "from", "to"])
            first = last

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            if not rows.num_rows:
                continue
            least = rows["least"].to_numpy()
            last = int(np.searchsorted(least, least[-1]))
            waiting = rows.slice(last)
            if last:
                yield from settled(rows.slice(0, last))
        if waiting is not None:
            yield from settled(waiting)
    return compared


def _deal_by_place(length: int, width: int):
    """Cut strings into windows whose smallest gram starts at one of ``width`` neighbouring offsets.

    ``gram`` is the smallest hash of a string's windows, and ``at`` the gram's place if
    it is known; else each window belongs to the first such gram in it.
    """
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            strings, row, first, last, places = batch.column("string").to_pylist(), [], [], [], []
            for i, (string, gram, known) in enumerate(zip(strings, batch.column("gram").to_numpy(), batch.column("at").to_pylist(),
                                                          strict=True)):
                found = [known]
                if known is None:
                    hashes = gram_hashes(np.frombuffer(string, np.uint8)).view(np.int64)
                    found = np.flatnonzero(hashes == gram).tolist()
                start = 0
                for place in found:
                    end = min(place, len(string) - length)
                    start = max(start, place - length + GRAM)
                    while start <= end:
                        to = min(end, place - (place - start) // width * width)
                        row.append(i)
                        first.append(start)
                        last.append(to)
                        places.append(place)
                        start = to + 1
            sizes = np.array([len(s) for s in strings], np.int64)
            row, first, last, places = (np.array(x, np.int64) for x in (row, first, last, places))
            data, begin = np.frombuffer(b"".join(strings), np.uint8), (np.cumsum(sizes) - sizes)[row]
            # All windows of a part hold the bytes between its latest start and its earliest end.
            least_offset = (places - last) // width * width
            common = span_hashes(data, begin + places - least_offset, begin + places - least_offset - width + 1 + length)
            content = span_hashes(data, begin + first, begin + last + length)
            take = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("least").take(take), batch.column("content").take(take), pa.array(first),
                 pa.array(mixed(common + least_offset.astype(np.uint64)).view(np.int64)), pa.array(content.view(np.int64)),
                 batch.column("gram").take(take), pa.array(places - first),
                 pa.array([strings[i][a:b + length] for i, a, b in zip(row.tolist(), first.tolist(), last.tolist(), strict=True)],
                          pa.binary())],
                names=["whole_least", "whole_content", "shift", "least", "content", "gram", "at", "string"])
    return dealt


def joined_spans(spans: DataFrame) -> DataFrame:
    """``(least, content, spans)``: one row for each string, its spans in order and joined where they overlap or touch."""
    def add(done: Column, span: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["from"].alias("from"), F.greatest(last["to"], span["to"]).alias("to"))
        return F.when(last["to"] >= span["from"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(span)))

    in_order = F.sort_array(F.collect_list(F.struct("from", "to")))
    return spans.groupBy("least", "content").agg(in_order.alias("spans")).withColumn(
        "spans", F.aggregate("spans", F.array().cast("array<struct<from:bigint,to:bigint>>"), add))


def repeated_in_groups(strings: DataFrame, length: int, group_bytes: int, widths: tuple[int, ...] = WIDTHS) -> DataFrame:
    """``(least, content, from, to)`` spans of windows that start at another place in strings of the same ``least`` too.

    ``strings`` has ``least, content, gram, at, string``, one row for each different string.
    """
    strings = stored(strings, "strings")
    large = stored(strings.groupBy("least").agg(F.sum(F.length("string")).alias("bytes"), F.count(F.lit(1)).alias("n"))
                   .filter((F.col("bytes") > group_bytes) & (F.col("n") > 1)).select("least"), "large_groups")
    split = bool(widths) and not large.isEmpty()
    small = strings.join(large, "least", "left_anti") if split else strings
    spans = (small.select("least", "content", "string").repartition("least").sortWithinPartitions("least", "content")
             .mapInArrow(_compare(length), "least long, content long, from long, to long"))
    if not split:
        return spans
    parts = stored(strings.join(large, "least", "left_semi").mapInArrow(
        _deal_by_place(length, widths[0]), "whole_least long, whole_content long, shift long, least long, content long, "
                                           "gram long, at long, string binary"), "dealt_strings")
    different = parts.groupBy("least", "content").agg(
        F.count(F.lit(1)).alias("n"), *[F.first(c).alias(c) for c in ("gram", "at", "string")])
    again = different.filter("n > 1").select("least", "content", F.lit(0).cast("long").alias("from"),
                                             F.length("string").cast("long").alias("to"))
    found = again.unionByName(repeated_in_groups(different.drop("n"), length, group_bytes, widths[1:]))
    # Each part meets one row, however many windows of it repeat.
    return spans.unionByName(parts.drop("string").join(joined_spans(found), ["least", "content"]).select(
        F.col("whole_least").alias("least"), F.col("whole_content").alias("content"), "shift", F.explode("spans").alias("s"))
        .select("least", "content", (F.col("s.from") + F.col("shift")).alias("from"), (F.col("s.to") + F.col("shift")).alias("to")))


def repeated_spans(docs: DataFrame, text_col: str, length: int = LENGTH, group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``(id, from, to)`` byte spans covered by repeated windows; spans may overlap.

    ``docs`` has an ``id`` and a struct ``row`` with the text in ``text_col``.
    """
    stretches = stored(docs.select("id", f"row.`{text_col}`").mapInArrow(
        _stretches(length), "id long, start long, windows long, least long, content long, twice boolean"), "stretches")
    # Counting and joining take the same exchange, so the stretches are shuffled once.
    dealt = stretches.repartition("least")
    shared = (dealt.groupBy("least").agg(F.count(F.lit(1)).alias("n"), F.min("content").alias("a"),
                                         F.max("content").alias("b"), F.bool_or("twice").alias("inner"))
              .filter("n > 1 OR inner").select("least", ((F.col("a") != F.col("b")) | F.col("inner")).alias("differ")))
    hits = stored(dealt.drop("twice").hint("merge").join(shared, "least"), "shared_stretches")
    whole = hits.filter("NOT differ")
    strings = stored(hits.filter("differ").groupBy("least", "content")
                     .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "start", "windows")).alias("one")), "different_strings")
    parts = F.collect_list(F.struct("one.start", "one.windows", "least", "content")).alias("parts")
    cut = (strings.groupBy("one.id").agg(parts).join(docs, "id").select("row", "parts")
           .mapInArrow(_cut_out(length, text_col), "least long, content long, string binary"))
    # Rows that share an id have each given the same strings, so one of each is enough.
    cut = cut.select("least", "content", F.col("least").alias("gram"), F.lit(None).cast("long").alias("at"), "string")
    partly = stored(joined_spans(repeated_in_groups(cut, length, group_bytes)), "repeated_windows")
    again = strings.filter("n > 1").select("least", "content")
    everywhere = whole.unionByName(hits.filter("differ").join(again, ["least", "content"], "left_semi")
                                   .select(*whole.columns))
    return (everywhere.select("id", F.col("start").alias("from"), (F.col("start") + F.col("windows") + length - 1).alias("to"))
            .unionByName(hits.filter("differ").join(partly, ["least", "content"])
                         .select("id", "start", F.explode("spans").alias("s"))
                         .select("id", (F.col("start") + F.col("s.from")).alias("from"), (F.col("start") + F.col("s.to")).alias("to"))))


def _remaining(text_col: str):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            kept, removed, runs = [], [], []
            for text, spans in zip(batch.column("row").field(text_col), batch.column("spans"), strict=True):
                text, spans = (text.as_py() or "").encode(), spans.values
                at, parts, gone, n = 0, [], 0, 0
                if spans is not None and len(spans):
                    pairs = np.stack([spans.field("from").to_numpy(), spans.field("to").to_numpy()], axis=1)
                    end = -1
                    for a, b in pairs[np.argsort(pairs[:, 0], kind="stable")].tolist():
                        if a > end:
                            parts.append(text[at:a])
                            n += 1
                            end = a
                        if b > end:
                            gone, end = gone + b - max(a, end), b
                        at = end
                kept.append(b"".join([*parts, text[at:]]))
                removed.append(gone)
                runs.append(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                names=["row", "kept", "n_removed", "n_spans"])
    return cut


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
                   group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``row`` (a struct of all input columns), ``kept`` (the remaining bytes), ``n_removed`` and ``n_spans``.

    ``group_bytes`` changes how repeats are found, not which.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    # A row without an id is known by its text.
    key = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.xxhash64(text))
    # Both joins below take the same columns, so the texts are shuffled once.
    rows = docs.select(key.alias("id"), F.struct("*").alias("row"))
    spans = (repeated_spans(rows, text_col, length, group_bytes).groupBy("id")
             .agg(F.collect_set(F.struct("from", "to")).alias("spans")))
    schema = rows.select("row").schema.add("kept", "binary").add("n_removed", "long").add("n_spans", "long")
    return (rows.join(spans, "id", "left").select("row", "spans").mapInArrow(_remaining(text_col), schema))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", chars_col: str = "n_chars",
                    length: int = LENGTH) -> DataFrame:
    """The documents with their columns, their texts without repeated passages.

    Characters that a cut has split go too, null texts become empty, and
    ``chars_col``, if there is one, gets the new length.
    """
    # Half characters at a cut turn into the replacement character, which the text didn't have there.
    mark = "\ufffd"
    whole = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.contains(F.coalesce(F.col(f"row.`{text_col}`"), F.lit("")), F.lit(mark)), whole).otherwise(
        F.replace(whole, F.lit(mark), F.lit("")))
    fresh = {text_col: text, chars_col: F.char_length(text).cast(docs.schema[chars_col].dataType)
             if chars_col in docs.columns else None}
    return remove_repeats(docs, id_col, text_col, length).select(
        *[fresh.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
