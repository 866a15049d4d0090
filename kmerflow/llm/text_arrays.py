"""Words, lines and hashes of many texts at once, as NumPy arrays inside tasks.

Texts arrive as Arrow columns. They are worked through in parts of a few
megabytes, so memory depends on the longest text and not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PART_BYTES = 1 << 20
BATCH_ROWS = 512
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_NEXT_WORD = np.uint64(0xD6E8FEB86659FD93)
_KEPT: dict[str, np.ndarray] = {}
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_parts(column: pa.Array, part_bytes: int = PART_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into ``(first row, bytes, bounds)``; null is empty.

    Text ``i`` of a part is ``bytes[bounds[i]:bounds[i + 1]]``. A part holds at
    least one text and otherwise at most ``part_bytes``.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, int)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + part_bytes, "right")) - 1)
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, for work that takes several times a batch's memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z lower-cased, all else as it is."""
    return _LOWER[data]


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the number of its first word."""
    word = np.concatenate(([False], ~_SPACE[data], [False]))
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(word[1:] & (~word[:-1] | cut))
    ends = np.flatnonzero(word[:-1] & (~word[1:] | cut))
    return starts, ends, np.searchsorted(starts, bounds)


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse; the longest ones so far are kept."""
    if size > len(_KEPT.get("up", ())):
        up, down = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
        up[0] = down[0] = 1
        _KEPT.update(up=np.cumprod(up), down=np.cumprod(down))
    return _KEPT["up"], _KEPT["down"]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte strings ``data[start:end]``, equal for equal strings."""
    up, down = _powers(1 << max(10, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` consecutive word hashes."""
    n = max(0, len(words) - width + 1)
    h = np.zeros(n, np.uint64)
    for i in range(width):
        h = h * _NEXT_WORD + words[i:i + n]
    return mixed(h)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``width``-word shingles, A-Z lower-cased.

    A text of fewer words is one shingle; one without words has none.
    """
    for _, data, bounds in text_parts(column):
        data = lower_ascii(data)
        starts, ends, firsts = word_spans(data, bounds)
        words = span_hashes(data, starts, ends)
        runs = run_hashes(words, width)
        for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
            yield np.unique(runs[a:b - width + 1]) if b - a >= width else run_hashes(words[a:b], b - a)[:b > a]
