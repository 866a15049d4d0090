"""Keep documents whose lines are mostly content, labelled by a conditional random field.

Every line with a word gets features: shares of capitals, symbols, digits and
repeated words, its length, and whether it repeats an earlier line. A
linear-chain conditional random field with two states, content and
boilerplate, labels a document's lines together (Viterbi decoding). A document
stays if at least half of its words stand in content lines.

The field learns from documents labelled good or bad: their lines count as
content or boilerplate. At most ``SAMPLE`` documents are used, chosen by a hash
of their id. Long ones are cut into chains of ``CHAIN_LINES`` lines, and at most
``SAMPLE_CHAINS`` chains are used, chosen by a hash of their lines.

Null, empty and blank texts have no lines to label and no content. Without
labels of both kinds every line is content.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kmerflow.llm.text_arrays import run_hashes, span_hashes, text_parts, word_spans

SAMPLE = 5_000
CHAIN_LINES = 500
SAMPLE_CHAINS = 10_000
STEPS = 400
RATE = 0.1
SHRINK = 1e-4
MIN_CONTENT = 0.5
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
FEATURES = ("one", "capitals", "symbols", "marks", "digits", "repeated", "again", "short", "long", "word_length")


@dataclass
class Lines:
    """Counts of texts and features of their lines with a word."""

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    #: Text ``i`` has the lines ``firsts[i]`` to ``firsts[i + 1]``.
    firsts: np.ndarray
    line_words: np.ndarray
    features: np.ndarray


def _counts(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.concatenate(([0], np.cumsum(flags)))
    return sums[ends] - sums[starts]


def _seen_before(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether a text had the value earlier, and whether it has it more than once."""
    order = np.lexsort((value, text))
    same = (text[order][1:] == text[order][:-1]) & (value[order][1:] == value[order][:-1])
    earlier, several = np.zeros(len(text), bool), np.zeros(len(text), bool)
    earlier[order[1:][same]] = True
    several[order[1:][same]] = several[order[:-1][same]] = True
    return earlier, several


def describe(data: np.ndarray, bounds: np.ndarray) -> Lines:
    """Counts and line features of the texts ``data[bounds[i]:bounds[i + 1]]``."""
    starts, ends, firsts = word_spans(data, bounds)
    n_words = np.diff(firsts)
    text_of_word = np.repeat(np.arange(len(n_words)), n_words)
    words = span_hashes(data, starts, ends)
    # Three-word windows within one text.
    runs = run_hashes(words, 3)
    inside = text_of_word[:len(runs)] == text_of_word[len(words) - len(runs):]
    at = np.flatnonzero(inside)
    at = at[_seen_before(text_of_word[at], runs[at])[1]]
    repeated = np.zeros(len(words), bool)
    for i in range(3):
        repeated[at + i] = True

    symbol = np.isin(data, np.frombuffer(SYMBOLS, np.uint8))
    new_line = np.flatnonzero(data == 10)
    # A text that ends in a line break has an empty last line, which has no word.
    line_starts = np.unique(np.concatenate((bounds[:-1], new_line + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - ((line_ends > line_starts) & (data[line_ends - 1] == 10))
    first_word, end_word = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    full = end_word > first_word
    line_starts, line_ends, first_word, end_word = (x[full] for x in (line_starts, line_ends, first_word, end_word))
    text_of_line = np.searchsorted(bounds, line_starts, "right") - 1
    again = _seen_before(text_of_line, span_hashes(data, line_starts, line_ends))[0]

    n = (end_word - first_word).astype(float)
    chars = (line_ends - line_starts).astype(float)

    def share(flags: np.ndarray, full: float = 1.0) -> np.ndarray:
        return np.minimum(_counts(flags, line_starts, line_ends) / chars / full, 1.0)

    features = np.stack([
        np.ones(len(n)), share((data >= 65) & (data <= 90)), share(symbol, 0.05),
        share(np.isin(data, np.frombuffer(b"!?=_{}[]", np.uint8)), 0.05),
        share((data >= 48) & (data <= 57), 0.2), _counts(repeated, first_word, end_word) / n, again.astype(float),
        (n <= 3).astype(float), np.minimum(n, 100) / 100, np.minimum(chars / n, 20) / 20], axis=1)
    texts = bounds[:-1], bounds[1:]
    lead = (data & 0xC0) != 0x80
    spaces = (data == 32) | ((data >= 9) & (data <= 13))
    lines = np.searchsorted(text_of_line, np.arange(len(n_words) + 1))
    return Lines(n_words, _counts(lead & ~spaces, *texts), _counts(symbol, *texts), _counts(again, lines[:-1], lines[1:]),
                 _counts(repeated, firsts[:-1], firsts[1:]), lines, n, features)


def _by_step(firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Step ``t`` of all chains at once: which chains have it, and its place."""
    lengths = np.diff(firsts)
    order = np.argsort(-lengths, kind="stable")
    longest = lengths[order]
    for t in range(int(longest[0]) if len(longest) else 0):
        chains = order[:np.searchsorted(-longest, -t, "left")]
        yield chains, firsts[chains] + t


@dataclass
class LineField:
    """Linear-chain conditional random field; state 1 is content, 0 boilerplate."""

    weights: np.ndarray
    steps: np.ndarray

    def content(self, features: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """The likeliest labelling of every chain of lines (Viterbi)."""
        single = np.stack([np.zeros(len(features)), features @ self.weights], axis=1)
        came, path = np.zeros((len(features), 2), int), []
        best = np.zeros((len(firsts) - 1, 2))
        for t, (chains, at) in enumerate(_by_step(firsts)):
            if t:
                through = best[chains][:, :, None] + self.steps
                came[at] = through.argmax(axis=1)
                best[chains] = through.max(axis=1) + single[at]
            else:
                best[chains] = single[at]
            path.append((chains, at))
        state, labels = best.argmax(axis=1), np.zeros(len(features), int)
        for chains, at in reversed(path):
            labels[at] = state[chains]
            state[chains] = came[at, state[chains]]
        return labels == 1

    def _expected(self, features: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Chance of content for each line, and expected counts of state pairs (forward-backward)."""
        single = np.exp(np.clip(np.stack([np.zeros(len(features)), features @ self.weights], axis=1), -30, 30))
        pair, path = np.exp(self.steps), list(_by_step(firsts))
        forward, backward = np.ones((len(features), 2)), np.ones((len(features), 2))
        for t, (_, at) in enumerate(path):
            f = single[at] * (forward[at - 1] @ pair if t else 1.0)
            forward[at] = f / f.sum(axis=1, keepdims=True)
        pairs = np.zeros((2, 2))
        for _, at in reversed(path[1:]):
            right = single[at] * backward[at]
            both = forward[at - 1][:, :, None] * pair * right[:, None, :]
            pairs += (both / both.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            b = right @ pair.T
            backward[at - 1] = b / b.sum(axis=1, keepdims=True)
        node = forward * backward
        return node[:, 1] / node.sum(axis=1), pairs

    @classmethod
    def fit(cls, features: np.ndarray, firsts: np.ndarray, good: np.ndarray) -> LineField:
        """Maximum likelihood with shrinkage; ``good`` tells for each chain whether its lines are content."""
        field = cls(np.zeros(len(FEATURES)), np.zeros((2, 2)))
        if not len(features) or good.all() or not good.any():
            field.weights[0] = 1.0
            return field
        lengths = np.diff(firsts)
        labels = np.repeat(good, lengths).astype(float)
        inner = np.maximum(lengths - 1, 0)
        told = np.diag([inner[~good].sum(), inner[good].sum()]).astype(float)
        parameters = np.zeros(len(FEATURES) + 4)
        mean, spread = np.zeros_like(parameters), np.zeros_like(parameters)
        for step in range(1, STEPS + 1):
            content, pairs = field._expected(features, firsts)
            slope = np.concatenate(((labels - content) @ features, (told - pairs).ravel())) / len(features)
            slope -= SHRINK * parameters
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
            parameters += RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
            field = cls(parameters[:len(FEATURES)], parameters[len(FEATURES):].reshape(2, 2))
        return field


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineField:
    """Fit on the texts of ``docs (id, text)`` with ``labels (id, quality)``, at most ``sample`` of them."""
    chosen = labels.filter("quality IN (0, 1)").orderBy(F.xxhash64("id"), "quality").limit(sample)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chains, texts = [], []
            for first, data, bounds in text_parts(batch.column(0)):
                seen = describe(data, bounds)
                for text, (a, b) in enumerate(zip(seen.firsts[:-1], seen.firsts[1:], strict=True), first):
                    cuts = range(a, b, CHAIN_LINES)
                    chains += [seen.features[at:min(b, at + CHAIN_LINES)].ravel() for at in cuts]
                    texts += [text] * len(cuts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(chains, pa.list_(pa.float64())), batch.column(1).take(pa.array(texts, pa.int64()))],
                names=["features", "quality"])

    rows = (docs.join(chosen, "id").select("text", F.col("quality").cast("int").alias("quality"))
            .mapInArrow(described, "features array<double>, quality int")
            .orderBy(F.xxhash64("features"), "quality").limit(SAMPLE_CHAINS).toPandas())
    rows = rows.iloc[sorted(range(len(rows)), key=lambda i: np.asarray(rows["features"].iloc[i]).tobytes())]
    firsts = np.cumsum([0, *(len(f) // len(FEATURES) for f in rows["features"])])
    flat = np.concatenate([np.zeros(0), *rows["features"]]).reshape(-1, len(FEATURES))
    return LineField.fit(flat, firsts, rows["quality"].to_numpy() == 1)


def judge_quality(docs: DataFrame, field: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, ``base_failed``, ``content_share`` and ``kept`` for every document.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words or with over
    ``MAX_REPEAT_PERCENT`` percent of their words in repeated three-word windows.
    """
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_parts(batch.column(1)):
                seen = describe(data, bounds)
                content = field.content(seen.features, seen.firsts)
                share = _counts(content * seen.line_words, seen.firsts[:-1], seen.firsts[1:]) / np.maximum(seen.n_words, 1)
                failed = (seen.n_words < MIN_WORDS) | (100 * seen.n_repeat_words > MAX_REPEAT_PERCENT * seen.n_words)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(bounds) - 1), *(pa.array(getattr(seen, c).astype(np.int64)) for c in counts),
                     pa.array(failed), pa.array(share), pa.array(~failed & (share >= MIN_CONTENT))],
                    names=[id_col, *counts, "base_failed", "content_share", "kept"])

    rows = docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`"))
    schema = rows.select(id_col).schema
    for c in counts:
        schema = schema.add(c, "long")
    return rows.mapInArrow(judged, schema.add("base_failed", "boolean").add("content_share", "double").add("kept", "boolean"))
