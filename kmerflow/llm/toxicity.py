"""Score toxicity with a factorization machine over hashed terms.

A text is the set of its terms: runs of letters and digits, A-Z lower-cased,
hashed into ``BINS`` bins. The score adds a weight for each term and the
product of two terms' factors for each pair, so an insult next to a mention of
a group can weigh more than both alone.

The machine is fitted on at most ``SAMPLE`` labelled texts, chosen by a hash of
their id. Bins get weights and factors if their texts are toxic more or less often
than chance explains. Others get them if they tell something next to another bin:
a first fit misjudges the texts that hold both. So words that are harmless alone
and toxic together count, while rare ordinary words teach nothing.

Null and empty texts get the score of a text without terms. Rows without a
label, or labelled twice, teach nothing or twice. If the labels lack one of the
two outcomes, all texts get the share of toxic ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kmerflow.llm.text_arrays import lower_ascii, small_batches, span_hashes, text_parts, word_spans

BINS = 1 << 18
FACTORS = 8
SAMPLE = 20_000
MIN_TEXTS = 3
MIN_ERRORS = 4.0
MIN_PAIR_TEXTS = 10
EPOCHS = 100
BATCH = 256
RATE = 0.1
SHRINK = 0.02
_PARTS_TERMS = np.arange(256, dtype=np.uint8)
_PARTS_TERMS[[b for b in range(128) if not chr(b).isalnum()]] = 0x20


def term_bins(column: pa.Array) -> Iterator[np.ndarray]:
    """For each text the distinct bins of its terms."""
    for _, data, bounds in text_parts(column):
        data = _PARTS_TERMS[lower_ascii(data)]
        starts, ends, firsts = word_spans(data, bounds)
        bins = (span_hashes(data, starts, ends) % np.uint64(BINS)).astype(np.int32)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
        once = np.unique(text * BINS + bins)
        yield from np.split((once % BINS).astype(np.int32), np.searchsorted(once, np.arange(1, len(bounds) - 1) * BINS))


def telling_bins(sets: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Bins whose share of toxic texts differs from the overall share by more than chance explains."""
    bins, share = np.concatenate(sets), labels.mean()
    texts = np.bincount(bins, minlength=BINS)
    toxic = np.bincount(bins, np.repeat(labels, [len(s) for s in sets]), minlength=BINS)
    errors = np.abs(toxic - share * texts) / np.sqrt(share * (1 - share) * np.maximum(texts, 1))
    return np.flatnonzero((texts >= MIN_TEXTS) & (errors >= MIN_ERRORS))


def telling_pairs(sets: list[np.ndarray], wrong: np.ndarray, spread: float) -> np.ndarray:
    """Bins that stand next to another one in more of the ``wrong`` texts than chance explains.

    ``spread`` is the standard deviation of one label. All pairs of bins that share
    ``MIN_PAIR_TEXTS`` wrong texts are looked at.
    """
    missed = [s for s, w in zip(sets, wrong, strict=True) if w]
    if len(missed) < MIN_PAIR_TEXTS:
        return np.zeros(0, int)
    some = np.flatnonzero(np.bincount(np.concatenate(missed), minlength=BINS) >= MIN_PAIR_TEXTS)
    place = np.full(BINS, -1)
    place[some] = np.arange(len(some))

    def table(part: list[np.ndarray], rows: int) -> np.ndarray:
        held = np.zeros((rows, len(some)), bool)
        for row, bins in zip(held, part, strict=False):
            row[place[bins][place[bins] >= 0]] = True
        return held

    # One bit for each text, so that the texts of two bins are counted without a table of all pairs.
    bits = np.concatenate([np.packbits(table(sets[at:at + 1024], 1024), axis=0) for at in range(0, len(sets), 1024)])
    bits = np.ascontiguousarray(bits.T).view(np.uint64)
    held, telling = table(missed, len(missed)).astype(np.float32), np.zeros(len(some), bool)
    for at in range(0, len(some), 256):
        common = held[:, at:at + 256].T @ held[:, at:]
        left, right = np.nonzero(np.triu(common >= MIN_PAIR_TEXTS, 1))
        for first in range(0, len(left), 1 << 14):
            a, b = left[first:first + (1 << 14)], right[first:first + (1 << 14)]
            texts = np.bitwise_count(bits[at + a] & bits[at + b]).sum(axis=1, dtype=np.int64)
            found = common[a, b] - wrong.mean() * texts >= MIN_ERRORS * spread * np.sqrt(texts)
            telling[at + a[found]] = telling[at + b[found]] = True
    return some[telling]


@dataclass
class FactorizationMachine:
    """``bias``, one ``weight`` and ``FACTORS`` factors for each bin."""

    bias: float
    weight: np.ndarray
    factors: np.ndarray

    def raw(self, bins: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and each text's summed factors.

        Text ``i`` has ``bins[firsts[i]:firsts[i + 1]]``.
        """
        def total(x: np.ndarray) -> np.ndarray:
            sums = np.concatenate((np.zeros((1, *x.shape[1:])), np.cumsum(x, axis=0, dtype=np.float64)))
            return sums[firsts[1:]] - sums[firsts[:-1]]

        v = self.factors[bins]
        summed = total(v)
        pairs = 0.5 * ((summed ** 2).sum(axis=1) - total((v ** 2).sum(axis=1)))
        return self.bias + total(self.weight[bins]) + pairs, summed

    def scores(self, sets: list[np.ndarray]) -> np.ndarray:
        """Chance that each text is toxic."""
        firsts = np.cumsum([0, *map(len, sets)])
        raw = self.raw(np.concatenate(sets) if sets else np.zeros(0, int), firsts)[0]
        return 1.0 / (1.0 + np.exp(-np.clip(raw, -30, 30)))

    @classmethod
    def fit(cls, sets: list[np.ndarray], labels: np.ndarray, seed: int = 3) -> FactorizationMachine:
        """Fit on the bins that tell something alone, then also on those that do so in pairs."""
        share = float(labels.mean()) if len(labels) else 0.0
        if share in (0.0, 1.0):
            return cls.fit_bins(sets, labels, np.zeros(0, int), seed)
        alone = telling_bins(sets, labels)
        machine = cls.fit_bins(sets, labels, alone, seed)
        wrong = np.concatenate([machine.scores(sets[at:at + BATCH]) for at in range(0, len(sets), BATCH)]) >= 0.5
        used = np.union1d(alone, telling_pairs(sets, wrong != (labels == 1), np.sqrt(share * (1 - share))))
        return machine if len(used) == len(alone) else cls.fit_bins(sets, labels, used, seed)

    @classmethod
    def fit_bins(cls, sets: list[np.ndarray], labels: np.ndarray, used: np.ndarray, seed: int) -> FactorizationMachine:
        """Logistic loss over the ``used`` bins, minimised in small batches with a step size for each parameter (AdaGrad)."""
        rng = np.random.default_rng(seed)
        share = float(labels.mean()) if len(labels) else 0.0
        machine = cls(float(np.log((share + 1e-6) / (1 - share + 1e-6))), np.zeros(BINS, np.float32),
                      np.zeros((BINS, FACTORS), np.float32))
        if not len(used):
            return machine
        place = np.full(BINS, -1)
        place[used] = np.arange(len(used))
        sets = [place[s][place[s] >= 0] for s in sets]
        small = cls(machine.bias, np.zeros(len(used)), rng.normal(0, 0.01, (len(used), FACTORS)))
        steps = [np.full(p.shape, 1e-3) for p in (small.weight, small.factors)]
        for epoch in range(EPOCHS):
            order = rng.permutation(len(sets))
            for at in range(0, len(order), BATCH):
                mine = order[at:at + BATCH]
                firsts = np.cumsum([0, *(len(sets[i]) for i in mine)])
                bins = np.concatenate([sets[i] for i in mine])
                raw, summed = small.raw(bins, firsts)
                wrong = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[mine]) / len(mine)
                each = np.repeat(wrong, np.diff(firsts))
                now, at_bin = np.unique(bins, return_inverse=True)
                pull = each[:, None] * (np.repeat(summed, np.diff(firsts), axis=0) - small.factors[bins])
                slopes = (np.bincount(at_bin, each), np.stack([np.bincount(at_bin, p) for p in pull.T], axis=1))
                small.bias -= RATE * wrong.sum()
                for parameter, step, slope in zip((small.weight, small.factors), steps, slopes, strict=True):
                    slope = slope + SHRINK / len(mine) * parameter[now]
                    step[now] += slope ** 2
                    parameter[now] -= RATE * slope / np.sqrt(step[now])
        machine.bias = small.bias
        machine.weight[used], machine.factors[used] = small.weight, small.factors
        return machine


def fit_on_labels(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorizationMachine:
    """Fit on the texts of ``docs (id, text)`` with ``labels (id, toxic)``, at most ``sample`` of them."""
    chosen = labels.filter("toxic IN (0, 1)").orderBy(F.xxhash64("id"), "toxic").limit(sample)

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array(list(term_bins(batch.column(0))), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([sets, batch.column(1)], names=["bins", "toxic"])

    rows = (docs.join(chosen, "id").select("text", F.col("toxic").cast("int").alias("toxic"))
            .mapInArrow(binned, "bins array<int>, toxic int").toArrow())
    sets = [s for part in rows["bins"].chunks if len(part)
            for s in np.split(part.flatten().to_numpy(), np.cumsum(part.value_lengths().to_numpy())[:-1])]
    # In an order of their own, so that the fit doesn't depend on how tasks ended.
    order = sorted(range(len(sets)), key=lambda i: sets[i].tobytes())
    return FactorizationMachine.fit([sets[i] for i in order], rows["toxic"].to_numpy()[order].astype(float))


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1) for every document."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(term_bins(batch.column(1)))
            scores = [machine.scores(sets[i:i + 64]) for i in range(0, len(sets), 64)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *scores]))],
                                             names=[id_col, "score"])

    rows = docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`"))
    return rows.mapInArrow(scored, rows.select(id_col).schema.add("score", "double"))


def without_toxic(docs: DataFrame, machine: FactorizationMachine, text_col: str = "text",
                  limit: float = 0.5) -> DataFrame:
    """The documents that score below ``limit``, with all their columns."""
    at = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = list(term_bins(batch.column(at)))
            scores = [machine.scores(sets[i:i + 64]) for i in range(0, len(sets), 64)]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0), *scores]) < limit))

    return docs.mapInArrow(clean, docs.schema)
