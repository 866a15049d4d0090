"""Tell a text's language by character language models with Kneser-Ney smoothing.

Texts are lower-cased letters with one space between words. Latin letters a-z
have a class each, all other letters share a few classes by code point, so a
model has at most ``CLASSES ** ORDER`` entries per language, whatever the
corpus. Counts come from all training texts. A language's model interpolates
orders 4 to 1; the entries seen in any language are kept as a sorted array of
hashes with one column of log-probabilities for each language.

The language with the lowest cross-entropy per character wins. A text is
rejected if its cross-entropy lies far above what the language's own training
text has, measured in standard errors for the text's length.

Null texts and texts without letters get ``und`` and score 0. Rows without a
language or text teach nothing. Without any training text all get ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
OTHER_LETTERS = 13
CLASSES = 27 + OTHER_LETTERS
UNKNOWN = "und"
REJECT_ERRORS = 8.0
#: Characters of one text depend on each other, so more than these make it no surer.
FREE_CHARS = 400
LANGUAGES_AT_ONCE = 16
_ASCII = np.full(128, 0, np.int64)
_ASCII[97:123] = _ASCII[65:91] = np.arange(1, 27)


def letters(text: str) -> np.ndarray:
    """Classes of a text's characters: 0 for what parts words, one at each end."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    classes = _ASCII[np.minimum(points, 127)]
    for i in np.flatnonzero(points > 127).tolist() if len(points) < 64 else ():
        classes[i] = 27 + points[i] % OTHER_LETTERS if chr(points[i]).isalpha() else 0
    if len(points) >= 64 and (points > 127).any():
        far, at = np.unique(points[points > 127], return_inverse=True)
        classes[points > 127] = np.array([27 + p % OTHER_LETTERS if chr(p).isalpha() else 0 for p in far.tolist()])[at]
    classes = np.concatenate(([0], classes, [0]))
    return classes[(classes > 0) | np.concatenate(([True], classes[:-1] > 0))]


def gram_numbers(classes: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The number of the ``order``-gram that ends at each character after the first ones, front padded with spaces."""
    padded = np.concatenate((np.zeros(order - 2, np.int64), classes))
    h = np.zeros(len(padded) - order + 1, np.int64)
    for i in range(order):
        h = h * CLASSES + padded[i:i + len(h)]
    return h


def gram_counts(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    """``(lang, gram, n)`` over all rows that have a language and a text."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, np.ndarray] = {}

        def given() -> Iterator[pd.DataFrame]:
            for lang, counts in seen.items():
                grams = np.flatnonzero(counts)
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts[grams]})
            seen.clear()

        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                if lang not in seen and len(seen) >= LANGUAGES_AT_ONCE:
                    yield from given()
                counts = seen.setdefault(lang, np.zeros(CLASSES ** ORDER, np.int64))
                for at in range(0, len(texts), 256):
                    grams = np.concatenate([gram_numbers(letters(t)) for t in texts.iloc[at:at + 256]])
                    found, n = np.unique(grams, return_counts=True)
                    counts[found] += n
        yield from given()

    return (docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
            .mapInPandas(counted, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")))


def kneser_ney(grams: np.ndarray, counts: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Log-probabilities of each wanted gram's last character after the ones before it.

    Shorter grams count in how many different contexts they appear, and every
    order gives the share it discounts to the next shorter one.
    """
    levels = []
    for order in range(ORDER, 0, -1):
        size = CLASSES ** (order - 1)
        contexts, first, at = np.unique(grams // CLASSES, return_index=True, return_inverse=True)
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        total = np.bincount(at, counts)
        levels.append((order, grams, counts, contexts, total, discount * np.bincount(at) / total, discount))
        # The grams without their first character, counted by different first characters.
        grams, counts = np.unique(grams % size, return_counts=True)
    p = np.full(len(wanted), 1.0 / CLASSES)
    for order, grams, counts, contexts, total, left, discount in reversed(levels):
        gram = wanted % CLASSES ** order
        i = np.minimum(np.searchsorted(contexts, gram // CLASSES), len(contexts) - 1)
        known = contexts[i] == gram // CLASSES
        j = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
        own = np.where(grams[j] == gram, np.maximum(counts[j] - discount, 0), 0) / total[i]
        p = np.where(known, own + left[i] * p, p)
    return np.log(p)


@dataclass
class LanguageModels:
    """Models of several languages over one sorted array of gram hashes."""

    languages: list[str]
    grams: np.ndarray
    log_p: np.ndarray
    unseen: np.ndarray
    usual: np.ndarray
    spread: np.ndarray

    @classmethod
    def of(cls, counts: pd.DataFrame) -> LanguageModels:
        """Fit from ``(lang, gram, n)``."""
        grams = np.unique(counts["gram"].to_numpy())
        languages, columns, unseen, usual, spread = [], [], [], [], []
        for lang, own in counts.sort_values(["lang", "gram"]).groupby("lang"):
            g, n = own["gram"].to_numpy(), own["n"].to_numpy()
            log_p = kneser_ney(g, n, grams)
            mine = -log_p[np.searchsorted(grams, g)]
            mean = np.average(mine, weights=n)
            languages.append(str(lang))
            columns.append(log_p)
            # A gram that no language has seen is as likely as the rarest known one.
            unseen.append(log_p.min())
            usual.append(mean)
            spread.append(np.sqrt(np.average((mine - mean) ** 2, weights=n)))
        table = np.stack(columns, axis=1).astype(np.float32) if columns else np.zeros((0, 0), np.float32)
        return cls(languages, grams, table, *(np.array(x) for x in (unseen, usual, spread)))

    def cross_entropies(self, classes: np.ndarray) -> np.ndarray:
        """Mean surprise per character under each language."""
        wanted, n = np.unique(gram_numbers(classes), return_counts=True)
        at = np.minimum(np.searchsorted(self.grams, wanted), len(self.grams) - 1)
        known = self.grams[at] == wanted
        return -(n[known] @ self.log_p[at[known]] + n[~known].sum() * self.unseen) / n.sum()

    def predict(self, text: str | None) -> tuple[str, float, float, bool]:
        """Best language, its score from 0 to 1, its cross-entropy, and whether the text is rejected."""
        classes = letters(text or "")
        chars = int((classes > 0).sum())
        if not chars or not self.languages:
            return UNKNOWN, 0.0, 0.0, True
        h = self.cross_entropies(classes)
        best = int(h.argmin())
        sure = min(chars, FREE_CHARS)
        score = 1.0 / np.exp(np.maximum((h[best] - h) * sure, -700)).sum()
        limit = self.usual[best] + REJECT_ERRORS * self.spread[best] / np.sqrt(sure)
        return self.languages[best], float(score), float(h[best]), bool(h[best] > limit)


def identify_languages(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """``id_col, language, score, cross_entropy, rejected`` for every row.

    Models learn from the rows where ``learn`` is true.
    """
    counts = gram_counts(docs.filter(learn), f"`{lang_col}`", f"`{text_col}`").toPandas()
    models = LanguageModels.of(counts)
    rows = docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`").alias("_text"))

    def predicted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            said = [models.predict(t) for t in batch["_text"]]
            out = pd.DataFrame(said, columns=["language", "score", "cross_entropy", "rejected"])
            out.insert(0, id_col, batch[id_col].array)
            yield out

    schema = rows.select(id_col).schema.add("language", "string").add("score", "double")
    return rows.mapInPandas(predicted, schema.add("cross_entropy", "double").add("rejected", "boolean"))
