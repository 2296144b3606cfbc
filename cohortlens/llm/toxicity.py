"""Toxicity scores by a factorization machine over hashed terms.

A text's distinct terms are hashed into a fixed number of slots. Its score adds
the weights of the slots and, for every pair of them, the product of their
factors, so two terms can be toxic together that are harmless apart. Pairs of a
long text weigh as much in total as those of a short one.

The model is fitted by AdaGrad on a bounded sample of labelled texts. Terms that
tell nothing about the label, neither alone nor in pairs, are left out of it. Null
and empty texts are scored from the intercept alone, texts of any length whole, and
repeated rows alike. Without any labelled text every score is 0.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.decontamination import words_in
from cohortlens.llm.shipping import ship, shipped

# Functions travel to the executors whole, so that these need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


_TEXTS_AT_ONCE = 1000


@dataclass(frozen=True)
class Training:
    """Size of the model, of its sample and of its steps."""

    slots: int = 1 << 18
    factors: int = 4
    sample_texts: int = 20_000
    min_texts: int = 5  # slots of fewer texts keep weight zero ...
    min_signal: float = 3.0  # ... and so do those whose toxic share is within this many standard errors of the average,
    min_pair_signal: float = 6.0  # unless that of a pair is this far above the share of either term alone
    paired_terms: int = 2048  # slots of most toxic texts, whose pairs are looked at
    epochs: int = 12
    batch: int = 64
    rate: float = 0.1
    decay: float = 1e-5


def terms_of(text: str | None, slots: int) -> list[int]:
    """Slots of a text's distinct terms."""
    return sorted({crc32(w) % slots for w in set(words_in(text))})


class FactorizationMachine:
    def __init__(self, how: Training = Training()):
        self.how, self.bias = how, 0.0
        self.weights = np.zeros(how.slots)
        self.pairs = np.random.default_rng(7).normal(0, 0.01, (how.slots, how.factors))

    def score(self, text: str | None) -> float:
        terms = np.array(terms_of(text, self.how.slots), dtype=np.int64)
        terms = terms[self.pairs[terms].any(axis=1)]  # those that learning kept
        pairs = self.pairs[terms]
        both = (np.square(pairs.sum(axis=0)) - np.square(pairs).sum(axis=0)).sum() / 2 / max(len(terms), 1)
        if self.bias == -np.inf:
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[terms].sum() + both, -30, 30))))

    def _stronger_together(self, texts: list[np.ndarray], labels: np.ndarray, seen: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """Slots that make a text toxic only beside another one, however harmless each is alone."""
        how = self.how
        often = np.flatnonzero(toxic >= how.min_texts)
        often = often[np.argsort(-toxic[often], kind="stable")][: how.paired_terms]
        place = np.full(how.slots, -1)
        place[often] = np.arange(len(often))
        both, both_toxic = np.zeros((2, len(often), len(often)), np.float32)
        for at in range(0, len(texts), _TEXTS_AT_ONCE):
            part = texts[at : at + _TEXTS_AT_ONCE]
            holds = np.zeros((len(part), len(often)), np.float32)
            for row, terms in zip(holds, part):
                known = place[terms]
                row[known[known >= 0]] = 1
            both += holds.T @ holds
            bad = holds[labels[at : at + len(part)] == 1]
            both_toxic += bad.T @ bad
        alone = np.clip(toxic[often] / np.maximum(seen[often], 1), 1e-3, 1 - 1e-3).astype(np.float32)
        expected = np.maximum(alone[:, None], alone[None, :])
        excess = both_toxic - expected * both
        strong = (both >= how.min_texts) & (excess >= how.min_pair_signal * np.sqrt(both * expected * (1 - expected)))
        np.fill_diagonal(strong, False)
        return often[strong.any(axis=1)]

    def fit(self, texts: list[np.ndarray], labels: np.ndarray) -> FactorizationMachine:
        """Minimise the logistic loss; both classes weigh alike. Without labels every score is 0."""
        if not texts:
            self.bias, self.pairs[:] = -np.inf, 0.0
            return self
        how, rng = self.how, np.random.default_rng(11)
        share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
        none = np.empty(0, np.int64)
        seen = np.bincount(np.concatenate([*texts, none]), minlength=how.slots)
        toxic = np.bincount(np.concatenate([*(t for t, y in zip(texts, labels) if y == 1), none]), minlength=how.slots)
        signal = np.abs(toxic - share * seen) / np.sqrt(np.maximum(seen, 1) * share * (1 - share))
        held = (seen >= how.min_texts) & (signal >= how.min_signal)
        held[self._stronger_together(texts, labels, seen, toxic)] = True
        self.pairs[~held] = 0.0
        texts = [t[held[t]] for t in texts]
        mass = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        seen_w, seen_v, seen_b = np.full(how.slots, 1e-6), np.full(self.pairs.shape, 1e-6), 1e-6
        for _ in range(how.epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), how.batch):
                rows = order[at : at + how.batch]
                sizes = np.array([len(texts[r]) for r in rows])
                terms = np.concatenate([texts[r] for r in rows])
                owner = np.repeat(np.arange(len(rows)), sizes)
                scale = 1 / np.maximum(sizes, 1)
                pairs = self.pairs[terms]
                sums = np.stack([np.bincount(owner, pairs[:, f], len(rows)) for f in range(how.factors)], axis=1)
                squares = np.bincount(owner, np.square(pairs).sum(axis=1), len(rows))
                margin = self.bias + np.bincount(owner, self.weights[terms], len(rows)) + (np.square(sums).sum(axis=1) - squares) / 2 * scale
                error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[rows]) * mass[rows]
                slots, place = np.unique(terms, return_inverse=True)
                slope = np.bincount(place, error[owner], len(slots)) + how.decay * self.weights[slots]
                pair_slope = (error * scale)[owner, None] * (sums[owner] - pairs)
                slopes = np.stack([np.bincount(place, pair_slope[:, f], len(slots)) for f in range(how.factors)], axis=1)
                slopes = slopes + how.decay * self.pairs[slots]
                seen_w[slots] += slope**2
                seen_v[slots] += slopes**2
                seen_b += error.sum() ** 2
                self.weights[slots] -= how.rate * slope / np.sqrt(seen_w[slots])
                self.pairs[slots] -= how.rate * slopes / np.sqrt(seen_v[slots])
                self.bias -= how.rate * error.sum() / np.sqrt(seen_b)
        return self


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", how: Training = Training()
) -> FactorizationMachine:
    """Fit on at most ``sample_texts`` labelled documents, chosen by a hash of their id."""
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(id_col, F.col(label_col).alias("_label"))
    chosen = known.orderBy(F.xxhash64(id_col), id_col, "_label").limit(how.sample_texts)

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["_label"], "terms": [terms_of(t, how.slots) for t in batch["text"]]})

    texts = docs.select(id_col, F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), id_col)
    rows = texts.select("_label", "text").mapInPandas(terms, "label int, terms array<int>").collect()
    rows.sort(key=lambda r: (r["terms"], r["label"]))
    return FactorizationMachine(how).fit([np.array(r["terms"], dtype=np.int64) for r in rows], np.array([r["label"] for r in rows], dtype=np.float64))


def with_toxicity(docs: DataFrame, machine: FactorizationMachine, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every text; a column of that name is replaced."""
    shared = ship(docs.sparkSession.sparkContext, machine)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shipped(shared)
        for batch in texts:
            yield pd.Series([fitted.score(t) for t in batch], dtype="float64")

    return docs.withColumn("toxicity", score(F.col(text_col).cast("string")))
