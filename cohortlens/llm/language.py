"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to a few bytes long. A byte costs
the bits that its longest known context gives it; a context that has never seen
the byte charges its escape and hands over to the next shorter one. The language
that codes the whole text in the fewest bits is predicted.

Trees are learnt from a bounded sample of labelled texts and then frozen. The
trees of all languages share their nodes, so a text is walked once, with array
look-ups for all of its bytes at a time.

Texts that are null or have no letter are ``und`` with score zero. Of languages that
code a text equally well, the first in code point order is predicted. Texts of any
length are coded whole, repeated rows alike, and an empty table gives an empty one.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.expressions import unused
from cohortlens.llm.shipping import ship, shipped

# Functions travel to the executors whole, so that these need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DEAD = 1
_BYTES_AT_ONCE = 1 << 20


class ContextTrees:
    """Frozen context trees of several languages."""

    def __init__(self, samples: dict[str, str], depth: int = 3):
        self.languages, self.depth = sorted(samples), depth
        if not samples:
            return
        texts = [np.frombuffer(samples[k].encode("utf-8", "surrogatepass"), np.uint8).astype(np.int64) for k in self.languages]
        grams, counts = [], []  # by length: sorted codes of all languages, counts by language
        for n in range(1, depth + 2):
            codes = [sum(t[k : len(t) - n + 1 + k] << 8 * (n - 1 - k) for k in range(n)) for t in texts]
            known = np.unique(np.concatenate(codes))
            grams.append(known)
            counts.append(np.stack([np.bincount(np.searchsorted(known, c), minlength=len(known)) for c in codes]))
        symbols = grams[0]
        self.symbol = np.zeros(256, np.int64)
        self.symbol[symbols] = np.arange(1, len(symbols) + 1)
        starts = np.cumsum([2, *map(len, grams)])
        self.follow = np.full((starts[-2], len(symbols) + 1), _DEAD, np.int32)
        self.code_bits = np.zeros((starts[-1], len(texts)), np.float32)  # less the escapes down to the gram's context
        self.escape_bits = np.zeros((starts[-2], len(texts)), np.float32)  # of a context and all shorter ones
        shorter_cost = None
        for level, (known, count) in enumerate(zip(grams, counts)):
            if level:
                above = np.searchsorted(grams[level - 1], known >> 8)
                context = starts[level - 1] + above
                size = len(grams[level - 1])
                backed = np.searchsorted(grams[level - 1], known & (1 << 8 * level) - 1)
            else:
                above, context, size = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64), 1
            seen = np.stack([np.bincount(above, weights=c, minlength=size) for c in count])
            kinds = np.stack([np.bincount(above, weights=c > 0, minlength=size) for c in count])
            escape = np.where(seen > 0, np.log2(np.maximum(seen + kinds, 1) / np.maximum(kinds, 1)), 0.0)
            shorter = shorter_cost[:, backed] if level else np.full(count.shape, 8.0)
            total = np.maximum((seen + kinds)[:, above], 1)
            cost = np.where(count > 0, np.log2(total / np.maximum(count, 1)), escape[:, above] + shorter)
            if level:
                parents = starts[level - 1] + np.arange(size)
                suffix = starts[level - 2] + np.searchsorted(grams[level - 2], grams[level - 1] & (1 << 8 * (level - 1)) - 1) if level > 1 else np.zeros(size, np.int64)
                self.escape_bits[parents] = escape.T + self.escape_bits[suffix]
            else:
                self.escape_bits[0] = escape[:, 0]
            nodes = starts[level] + np.arange(len(known))
            self.follow[context, self.symbol[known & 255]] = nodes
            self.code_bits[nodes] = cost.T - self.escape_bits[context]
            shorter_cost = cost
        self.code_bits[0] = 8.0

    def bits(self, text: str) -> np.ndarray:
        """Code length of a text under each language."""
        raw = self.symbol[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
        total = np.zeros(len(self.languages))
        for at in range(0, len(raw), _BYTES_AT_ONCE):
            begin = max(0, at - self.depth)
            part = raw[begin : at + _BYTES_AT_ONCE]
            node = self.follow[0, part]
            gram, context = np.where(node == _DEAD, 0, node), np.zeros(len(part), np.int64)
            for _ in range(self.depth):
                before = np.concatenate(([_DEAD], node[:-1]))
                context = np.where(before == _DEAD, context, before)
                node = self.follow[before, part]
                gram = np.where(node == _DEAD, gram, node)
            total += (self.code_bits[gram] + self.escape_bits[context])[at - begin :].sum(axis=0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its share of the likelihood."""
        if text is None or not self.languages or not any(map(str.isalpha, text)):
            return "und", 0.0
        ahead = np.exp2(np.maximum(-1000.0, (bits := self.bits(text)).min() - bits))
        return self.languages[int(bits.argmin())], float(1 / ahead.sum())


def learn_languages(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", docs_per_language: int = 300, depth: int = 3
) -> ContextTrees:
    """Trees from about ``docs_per_language`` different texts of each language, chosen by a hash of the text.

    However often a text is repeated, it counts once, so copies neither crowd out a
    language's other texts nor hide it. Without labelled texts every prediction is ``und``.
    """
    texts = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    totals = texts.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text")).alias("n"))
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = texts.join(F.broadcast(totals), "lang").where(share * F.col("n") < docs_per_language)
    sample = sample.select("lang", "text").distinct()
    samples: dict[str, list[str]] = {}
    for row in sample.toLocalIterator():
        samples.setdefault(row["lang"], []).append(row["text"])
    return ContextTrees({k: "\n".join(sorted(v)) + "\n" * (depth + 1) for k, v in samples.items()}, depth)


def with_language(docs: DataFrame, trees: ContextTrees, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every text; columns of these names are replaced."""
    shared = ship(docs.sparkSession.sparkContext, trees)

    @F.pandas_udf("lang string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shipped(shared)
        for batch in texts:
            yield pd.DataFrame([known.predict(t) for t in batch], columns=["lang", "score"])

    held = unused(docs, "_found")
    found = docs.withColumn(held, predict(F.col(text_col).cast("string")))
    return found.withColumns({"lang_pred": F.col(f"{held}.lang"), "score": F.col(f"{held}.score")}).drop(held)
