"""Finding benchmark items in training texts.

The test items form a BM25 inverted index whose impacts are divided by each
item's score against itself, so a passage that holds all of an item scores 1
whatever the item's length. Every passage of every document queries the index
by block-max WAND. Upper bounds of whole blocks of items come first, for many
passages at once; where one can reach the threshold, the postings are walked in
item order, skipping ahead while the bounds of the lists or of the blocks at
hand are too low. All items above the threshold are then verified by the overlap
of their question's word shingles and of their answer's words with the passage.

An item is judged in windows of its own: twice its length, overlapping by half, so
it never straddles all of them. Passages are long enough to hold every window of
every item whole. What other items the benchmark has, and how they are divided
into blocks, therefore changes no decision on an item. Documents are
read in place: no shuffle, and no join by words that are common in the corpus.

The index travels to the tasks, so its size is bounded: a benchmark larger than
``max_index_chars`` is searched in several blocks of items.

Null and empty texts hold no items; items without a word are never found.
"""

from __future__ import annotations

import math
import string
import sys
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions travel to the executors whole, so that these need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: ASCII punctuation separates words; letters beyond ASCII are bytes that it leaves alone.
_PUNCTUATION = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
_END = math.inf


@dataclass(frozen=True)
class LeakRules:
    """BM25 parameters and the limits a passage must reach."""

    min_score: float = 0.7  # of the item's score against itself
    shingle_words: int = 5
    min_question_overlap: float = 0.8
    min_answer_overlap: float = 0.8
    min_passage_words: int = 64
    k1: float = 1.2
    b: float = 0.75
    block_postings: int = 64
    item_blocks: int = 64  # blocks of items that are bounded before any posting is read
    common_share: float = 0.05  # terms in more items are bounded by their joint mass in each item
    max_index_chars: int = 16_000_000


def words_in(text: str | None) -> list[bytes]:
    """Lower-case words without punctuation, in UTF-8."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_PUNCTUATION).split()


def _shingles(words: list[bytes], n: int) -> set[tuple[bytes, ...]]:
    return {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))}


class _Postings:
    """One term's items in order, their impacts and the largest impact of each block."""

    def __init__(self, entries: list[tuple[int, float]], block: int):
        self.items = [i for i, _ in entries]
        self.impacts = [x for _, x in entries]
        self.block = block
        self.block_max = [max(self.impacts[k : k + block]) for k in range(0, len(entries), block)]
        self.most = max(self.block_max)


class ItemIndex:
    """Inverted index of test items with normalised BM25 impacts.

    ``items`` are (id, question, answer); ``frequency`` gives the number of items
    of the whole benchmark that hold a word, ``total`` and ``mean_words`` its size.
    """

    def __init__(self, items: list[tuple], frequency: dict[bytes, int], total: int, mean_words: float, rules: LeakRules):
        self.rules, self.ids, self.questions, self.answers, self.impacts, self.steps = rules, [], [], [], [], []
        entries: dict[bytes, list[tuple[int, float]]] = defaultdict(list)
        for item_id, question, answer in items:
            question_words, answer_words = words_in(question), words_in(answer)
            counts = Counter(question_words + answer_words)
            if not counts:
                continue
            n = sum(counts.values())
            impacts = {}
            for word, tf in counts.items():
                rarity = math.log(1 + (total - frequency[word] + 0.5) / (frequency[word] + 0.5))
                impacts[word] = rarity * tf * (rules.k1 + 1) / (tf + rules.k1 * (1 - rules.b + rules.b * n / mean_words))
            own = sum(impacts.values())
            impacts = {word: impact / own for word, impact in impacts.items()}
            for word, impact in impacts.items():
                entries[word].append((len(self.ids), impact))
            self.impacts.append(impacts)
            self.steps.append(max(n, rules.min_passage_words))
            self.ids.append(item_id)
            self.questions.append(_shingles(question_words, rules.shingle_words) if question_words else set())
            self.answers.append(set(answer_words))
        self.postings = {word: _Postings(e, rules.block_postings) for word, e in entries.items()}
        self.step = max(self.steps, default=rules.min_passage_words)
        self._bound_blocks()

    def _bound_blocks(self) -> None:
        """Largest impact of each rare term, and largest joint impact of all common ones, by block of items."""
        n_items, rules = len(self.ids), self.rules
        width = max(1, math.ceil(n_items / rules.item_blocks))
        rare = [w for w, p in self.postings.items() if len(p.items) <= max(2, rules.common_share * n_items)]
        self.rows = {word: k for k, word in enumerate(rare, 1)}
        self.block_most = np.zeros((len(rare) + 1, rules.item_blocks), dtype=np.float32)
        joint = np.zeros(width * rules.item_blocks)
        for word, p in self.postings.items():
            if word in self.rows:
                np.maximum.at(self.block_most[self.rows[word]], np.array(p.items) // width, p.impacts)
            else:
                joint[p.items] += p.impacts
        self.block_common = joint.reshape(rules.item_blocks, width).max(axis=1)

    def _hopeful(self, words: list[bytes], starts: range) -> np.ndarray:
        """The passages in which some block of items can reach the threshold."""
        rows = np.fromiter((self.rows.get(w, 0) for w in words), dtype=np.int64, count=len(words))
        known = np.flatnonzero(rows)
        sums = np.zeros((len(known) + 1, self.rules.item_blocks), dtype=np.float64)
        np.cumsum(self.block_most[rows[known]], axis=0, out=sums[1:])
        at = np.array(starts) - starts[0]
        low, high = np.searchsorted(known, at), np.searchsorted(known, at + 3 * self.step)
        bounds = sums[high] - sums[low] + self.block_common
        return np.flatnonzero((bounds >= self.rules.min_score - 1e-4).any(axis=1))

    def above(self, terms: set[bytes]) -> list[tuple[int, float]]:
        """All items whose score for the terms reaches the threshold, by block-max WAND."""
        least = self.rules.min_score - 1e-9
        lists = [[p.items[0], 0, p] for p in map(self.postings.get, terms) if p]
        found = []

        def forward(entry: list, item: int) -> None:
            p = entry[2]
            entry[1] = bisect_left(p.items, item, entry[1])
            entry[0] = p.items[entry[1]] if entry[1] < len(p.items) else _END

        while True:
            lists = sorted((e for e in lists if e[0] != _END), key=lambda e: e[0])
            bound, pivot = 0.0, None
            for k, entry in enumerate(lists):
                bound += entry[2].most
                if bound >= least:
                    pivot = entry[0]
                    break
            if pivot is None:
                return found
            while k + 1 < len(lists) and lists[k + 1][0] == pivot:
                k += 1
            blocks, ahead = 0.0, lists[k + 1][0] if k + 1 < len(lists) else _END
            for entry in lists[: k + 1]:
                p = entry[2]
                at = bisect_left(p.items, pivot, entry[1])
                if at < len(p.items):
                    blocks += p.block_max[at // p.block]
                    end = (at // p.block + 1) * p.block
                    ahead = min(ahead, p.items[end] if end < len(p.items) else _END)
            if blocks < least:  # no item before the next block or list can reach the threshold
                target = max(ahead, pivot + 1)
                for entry in lists[: k + 1]:
                    forward(entry, target)
            elif lists[0][0] == pivot:
                score = sum(e[2].impacts[e[1]] for e in lists[: k + 1])
                if score >= least:
                    found.append((pivot, score))
                for entry in lists[: k + 1]:
                    forward(entry, pivot + 1)
            else:
                for entry in lists[:k]:
                    if entry[0] < pivot:
                        forward(entry, pivot)

    def _judged(self, item: int, window: list[bytes]) -> tuple[float, float, float] | None:
        """Score, question and answer overlap of an item in a window, if all reach their limits."""
        rules, question, answer, terms = self.rules, self.questions[item], self.answers[item], set(window)
        score = sum(impact for word, impact in self.impacts[item].items() if word in terms)
        if score < rules.min_score - 1e-9:
            return None
        held = _shingles(window, len(next(iter(question)))) if question else set()  # those of short questions are shorter
        asked = len(question & held) / len(question) if question else 1.0
        answered = len(answer & terms) / len(answer) if answer else 1.0
        enough = asked >= rules.min_question_overlap and answered >= rules.min_answer_overlap
        return (score, asked, answered) if enough else None

    def search(self, text: str | None) -> list[tuple]:
        """Verified items of a text: id, best score, question and answer overlap of that window."""
        words, best, judged = words_in(text), {}, set()
        starts = range(0, max(len(words) - 2 * self.step, 1), self.step)
        slabs = [starts[k : k + 256] for k in range(0, len(starts), 256)] if words and self.ids else []
        for start in (s[k] for s in slabs for k in self._hopeful(words[s[0] : s[-1] + 3 * self.step], s)):
            end = start + 3 * self.step
            for item, _ in self.above(set(words[start:end])):
                step = self.steps[item]
                last = max(len(words) - step, 1)  # no window begins beyond: the one before holds the rest
                for at in range(-(-start // step) * step, min(last, end), step):
                    if (item, at) in judged or min(at + 2 * step, len(words)) > end:
                        continue
                    judged.add((item, at))
                    found = self._judged(item, words[at : at + 2 * step])
                    if found:
                        best[item] = max(best.get(item, found), found)
        return [(self.ids[i], *found) for i, found in sorted(best.items())]


def _indexes(items: DataFrame, id_col: str, question_col: str, answer_col: str | None, rules: LeakRules) -> Iterator[ItemIndex]:
    """Indexes of blocks of items, with word statistics over all of them."""
    answer = F.col(answer_col).cast("string") if answer_col else F.lit(None).cast("string")
    table = items.select(F.col(id_col).alias("id"), F.col(question_col).cast("string").alias("question"), answer.alias("answer"))
    size = F.coalesce(F.length("question"), F.lit(0)) + F.coalesce(F.length("answer"), F.lit(0))
    total, chars = table.agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()

    def each_word(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [words_in(q) + words_in(a) for q, a in zip(batch["question"], batch["answer"])]
            yield pd.DataFrame([(w, n) for row in rows for w, n in Counter(row).items()], columns=["word", "n"])

    counts = table.mapInPandas(each_word, "word binary, n long")
    n_blocks = max(1, math.ceil(chars / rules.max_index_chars))
    all_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequencies = counts.groupBy("word").agg(F.count(F.lit(1)).alias("items"))
    for k in range(n_blocks):
        block = table.where(F.pmod(F.xxhash64("id", "question"), F.lit(n_blocks)) == k)
        held = block.mapInPandas(each_word, "word binary, n long").select("word").distinct()
        frequency = {bytes(r["word"]): r["items"] for r in frequencies.join(held, "word", "left_semi").collect()}
        yield ItemIndex([tuple(r) for r in block.collect()], frequency, total, max(all_words / max(total, 1), 1.0), rules)


def with_leaks(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    question_col: str = "text",
    answer_col: str | None = None,
    rules: LeakRules = LeakRules(),
) -> DataFrame:
    """Add ``leaks``: the items found in each document, with score and overlaps (empty if none).

    A document column of that name is replaced.
    """
    leak = T.StructType(
        [
            T.StructField("item_id", items.schema[item_id_col].dataType),
            T.StructField("score", T.DoubleType()),
            T.StructField("question_overlap", T.DoubleType()),
            T.StructField("answer_overlap", T.DoubleType()),
        ]
    )

    def search_with(index: ItemIndex):
        @F.pandas_udf(T.ArrayType(leak))
        def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            names = leak.fieldNames()
            for batch in texts:
                yield pd.Series([[dict(zip(names, hit)) for hit in index.search(t)] for t in batch], dtype=object)

        return search(F.col(text_col).cast("string"))

    found = [search_with(index) for index in _indexes(items, item_id_col, question_col, answer_col, rules)]
    return docs.withColumn("leaks", F.concat(*found) if len(found) > 1 else found[0])
