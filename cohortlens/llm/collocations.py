"""Phrases whose words stand together more often than their parts do, per language.

Counting comes first, in four passes over all texts. Only phrases that occur often
enough matter, and a phrase is never more frequent than its parts. So words are
counted first, then pairs of frequent words and triples of frequent pairs, both by
their hashes alone. The last pass counts the phrases themselves: frequent pairs,
frequent triples, and four words made of these. A bitmap of fixed size tells what
passed, so the many rare phrases never travel as text.
Where two hashes meet, a phrase is counted for nothing and dropped by its exact
count; no frequent phrase is ever missed.

The counts are then read as two sorted streams that tasks walk through in step,
each without hash tables. In prefix order a phrase follows the phrases it begins
with and precedes its extensions by a next word. In suffix order, words read from
the last to the first, the same holds for endings and for extensions by a word in
front. One walk through each gives what a score needs: the counts of every first
part, of every rest, and of the most frequent extension. Longer extensions need
no look, since one by a single word is at least as frequent. Streams are cut by
their first two words; counts of single words come from a merge join, whose hot
words adaptive execution splits.

Null texts are read as empty ones and add nothing; a null language is read as
``und``. Texts of any length count whole; repeated rows count each time. Ties end
in the phrase's byte order. An empty table, or one without frequent phrases, gives
an empty result.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.shipping import ship, shipped
from cohortlens.sources.storage import cut_lineage

# Functions travel to the executors whole, so that these need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BREAK = b"\xff"  # stands for the end of a piece; no UTF-8 text has this byte
_FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + 10 * _BREAK)
_TEXT_AT_ONCE = 1 << 20
_WORDS_AT_ONCE = 1_000_000
_SEED = 42  # Spark's own seed of xxhash64
_HASHES = 1 << 40
_SHARES = 256
_BUCKET_BITS = 8 * 4096  # bits in one bucket of Spark's bitmap functions
MAX_WORDS = 4


@dataclass(frozen=True)
class Collocations:
    """Least count of a phrase, share of its count at which an extension replaces it, phrases per language."""

    min_count: int = 30
    absorbed_percent: int = 80
    per_language: int = 2000
    filter_bits: int = 1 << 27  # size of each bitmap: 16 MB, whatever the corpus


class _Numbered(dict):
    """Numbers words in the order in which they first occur."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _word_lists(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text in order, with a mark at every end of a piece, in parts that end with one."""
    data, at = (text or b"").translate(_FOLDED) + _BREAK, 0
    while at < len(data):
        end = data.find(_BREAK, at + _TEXT_AT_ONCE) + 1 or len(data)
        yield data[at:end].replace(_BREAK, b" " + _BREAK + b" ").split()
        at = end


def _word_hashes(words: list[bytes], lang: str) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word, and whether it is a word and not the end of a piece."""
    numbers = _Numbered()
    at = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    seed = xxhash.xxh64_intdigest(lang.encode("utf-8", "surrogatepass"), _SEED)
    hashes = np.array([xxhash.xxh64_intdigest(w, seed) for w in numbers], np.uint64)[at]
    return hashes, at != numbers.get(_BREAK, -1)


def _run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` words that begin at each word."""
    runs = hashes
    for k in range(1, n):
        runs = runs[:-1] << np.uint64(1) ^ hashes[k:]
    return runs & np.uint64(_HASHES - 1)


def _all_of(flags: np.ndarray, n: int) -> np.ndarray:
    """Whether ``n`` flags in a row are set, from each one on."""
    runs = flags
    for k in range(1, n):
        runs = runs[:-1] & flags[k:]
    return runs


def _passed(hashes: np.ndarray, n: int, bits: np.ndarray) -> np.ndarray:
    """Whether the run of ``n`` words that begins at each word passed."""
    place = _run_hashes(hashes, n) & np.uint64(8 * len(bits) - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _word_counts(words: list[bytes]) -> Counter:
    """Counts of all words, and their number as that of the empty phrase."""
    of = Counter(words)
    of[b""] = len(words) - of.pop(_BREAK)
    return of


def _phrase_counts(lang: str, words: list[bytes], bits: np.ndarray) -> Iterator[Counter]:
    """Counts of the pairs and triples that passed, and of four words whose triples did; one counter for each length."""
    hashes, starts = _word_hashes(words, lang)
    for n in range(2, MAX_WORDS + 1):
        starts = _all_of(starts, 2)
        if n < MAX_WORDS:
            starts &= _passed(hashes, n, bits)
        yield Counter(b" ".join(words[i : i + n]) for i in np.flatnonzero(starts).tolist())


def _held_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """The words of many texts at once, by language."""
    held: dict[str, list[bytes]] = {}
    n_held = 0
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            for words in _word_lists(text):
                held.setdefault(lang, []).extend(words)
                n_held += len(words)
                if n_held >= _WORDS_AT_ONCE:
                    yield from held.items()
                    held, n_held = {}, 0
    yield from held.items()


def _count(docs: DataFrame, frequent: Broadcast | None, how: Collocations) -> DataFrame:
    """Exact counts of phrases by language: ``lang``, ``phrase``, ``f``.

    With a bitmap of frequent pairs and triples, counts phrases of two words and more; without one, single words.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _held_words(batches):
            if frequent is None:
                counters = [_word_counts(words)]
            else:
                counters = _phrase_counts(lang, words, np.frombuffer(shipped(frequent), np.uint8))
            for of in counters:
                phrases, counts = pa.array(list(of), pa.binary()), pa.array(list(of.values()), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(of)), phrases, counts], ["lang", "phrase", "f"])

    partial = docs.mapInArrow(count, "lang string, phrase binary, f long")
    counts = partial.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("f").alias("f"))
    return counts.where((F.col("f") >= how.min_count) | (F.col("phrase") == ""))


def _frequent_runs(docs: DataFrame, n: int, passed: Broadcast, how: Collocations) -> DataFrame:
    """Hashes of the runs of ``n`` words that occur often enough; both runs one word shorter must have passed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _held_words(batches):
            hashes, is_word = _word_hashes(words, lang)
            parts = _all_of(is_word, n - 1) & _passed(hashes, n - 1, np.frombuffer(shipped(passed), np.uint8))
            runs, counts = np.unique(_run_hashes(hashes, n)[_all_of(parts, 2)], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(runs.astype(np.int64)), pa.array(counts)], ["hash", "f"])

    partial = docs.mapInArrow(count, "hash long, f long")
    return partial.groupBy("hash").agg(F.sum("f").alias("f")).where(F.col("f") >= how.min_count).select("hash")


def _bitmap(hashed: DataFrame, bits: int) -> Broadcast:
    """A bitmap of the hashes in column ``hash``, of the same size for any number of them."""
    at = F.col("hash").bitwiseAND(F.lit(bits - 1)) + 1
    buckets = hashed.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)))
    held = bytearray(bits // 8)
    for bucket, part in buckets.collect():  # ``bits`` bits at most
        start = (bucket - 1) * _BUCKET_BITS // 8
        held[start : start + len(part)] = part
    return ship(hashed.sparkSession.sparkContext, bytes(held))


def count_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", how: Collocations = Collocations()) -> DataFrame:
    """Frequent phrases of one to four words by language: ``lang``, ``phrase``, ``f``.

    The empty phrase of a language counts all its words.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").cast("binary").alias("text"))
    words = cut_lineage(_count(docs, None, how))
    frequent_words = words.where("phrase <> ''").select(F.xxhash64("lang", "phrase").alias("hash"))
    pairs = cut_lineage(_frequent_runs(docs, 2, _bitmap(frequent_words, how.filter_bits), how))
    triples = _frequent_runs(docs, 3, _bitmap(pairs, how.filter_bits), how)
    return cut_lineage(words.unionByName(_count(docs, _bitmap(pairs.union(triples), how.filter_bits), how)))


def _walked(phrases: DataFrame, words: DataFrame, columns: list[str], part: str, extension: str) -> DataFrame:
    """One walk through the phrases sorted by the given word columns.

    Adds ``part``, the counts of the phrases of one, two and three words that a
    phrase begins with in this order, and ``extension``, the highest count of a
    phrase one word longer that begins with it.
    """
    lang, first, second, third, fourth = "lang", *columns
    stream = phrases.repartitionByRange(lang, first, second).sortWithinPartitions(lang, *columns)
    two, three = [lang, first, second], [lang, first, second, third]
    in_two = Window.partitionBy(*two).orderBy(third, fourth)
    in_three = Window.partitionBy(*three).orderBy(fourth)
    whole = Window.unboundedPreceding, Window.unboundedFollowing

    def longest(n: int, of: Window) -> Column:
        return F.max(F.when(F.col("n_words") == n, F.col("a"))).over(of.rowsBetween(*whole))

    walked = stream.select(
        "*",
        F.first("a").over(in_two).alias("_two"),
        F.first("a").over(in_three).alias("_three"),
        F.when(F.col("n_words") == 2, longest(3, in_two)).when(F.col("n_words") == 3, longest(4, in_three)).alias(extension),
    )
    singles = words.select(F.col("lang").alias("_lang"), F.col("phrase").alias("_word"), F.col("f").alias("_one"))
    joined = walked.join(singles.hint("merge"), (F.col("lang") == F.col("_lang")) & (F.col(first) == F.col("_word")))
    return joined.select(*phrases.columns, extension, F.array("_one", "_two", "_three").alias(part))


def score_phrases(counts: DataFrame, how: Collocations = Collocations()) -> DataFrame:
    """The strongest phrases of each language, from the counts of ``count_phrases``.

    Each phrase is cut where its score ``2,000,000 * a / (l + r)`` is lowest: ``a`` is its own
    count, ``l`` and ``r`` are those of its parts. Phrases that mostly occur inside a longer one
    are left out.
    """
    split = F.split("phrase", " ")
    phrases = counts.where(F.size(split) > 1).select(
        "lang",
        "phrase",
        F.size(split).alias("n_words"),
        F.col("f").alias("a"),
        *[F.get(split, F.lit(k)).alias(f"w{k + 1}") for k in range(MAX_WORDS)],
        *[F.get(F.reverse(split), F.lit(k)).alias(f"v{k + 1}") for k in range(MAX_WORDS)],
    )
    words = counts.where((F.col("phrase") != "") & (F.size(split) == 1))
    ahead = cut_lineage(_walked(phrases, words, ["w1", "w2", "w3", "w4"], "firsts", "followed"))
    both = _walked(ahead, words, ["v1", "v2", "v3", "v4"], "rests", "preceded")

    a, wide = F.col("a").cast("decimal(20,0)"), "decimal(20,0)"
    extended = F.greatest("followed", "preceded").cast(wide)
    kept = both.where(~F.coalesce(100 * extended >= how.absorbed_percent * a, F.lit(False)))
    cut = F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k")
    cuts = kept.select("lang", "phrase", "a", cut, "firsts", "rests", "n_words").select(
        "lang", "phrase", "a", "k", F.get("firsts", F.col("k") - 1).alias("l"), F.get("rests", F.col("n_words") - F.col("k") - 1).alias("r")
    )
    exact = cuts.withColumn("score", F.expr("2000000 * CAST(a AS DECIMAL(20,0)) DIV (CAST(l AS DECIMAL(20,0)) + r)"))
    weakest = exact.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = weakest.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(_SHARES)))
    for group in (["lang", "share"], ["lang"]):  # the best of each share first, so that no task sorts a whole language
        strongest = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        ranked = ranked.withColumn("rank", F.row_number().over(strongest)).where(F.col("rank") <= how.per_language)
    n = counts.where(F.col("phrase") == "").select("lang", F.col("f").alias("n"))
    return ranked.join(n, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", how: Collocations = Collocations()) -> DataFrame:
    """Count and score the phrases of a table of texts."""
    return score_phrases(count_phrases(docs, lang_col, text_col, how), how)
