"""Line-first quality rules: drop failing lines, then documents that lose too much text.

Each line is judged on its own by three rules: punctuation (mostly marks and
symbols instead of letters), navigation (short labels strung together with
separators) and boilerplate (a short line holding a stock phrase). Documents
are then judged on the share of text their failing lines held, and on base
measures over the whole text. Everything is one projection of native
expressions over the document table, without a shuffle.

Null and empty texts have no words and are not kept. A document column named
like a result column is replaced by the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.expressions import SPACES, bind, text_of, unused, words_of

#: Stock phrases of page furniture, in lower case.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "click here to",
    "enable javascript",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "this site uses cookies",
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the line and document rules."""

    max_mark_share: float = 0.18  # marks and symbols among a line's characters
    min_separators: int = 3  # separators that make a line a navigation bar ...
    max_words_between: float = 3.0  # ... when its labels are this short on average
    max_boilerplate_words: int = 40  # longer lines are prose that mentions the phrase
    max_lost_share: float = 0.3  # text held by failing lines
    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30


def _repeated_words(words: Column, window: int) -> Column:
    """Words lying in a window of ``window`` words that occurs at least twice in the text.

    Windows are compared by 64-bit hashes. Sorting (hash, position) pairs brings
    equal windows together; the words that their positions cover are then counted
    once each.
    """

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts,
            lambda at, k: F.least(F.lit(window), F.coalesce(F.get(starts, k + 1) - at, F.lit(window))),
        )
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, n: total + n)

    def repeated_starts(pairs: Column) -> Column:
        twice = F.filter(
            pairs,
            lambda p, k: F.coalesce(p["hash"] == F.get(pairs, k + 1)["hash"], F.lit(False))
            | ((k > 0) & F.coalesce(p["hash"] == F.get(pairs, F.greatest(k - 1, F.lit(0)))["hash"], F.lit(False))),
        )
        return F.sort_array(F.transform(twice, lambda p: p["at"]))

    def of_windows(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("hash"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            bind(bind(pairs, repeated_starts), covered)
        )

    def widened(hashes: Column, span: int) -> Column:
        """Hashes of whole windows from hashes of ``span`` words, pairing two of them at a time."""
        if span == window:
            return of_windows(F.slice(hashes, F.lit(1), F.size(hashes) - (window - 1)))
        step = min(span, window - span)
        pairs = F.transform(hashes, lambda h, k: F.xxhash64(h, F.get(hashes, k + step)))
        return bind(pairs, lambda wider: widened(wider, span + step))

    return F.when(F.size(words) < window, F.lit(0).cast("long")).otherwise(
        bind(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: widened(hashes, 1))
    )


def _line_fails(line: Column, has_phrase: Column, rules: LineRules) -> Column:
    """Whether a line that holds a word breaks the punctuation, navigation or boilerplate rule."""

    def by_marks(marks: Column) -> Column:
        separators = F.length(F.regexp_replace(marks, "[^|>»·]+", ""))
        navigation = (separators >= rules.min_separators) & (
            F.size(words_of(line)) - separators <= rules.max_words_between * (separators + 1)
        )
        return (F.length(marks) > rules.max_mark_share * F.length(line)) | navigation

    boilerplate = (
        has_phrase
        & line.rlike("(?i)" + "|".join(BOILERPLATE_PHRASES))
        & (F.size(words_of(line)) <= rules.max_boilerplate_words)
    )
    return bind(F.regexp_replace(line, r"[\p{L}\p{M}\p{N}\x20\x09-\x0D]+", ""), by_marks) | boilerplate


def clean_lines(docs: DataFrame, text_col: str = "text", rules: LineRules = LineRules()) -> DataFrame:
    """Measure and clean every document.

    Adds the base measures ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``, then ``base_failed``, ``clean_text``
    (the text without its failing lines), ``lost_share`` and ``kept``.
    """
    text = text_of(text_col)
    has_word = r"[^\x20\x09-\x0D]"

    def measures(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words, rules.window_words).alias("n_repeat_words"),
        )

    def lines_measured(lines: Column) -> Column:
        filled = F.filter(lines, lambda x: x.rlike(has_word))
        return F.struct(
            bind(filled, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
            bind(any_phrase, lambda phrase: without_failures(lines, phrase)).alias("clean"),
        )

    def without_failures(lines: Column, has_phrase: Column) -> Column:
        return F.array_join(
            F.filter(lines, lambda x: ~(x.rlike(has_word) & _line_fails(x, has_phrase, rules))), "\n"
        )

    any_phrase = bind(F.lower(text), lambda t: reduce(or_, [t.contains(p) for p in BOILERPLATE_PHRASES]))

    of_words, of_lines = unused(docs, "_words"), unused(docs, "_lines")
    measured = docs.withColumns(
        {
            of_words: bind(words_of(text), measures),
            of_lines: bind(F.split(text, "\n"), lines_measured),
            "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"),
        }
    )
    n_words, repeats = F.col(f"{of_words}.n_words"), F.col(f"{of_words}.n_repeat_words")
    failed = (n_words < rules.min_words) | (100 * repeats > rules.max_repeat_percent * n_words)
    lost = F.when(F.length(text) == 0, F.lit(0.0)).otherwise(1 - F.length(F.col(f"{of_lines}.clean")) / F.length(text))
    return (
        measured.withColumns(
            {
                "n_words": n_words,
                "word_chars": F.col(f"{of_words}.word_chars"),
                "n_dup_lines": F.col(f"{of_lines}.n_dup_lines"),
                "n_repeat_words": repeats,
                "base_failed": failed,
                "clean_text": F.col(f"{of_lines}.clean"),
                "lost_share": lost,
            }
        )
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= rules.max_lost_share))
        .drop(of_words, of_lines)
    )
