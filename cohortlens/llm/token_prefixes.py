"""Exact token counts at every prefix of a text, for byte-level BPE vocabularies.

How many tokens a text has when it is cut after any character is stored once, as
one byte per character, and answers truncation and budget questions without
tokenizing again. The split pattern cuts a text into chunks that never share a
token. Within a chunk, dynamic programming over its bytes finds each prefix's
last token: the one that the merge rules keep apart from the last token of what
stands before it. Counts of recent chunks are kept, as most repeat.

Added special tokens inside a text count as one token where they are complete.
Null texts are read as empty ones, with no tokens.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from cohortlens.llm.shipping import ship, shipped

# Functions travel to the executors whole, so that these need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CHUNK = (
    r"(?:\s*[^\S ])?'(?:[stmd]|re|ve|ll)"  # a contraction, which a blank before it would undo
    r"|\s*(?:\p{L}+|\p{N}+|[^\s\p{L}\p{N}]+)"
    r"|\s+"
)
_KEPT_CHUNKS = 400_000
_KEPT_PAIRS = 1_000_000


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _changes(counts: list[int]) -> bytes:
    """Differences of neighbours as signed bytes."""
    return bytes([(b - a) & 255 for a, b in zip(counts, counts[1:])])


class PrefixCounter:
    """Token counts of prefixes under one vocabulary."""

    def __init__(self, definition: str):
        data, self._model = json.loads(definition), Tokenizer.from_str(definition).model
        letters = _byte_letters()
        self._letters = {b: letters[b] for b in range(256)}
        self._vocab = data["model"]["vocab"]
        self._longest = max(map(len, self._vocab))
        special = [t["content"] for t in data.get("added_tokens", [])]
        self._special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self._chunks, self._space = regex.compile(_CHUNK), regex.compile(r"\s*")
        self._apart: dict[tuple[str, str], bool] = {}
        self._known: dict[str, tuple[bytes, int]] = {}

    def _stands_apart(self, before: str, token: str) -> bool:
        if len(self._apart) >= _KEPT_PAIRS:
            self._apart.clear()
        merged = [t.value for t in self._model.tokenize(before + token)]
        apart = self._apart[before, token] = merged == ([before, token] if before else [token])
        return apart

    def _piece(self, text: str) -> list[int]:
        """Tokens at each character end of text that the split pattern keeps in one piece."""
        raw = text.encode("utf-8", "surrogatepass")
        piece = raw.decode("latin-1").translate(self._letters)
        counts, last, vocab, apart = [0], [""], self._vocab, self._apart
        for end in range(1, len(piece) + 1):
            for start in range(end - 1, max(-1, end - 1 - self._longest), -1):
                token = piece[start:end]
                if token in vocab:
                    fits = apart.get((last[start], token))
                    if fits or fits is None and self._stands_apart(last[start], token):
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break
        if len(piece) == len(text):
            return counts[1:]
        return [n for n, following in zip(counts[1:], [*raw[1:], 0]) if following & 0xC0 != 0x80]

    def _chunk(self, chunk: str) -> list[int]:
        """Tokens at each character end of a chunk, cut there."""
        space = self._space.match(chunk)[0]
        word = chunk[len(space) :]
        counts = [1] if space == " " else self._piece(space) if space else []
        if not word:
            return counts
        before = counts[-2] if len(counts) > 1 else 0
        if space.endswith(" "):
            return counts + [before + n for n in self._piece(" " + word)[1:]]
        if space:
            before += self._piece(space[-1])[-1]
        inside = self._piece(word)
        if len(word) == 3 and word in ("'re", "'ve", "'ll"):
            inside[1] = 2  # cut after its first letter it is no contraction yet
        return counts + [before + n for n in inside]

    def _steps(self, chunk: str) -> tuple[bytes, int]:
        known = self._known.get(chunk)
        if known is None:
            counts = self._chunk(chunk)
            known = _changes([0, *counts]), counts[-1]
            if len(self._known) >= _KEPT_CHUNKS:
                self._known.clear()
            self._known[chunk] = known
        return known

    def steps(self, text: str | None) -> tuple[bytes, int]:
        """Change of the token count with each character, and the count of the whole text."""
        text = text or ""
        marks = list(self._special.finditer(text)) if self._special else []
        steps, total, at = [], 0, 0
        for mark in [*marks, None]:
            chunks = self._chunks.findall(text, at, mark.start() if mark else len(text))
            for known in map(self._steps, chunks):
                steps.append(known[0])
                total += known[1]
            if mark:
                # until it is complete, a special token is ordinary text that may join the last chunk
                tail = chunks[-1] if chunks else ""
                base, cuts = total - (self._steps(tail)[1] if tail else 0), []
                for n in range(1, len(mark[0])):
                    cuts.append(base + sum(self._steps(c)[1] for c in self._chunks.findall(tail + mark[0][:n])))
                steps.append(_changes([total, *cuts, total + 1]))
                total, at = total + 1, mark.end()
        return b"".join(steps), total


class _SharedCounter:
    """A counter that is built where it is used and then lives as long as its worker."""

    def __init__(self, definition: str):
        self.definition, self.counter = definition, None

    def get(self) -> PrefixCounter:
        self.counter = self.counter or PrefixCounter(self.definition)
        return self.counter


def with_token_prefixes(docs: DataFrame, definition: str, text_col: str = "text") -> DataFrame:
    """Add ``tokens``: a struct of ``n_tokens`` and ``steps``, the count's change at each character.

    ``definition`` is the vocabulary's JSON text. A column named ``tokens`` is replaced.
    """
    shared = ship(docs.sparkSession.sparkContext, _SharedCounter(definition))

    @F.pandas_udf("n_tokens long, steps binary")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = shipped(shared).get()
        for batch in texts:
            found = [counter.steps(t) for t in batch]
            yield pd.DataFrame({"n_tokens": [n for _, n in found], "steps": [s for s, _ in found]})

    return docs.withColumn("tokens", count(F.col(text_col).cast("string")))


@F.pandas_udf(LongType())
def tokens_before(steps: pd.Series, n_chars: pd.Series) -> pd.Series:
    """Tokens of a text cut after ``n_chars`` characters."""
    return pd.Series([int(np.frombuffer(s[: max(int(n), 0)], np.int8).sum(dtype=np.int64)) for s, n in zip(steps, n_chars)])


@F.pandas_udf(LongType())
def chars_within(steps: pd.Series, budget: pd.Series) -> pd.Series:
    """Characters of the longest prefix that has at most ``budget`` tokens."""

    def longest(s: bytes, most: int) -> int:
        fits = np.flatnonzero(np.cumsum(np.frombuffer(s, np.int8), dtype=np.int64) <= most)
        return int(fits[-1]) + 1 if len(fits) else 0

    return pd.Series([longest(s, n) for s, n in zip(steps, budget)])
