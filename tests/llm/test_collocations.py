"""Collocations against a brute-force count in plain Python. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from cohortlens.llm import collocations as C
from cohortlens.llm.shipping import shipped


def brute_force(rows, how):
    counts, totals, found = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= how.min_count}
        absorbed = {
            p[i : i + n] for p, a in frequent.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
            if 100 * a >= how.absorbed_percent * f[p[i : i + n]]
        }
        scored = []
        for p in frequent.keys() - absorbed:
            score, k = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[: how.per_language], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def made_up_rows():
    rng = random.Random(7)
    words = ["New", "york", "city", "the", "of", "é", "Ž", "a\x00b", " ", "x" * 300]
    ends = [" ", " ", "  ", "\t", ", ", ".\n", "! ", "\x0b"]
    rows = [(lang, "".join(rng.choice(words) + rng.choice(ends) for _ in range(200))) for lang in ["en", "de", None, "und", ""] for _ in range(8)]
    return rows + [("en", "new york city hall " * 60)] * 3 + [("en", None), ("fr", ""), (None, None), ("fr", " .,")]


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(C, "_TEXT_AT_ONCE", 64)
    monkeypatch.setattr(C, "_WORDS_AT_ONCE", 500)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "kept", 1) for r in rows], "lang string, text string, phrase string, f int")
    for how in [C.Collocations(min_count=5), C.Collocations(min_count=12, absorbed_percent=50, per_language=7, filter_bits=1 << 15)]:
        got = sorted(map(tuple, C.collocations(docs, how=how).collect()))
        assert got and got == brute_force(rows, how)


def test_nothing_frequent_gives_nothing(spark):
    docs = spark.createDataFrame([("en", "one two three")], "lang string, text string")
    assert C.collocations(docs).collect() == []
    assert C.collocations(docs.where("false")).collect() == []


def test_rare_triples_of_frequent_pairs_are_not_counted_as_text(spark, monkeypatch):
    bitmaps, make = [], C._bitmap
    monkeypatch.setattr(C, "_bitmap", lambda *args: bitmaps.append(make(*args)) or bitmaps[-1])
    text = "one two, two three, " * 30 + "one two three"
    C.count_phrases(spark.createDataFrame([("en", text)], "lang string, text string"))
    (words,) = C._word_lists(text.encode())
    counts = C._phrase_counts("en", words, np.frombuffer(shipped(bitmaps[-1]), np.uint8))
    assert [dict(of) for of in counts] == [{b"one two": 31, b"two three": 31}, {}, {}]
