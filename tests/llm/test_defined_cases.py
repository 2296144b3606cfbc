"""What operators promise in odd cases: empty tables, clashing columns, unrelated rows. All texts are made up."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import chat, decontamination, mixing, secrets, simhash, warc
from cohortlens.llm.language import learn_languages, with_language
from cohortlens.llm.line_cleaning import clean_lines
from cohortlens.llm.toxicity import learn_toxicity, with_toxicity

SCHEMA = "doc_id long, text string, source string, size long, _id string, _source string, _size string, _words string, _lines string, _found string, _blob string"
KEPT = ["_id", "_source", "_size", "_words", "_lines", "_found", "_blob"]
PROSE = "a plain sentence of many words that says nothing in particular and ends here after a while, as such sentences do."


def crowded(spark, n):
    """Documents whose extra columns have names that operators might use themselves."""
    return spark.createDataFrame([(k, f"{PROSE} {k}", "web", 20, *KEPT) for k in range(n)], SCHEMA)


OPERATORS = {
    "lines": lambda spark, docs, folder: clean_lines(docs),
    "secrets": lambda spark, docs, folder: secrets.find_secrets(docs, f"{folder}/ledger"),
    "mix": lambda spark, docs, folder: mixing.mix_sources(docs),
    "near duplicates": lambda spark, docs, folder: simhash.drop_near_duplicates(docs, how=simhash.NearDuplicates(max_bits=0)),
    "leaks": lambda spark, docs, folder: decontamination.with_leaks(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
    "language": lambda spark, docs, folder: with_language(docs, learn_languages(docs.withColumn("lang", F.lit("en")))),
    "toxicity": lambda spark, docs, folder: with_toxicity(docs, learn_toxicity(docs, docs.select("doc_id", F.lit(1).alias("toxic")))),
}


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize("n", [0, 3])
def test_no_row_and_no_column_is_lost(spark, scratch_dir, name, n):
    rows = OPERATORS[name](spark, crowded(spark, n), scratch_dir).collect()
    assert len(rows) == n
    assert all(r[c] == c for r in rows for c in KEPT)


def test_empty_archives_and_conversations(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(spark, warc.write_archives(pages, f"{scratch_dir}/warc")).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digest(turns).count() == 0


def test_header_lines_end_at_line_feeds_only(spark, scratch_dir):
    page = spark.createDataFrame([(1, "u Content-Length: 3\u0085WARC-Type: revisit", "hello world")], "page_id long, url string, html string")
    found = warc.read_archives(spark, warc.write_archives(page, f"{scratch_dir}/warc")).first()
    digest = base64.b32encode(hashlib.sha1(b"hello world").digest()).decode()
    assert (found.record_type, found.payload_bytes, found.payload_digest) == ("response", 11, digest)


def test_unrelated_items_change_no_decision(spark):
    words = [f"q{n}" for n in range(40)]
    apart = " ".join(words[:20] + [f"f{n}" for n in range(100)] + words[20:])  # an item torn apart
    whole = " ".join([f"g{n}" for n in range(333)] + words)
    docs = spark.createDataFrame([(0, apart), (1, whole)], "doc_id long, text string")
    item, other = (7, " ".join(words)), (8, " ".join(f"z{n}" for n in range(900)))
    more = [(100 + k, " ".join(f"z{k}x{n}" for n in range(30))) for k in range(300)]

    def hits(items, **limits):
        table = spark.createDataFrame(items, "item_id long, text string")
        rows = decontamination.with_leaks(docs, table, rules=decontamination.LeakRules(**limits)).collect()
        return {(r.doc_id, x.item_id, round(x.question_overlap, 9)) for r in rows for x in r.leaks}

    assert hits([item]) == hits([item, other]) == hits([item, other, *more]) == hits([item, other, *more], max_index_chars=20_000) == {(1, 7, 1.0)}


def test_a_new_rule_version_replaces_old_findings(spark, scratch_dir):
    docs, ledger = spark.createDataFrame([(1, "x " + "a1" * 13), (2, "b" * 40)], "doc_id long, text string"), f"{scratch_dir}/ledger"
    loose, strict = secrets.SecretRule("hex", "[0-9a-f]{24,}"), secrets.SecretRule("hex", "[0-9a-f]{40,}", version=2)

    def found(rule):
        rows = secrets.find_secrets(docs, ledger, rules=(rule,)).select("doc_id", secrets.listed(F.col("secrets")).alias("spans"))
        return {r.doc_id: r.spans for r in rows.collect()}

    assert found(loose) == {1: "hex:2:28", 2: "hex:0:40"}
    assert found(strict) == {1: "", 2: "hex:0:40"}
    scanned = spark.read.parquet(ledger).count()
    assert found(loose) == {1: "hex:2:28", 2: "hex:0:40"} and spark.read.parquet(ledger).count() == scanned


def test_copies_hide_no_language(spark):
    rows = [("xa", "bal dor min " * 9)] * 1500 + [("xb", f"qui zet vou {k} zetqui") for k in range(900)]
    trees = learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert trees.languages == ["xa", "xb"]
    assert trees.predict("dor bal min dor")[0] == "xa" and trees.predict("vou zet qui qui")[0] == "xb"


def test_loss_text_follows_the_flags(spark):
    turns = spark.createDataFrame([(1, 0, "user", "ask <|"), (1, 1, "assistant", "tell \\<|end|>")], "conv_id long, turn long, role string, text string")
    written = chat.format_conversations(turns)
    flipped = F.transform("segments", lambda s: F.struct(s["text"].alias("text"), (~s["loss"] & s["text"].startswith("ask")).alias("loss")))
    row = written.select(chat.loss_text(F.col("segments")).alias("told"), chat.loss_text(flipped).alias("asked")).first()
    assert (row.told, row.asked) == ("tell \\<|end|>", "ask <|")


def test_words_that_are_toxic_only_together(spark):
    rng = np.random.default_rng(5)
    rows = []
    for k in range(2400):
        first, second = map(bool, rng.random(2) < 0.5)
        words = [f"w{n}" for n in rng.integers(0, 300, 40)] + ["red" if first else "green", "blue" if second else "gold"]
        rows.append((k, " ".join(words), int(first == second)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    machine = learn_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 1900").select("doc_id", "toxic"))
    wrong = with_toxicity(docs.where("doc_id >= 1900"), machine).where("(toxicity >= 0.5) <> (toxic = 1)").count()
    assert wrong <= 10
    nobody = learn_toxicity(docs.select("doc_id", "text"), docs.where("false").select("doc_id", "toxic"))
    assert nobody.score("red blue") == 0.0
