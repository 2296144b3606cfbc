"""Corpus operators against brute force, round trips and held-out rows. All texts are made up."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cohortlens.llm import chat, decontamination, mixing, secrets, simhash, warc
from cohortlens.llm.components import connected_components
from cohortlens.llm.language import learn_languages, with_language
from cohortlens.llm.line_cleaning import clean_lines
from cohortlens.llm.token_prefixes import PrefixCounter, chars_within, tokens_before, with_token_prefixes
from cohortlens.llm.toxicity import learn_toxicity, with_toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PROSE = " ".join(f"word{k % 37} runs{k % 11}" for k in range(40)) + "."
ODD_TEXTS = [None, "", " \t\n", "a", "é😀 ñ x", PROSE, PROSE, "x" * 3000, "ha ha " * 400, "a | b | c | d\n" + PROSE]


def documents(spark, texts):
    rows = [(k, t, "en", None if k % 3 else "web") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_quality_measures_match_brute_force(spark):
    found = {r.doc_id: r for r in clean_lines(documents(spark, ODD_TEXTS)).collect()}
    for k, text in enumerate(ODD_TEXTS):
        words, starts, covered = WORD.findall(text or ""), defaultdict(list), set()
        for at in range(len(words) - 7):
            starts[tuple(words[at : at + 8])].append(at)
        for places in starts.values():
            if len(places) > 1:
                covered.update(i for at in places for i in range(at, at + 8))
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = found[k]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_repeat_words, r.n_dup_lines) == (len(covered), len(lines) - len(set(lines)))
    assert found[5].kept and not found[0].kept and not found[8].kept
    assert found[9].clean_text == PROSE  # the navigation line is gone


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = [f"w{n}" for n in rng.integers(0, 5000, 400)]
    texts = [*ODD_TEXTS, " ".join(base), " ".join(base[:-1]), " ".join(base[1:]), " ".join(reversed(base))]
    got = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    marks = []
    for text in texts:
        words = WORD.findall((text or "").lower() if (text or "").isascii() else (text or ""))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        marks.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(marks):
            for j, b in enumerate(marks):
                if (a ^ b).bit_count() <= 3:
                    group[i] = group[j] = min(group[i], group[j])
    for k, mark in enumerate(marks):
        assert got[k].simhash % 2**64 == mark
        assert got[k].component_id == group[k]


def test_every_pair_within_the_distance_is_linked():
    rng = np.random.default_rng(5)
    points = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    near = points[:400] ^ (np.uint64(1) << rng.integers(0, 63, 400, dtype=np.uint64))
    dense = np.uint64(12345) ^ (np.uint64(1) << np.arange(60, dtype=np.uint64))
    links = simhash.links_within(np.concatenate([points, near, dense]), 3, block=64)
    linked = {int(x) for x in links.ravel()}
    assert {int(x) for x in np.concatenate([points[:400], near, dense])} <= linked
    assert len(links) < 2 * len(linked)  # stars, not the 1,770 pairs of the dense group


def test_links_over_many_shards_give_the_groups_of_brute_force(spark):
    rng = np.random.default_rng(11)
    marks = rng.integers(0, 2**64, 1500, dtype=np.uint64)
    for bits in (1, 2, 3, 4):  # made-up near copies with up to four bits turned, some of them in a chain
        turned = np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 64, (bits, 250), dtype=np.uint64), axis=0)
        marks = np.concatenate([marks, marks[-250:] ^ turned])
    marks = np.unique(marks)
    near = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 3
    root = np.arange(len(marks))
    while (lower := np.where(near, root[None, :], len(marks)).min(axis=1)).tolist() != root.tolist():
        root = lower
    table = spark.createDataFrame([(int(m),) for m in marks.view(np.int64)], "mark long")
    for how in (simhash.NearDuplicates(shard_size=150, block_size=16), simhash.NearDuplicates()):
        found = connected_components(simhash.link_fingerprints(table, "mark", how)).collect()
        group = {int(m): int(m) for m in marks.view(np.int64)} | {r.node: r.root for r in found}
        pairs = {(group[int(m)], int(r)) for m, r in zip(marks.view(np.int64), root)}
        assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len(set(root.tolist()))


def test_components_reach_their_smallest_node(spark):
    chain = [(k, k + 1) for k in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)]
    links = spark.createDataFrame(chain, "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {**{k: 0 for k in range(1, 41)}, 101: 100}
    assert connected_components(links.where("false")).count() == 0


def test_benchmark_items_are_found_whole_only(spark):
    items = [(k, " ".join(f"q{k}x{n}" for n in range(30)), f"answer{k}") for k in range(20)] + [(99, None, None)]
    bench = spark.createDataFrame(items, "item_id long, question string, answer string")
    filler = " ".join(f"f{n}" for n in range(500))
    texts = [
        f"{filler} {items[3][1]} answer3 {filler}",
        f"{items[3][1]} {filler}",  # without the answer
        f"{filler} {items[4][1][:60]}",
        None,
        "",
    ]
    found = decontamination.with_leaks(documents(spark, texts), bench, question_col="question", answer_col="answer")
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found.collect()} == {0: [3], 1: [], 2: [], 3: [], 4: []}


def test_secrets_are_scanned_once_per_version(spark, scratch_dir):
    texts = ["token=token: abcdefgh", "é password = 'hunter22' AKIA" + "Z" * 16, None, "token=token: abcdefgh", "a" * 24]
    docs, ledger = documents(spark, texts), f"{scratch_dir}/ledger"
    found = {r.doc_id: r.s for r in secrets.find_secrets(docs, ledger).select("doc_id", secrets.listed(F.col("secrets")).alias("s")).collect()}
    assert found == {0: "", 1: "assign:2:22,access:24:44", 2: "", 3: "", 4: "hex:0:24"}
    assert spark.read.parquet(ledger).count() == 4
    secrets.update_ledger(docs, ledger)
    assert spark.read.parquet(ledger).count() == 4
    newer = (secrets.SecretRule("hex", "[0-9a-f]{20,}", version=2),)
    secrets.update_ledger(docs, ledger, rules=newer)
    assert spark.read.parquet(ledger).where(F.array_contains("scanned", "hex@2")).count() == 4


def test_mix_meets_targets(spark):
    sizes = spark.range(4000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 2 == 0, "big").when(F.col("id") % 7 == 0, "mid").alias("source"),
        (F.col("id") * 37 % 211).alias("size"),
    )
    rows = mixing.mix_sources(sizes).collect()
    assert len(rows) == 4000 and all(0 <= r.copies <= 2 for r in rows)
    for source in ("big", "mid", None):
        of = [r for r in rows if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in of) - of[0].target) <= 20
    total = sum({r.source: r.target for r in rows}.values())
    assert total == pytest.approx(1.5 * sum(r["size"] for r in rows))


def test_small_documents_make_up_for_large_ones(spark):
    # Each source has one document of 2,500 words, others of up to 100; rows 0 to 9 are there twice.
    # What the large one leaves missing is made up until the next small one would be too much.
    sizes = spark.range(600).select(
        F.col("id").alias("doc_id"),
        F.concat(F.lit("s"), F.col("id") % 3).alias("source"),
        F.when(F.col("id") < 3, 2500).otherwise(F.col("id") % 100 + 1).alias("size"),
    )
    rows = mixing.mix_sources(sizes.union(sizes.where("doc_id < 10"))).collect()
    assert len(rows) == 610 and all(0 <= r.copies <= 2 for r in rows)
    for source in ("s0", "s1", "s2"):
        of = [r for r in rows if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in of) - of[0].target) <= 100


def test_sources_of_ten_documents_end_near_their_targets(spark):
    rng = np.random.default_rng(8)
    sizes = [(int(k), f"s{k % 12:02}" if k % 12 else None, int(n)) for k, n in enumerate(rng.lognormal(5, 1, 120))]
    rows = mixing.mix_sources(spark.createDataFrame(sizes, "doc_id long, source string, size long")).collect()
    of_source, weight = defaultdict(list), {}
    for r in rows:
        of_source[r.source].append(r)
    for place, name in enumerate(sorted(of_source, key=lambda n: (n is None, n))):
        weight[name] = (5, 2, 1)[place % 3]
    # Targets in plain Python: share by weight, stop at twice the source, share what is left.
    whole = {n: sum(r["size"] for r in rs) for n, rs in of_source.items()}
    left, shares, target = 1.5 * sum(whole.values()), dict(weight), {}
    while True:
        level = left / sum(shares.values())
        above = [n for n in shares if level * shares[n] > 2 * whole[n]]
        if not above:
            break
        for n in above:
            target[n] = 2 * whole[n]
            left -= target[n]
            del shares[n]
    target |= {n: level * w for n, w in shares.items()}
    for name, rs in of_source.items():
        assert rs[0].target == pytest.approx(target[name])
        assert all(0 <= r.copies <= 2 for r in rs)
        assert abs(sum(r["size"] * r.copies for r in rs) - target[name]) <= 0.01 * target[name]


def test_archives_read_alike_when_files_are_split_anew(spark, scratch_dir):
    # Made-up payloads that hold the format's magic line, in several files.
    html = [f"{k} " + "WARC/1.1\r\nx" * (k % 4) + "y" * 50 * k for k in range(40)]
    pages = spark.createDataFrame(list(enumerate(html)), "page_id long, html string").withColumn("url", F.lit("u"))
    path = warc.write_archives(pages.repartition(5), f"{scratch_dir}/warc", compression="none")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = warc.read_archives(spark, path)
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        got = {r.page_id: r.payload_digest for r in found.collect()}
        again = {r.page_id: r.payload_digest for r in warc.read_archives(spark, path).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert got == again == {k: base64.b32encode(hashlib.sha1(h.encode()).digest()).decode() for k, h in enumerate(html)}


def test_chain_of_successors_matches_a_walk(spark):
    rng = random.Random(5)
    nodes = {("plain", k * 10): (k + 1) * 10 for k in range(200)} | {("late", 5): 9, ("late", 9): None, ("single", 0): None}
    for file in map(str, range(20)):
        places = sorted(rng.sample(range(1, 400), 60)) + [400]
        for at, behind in zip([0, *places], places):
            nodes[file, at] = rng.choice([behind, behind, behind, rng.choice(places), None, at + 1])
    nodes = {(file, at): to if to is None or to > at else at + 3 for (file, at), to in nodes.items()}
    want = set()
    for file in {file for file, _ in nodes}:
        at = 0
        while (file, at) in nodes:
            want.add((file, at))
            at = nodes[file, at]
    found = warc.reachable(spark.createDataFrame([(*k, to) for k, to in nodes.items()], "file string, at long, to long")).collect()
    assert len(found) == len(want) and set(map(tuple, found)) == want


def test_records_in_a_row_need_no_rounds(spark, monkeypatch):
    cuts, cut = [], warc.cut_lineage
    monkeypatch.setattr(warc, "cut_lineage", lambda df: cuts.append(df) or cut(df))
    rows = spark.range(300).selectExpr("'a' AS file", "id * 7 AS at", "id * 7 + 7 AS to")
    assert warc.reachable(rows).count() == 300
    assert len(cuts) == 2


def test_base32_digests_are_exact_and_need_one_lambda(spark):
    texts = [None, "", "é", *map(str, range(500))]
    found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", warc.base32_sha1(F.col("text")).alias("digest"))
    for r in found.collect():
        assert r.digest == (None if r.text is None else base64.b32encode(hashlib.sha1(r.text.encode()).digest()).decode())
    assert found._jdf.queryExecution().optimizedPlan().toString().count("lambdafunction(") == 1


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archives_reject_magic_inside_payloads(spark, scratch_dir, compression):
    forged = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = ["x" + forged + forged + "é", None, "", forged, "WARC/1.1\r\n", forged, "z" * 5000, "ab\r\n\r\ncd\r\n"]
    pages = spark.createDataFrame([(k, "u\r\nv", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    path = warc.write_archives(pages.coalesce(1), f"{scratch_dir}/warc", compression=compression)
    got = {r.page_id: r for r in warc.read_archives(spark, path).collect()}
    assert sorted(got) == list(range(len(html)))
    for k, h in enumerate(html):
        raw, first = (h or "").encode(), next(i for i, x in enumerate(html) if (x or "") == (h or ""))
        assert got[k].payload_bytes == len(raw)
        assert got[k].payload_digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert (got[k].record_type, got[k].refers_to) == (("response", None) if first == k else ("revisit", first))


def test_every_prefix_has_the_tokenizers_count(spark):
    with open(VOCABULARY, encoding="utf-8") as file:
        definition = file.read()
    counter, tokenizer = PrefixCounter(definition), Tokenizer.from_file(VOCABULARY)
    count = lambda t: len(tokenizer.encode(t, add_special_tokens=False).ids)
    for text in ["it's  we're\n'sx", "!<|endoftext|> <|end", "é😀  12a\x1c\x85 \r\n", "=" * 90 + " Hello", "don'tll 'll"]:
        steps, total = counter.steps(text)
        assert total == count(text)
        assert np.cumsum(np.frombuffer(steps, np.int8)).tolist() == [count(text[:k]) for k in range(1, len(text) + 1)]
    found = with_token_prefixes(documents(spark, ODD_TEXTS), definition)
    rows = found.select("text", "tokens.n_tokens", tokens_before("tokens.steps", F.lit(5)).alias("five"), chars_within("tokens.steps", F.lit(3)).alias("fit"))
    for r in rows.collect():
        text = r.text or ""
        assert (r.n_tokens, r.five) == (count(text), count(text[:5]))
        assert count(text[: r.fit]) <= 3


def test_conversations_read_back_exactly(spark):
    said = [(1, 0, "user", "a<|end|>\\|b\\"), (1, 1, "assistant", "<<||>\\\\<|"), (1, 2, None, None), (2, 0, "assistant", "é\n😀")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string")
    rows = chat.format_conversations(turns).withColumn("read", chat.read_conversation(F.col("formatted"))).collect()
    got = {r.conv_id: r for r in rows}
    assert [(t.role, t.text) for t in got[1].read] == [(r or "", t or "") for c, _, r, t in said if c == 1]
    assert [s.text for s in got[1].segments if s.loss] == ["<<\\||>\\\\\\\\<\\|"]
    assert (got[1].first_wrong_turn, got[2].first_wrong_turn) == (3, 1)


def test_models_hold_on_unseen_rows(spark):
    rng = np.random.default_rng(1)
    speak = {"xa": ["bal", "dor", "min"], "xb": ["qui", "zet", "vou"]}
    talk = lambda lang: " ".join("".join(rng.choice(speak[lang], 3)) for _ in range(60))
    rows = [(k, talk(lang) + (" vermin" if k % 5 == 0 else ""), lang, int(k % 5 == 0)) for k in range(300) for lang in [("xa", "xb")[k % 2]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    unseen = docs.where("doc_id >= 200")
    trees = learn_languages(docs.where("doc_id < 200"))
    assert with_language(unseen, trees).where("lang <> lang_pred").count() == 0
    blank = with_language(documents(spark, [None, "12 !", ""]), trees).select("lang_pred", "score").distinct().collect()
    assert [tuple(r) for r in blank] == [("und", 0.0)]
    machine = learn_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 200").select("doc_id", "toxic"))
    assert with_toxicity(unseen, machine).where("(toxicity >= 0.5) <> (toxic = 1)").count() == 0
