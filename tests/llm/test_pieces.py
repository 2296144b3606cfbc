"""Piece encoding against the library's own results. All texts are made up."""

from __future__ import annotations

import os

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from cohortlens.llm.pieces import CharacterMap, PieceEncoder, piece_spans, with_decoded, with_pieces

with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
    MODEL = file.read()
TEXTS = [None, "", " ", "a", "  two  blanks ", "héllo\twörld 😀🧿 <s> x</s>", "▁ seen ▁", "\n\n\x00\n", "x" * 3000, "word " * 900, "a"]


@pytest.mark.parametrize("rules", ["nmt_nfkc", "nmt_nfkc_cf", "identity"])
@pytest.mark.parametrize("squeeze", [True, False])
def test_character_maps_keep_the_librarys_offsets(rules, squeeze):
    library = sentencepiece.SentencePieceNormalizer(
        rule_name=rules, add_dummy_prefix=True, remove_extra_whitespaces=squeeze, escape_whitespaces=True
    )
    own = CharacterMap(proto.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec)
    for text in ["Ａ①  é　x ﬁ ", " é Å", "a\tb\n ¨ x", "㎞ ﷺ 각", "𝒳​z", "plain  text ", "ÀÉ ß"]:
        normalised, places = own.normalised(text.encode())
        expected, offsets = library.normalize(text.encode(), with_offsets=True)
        assert normalised == (expected if isinstance(expected, bytes) else expected.encode())
        assert places.tolist() == list(offsets)


def test_pieces_are_the_librarys_and_stand_for_the_same_bytes(spark):
    library = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    docs = spark.createDataFrame([(k, t, "kept", k) for k, t in enumerate(TEXTS)], "doc_id long, text string, ids string, bounds long")
    encoded = with_decoded(with_pieces(docs, MODEL, decode=True), MODEL, F.col("pieces.ids"))
    rows = encoded.withColumn("spans", piece_spans("pieces.ids", "pieces.bounds")).collect()
    assert [(r.doc_id, r.ids, r.bounds) for r in rows] == [(k, "kept", k) for k in range(len(TEXTS))]
    for r in rows:
        text = r.text or ""
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert [s.id for s in r.spans] == ids
        assert r.decoded == r.pieces.decoded == library.decode(ids)
        inside = library.encode(text, return_type="proto").pieces
        assert [(s.start, s.end) for s in r.spans[1:-1]] == [(p.begin, p.end) for p in inside]
        raw = text.encode()
        assert b"".join(raw[s.start : s.end] for s in r.spans) == raw
        assert r.pieces.widest == max((s.end - s.start for s in r.spans))
    assert with_pieces(docs.where("false"), MODEL).count() == 0


def test_kept_symbols_and_unknown_characters():
    # A small vocabulary with a symbol that passes unchanged and no pieces for single bytes.
    parts = proto.ModelProto.FromString(MODEL)
    parts.trainer_spec.byte_fallback = False
    for piece in parts.pieces:
        if piece.type == 6:
            piece.type = 5
    parts.pieces[300].piece, parts.pieces[300].type = "<turnx>", 4
    encoder = PieceEncoder(parts.SerializeToString())
    text = "say <turnx> 🧿🧿 é"
    ids, bounds = encoder.encode(text)
    library = sentencepiece.SentencePieceProcessor(model_proto=parts.SerializeToString())
    assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
    assert 300 in ids and 0 in ids
    spans = [(p.begin, p.end) for p in library.encode(text, return_type="proto").pieces]
    assert np.diff(bounds.astype(int))[1:-1].tolist() == [end - begin for begin, end in spans]
