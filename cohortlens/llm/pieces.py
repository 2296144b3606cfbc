"""SentencePiece encoding that keeps, for every piece, the bytes of the text it stands for.

A vocabulary brings rules for characters in a compiled map. At each place of a
text the longest prefix with a rule is replaced; anything else is copied
character by character. Beside the normalised text, the place that every byte
of it came from is written down. The merge rules then cut the normalised text
into pieces, whose ends are looked up in that record: piece ``k`` stands for
the text's UTF-8 bytes ``bounds[k]`` to ``bounds[k + 1]``. The pieces cover the
text without gaps or overlaps, apart from white space that a vocabulary removes.

Null texts are read as empty ones. An empty text has the begin and end marks
only. Texts of any length are encoded whole, each in memory on its own; equal
texts give equal rows, and an empty table gives an empty one.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2 as proto

from cohortlens.llm.shipping import ship, shipped

# Functions travel to the executors whole, so that these need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACE, _VISIBLE_SPACE = b" ", "▁".encode()
_NORMAL, _UNKNOWN, _USER_DEFINED, _BYTE = 1, 2, 4, 6  # kinds of pieces that stand for text
_SPANS = ArrayType(StructType([StructField(name, LongType()) for name in ("id", "start", "end")]))


def _bytes_class(values: list[int]) -> bytes:
    return b"[" + b"".join(b"\\x%02x" % v for v in values) + b"]"


class CharacterMap:
    """Character rules of a vocabulary, and how it treats white space.

    The rules are a double-array trie over UTF-8 bytes, followed by the
    replacements, each closed by a zero byte. ``kept`` texts pass unchanged.
    """

    def __init__(self, rules: proto.NormalizerSpec, kept: list[bytes] = []):
        compiled = rules.precompiled_charsmap
        size = int.from_bytes(compiled[:4], "little")
        self._nodes = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self._replacements = compiled[4 + size :]
        self._prefix, self._escape = rules.add_dummy_prefix, rules.escape_whitespaces
        self._squeeze = rules.remove_extra_whitespaces
        self._kept = re.compile(b"|".join(re.escape(k) for k in sorted(kept, key=len, reverse=True))) if kept else None
        self._candidates = self._places(kept)

    def _step(self, node: int, byte: int) -> int | None:
        """The node that a byte leads to."""
        unit = self._nodes[node]
        following = node ^ (unit >> 10 << ((unit & 512) >> 6)) ^ byte
        return following if self._nodes[following] & 0x800000FF == byte else None

    def _replacement(self, node: int) -> bytes | None:
        """What stands for the prefix that ends at a node, if it has a rule."""
        unit = self._nodes[node]
        if not unit & 256:
            return None
        at = self._nodes[node ^ (unit >> 10 << ((unit & 512) >> 6))] & 0x7FFFFFFF
        return self._replacements[at : self._replacements.index(0, at)]

    def _places(self, kept: list[bytes]) -> re.Pattern | None:
        """A pattern of the places where a rule may apply, judged by their first two bytes."""
        alone, pairs = [], {}
        for first in range(256) if self._nodes else ():
            node = self._step(0, first)
            if node is None:
                continue
            if self._replacement(node) is not None:
                alone.append(first)
            else:
                seconds = tuple(b for b in range(256) if self._step(node, b) is not None)
                pairs.setdefault(seconds, []).append(first)
        either = [re.escape(k) for k in kept]
        either += [_bytes_class(alone)] if alone else []
        either += [_bytes_class(firsts) + b"(?=" + _bytes_class(list(s)) + b")" for s, firsts in pairs.items()]
        return re.compile(b"|".join(either), re.DOTALL) if either else None

    def _longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """End and replacement of the longest prefix with a rule at a place."""
        found = self._kept.match(text, at) if self._kept else None
        if found:
            return found.end(), found[0]
        node, best = 0, None
        for end in range(at, len(text)) if self._nodes else ():
            node = self._step(node, text[end])
            if node is None:
                break
            replacement = self._replacement(node)
            if replacement is not None:
                best = end + 1, replacement
        return best

    def _mapped(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The text after all rules, and the place in the text that each of its bytes came from."""
        raw = np.frombuffer(text, np.uint8)
        own = np.arange(len(raw), dtype=np.int32)
        own = np.maximum.accumulate(np.where(raw & 0xC0 != 0x80, own, 0))  # bytes of a character share its start
        out, places, at = [], [], 0
        for candidate in self._candidates.finditer(text) if self._candidates else ():
            start = candidate.start()
            found = self._longest(text, start) if start >= at else None
            if found:
                out += [raw[at:start], np.frombuffer(found[1], np.uint8)]
                places += [own[at:start], np.full(len(found[1]), start, np.int32)]
                at = found[0]
        return np.concatenate([*out, raw[at:]]), np.concatenate([*places, own[at:]])

    def normalised(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text and the source place of each byte, closed by the place where it ends."""
        out, places = self._mapped(text)
        blank, end = out == 32, len(text)
        if self._squeeze:
            kept = ~blank | np.concatenate([[False], ~blank[:-1]])
            last = len(out) - 1 - int(np.argmin(blank[::-1])) if not blank.all() else -1
            if last + 1 < len(out):
                end = int(places[last + 1])
            kept[last + 1 :] = False
            out, places, blank = out[kept], places[kept], blank[kept]
        if not len(out):
            return b"", np.array([end], np.int32)
        if self._escape:
            places = np.repeat(places, np.where(blank, len(_VISIBLE_SPACE), 1))
        space = _VISIBLE_SPACE if self._escape else _SPACE
        body = out.tobytes().replace(_SPACE, space)
        prefix = space if self._prefix else b""
        return prefix + body, np.concatenate([np.full(len(prefix), places[0], np.int32), places, [end]]).astype(np.int32)


class PieceEncoder:
    """Encodes and decodes texts under one vocabulary, given as the bytes of its model file."""

    def __init__(self, model: bytes):
        parts = proto.ModelProto.FromString(model)
        if parts.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("vocabularies that mark white space at the end of words are not supported")
        pieces = [(p.piece.encode(), p.type) for p in parts.pieces]
        self.map = CharacterMap(parts.normalizer_spec, [piece for piece, kind in pieces if kind == _USER_DEFINED])
        stands_for = {_NORMAL: len, _USER_DEFINED: len, _BYTE: lambda piece: 1}
        self._width = np.array([stands_for.get(kind, lambda piece: 0)(piece) for piece, kind in pieces], np.int64)
        self._unknown = next((k for k, (_, kind) in enumerate(pieces) if kind == _UNKNOWN), -1)
        self._decoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        plain = proto.NormalizerSpec(
            name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False, escape_whitespaces=False
        )
        parts.normalizer_spec.CopyFrom(plain)
        self._cutter = sentencepiece.SentencePieceProcessor(model_proto=parts.SerializeToString())
        marks = self._decoder.bos_id(), self._decoder.eos_id()
        self._begin, self._end = ([m] if m >= 0 else [] for m in marks)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids with begin and end marks, and the bounds of the bytes they stand for."""
        normalised, places = self.map.normalised((text or "").encode("utf-8", "surrogatepass"))
        ids = np.asarray(self._cutter.encode(normalised, return_type="numpy"), np.int64)
        widths = self._width[ids]
        if (ids == self._unknown).any():
            widths = np.array([len(p) for p in self._cutter.encode(normalised, return_type=bytes)], np.int64)
        ends = np.cumsum(widths)
        if len(ends) and ends[-1] != len(normalised):
            raise ValueError("the pieces do not cover the normalised text")
        bounds = places[np.concatenate([np.zeros(1 + len(self._begin), np.int64), ends, ends[-1:] if len(ends) else [0]])]
        if not self._end:
            bounds = bounds[:-1]
        return np.concatenate([self._begin, ids, self._end]).astype("<u4"), bounds.astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self._decoder.decode(ids.tolist())


class _SharedEncoder:
    """An encoder that is built where it is used and then lives as long as its worker."""

    def __init__(self, model: bytes):
        self.model, self.encoder = model, None

    def get(self) -> PieceEncoder:
        self.encoder = self.encoder or PieceEncoder(self.model)
        return self.encoder


def with_pieces(docs: DataFrame, model: bytes, text_col: str = "text", col: str = "pieces", decode: bool = False) -> DataFrame:
    """Add a struct of ``ids``, ``bounds``, ``widest`` and ``decoded``.

    ``ids`` and ``bounds`` are little-endian unsigned 32-bit numbers in a binary: one for
    each piece, marks included, and one more bound. ``widest`` is the number of bytes that
    the widest piece stands for. ``decoded``, null unless asked for, is the text that the
    ids give back. An existing column of the new one's name is replaced.
    """
    shared = ship(docs.sparkSession.sparkContext, _SharedEncoder(model))

    def row(encoder: PieceEncoder, text: str | None) -> tuple[bytes, bytes, int, str | None]:
        ids, bounds = encoder.encode(text)
        widest = int(np.diff(bounds.astype(np.int64)).max(initial=0))
        return ids.tobytes(), bounds.tobytes(), widest, encoder.decode(ids) if decode else None

    @F.pandas_udf("ids binary, bounds binary, widest long, decoded string")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = shipped(shared).get()
        for batch in texts:
            yield pd.DataFrame([row(encoder, t) for t in batch], columns=["ids", "bounds", "widest", "decoded"], dtype=object)

    return docs.withColumn(col, encode(F.col(text_col).cast("string")))


def with_decoded(docs: DataFrame, model: bytes, ids: Column, col: str = "decoded") -> DataFrame:
    """Add the text that piece ids stand for (null for null ids)."""
    shared = ship(docs.sparkSession.sparkContext, _SharedEncoder(model))

    @F.pandas_udf("string")
    def decode(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = shipped(shared).get()
        for batch in packed:
            yield pd.Series([None if p is None else encoder.decode(np.frombuffer(p, "<u4")) for p in batch], dtype=object)

    return docs.withColumn(col, decode(ids))


@F.pandas_udf(_SPANS)
def piece_spans(ids: pd.Series, bounds: pd.Series) -> pd.Series:
    """Each piece with the first byte it stands for and the byte after its last one."""

    def spans(packed_ids: bytes, packed_bounds: bytes) -> list[dict]:
        places = np.frombuffer(packed_bounds, "<u4").tolist()
        of = zip(np.frombuffer(packed_ids, "<u4").tolist(), places, places[1:])
        return [{"id": i, "start": a, "end": b} for i, a, b in of]

    return pd.Series([spans(i, b) for i, b in zip(ids, bounds)])
