"""Conversations as training text, from a declarative template.

A template names the marks around a turn, the roles whose text counts for the
loss, and the turns that may follow each other: a finite-state machine whose
states are the roles. A conversation that leaves it is still formatted, so that
nothing is lost, but is marked invalid with the position of its first wrong turn.

Marks are control strings that all begin alike. That beginning is escaped inside
texts and roles, so a text can never end a turn or open one, and reading the
output back gives every text exactly.

Turns are ordered by number, then role and text, nulls first. Null roles and
texts are read as empty. Everything is native expressions; the only shuffle
brings a conversation's turns together.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.expressions import bind


def _default_moves() -> dict[str, tuple[str, ...]]:
    return {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}


@dataclass(frozen=True)
class ChatTemplate:
    """``<|turn|>role<|text|>text<|end|>`` for each turn; the empty role is the start of a conversation."""

    opener: str = "<|"
    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    loss_roles: tuple[str, ...] = ("assistant",)
    moves: dict[str, tuple[str, ...]] = field(default_factory=_default_moves)

    def __post_init__(self) -> None:
        marks = (self.turn, self.text, self.end)
        if len(self.opener) != 2 or "\\" in self.opener or not all(m.startswith(self.opener) for m in marks):
            raise ValueError("marks must begin with the opener, two characters other than a backslash")

    def escape(self, text: Column) -> Column:
        """Double backslashes, then put one into every opener."""
        doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        return F.replace(doubled, F.lit(self.opener), F.lit(f"{self.opener[0]}\\{self.opener[1]}"))

    def unescape(self, text: Column) -> Column:
        """Drop every backslash that escapes what follows it."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def allows(self, before: Column, role: Column) -> Column:
        """Whether the machine has a move from one role to the next."""
        moves = F.array(*[F.lit(f"{a}\n{b}") for a, following in self.moves.items() for b in following])
        return F.array_contains(moves, F.concat(before, F.lit("\n"), role))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row per conversation: id, ``segments``, ``formatted``, ``is_valid``, ``first_wrong_turn``.

    ``segments`` are the pieces of ``formatted`` in order, each with its loss flag.
    """
    role, text = F.coalesce(role_col, F.lit("")), F.coalesce(text_col, F.lit(""))
    listed = turns.groupBy(id_col).agg(
        F.sort_array(F.collect_list(F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text")))).alias("turns")
    )

    def pieces(t: Column) -> Column:
        head = F.concat(F.lit(template.turn), template.escape(t["role"]), F.lit(template.text))
        learnt = t["role"].isin(*template.loss_roles)
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("loss")),
            F.struct(template.escape(t["text"]).alias("text"), learnt.alias("loss")),
            F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")),
        )

    def wrong(all_turns: Column) -> Column:
        before = lambda k: F.when(k == 0, F.lit("")).otherwise(F.get(all_turns, F.greatest(k - 1, F.lit(0)))["role"])
        flags = F.transform(all_turns, lambda t, k: template.allows(before(k), t["role"]))
        return F.nullif(F.array_position(flags, False), F.lit(0))

    segments = F.flatten(F.transform("turns", pieces))
    return (
        listed.withColumns({"segments": segments, "first_wrong_turn": bind(F.col("turns"), wrong)})
        .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))
        .select(id_col, "segments", "formatted", F.col("first_wrong_turn").isNull().alias("is_valid"), "first_wrong_turn")
    )


def read_conversation(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""

    def turn(piece: Column) -> Column:
        parts = F.split(piece, _literal(template.text), 2)
        role = template.unescape(F.substring(parts[0], len(template.turn) + 1, F.length(parts[0])))
        return F.struct(role.alias("role"), template.unescape(parts[1]).alias("text"))

    pieces = F.split(formatted, _literal(template.end))
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def _literal(mark: str) -> str:
    return r"\Q" + mark + r"\E"


def loss_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The text of all segments flagged for the loss, as it was before escaping."""
    flagged = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(flagged, lambda s: template.unescape(s["text"])), "")


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Format conversations and sum up what the output gives back: its turns, and the text under its loss flags."""

    def summed(read: Column) -> Column:
        lines = F.array_join(F.transform(read, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
        return F.struct(
            F.size(read).cast("long").alias("n_turns"),
            F.sha2(lines, 256).alias("turns_sha256"),
        )

    def measured(loss: Column) -> Column:
        return F.struct(F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"))

    written = format_conversations(turns)
    return written.withColumns(
        {"read": bind(read_conversation(F.col("formatted")), summed), "loss": bind(loss_text(F.col("segments")), measured)}
    ).select(
        "conv_id", "read.*", "loss.*", F.length("formatted").cast("long").alias("formatted_chars"), "is_valid"
    )
