"""Chat transcripts as training text, with a loss flag for every segment.

A declarative template says how each role's turn is opened and closed, whose
words are learned, and which role may follow which.  The template is a small
finite-state machine whose states are the roles: a turn is in order when its
role may follow the role before it.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Begins every escape sequence inside a text.
_ESCAPE = "\\"


@dataclass(frozen=True)
class Role:
    """How the turns of one role are written."""

    opening: str
    closing: str
    #: Roles that may come before; ``None`` stands for the start.
    after: tuple[str | None, ...]
    #: Whether the text of the turn counts in the training loss.
    learned: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """Roles by name, and the marks around a turn of any other role.

    A turn of an unknown or missing role is written as ``other[0]``, the role's
    name, ``other[1]``, the text and ``other[2]``.  It is never in order.
    """

    roles: dict[str, Role]
    other: tuple[str, str, str] = ("[TURN]", "[TEXT]", "[/TEXT]")
    marks: tuple[str, ...] = field(init=False)

    def __post_init__(self):
        marks = {m.strip() for r in self.roles.values() for m in (r.opening, r.closing)} | set(self.other)
        object.__setattr__(self, "marks", tuple(sorted(marks, key=lambda m: (-len(m), m))))


INSTRUCTION_TEMPLATE = ChatTemplate(
    {
        "system": Role("<<SYS>>", "<</SYS>>", after=(None,)),
        "user": Role("[INST] ", " [/INST]", after=(None, "system", "assistant")),
        "assistant": Role("<s>", "</s>", after=("user",), learned=True),
    }
)


def escaped(text: Column, template: ChatTemplate) -> Column:
    """``text`` without any of the template's marks; ``unescaped`` undoes it."""
    text = F.replace(text, F.lit(_ESCAPE), F.lit(_ESCAPE + "0"))
    for mark in template.marks:
        text = F.replace(text, F.lit(mark), F.lit(mark[0] + _ESCAPE + "1" + mark[1:]))
    return text


def unescaped(text: Column) -> Column:
    text = F.replace(text, F.lit(_ESCAPE + "1"), F.lit(""))
    return F.replace(text, F.lit(_ESCAPE + "0"), F.lit(_ESCAPE))


def _segments(turn: Column, template: ChatTemplate) -> Column:
    """Opening, text and closing of one turn, each with its loss flag."""

    def three(opening: Column, closing: str, learned: bool) -> Column:
        parts = ((opening, False), (escaped(turn["text"], template), learned), (F.lit(closing), False))
        return F.array(*[F.struct(text.alias("text"), F.lit(loss).alias("loss")) for text, loss in parts])

    head, middle, tail = template.other
    name = escaped(F.coalesce(turn["role"], F.lit("")), template)
    written = three(F.concat(F.lit(head), name, F.lit(middle)), tail, False)
    for role, how in template.roles.items():
        written = F.when(turn["role"] == role, three(F.lit(how.opening), how.closing, how.learned)).otherwise(written)
    return written


def _in_order(turns: Column, template: ChatTemplate) -> Column:
    """Whether each turn's role may follow the role before it."""

    def allowed(turn: Column, i: Column) -> Column:
        before = F.get(turns, i - 1)["role"]
        found = F.lit(False)
        for role, how in template.roles.items():
            named = [r for r in how.after if r is not None]
            follows = (i > 0) & F.coalesce(before.isin(named), F.lit(False))
            if None in how.after:
                follows = follows | (i == 0)
            found = F.when(turn["role"] == role, follows).otherwise(found)
        return found

    return F.forall(F.transform(turns, allowed), lambda ok: ok)


def format_conversations(rows: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> DataFrame:
    """One row per conversation of ``rows`` (``conv_id, turn, role, text``).

    Returns ``conv_id``, ``in_order`` (the roles follow the template's order),
    ``segments`` (text and loss flag, in order) and ``formatted``, all segments
    joined.  A conversation out of order is still formatted, so that the caller
    decides about it.

    Turns are sorted by ``turn``, then role, then text, nulls first; repeated rows
    stay repeated.  A null text is empty; a null ``conv_id`` is a conversation of
    its own.  Other columns are ignored.  As a training sample is one string, a
    conversation's turns meet in one row.
    """
    turn = F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    written = grouped.select(
        "conv_id",
        _in_order(F.col("turns"), template).alias("in_order"),
        F.flatten(F.transform("turns", lambda t: _segments(t, template))).alias("segments"),
    )
    return written.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_turns(formatted: Column, template: ChatTemplate = INSTRUCTION_TEMPLATE) -> Column:
    """The turns (``role``, ``text``, ``learned``) that a formatted text was made from.

    A missing role reads as an empty one.
    """
    head, middle, tail = template.other
    openings = [how.opening for how in template.roles.values()] + [head]
    # No text holds a mark, so every opening starts a turn.
    turns = F.split(formatted, "(?=" + "|".join("\\Q" + o.strip() + "\\E" for o in openings) + ")")

    def turn(role: Column, text: Column, learned: bool) -> Column:
        return F.struct(unescaped(role).alias("role"), unescaped(text).alias("text"), F.lit(learned).alias("learned"))

    def between(piece: Column, before: Column | int, after: int) -> Column:
        before = F.lit(before) if isinstance(before, int) else before
        return F.substring(piece, before + 1, F.length(piece) - before - after)

    def read(piece: Column) -> Column:
        at = F.instr(piece, middle)
        found = turn(
            F.substring(piece, F.lit(len(head) + 1), at - len(head) - 1),
            between(piece, at + len(middle) - 1, len(tail)),
            False,
        )
        for role, how in template.roles.items():
            text = between(piece, len(how.opening), len(how.closing))
            found = F.when(F.startswith(piece, F.lit(how.opening)), turn(F.lit(role), text, how.learned)).otherwise(found)
        return found

    return F.transform(F.filter(turns, lambda piece: piece != ""), read)
