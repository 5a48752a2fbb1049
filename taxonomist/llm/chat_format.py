"""Conversations as training text with a loss flag for every segment.

A declarative template gives each turn a header and an end mark and names the
roles whose text is learned. A finite-state machine over the roles checks the
order of turns. Control strings inside texts and roles are escaped, so the
formatted text can be read back exactly.

Template text: ``### role: escaped text</turn>\\n`` per turn. Escaping follows
from the template's marks: every backslash is doubled, and one is put behind
the first character of each mark (``</turn>`` becomes ``<\\/turn>``), or before
a mark of a single character (``:`` becomes ``\\:`` in roles). Removing the
backslash of each pair restores the original.

Defined results: a null text or role reads as empty. Turns are ordered by
turn, then role, then text, null turns first; repeated rows stay. A
conversation whose roles the machine rejects is formatted all the same and has
``valid`` false. Rows with a null conversation id form one conversation.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonomist.llm.text import whole_text

START, REJECTED = "start", "rejected"


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, learned roles, and the allowed moves (state, role) -> state."""

    open_mark: str = "### "
    role_end: str = ": "
    end_mark: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    final_states: tuple[str, ...] = ("answered",)
    moves: dict[tuple[str, str], str] = field(default_factory=lambda: {
        (START, "system"): "briefed",
        (START, "user"): "asked",
        ("briefed", "user"): "asked",
        ("asked", "assistant"): "answered",
        ("answered", "user"): "asked",
    })

    def __post_init__(self) -> None:
        end = self.end_mark.strip()
        if min(len(end), len(self.open_mark.strip())) < 2 or any(end.endswith(end[:k]) for k in range(1, len(end))):
            raise ValueError("opening and end marks need two characters, and an end mark must not overlap itself")
        if "\\" in self.open_mark + self.role_end + self.end_mark or not self.role_end.strip():
            raise ValueError("marks must not hold a backslash, and the role's end needs a visible character")


def escape(text: Column, marks: tuple[str, ...]) -> Column:
    """``text`` without any of the marks, white space around them aside."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in map(str.strip, marks):
        first, rest = re.escape(mark[:1]), re.escape(mark[1:])
        text = F.regexp_replace(text, f"({first})(?={rest})", r"$1\\") if rest else F.replace(text, F.lit(mark), F.lit(f"\\{mark}"))
    return text


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def final_state(roles: Column, template: ChatTemplate) -> Column:
    """The state that the machine reaches over an array of roles."""
    moves = F.create_map(*[F.lit(x) for (state, role), to in template.moves.items()
                           for x in (f"{state} {role}", to)])
    return F.aggregate(roles, F.lit(START),
                       lambda state, role: F.coalesce(F.try_element_at(moves, F.concat_ws(" ", state, role)),
                                                      F.lit(REJECTED)))


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: conv_id, valid, segments [(text, loss)], formatted."""
    rows = turns.select("conv_id", F.struct(F.col("turn"), whole_text("role").alias("role"),
                                            whole_text("text").alias("text")).alias("row"))
    talks = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))

    marks = (template.end_mark, template.open_mark)

    def segments(row: Column) -> Column:
        header = F.concat(F.lit(template.open_mark), escape(row["role"], (*marks, template.role_end)), F.lit(template.role_end))
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(header, F.lit(False)), piece(escape(row["text"], marks), row["role"].isin(*template.learned)),
                       piece(F.lit(template.end_mark), F.lit(False)))

    talks = talks.select("conv_id", F.transform("rows", lambda r: r["role"]).alias("roles"),
                         F.flatten(F.transform("rows", segments)).alias("segments"))
    return talks.select("conv_id", final_state(F.col("roles"), template).isin(*template.final_states).alias("valid"),
                        "segments", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The (role, text) turns of a formatted conversation, unescaped."""
    opened, role_end, first = (re.escape(m) for m in (template.open_mark, template.role_end, template.role_end.strip()))
    header = rf"(?s)^{opened}((?:\\.|(?!{first})[^\\])*+){role_end}(.*)$"
    parts = F.filter(F.split(formatted, re.escape(template.end_mark)), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(unescape(F.regexp_extract(p, header, 1)).alias("role"),
                                                 unescape(F.regexp_extract(p, header, 2)).alias("text")))


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
