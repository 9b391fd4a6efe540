"""Chat transcripts as training text, with the parts to learn from marked.

A template states the marks around turns, which roles may follow which, and
whose texts are learned.  A finite-state machine walks over the roles.  Each
turn gives segments that carry a loss flag.  Marks inside texts are escaped, so
the formatted text can be read back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks, the states' transitions by role, the states a chat may end in, and the roles to learn from.

    All marks begin with the same character, which is escaped where a text
    spells a mark.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    transitions: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "told", "user": "asked"},
        "told": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })
    final_states: tuple[str, ...] = ("asked", "answered")
    learned_roles: tuple[str, ...] = ("assistant",)

    def escaped(self, text: Column) -> Column:
        marks = (self.turn_start, self.text_start, self.turn_end)
        first = re.escape(marks[0][0])
        rest = "|".join(re.escape(mark[1:]) for mark in marks)
        return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\0")), f"{first}(?={rest})", r"\\1")

    def unescaped(self, text: Column) -> Column:
        return F.replace(F.replace(text, F.lit("\\1"), F.lit(self.turn_start[0])), F.lit("\\0"), F.lit("\\"))

    def next_state(self, state: Column, role: Column) -> Column:
        """The state after a turn; ``refused`` for good once a role may not follow."""
        moves = F.create_map(*(F.lit(part) for state_, roles in self.transitions.items()
                               for role_, to in roles.items() for part in (f"{state_} {role_}", to)))
        return F.coalesce(F.try_element_at(moves, F.concat_ws(" ", state, role)), F.lit("refused"))


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (text, loss), ``formatted`` (all of them joined) and ``in_order``.

    Turns go by ``turn``, nulls first, then by role and text; repeated rows are
    turns of their own.  A null text or role counts as empty.  Rows with a null
    ``conv_id`` are one chat.  A chat whose roles break the order is formatted
    all the same, with ``in_order`` false.  Other columns are ignored.
    """
    chats = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))

    def segments(turn: Column) -> Column:
        def mark(text: Column) -> Column:
            return F.struct(text.alias("text"), F.lit(False).alias("loss"))

        return F.array(
            mark(F.concat(F.lit(template.turn_start), template.escaped(turn["role"]), F.lit(template.text_start))),
            F.struct(template.escaped(turn["text"]).alias("text"), turn["role"].isin(*template.learned_roles).alias("loss")),
            mark(F.lit(template.turn_end)))

    state = F.aggregate("turns", F.lit("start"), lambda state, turn: template.next_state(state, turn["role"]))
    return (chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"),
                         state.isin(*template.final_states).alias("in_order"))
            .withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), "")))


def read_turns(formatted: str | Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (role, text) that a formatted chat holds."""
    whole = F.filter(F.split(formatted, re.escape(template.turn_end)), lambda part: part != "")
    return F.transform(whole, lambda part: F.struct(
        template.unescaped(F.substring_index(F.substr(part, F.lit(len(template.turn_start) + 1)),
                                             template.text_start, 1)).alias("role"),
        template.unescaped(F.substring_index(part, template.text_start, -1)).alias("text")))


def chat_digests(chats: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What each formatted chat reads back as: its turns, and the text that is learned."""
    turns = F.array_join(F.transform(read_turns("formatted", template), lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = template.unescaped(F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                                          lambda s: s["text"]), ""))
    return chats.withColumn("learned", learned).select(
        "conv_id", F.size(read_turns("formatted", template)).cast("long").alias("n_turns"),
        F.sha2(turns.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "in_order")
