"""Conversations as training text with role markers and a loss mask.

The template writes each run of turns by the same role as one block::

    <|im_start|>role
    first turn<|im_sep|>second turn<|im_end|>

Control strings inside a text are escaped with a backslash after ``<``, so a
text can never open or close a block, and reading back gives the exact turns.
Only Spark expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``segments``.

    ``segments`` are (text, trained) pieces that joined give ``formatted``; the
    loss covers the trained ones, which are the texts of ``trained_role``. Turns
    are sorted by number, then role and text; null turns come first, null roles
    and texts count as empty. Rows without id form one conversation. Roles
    are written percent-encoded, which leaves plain names as they are.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(F.col(id_col)).agg(F.sort_array(F.collect_list(turn)).alias("t"))

    def pieces(turn: Column, k: Column) -> Column:
        role = lambda at: F.get("t", at)["role"]
        opens = F.when((k > 0) & (role(k - 1) == turn["role"]), SEPARATOR).otherwise(
            F.concat(F.lit(START), F.url_encode(turn["role"]), F.lit("\n")))
        closes = F.when(F.coalesce(role(k + 1) == turn["role"], F.lit(False)), "").otherwise(END + "\n")
        piece = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
        return F.array(piece(opens, F.lit(False)), piece(_escaped(turn["text"]), turn["role"] == trained_role),
                       piece(closes, F.lit(False)))

    cut = sorted_turns.select(id_col, F.flatten(F.transform("t", pieces)).alias("segments"))
    return cut.select(id_col, F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, as they were before formatting."""
    def turns_of(block: Column) -> Column:
        role = F.url_decode(F.substring_index(block, "\n", 1))
        body = F.substring_index(F.substr(block, F.locate("\n", block) + 1), END, 1)
        return F.transform(F.split(body, r"<\|im_sep\|>", -1),
                           lambda text: F.struct(role.alias("role"), _unescaped(text).alias("text")))

    blocks = F.split(formatted, r"<\|im_start\|>", -1)
    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), turns_of))


def trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    trained = F.filter(segments, lambda s: s["trained"])
    return F.array_join(F.transform(trained, lambda s: _unescaped(s["text"])), "")
