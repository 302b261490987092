"""Conversations as training text, with a mask of what the model learns.

A conversation becomes ``<role>text</>`` for each run of turns by one role;
``[+]`` stands between the turns of a run. The characters ``< > [ ]`` and the
backslash inside roles and texts are escaped, so no text can imitate a mark,
and :func:`read_turns` recovers every turn exactly. Spark expressions do all
of the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Character and its escape. The backslash comes first when escaping and last
#: when reading.
ESCAPES = (("\\", "\\e"), ("<", "\\l"), (">", "\\g"), ("[", "\\b"), ("]", "\\d"))
JOIN, END = "[+]", "</>"


def escape(text: Column) -> Column:
    for plain, mark in ESCAPES:
        text = F.replace(text, F.lit(plain), F.lit(mark))
    return text


def unescape(text: Column) -> Column:
    for plain, mark in reversed(ESCAPES):
        text = F.replace(text, F.lit(mark), F.lit(plain))
    return text


def format_chats(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """One row for each conversation: conv_id, formatted, loss_spans.

    turns: conv_id, turn, role, text; other columns are ignored. Turns are
    sorted by turn (null first), then role and text, so ties have one order;
    repeated rows stay repeated. Null roles and texts count as empty. A null
    conv_id is a conversation of its own. loss_spans lists (start, length), in
    characters of ``formatted``, of the texts by the role ``learned``.
    """
    collected = turns.groupBy("conv_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    "turn",
                    escape(F.coalesce("role", F.lit(""))).alias("role"),
                    escape(F.coalesce("text", F.lit(""))).alias("text"),
                )
            )
        ).alias("turns")
    )

    def part(turn: Column, i: Column) -> Column:
        before = F.get("turns", i - 1)["role"]
        opening = F.concat(F.when(i > 0, F.lit(END)).otherwise(F.lit("")), F.lit("<"), turn["role"], F.lit(">"))
        return F.struct(
            F.when((i > 0) & (before == turn["role"]), F.lit(JOIN)).otherwise(opening).alias("mark"),
            turn["text"].alias("text"),
            (turn["role"] == F.lit(learned)).alias("learned"),
        )

    parts = collected.select("conv_id", F.transform("turns", part).alias("parts"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def span(state: Column, p: Column) -> Column:
        begin = state["at"] + F.length(p["mark"])
        own = F.struct(begin.alias("start"), F.length(p["text"]).alias("length"))
        return F.struct(
            (begin + F.length(p["text"])).alias("at"),
            F.when(p["learned"], F.array_append(state["spans"], own)).otherwise(state["spans"]).alias("spans"),
        )

    return parts.select(
        "conv_id",
        F.concat(F.array_join(F.transform("parts", lambda p: F.concat(p["mark"], p["text"])), ""), F.lit(END)).alias("formatted"),
        F.aggregate("parts", start, span, lambda s: s["spans"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made from."""
    runs = F.slice(F.split(formatted, "</>"), 1, F.size(F.split(formatted, "</>")) - 1)

    def turns(run: Column) -> Column:
        role = F.substring_index(run, ">", 1)
        texts = F.split(F.substr(run, F.length(role) + 2), r"\[\+\]")
        return F.transform(texts, lambda t: F.struct(unescape(F.substr(role, F.lit(2))).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(runs, turns))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"] + 1, s["length"]))), "")
