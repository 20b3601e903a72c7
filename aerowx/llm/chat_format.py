"""Conversations as one marked-up string each, with the parts to learn from.

    <|turn user|>text<|done|>
    <|turn assistant|>text<|and|>text<|done|>

Adjacent turns of one role become one turn whose texts ``<|and|>`` parts.  Every
mark holds a bar and no text does: inside texts and roles a bar is written
``\\p`` and a backslash ``\\b``, so the texts can always be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerowx.llm.shingles import bind

LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("|"), F.lit("\\p"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\p"), F.lit("|")), F.lit("\\b"), F.lit("\\"))


def _merged(turns: Column) -> Column:
    """Sorted turns with neighbours of one role together: array of (role, texts)."""
    role = lambda i: F.get(turns, i)["role"]
    places = F.sequence(F.lit(0), F.size(turns) - 1)
    starts = F.filter(places, lambda i: (i == 0) | (role(i) != role(i - 1)))

    def runs(first: Column) -> Column:
        end = lambda k: F.coalesce(F.get(first, k + 1), F.size(turns))
        return F.transform(
            first,
            lambda i, k: F.struct(
                role(i).alias("role"), F.transform(F.slice(turns, i + 1, end(k) - i), lambda t: t["text"]).alias("texts")
            ),
        )

    return bind(starts, runs)


def _segments(turn: Column, learned_role: str) -> Column:
    """A turn's pieces in order, each with whether it is to be learned."""
    piece = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
    mark = lambda text: piece(text, F.lit(False))
    texts = F.flatten(
        F.transform(
            turn["texts"],
            lambda t, i: F.array(
                mark(F.when(i == 0, F.concat(F.lit("<|turn "), escape(turn["role"]), F.lit("|>"))).otherwise("<|and|>")),
                piece(escape(t), turn["role"] == learned_role),
            ),
        )
    )
    return F.concat(texts, F.array(mark(F.lit("<|done|>\n"))))


def format_conversations(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """(conv_id, formatted, segments) for each conversation of (conv_id, turn, role, text) rows.

    Turns are ordered by ``turn``, equal ones by role and text; repeated rows
    stay repeated.  ``segments`` are the pieces that ``formatted`` joins, marked
    as ``learned`` where they hold the text of the learned role.  A null text or
    role is empty, and rows without ``conv_id`` form one conversation.  Other
    columns are ignored.  A conversation is one row of the result, so it must
    fit into a task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", bind(F.col("turns"), _merged).alias("turns"))
        .select("conv_id", F.flatten(F.transform("turns", lambda t: _segments(t, learned_role))).alias("segments"))
        .select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a formatted conversation holds, unmerged and unescaped."""
    blocks = F.filter(F.split(formatted, r"<\|done\|>\n"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = unescape(F.regexp_extract(block, r"^<\|turn ([^|]*)\|>", 1))
        texts = F.split(F.regexp_replace(block, r"^<\|turn [^|]*\|>", ""), r"<\|and\|>")
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(segments: Column) -> Column:
    """All text to be learned, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")
