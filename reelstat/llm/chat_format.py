"""Chat formatting: typed content parts to one training string per conversation.

Everything is DataFrame functions. Each turn is ``<|role|>\\n``, its parts and
``<|end|>\\n``. A text part is written with the control strings in it made
harmless; an image, audio or document part becomes a placeholder, and its
reference is recorded with the number of tokens that the placeholder stands
for. Spans of the turns to learn from are recorded as code-point ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TYPE = "array<struct<type:string,text:string,ref:string,tokens:int>>"
# An invisible word joiner after the first character breaks a control string.
# One that has joiners already gets one more, so taking one away restores it.
_JOINER = "⁠"
_CONTROL = r"(\|[^|<\[]{0,64}\|>|/?s>|/?INST\]|/?SYS>)"
_END = "<|end|>\n"
_ATTACHED = ("image", "audio", "document")


def escape_text(text: Column) -> Column:
    """``text`` without working control strings."""
    return F.regexp_replace(text, rf"([<\[])({_JOINER}*){_CONTROL}", f"$1$2{_JOINER}$3")


def unescape_text(text: Column) -> Column:
    """The text that ``escape_text`` was given."""
    return F.regexp_replace(text, rf"([<\[])({_JOINER}*){_JOINER}{_CONTROL}", "$1$2$3")


def _flatten(parts: Column) -> Column:
    """Visit the parts in order: texts that follow each other are escaped as
    one, so no control string can form where they meet."""

    def visit(done: Column, part: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), part["type"], F.lit("|>"))
        attached = F.coalesce(part["type"].isin(*_ATTACHED), F.lit(False))
        return F.struct(
            F.when(attached, F.concat(done["written"], escape_text(done["text"]), placeholder))
            .otherwise(done["written"]).alias("written"),
            F.when(attached, F.lit("")).otherwise(
                F.concat(done["text"], F.coalesce(part["text"], F.lit("")))).alias("text"))

    start = F.struct(F.lit("").alias("written"), F.lit("").alias("text"))
    return F.aggregate(parts, start, visit, lambda done: F.concat(done["written"], escape_text(done["text"])))


def text_part(text: Column) -> Column:
    """A turn's content when it is a single text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
                            F.lit(None).cast("int").alias("tokens"))).cast(PART_TYPE)


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         parts_col: str = "parts", learn_from: str = "assistant") -> DataFrame:
    """Format each conversation: id, ``n_turns``, ``formatted``, ``spans``, ``attachments``, ``attached_tokens``.

    ``spans`` lists (start, length) in code points of the content of every
    ``learn_from`` turn, ``attachments`` the (position, type, ref, tokens) of
    the placeholders in order, and ``attached_tokens`` is the sum of their
    tokens. Turns are in the order of ``turn_col``, nulls first and ties by
    role and content. A null text or part list is empty, a null role is
    written as an empty one, and part types other than text, image, audio and
    document are treated as text. Repeated rows are repeated turns.
    """
    parts = F.coalesce(F.col(parts_col), F.array().cast(PART_TYPE))
    attached = F.filter(parts, lambda p: F.coalesce(p["type"].isin(*_ATTACHED), F.lit(False)))
    rows = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).alias("turn"),
        F.regexp_replace(F.coalesce(F.col(role_col), F.lit("")), r"[|<>\n]", "_").alias("role"),
        _flatten(parts).alias("content"),
        F.transform(attached, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"),
                                                 F.coalesce(p["tokens"], F.lit(0)).alias("tokens"))).alias("attached"))
    grouped = rows.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "content", "attached")))
                                     .alias("turns"))

    def head(turn: Column) -> Column:
        return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))

    def step(done: Column, turn: Column) -> Column:
        """Move past one turn, noting where its content is if it is to be learnt."""
        at = done["at"] + F.length(head(turn))
        span = F.struct(at.alias("start"), F.length(turn["content"]).alias("length"))
        return F.struct(
            (at + F.length(turn["content"]) + len(_END)).alias("at"),
            F.when(turn["role"] == learn_from, F.concat(done["spans"], F.array(span)))
            .otherwise(done["spans"]).alias("spans"))

    whole = F.array_join(F.transform("turns", lambda t: F.concat(head(t), t["content"], F.lit(_END))), "")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    references = F.flatten(F.transform("turns", lambda t: t["attached"]))
    return grouped.select(
        F.col("id").alias(id_col), F.size("turns").cast("long").alias("n_turns"), whole.alias("formatted"),
        F.aggregate("turns", start, step, lambda done: done["spans"]).alias("spans"),
        F.transform(references, lambda a, i: F.struct(i.alias("position"), a["type"].alias("type"),
                                                      a["ref"].alias("ref"), a["tokens"].alias("tokens")))
        .alias("attachments"),
        F.aggregate(references, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attached_tokens"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted string, with texts as they were."""
    turns = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        F.regexp_extract(t, r"^<\|([^|]*)\|>\n", 1).alias("role"),
        unescape_text(F.regexp_replace(t, r"^<\|[^|]*\|>\n", "")).alias("text")))


def read_spans(formatted: Column, spans: Column) -> Column:
    """The text under the given spans, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescape_text(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")
