"""Conversations rendered as training text that provably reads back unchanged.

Each turn becomes ``<|im_start|>role``, a line break, its text and
``<|im_end|>``.  A parser for that grammar reads every rendered turn again.
Where the recovered turn differs from the source, because the content holds a
marker or something that looks like an escape, the content is escaped and the
turn then reads back identical.  So ordinary text stays as it was written.

Turns are put in order of turn number; rows that share one, or have none, follow
by role and text, and repeated rows stay repeated.  Null roles and texts count
as empty.  Rows of one conversation meet in one task, since they become one
string.  Only the four columns of conversations are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, END, BREAK = "<|im_start|>", "<|im_end|>", "\n"
START_PATTERN = r"<\|im_start\|>"

# In escaped content a backslash only ever begins one of these.
ESCAPES = {"\\": "\\b", "<": "\\l", BREAK: "\\n"}


def _escape(content: F.Column, signs: str) -> F.Column:
    for sign in signs:
        content = F.replace(content, F.lit(sign), F.lit(ESCAPES[sign]))
    return content


def _unescape(content: F.Column, signs: str) -> F.Column:
    for sign in reversed(signs):
        content = F.replace(content, F.lit(ESCAPES[sign]), F.lit(sign))
    return content


ROLE_SIGNS, TEXT_SIGNS = "\\<\n", "\\<"


def unescape_text(content: F.Column) -> F.Column:
    """The text a turn had before it was rendered."""
    return _unescape(content, TEXT_SIGNS)


def _head(role: F.Column) -> F.Column:
    return F.concat(F.lit(START), role, F.lit(BREAK))


def parse_turns(formatted: F.Column) -> F.Column:
    """Turns of a rendered conversation, as an array of ``role`` and ``text``."""

    def turn(part: F.Column) -> F.Column:
        role = F.substring_index(part, BREAK, 1)
        text = F.substring_index(part.substr(F.char_length(role) + 2, F.char_length(part)), END, 1)
        return F.struct(_unescape(role, ROLE_SIGNS).alias("role"), unescape_text(text).alias("text"))

    parts = F.split(formatted, START_PATTERN, -1)
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans``.

    ``loss_spans`` are the places in ``formatted`` of the texts to learn from,
    those of ``trained_role``: first character, counted from 1, and length.
    """
    source = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    plain = F.concat(_head(F.col("role")), F.col("text"), F.lit(END + BREAK))
    same = parse_turns(plain) == F.array(F.struct("role", "text"))
    rendered = source.withColumn("same", same).select(
        "conv_id",
        "turn",
        "role",
        "text",
        _head(F.when(F.col("same"), F.col("role")).otherwise(_escape(F.col("role"), ROLE_SIGNS))).alias("head"),
        F.when(F.col("same"), F.col("text")).otherwise(_escape(F.col("text"), TEXT_SIGNS)).alias("body"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    size = F.char_length("head") + F.char_length("body") + len(END + BREAK)
    placed = rendered.withColumn("place", F.row_number().over(order)).withColumn(
        "end", F.sum(size).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    span = F.struct(
        (F.col("end") - F.char_length("body") - len(END + BREAK) + 1).cast("int").alias("start"),
        F.char_length("body").alias("length"),
    )
    turn = F.struct(
        "place",
        F.concat("head", "body", F.lit(END + BREAK)).alias("shown"),
        F.when(F.col("role") == trained_role, span).alias("span"),
    )
    gathered = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return gathered.select(
        "conv_id",
        F.array_join("turns.shown", "").alias("formatted"),
        F.filter("turns.span", lambda found: found.isNotNull()).alias("loss_spans"),
    )


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back; digests prove that nothing changed.

    Returns ``conv_id, n_turns, turns_sha256`` (role, line break, text and line
    break of each turn), ``loss_chars, loss_sha256`` (the texts to learn from,
    unescaped and joined) and ``formatted_chars``.
    """
    formatted = format_conversations(turns)
    read = formatted.select(
        "conv_id",
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(
            F.transform(
                "loss_spans",
                lambda span: unescape_text(F.col("formatted").substr(span["start"], span["length"])),
            ),
            "",
        ).alias("loss"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit(BREAK), turn["text"], F.lit(BREAK)))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
