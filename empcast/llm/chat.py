r"""Conversations as training examples: one for every assistant turn.

An example holds all turns before the reply as context and the reply itself as the only text that is
trained on. A turn is written as ``<|role|>text<|end|>``. Control strings of common chat templates
inside a role or a text are escaped with a backslash after their first character, and backslashes
are doubled, so a text can never open or close a turn and every example reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

END = "<|end|>"
# Where a control string starts: <|...|>, <s>, </s>, <<SYS>>, <</SYS>>, [INST] and [/INST].
_CONTROL = r"<(?=\||/?s>|</?SYS>>)|\[(?=/?INST\])|\|(?=>)"


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def expand_replies(turns: DataFrame) -> DataFrame:
    """One example per assistant turn of ``(conv_id, turn, role, text)``.

    Columns: ``conv_id``, ``example`` (from 0), ``context``, ``reply`` and ``trainable``. ``reply`` is the
    text that is trained on, with its closing mark left to the trainer; the example's whole text is
    ``context || reply || '<|end|>'``. Turns after the last reply, or a conversation without one, give
    a last example with ``trainable`` false and an empty reply, so no turn is lost.

    Turns are ordered by number, equal numbers by role and text; repeated rows stay. Null roles and
    texts count as empty, and null ids form one conversation. An empty table gives no rows. Other
    columns are not read.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    opening = F.concat(F.lit("<|"), escape(role), F.lit("|>"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), opening.alias("opening"),
                        escape(text).alias("body"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    past = F.array_join(F.collect_list(F.concat("opening", "body", F.lit(END))).over(before), "")
    is_reply = F.col("role") == "assistant"
    rows = rows.select("conv_id", is_reply.alias("trainable"), past.alias("past"), "opening", "body",
                       F.coalesce(F.sum(is_reply.cast("long")).over(before), F.lit(0)).alias("example"),
                       F.lead("role").over(order).isNull().alias("last"))
    context = F.concat("past", "opening", F.when(~F.col("trainable"), F.concat("body", F.lit(END))).otherwise(""))
    return (rows.where(F.col("trainable") | F.col("last"))
            .select("conv_id", "example", context.alias("context"),
                    F.when(F.col("trainable"), F.col("body")).otherwise("").alias("reply"), "trainable"))


def example_text(examples: DataFrame) -> Column:
    """The whole text of an example as a trainer gets it."""
    closing = F.when(examples["trainable"], F.lit(END)).otherwise("")
    return F.concat(examples["context"], examples["reply"], closing)


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, what its formatted examples say.

    The turns come from the longest example, which holds them all; the trained text comes from the
    replies in order. Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` over role, line break, text,
    line break of each turn, ``loss_chars``, ``loss_sha256`` and ``formatted_chars`` of all examples.
    """
    whole = example_text(examples)
    grouped = examples.groupBy("conv_id").agg(
        F.max_by(whole, "example").alias("longest"),
        F.sum(F.char_length(whole)).alias("formatted_chars"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.when(F.col("trainable"), F.struct("example", "reply")))),
                                 lambda x: unescape(x["reply"])), "").alias("loss"))
    # An escaped text holds no mark, so each closing mark ends exactly one turn.
    parts = F.split("longest", r"<\|end\|>")
    turns = F.slice(parts, 1, F.size(parts) - 1)
    said = F.array_join(F.transform(turns, _read_turn), "")
    return grouped.select("conv_id", F.size(turns).cast("long").alias("n_turns"),
                          F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                          F.char_length("loss").cast("long").alias("loss_chars"),
                          F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def _read_turn(turn: Column) -> Column:
    """Role and text of a formatted turn, each with a line break after it."""
    mark = F.locate("|>", turn)
    role, text = F.substr(turn, F.lit(3), mark - 3), F.substr(turn, mark + 2)
    return F.concat(unescape(role), F.lit("\n"), unescape(text), F.lit("\n"))
