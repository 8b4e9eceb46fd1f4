"""Chat conversations as training texts, one example per assistant reply.

Every assistant turn becomes an example of its own: all turns before it are context,
and only that reply lies under the loss. Turns after the last reply are written as one
more example without trainable text, so the output always holds whole conversations.

A turn reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line
break. Inside roles and texts a backslash is put between ``<`` and ``|`` (one more, if
there are some already), so no text can contain a control string, and ``unescape``
restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Stands for a line break in a role, which ends at the first line break.
ROLE_BREAK = "<|br|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Examples of all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are ordered by ``turn``, then role and text; repeated rows stay. A null text or
    role is empty; other columns are ignored; rows without ``conv_id`` form one conversation.
    Returns ``conv_id``, ``example`` (turns it holds), ``last`` (holds the whole
    conversation), ``text``, and ``loss_start`` and ``loss_length``, the code points
    under the loss (null where nothing is trainable).
    """
    empty = F.lit("")
    ordered = F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))))
    head = lambda t: F.concat(F.lit(OPEN), F.replace(escape(t["role"]), F.lit("\n"), F.lit(ROLE_BREAK)), F.lit("\n"))
    talks = turns.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", "turns",
        F.transform("turns", lambda t: F.concat(head(t), escape(t["text"]), F.lit(CLOSE))).alias("parts"),
        F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (F.element_at("turns", i)["role"] == "assistant")
                 | (i == F.size("turns"))).alias("ends"),
    )
    examples = talks.select("conv_id", "turns", "parts", F.explode("ends").alias("example"))
    reply = F.element_at("turns", F.col("example"))
    trains = reply["role"] == "assistant"
    length = F.char_length(escape(reply["text"]))
    text = F.array_join(F.slice("parts", 1, F.col("example")), "")
    return examples.select(
        "conv_id", "example", (F.col("example") == F.size("turns")).alias("last"), text.alias("text"),
        F.when(trains, F.char_length(text) - len(CLOSE) - length + 1).alias("loss_start"),
        F.when(trains, length).alias("loss_length"),
    )


def parse_turns(text: Column) -> Column:
    """The turns of a formatted text as an array of (role, text)."""
    parts = F.split(text, r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.struct(
        unescape(F.replace(F.substr(F.substring_index(p, "\n", 1), F.lit(len(OPEN) + 1)), F.lit(ROLE_BREAK), F.lit("\n"))).alias("role"),
        unescape(F.substr(p, F.instr(p, F.lit("\n")) + 1)).alias("text"),
    ))


def trained_text(text: Column, loss_start: Column, loss_length: Column) -> Column:
    """The unescaped text under the loss."""
    return unescape(F.substr(text, loss_start, loss_length))


def summarize_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, what a reader finds in the formatted examples."""
    said = F.array_join(F.transform(parse_turns(F.col("text")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = examples.select(
        "conv_id", "example", F.char_length("text").cast("long").alias("chars"),
        F.when(F.col("last"), F.struct(F.size(parse_turns(F.col("text"))).cast("long").alias("n"), F.sha2(said, 256).alias("sha"))).alias("whole"),
        trained_text(F.col("text"), F.col("loss_start"), F.col("loss_length")).alias("loss"),
    )
    loss = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "loss"))), lambda x: F.coalesce(x["loss"], F.lit(""))), "")
    return read.groupBy("conv_id").agg(
        F.first("whole", ignorenulls=True).alias("whole"), loss.alias("loss"), F.sum("chars").alias("formatted_chars")
    ).select(
        "conv_id", F.col("whole.n").alias("n_turns"), F.col("whole.sha").alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
