"""Format conversations as training texts that can be read back exactly.

The template writes each turn as ``<s>role`` and a line break, the text and ``</s>``. A
formatted conversation is parsed again and compared with its source. Where a
text does not come back as it was, because it holds control strings itself, it is
escaped: each control string gets a backslash after its first character (``<\\s>``), and
one that has backslashes there already gets one more, so that the parser can undo it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<s>", "</s>"
#: Strings with a meaning in this or other chat templates, which no text may bring in.
CONTROL = (START, END, "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)
_PLAIN = "|".join(re.escape(c) for c in CONTROL)
#: Characters of a role that would end it early, with their escapes; the last one is undone last.
ROLE_ESCAPES = (("%", "%25"), ("\n", "%0A"), ("<", "%3C"), ("[", "%5B"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_TAILS})", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_TAILS})", "$1$2$3")


def _role(role: Column) -> Column:
    for plain, code in ROLE_ESCAPES:
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def _plain_role(role: Column) -> Column:
    for plain, code in reversed(ROLE_ESCAPES):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def parse(formatted: Column) -> Column:
    """Turns (role, text) of a formatted conversation, in order."""
    parts = F.split(formatted, re.escape(END))
    line = lambda part: F.instr(part, "\n")
    return F.transform(
        F.slice(parts, 1, F.size(parts) - 1),
        lambda part: F.struct(
            _plain_role(F.substr(part, F.lit(len(START) + 1), line(part) - len(START) - 1)).alias("role"),
            unescape(F.substr(part, line(part) + 1)).alias("text"),
        ),
    )


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One text per conversation of ``turns`` (conv_id, turn, role, text).

    Returns ``conv_id, formatted, loss_mask, exact``. The mask has one entry per
    turn, ``skip, learn, tail``: numbers of characters that follow each other in
    ``formatted``, of which the middle ones, the texts of ``trained_role``, count in the
    loss. ``exact`` tells that the parser returns the source turns.

    Turns go by number, then role and text, null first; repeated rows are turns
    of their own. A null role or text is empty. Rows without a conv_id form one
    conversation. A conversation is one value and so has to fit in a row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    write = lambda body: F.concat(F.lit(START), _role(role), F.lit("\n"), body, F.lit(END))
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    conflict = text.rlike(_PLAIN) | (parse(write(text)) != source)
    body = F.when(conflict, escape(text)).otherwise(text)
    trained = role == trained_role
    written = turns.select(
        "conv_id",
        F.struct(
            "turn",
            role.alias("role"),
            text.alias("text"),
            write(body).alias("written"),
            F.struct(
                F.when(trained, F.length(write(F.lit(""))) - len(END)).otherwise(F.length(write(body))).alias("skip"),
                F.when(trained, F.length(body)).otherwise(0).alias("learn"),
                F.when(trained, len(END)).otherwise(0).alias("tail"),
            ).alias("mask"),
        ).alias("t"),
    )
    whole = written.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    whole = whole.withColumn("formatted", F.array_join("turns.written", ""))
    return whole.select(
        "conv_id",
        "formatted",
        F.col("turns.mask").alias("loss_mask"),
        (parse(F.col("formatted")) == F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))).alias("exact"),
    )


def learned_texts(formatted: Column, loss_mask: Column) -> Column:
    """The texts under the loss mask, unescaped, in order."""
    parts = F.split(formatted, re.escape(END))
    spans = F.zip_with(F.slice(parts, 1, F.size(loss_mask)), loss_mask, lambda part, m: F.substr(part, m["skip"] + 1, m["learn"]))
    return F.transform(spans, unescape)


def read_back(chats: DataFrame) -> DataFrame:
    """Digests of formatted conversations, taken from the formatted text and its mask only."""
    turns = parse(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(learned_texts(F.col("formatted"), F.col("loss_mask")), "")
    return chats.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "exact",
    )
