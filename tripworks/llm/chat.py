"""Format conversations for training, with the assistant's text marked for the loss, and read them back.

A conversation becomes one string of blocks, ``<|role:NAME|>text<|end|>``. Neighbouring turns of one role
share a block, divided by ``<|next|>``. Inside texts and role names every ``<|`` gets a backslash between its
two characters (and ``<\\|`` another one, and so on), so that no text can pass for a marker and all texts can be
restored. Everything is column expressions over one collected array per conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tripworks.llm.tables import read

OPEN, CLOSE, END, NEXT = "<|role:", "|>", "<|end|>", "<|next|>"
LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _role_name(role: Column) -> Column:
    """A role inside its marker, which ends at the first ``|>``."""
    return F.regexp_replace(escaped(role), r"\|(\\*)>", r"|$1\\>")


def _bare_role(name: Column) -> Column:
    return unescaped(F.regexp_replace(name, r"\|(\\*)\\>", r"|$1>"))


def formatted(conversations: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss) per conversation of ``conversations`` (conv_id, turn, role, text).

    ``loss`` lists the code-point ranges (start, end) of ``formatted`` that hold the assistant's texts, without
    the dividers between them. Turns are ordered by turn, then role and text, nulls first; repeated rows are
    repeated turns. A null role or text is empty, and the rows with a null conv_id are one conversation.
    """
    piece = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                     F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    turns = conversations.select("conv_id", piece.alias("piece")).groupBy("conv_id").agg(F.sort_array(F.collect_list("piece")).alias("turns"))
    changes = lambda i: (i == 0) | (F.get(F.col("turns"), i - 1)["role"] != F.get(F.col("turns"), i)["role"])
    last = lambda i: (i == F.size("turns") - 1) | (F.get(F.col("turns"), i + 1)["role"] != F.get(F.col("turns"), i)["role"])
    parts = F.transform("turns", lambda x, i: F.struct(
        F.when(changes(i), F.concat(F.lit(OPEN), _role_name(x["role"]), F.lit(CLOSE))).otherwise(NEXT).alias("head"),
        escaped(x["text"]).alias("body"), F.when(last(i), END).otherwise("").alias("tail"), (x["role"] == LEARNED_ROLE).alias("learned")))
    ranges = "array<struct<start:bigint,end:bigint>>"

    def place(state: Column, x: Column) -> Column:
        start = state["at"] + F.char_length(x["head"])
        end = start + F.char_length(x["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct((end + F.char_length(x["tail"])).alias("at"),
                        F.when(x["learned"], F.array_append(state["loss"], span)).otherwise(state["loss"]).alias("loss"))

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(ranges).alias("loss"))
    text = F.array_join(F.transform("parts", lambda x: F.concat(x["head"], x["body"], x["tail"])), "")
    return turns.select("conv_id", parts.alias("parts")).select(
        "conv_id", text.alias("formatted"), F.aggregate("parts", begin, place, lambda state: state["loss"]).alias("loss"))


def parsed(chats: DataFrame) -> DataFrame:
    """``chats`` with what can be read back from ``formatted`` and ``loss``: ``turns`` and ``learned``.

    ``turns`` is the array of (role, text) and ``learned`` the text under the loss ranges, both unescaped.
    """
    blocks = F.filter(F.split("formatted", r"<\|end\|>"), lambda b: b != "")
    turns = F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.regexp_extract(b, r"(?s)^<\|role:.*?\|>(.*)$", 1), r"<\|next\|>", -1),
        lambda t: F.struct(_bare_role(F.regexp_extract(b, r"(?s)^<\|role:(.*?)\|>", 1)).alias("role"), unescaped(t).alias("text")))))
    covered = lambda x: unescaped(F.substring("formatted", x["start"].cast("int") + 1, (x["end"] - x["start"]).cast("int")))
    return chats.select("*", turns.alias("turns"), F.array_join(F.transform("loss", covered), "").alias("learned"))


def described(conversations: DataFrame) -> DataFrame:
    """Per conversation, sizes and digests of what its formatted form holds once it is read back."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed(formatted(conversations)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
