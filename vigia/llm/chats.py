"""Chat transcripts as training text, with Spark expressions only.

Turns become `<|im_start|>role`, a line break, the text and `<|im_end|>`.
Consecutive turns of one role share their marks and are parted by `<|im_sep|>`.
A text cannot forge a mark: every `<` that any number of backslashes part from
a `|` gets one backslash more there, which reading takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """A role takes one line."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation of `turns` (`conv_id, turn, role, text`).

    Returns `conv_id` and `segments`: consecutive parts of the formatted text
    with `loss`, true for the texts of the assistant, which alone are trained
    on. Turns are in order of `turn`, then role and text; repeated rows are
    repeated turns. A NULL role or text is empty. A conversation is one row, so
    it must fit in a task's memory, as its text must for training.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))

    def parts(turn: Column, i: Column) -> Column:
        before, after = F.get("turns", i - 1)["role"], F.get("turns", i + 1)["role"]
        opening = F.when(before == turn["role"], F.lit(SEPARATOR)).otherwise(F.concat(F.lit(START), _escape_role(turn["role"]), F.lit("\n")))
        closing = F.when(after == turn["role"], F.lit("")).otherwise(F.lit(END))
        return F.array(_segment(opening, F.lit(False)), _segment(escape(turn["text"]), turn["role"] == TRAINED_ROLE), _segment(closing, F.lit(False)))

    return chats.select("conv_id", F.flatten(F.transform("turns", parts)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(segments["text"], "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before."""
    blocks = F.filter(F.split(text, r"<\|im_end\|>\n", -1), lambda b: b != "")
    inner = F.transform(blocks, lambda b: F.substring(b, len(START) + 1, 2**31 - 1))

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        texts = F.split(F.substring(block, F.char_length(role) + 2, F.lit(2**31 - 1)), r"<\|im_sep\|>", -1)
        return F.transform(texts, lambda t: F.struct(_unescape_role(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(inner, turns))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: `conv_id, n_turns, turns_sha256`
    (role, line break, text, line break for each turn), `loss_chars,
    loss_sha256` (of the texts trained on, joined) and `formatted_chars`."""
    read = format_chats(turns).select("conv_id", "segments", formatted(F.col("segments")).alias("formatted"))
    read = read.select("conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"), read_turns(F.col("formatted")).alias("turns"),
                       F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("loss"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
