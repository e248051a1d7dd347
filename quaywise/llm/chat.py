"""Conversations as training text, with Spark expressions only.

A conversation's turns are sorted and adjacent ones of the same role merged. The template reads

    <s><|turn|>user<|says|>first text<|also|>second text<|end|><|turn|>assistant<|says|>reply<|end|></s>

Texts cannot forge it: inside a text, every control string (those above and the ones that other common chat
templates use) gets a backslash after its first character. One more backslash goes into a string that has some
there already, so the escape can be undone exactly.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, TURN, SAYS, ALSO, END, FINISH = "<s>", "<|turn|>", "<|says|>", "<|also|>", "<|end|>", "</s>"
#: None has a "<" or "[" after its first character, so no two overlap and texts can't complete one.
CONTROL = (
    *(BEGIN, TURN, SAYS, ALSO, END, FINISH, "[INST]", "[/INST]", "<SYS>", "</SYS>"),
    *("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>", "<unk>", "<pad>"),
)
_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)


def escaped(text: Column) -> Column:
    """``text`` without any control string in it."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_TAILS})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """Undoes :func:`escaped`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_TAILS})", "$1$2$3")


def format_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row for each conversation: its key and ``segments``, an array of (text, loss).

    The segments' texts in a row are the formatted conversation (:func:`formatted`). ``loss`` marks those a model
    learns to produce: the texts of the role ``assistant``.

    Turns are ordered by ``turn``, nulls first, then by role and text, which settles ties; repeated rows stay. A
    null role or text counts as empty. Rows with a null key form one conversation. Other columns are ignored. A
    conversation becomes one value, so it has to fit into one (2 GB).
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    turns = rows.groupBy(conversation).agg(F.sort_array(F.collect_list(said)).alias("turns"))
    # Where a run of turns by one role begins; each run becomes one merged turn.
    starts = F.expr("filter(sequence(0, size(turns) - 1), i -> i = 0 or turns[i].role != turns[greatest(i - 1, 0)].role)")
    runs = F.expr(
        "transform(starts, (s, k) -> struct(turns[s].role as role, "
        "transform(slice(turns, s + 1, coalesce(get(starts, k + 1), size(turns)) - s), t -> t.text) as texts))"
    )

    def segment(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    def merged(run: Column) -> Column:
        """Marker and text by turns: the first marker also names the role."""
        learned = run["role"] == "assistant"
        opening = F.concat(F.lit(TURN), escaped(run["role"]), F.lit(SAYS))
        parts = F.transform(
            run["texts"],
            lambda t, i: F.array(segment(F.when(i == 0, opening).otherwise(ALSO), F.lit(False)), segment(escaped(t), learned)),
        )
        return F.concat(F.flatten(parts), F.array(segment(F.lit(END), F.lit(False))))

    whole = F.concat(
        F.array(segment(F.lit(BEGIN), F.lit(False))), F.flatten(F.transform("runs", merged)), F.array(segment(F.lit(FINISH), F.lit(False)))
    )
    return turns.withColumn("starts", starts).withColumn("runs", runs).select(conversation, whole.alias("segments"))


def formatted(segments: Column) -> Column:
    """The conversation as one string."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(conversation: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), merged ones apart again."""
    body = F.substring(conversation, F.lit(len(BEGIN) + 1), F.length(conversation) - len(BEGIN + FINISH))
    runs = F.filter(F.split(body, re.escape(END)), lambda run: run != "")

    def turns(run: Column) -> Column:
        halves = F.split(run, re.escape(SAYS))
        role = unescaped(F.substring(halves[0], F.lit(len(TURN) + 1), F.length(halves[0])))
        return F.transform(F.split(halves[1], re.escape(ALSO)), lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(runs, turns))


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
