"""Formatted conversations read back exactly. All turns here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quaywise.llm.chat import CONTROL, escaped, format_conversations, formatted, loss_text, read_turns, unescaped

NASTY = [*CONTROL, *(f"{c[0]}\\{c[1:]}" for c in CONTROL), "<</s>", "<\\\\/s>", "[[INST]", "$1\\", "", "<|en", "a\nb"]


def test_escape_hides_control_strings_and_is_undone(spark):
    texts = [a + b for a in NASTY for b in NASTY]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped(F.col("t")).alias("e"))
    for r in rows.select("t", "e", unescaped(F.col("e")).alias("back")).collect():
        assert r.back == r.t and not any(c in r.e for c in CONTROL)


def test_turns_and_loss_are_read_back(spark):
    rows = [(1, k, "user" if k % 3 else "assistant", t) for k, t in enumerate(NASTY)]
    rows += [(2, 1, None, None), (2, None, "system", "first"), (2, 1, "user", "tie"), (2, 1, "user", "tie"), (None, 0, "</s>", "x")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("segments", F.lit("clash"))
    out = format_conversations(df).withColumn("whole", formatted(F.col("segments")))
    found = {r.conv_id: r for r in out.select("conv_id", "whole", read_turns(F.col("whole")).alias("turns"), loss_text(F.col("segments")).alias("loss")).collect()}
    expected = {1: [(r, t) for _, _, r, t in rows[: len(NASTY)]], 2: [("system", "first"), ("", ""), ("user", "tie"), ("user", "tie")], None: [("</s>", "x")]}
    assert {k: [tuple(t) for t in r.turns] for k, r in found.items()} == expected
    assert found[1].loss == "".join(t for r, t in expected[1] if r == "assistant") and found[2].loss == ""
    assert found[2].whole.count("<|turn|>") == 3
    assert format_conversations(df.limit(0)).count() == 0


@pytest.mark.parametrize("turns", [3000])
def test_long_conversation(spark, turns):
    df = spark.range(turns).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.repeat(F.lit("word "), 50).alias("text"))
    out = format_conversations(df).select(F.size(read_turns(formatted(F.col("segments")))).alias("n"))
    assert out.first().n == turns
