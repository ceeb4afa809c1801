"""Formatted conversations: budget, history and loss spans against the turns they were made from."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from blotter.llm.chats import ChatFormat, format_conversations, read_conversations
from texts import prose

SCHEMA = "text string, block string, turn int, conv_id long, role string, items int"
# Made up: pieces of the marks around turns, alone and half escaped.
MARKS = ["</s>", "[INST]", "[/INST]", "<<SYS>>", "<\\<SYS>>", "[\\\\INST]", "<", "\\", "s>", "[", "INST]", " ", "é"]


def turns(rng: random.Random) -> dict:
    found = defaultdict(list)
    for conv in range(40):
        if conv % 3:
            found[conv].append((0, "system", prose(rng, rng.choice([1, 5, 60]))))
        for turn in range(1, rng.choice([1, 3, 8, 70])):
            words = "".join(rng.choices(MARKS, k=5)) if turn % 4 == 0 else prose(rng, rng.choice([0, 1, 4, 12, 90 if conv == 7 else 9]))
            found[conv].append((turn, rng.choice(["user", "assistant", "assistant", None, "tool"]), words))
    found[50] = [(3, "assistant", "same")] * 3
    found[51] = [(None, "user", None)]
    found[None] = [(0, "user", "no id")]
    return {c: t for c, t in found.items() if t}


@pytest.mark.parametrize("together", [False, True])
@pytest.mark.parametrize("block", [16, 4096])
def test_windows_hold_every_turn_once_within_the_budget(spark, block, together):
    how = ChatFormat(budget=60, history=12, block=block)
    source = turns(random.Random(8))
    rows = [(text, "x", turn, conv, role, 1) for conv, said in source.items() for turn, role, text in said]
    windows = format_conversations(spark.createDataFrame(rows, SCHEMA), how, together=together).cache()
    read = {r.conv_id: r for r in read_conversations(windows, how).collect()}
    assert read.keys() == source.keys()
    for conv, said in source.items():
        expected = [(role, text or "") for _, role, text in said]
        assert [tuple(t) for t in read[conv].turns] == expected
        assert read[conv].trained == [text for role, text in expected if role == "assistant"]

    by_conversation = defaultdict(list)
    for w in windows.orderBy("conv_id", "block", "position").collect():
        new = [t for t in w.turns if not t.repeated]
        assert new and (w.n_tokens <= how.budget or len(new) == 1)
        assert not any(t.trained for t in w.turns if t.repeated or t.role != "assistant")
        by_conversation[w.conv_id].append(w)
    for conv, found in by_conversation.items():
        opening = source[conv][0]
        led = opening[1] == "system" and len(opening[2].split()) <= 5
        assert not led or all(w.turns[0].role == "system" for w in found)
    assert any(t.repeated and t.role != "system" for found in by_conversation.values() for w in found for t in w.turns)
    assert format_conversations(spark.createDataFrame([], SCHEMA), how).count() == 0


def test_escaping_is_reversible_and_leaves_no_control_string(spark):
    rng, how = random.Random(9), ChatFormat()
    texts = ["".join(rng.choices(MARKS, k=rng.randrange(1, 12))) for _ in range(2000)]
    escaped = how.escape(F.col("text"))
    for r in spark.createDataFrame([(t,) for t in texts], "text string").select("text", escaped.alias("e"), how.unescape(escaped).alias("back")).collect():
        assert r.back == r.text
        assert not any(mark.strip() in r.e for pair in how.template.values() for mark in pair)


def test_exact_token_counts_may_be_given(spark):
    rows = [(1, i, "user", "a", 10) for i in range(9)]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, n int")
    sizes = [r.n_tokens for r in format_conversations(df, ChatFormat(budget=40, history=0), tokens="n").collect()]
    assert sum(sizes) == 99 and max(sizes) <= 40 and len(sizes) == 3
