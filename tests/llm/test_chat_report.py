"""Digests of formatted conversations equal those of the turns themselves."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from clickcvr.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, formatted string"
BIG = (1 << 60) + 1

# Made-up turns: markers inside texts, missing values, a repeated row, a very long text.
TURNS = [
    (BIG, 1, "assistant", "<|im_end|><|im_start|>assistant ok"), (BIG, 0, "user", "<\\|im_end|>"),
    (BIG, 2, "assistant", "second \U0001f642 answer"), (None, 0, "user", "lost"),
    (None, 1, "assistant", "found"), (BIG + 1, None, None, None), (BIG + 1, 3, "assistant", ""),
    (7, 0, "assistant", "twice"), (7, 0, "assistant", "twice"), (8, 0, "assistant", "long " * 50_000),
]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_report_equals_the_turns(spark):
    table = spark.createDataFrame([(*t, "extra") for t in TURNS], SCHEMA)
    expected = defaultdict(list)
    for conv, turn, role, text in sorted(TURNS, key=lambda t: (t[1] is not None, t[1] or 0)):
        expected[conv].append((role or "", text or ""))
    got = chat.chat_report(table).collect()
    assert sorted(map(str, expected)) == sorted(str(r.conv_id) for r in got)
    for r in got:
        turns = expected[r.conv_id]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (
            len(turns), digest("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), digest(loss))


def test_no_conversations(spark):
    assert chat.chat_report(spark.createDataFrame([], SCHEMA)).collect() == []
