"""The trie of conversation beginnings against a version that lists every prefix."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from clickcvr.llm import prefix_trie

SCHEMA = "turn long, conv_id long, role string, text string, depth long"


def invented() -> tuple[list[tuple], dict[int, list[tuple[str, str]]]]:
    """Made-up turns that often agree, with NULLs, repeated conversations and a long one."""
    rng = random.Random(6)
    chats = {c: [(rng.choice("ua"), rng.choice(["hi there", "yes", ""]))
                 for _ in range(rng.randint(1, 5))] for c in range(-5, 60)}
    chats |= {c: [("u", "hi there"), ("a", "same for all")] for c in range(100, 140)}
    chats[7] = chats[100] * 60
    rows = [(t or None, c, role, text or None, 9)
            for c, turns in chats.items() for t, (role, text) in enumerate(turns)]
    return rows + [(1, None, "u", "of no conversation", 9)], chats


def listed(chats: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, below = defaultdict(list), defaultdict(set)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                below[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    out, leaves, saved = set(), {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[n] for n in below[node])
        ends = ",".join(str(c) for c in sorted(members[node]) if len(chats[c]) == len(node))
        out.add((min(members[node]), len(node), min(members[node[:-1]]) if node else None,
                 len(members[node]), len(below[node]), leaves[node], saved[node],
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("range_turns", [15, 10_000])
def test_nodes_equal_all_prefixes(spark, monkeypatch, range_turns):
    monkeypatch.setattr(prefix_trie, "RANGE_TURNS", range_turns)
    rows, chats = invented()
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    turnless = spark.createDataFrame([(500,), (7,), (501,)], "conv_id long")
    got = [tuple(r) for r in prefix_trie.trie_report(turns, turnless).collect()]
    assert len(got) == len(set(got))
    assert set(got) == listed(chats | {500: [], 501: []})


def test_every_conversation_ends_once(spark):
    rows, chats = invented()
    ends = prefix_trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).ends.collect()
    assert {r.member: r.depth for r in ends} == {c: len(t) for c, t in chats.items()}
    assert len(ends) == len(chats)


def test_empty_table(spark):
    assert prefix_trie.trie_report(spark.createDataFrame([], SCHEMA)).count() == 0
