"""Collocations against a version that counts all phrases in memory."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickcvr.llm import collocations

SCHEMA = "doc_id long, lang string, text string, n long, phrase string"


def invented() -> list[tuple]:
    """Made-up texts of few words, so that many phrases are frequent, with odd rows among them."""
    rng = random.Random(8)
    words = ["New", "york", "CITY", "É", "the", "a", "the-a", "x\x01", "日本"]
    rows = [(i, rng.choice(["en", "fr", None]),
             "".join(rng.choice(words) + rng.choice([" ", " ", "\t ", ", ", "\r\n", "."])
                     for _ in range(rng.randint(1, 40))), 1, "mine") for i in range(150)]
    rows += [rows[3]] * 12
    return rows + [(None, "en", None, 1, None), (None, "en", "", 1, None), (1, "de", " .\n", 1, None)]


def counted(rows: list[tuple], least: int, most: int) -> set[tuple]:
    counts, totals, longer, found = Counter(), Counter(), Counter(), defaultdict(list)
    for _, lang, text, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").replace("É", "\0").lower()):
            words = [w.replace("\0", "É") for w in re.findall(r"[^ \t]+", piece)]
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in (1, 2, 3)
                          for i in range(len(words) - n + 1))
    frequent = {k: a for k, a in counts.items() if len(k) > 2 and a >= least}
    for (lang, *words), a in frequent.items():
        if len(words) == 3:
            for inner in ((lang, *words[:2]), (lang, *words[1:])):
                longer[inner] = max(longer[inner], a)
    for key, a in frequent.items():
        lang, *words = key
        if 100 * longer[key] < 50 * a:
            score, k = min((10**6 * a * a // (counts[lang, *words[:k]] * counts[lang, *words[k:]]), k)
                           for k in range(1, len(words)))
            found[lang].append((-score, -a, " ".join(words).encode(), counts[lang, *words[:k]],
                                counts[lang, *words[k:]]))
    return {(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
            for lang, best in found.items()
            for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:most], 1)}


@pytest.mark.parametrize("size", [600, 10**7])
def test_collocations_equal_full_counts(spark, monkeypatch, size):
    monkeypatch.setattr(collocations, "PART_BYTES", size)
    monkeypatch.setattr(collocations, "RANGE_BYTES", 3 * size)
    monkeypatch.setattr(collocations, "SEGMENT_BYTES", size // 5)
    rows = invented()
    got = collocations.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), most=40)
    assert sorted(map(tuple, got.collect())) == sorted(counted(rows, 10, 40))


def test_summary_keeps_every_frequent_key():
    draw = np.random.default_rng(2)
    keys = np.concatenate([draw.integers(0, 5_000, 30_000), np.repeat(np.arange(40), 30)])
    draw.shuffle(keys)
    summary = collocations.Summary(len(keys) // 20 + 1)
    for part in np.array_split(keys.astype(np.uint32), 25):
        summary.merge(*np.unique(part, return_counts=True))
        assert len(summary.keys) <= summary.capacity
    values, counts = np.unique(keys, return_counts=True)
    assert 0 < summary.lost < 20
    assert set(values[counts >= 20]) <= set(summary.frequent(20).tolist())


def test_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
