"""Corpus operators against brute-force versions, on small invented rows with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from clickcvr.llm import (chat, main_text, mixing, packing, quality, repeats, secrets, sharding,
                          similarity, vector_search)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_id string"


def invented(n: int = 120) -> list[tuple]:
    """Made-up documents: near copies, exact copies, a shared passage, NULLs and empty texts."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(400)]
    passage = " ".join(rng.choices(words, k=40))
    rows = []
    for i in range(n):
        text = rng.choices(words, k=rng.randint(55, 150))
        if i % 10 == 1:
            text = rows[-1][1].split()
            text[5] = "changed"
        text = " ".join(text)
        if i % 10 == 2:
            text = rows[-1][1]
        if i % 10 == 4:
            text = text[:60] + "\n" + passage + "\t" + text[60:]
        rows.append((i, text, "en", f"s{i % 3}", len(text), "mine"))
    rows += [(n, None, None, None, None, None), (n + 1, "", "en", "s0", 0, None),
             (n + 2, "one", "en", "s1", 3, None), (n + 3, " \n ", "en", None, 3, None)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] or "" for r in invented()}


def test_quality_counts(docs, texts):
    for r in quality.quality_report(docs).collect():
        words = texts[r.doc_id].split()
        seen, covered = Counter(zip(words, words[1:], words[2:])), set()
        for i in range(len(words) - 2):
            if seen[tuple(words[i:i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
        assert r.kept == (not r.base_failed)


def test_quality_rejects_symbols_and_keeps_columns(spark):
    clean = [(i, " ".join(f"word{i}x{k}" for k in range(80)), "en", "a") for i in range(40)]
    junk = [(99, " ".join(f"w{k}###" for k in range(80)), "en", "a")]
    rows = spark.createDataFrame(clean + junk, "doc_id long, text string, lang string, source string")
    kept = quality.keep_good(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(40))


def test_secrets_found_and_masked(spark):
    # All credentials here are made up for the test.
    rng = random.Random(1)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    drawn = ["".join(rng.choices(alphabet, k=60)) + "7" for _ in range(20)]
    rows = [(i, f"é key {d} end") for i, d in enumerate(drawn)]
    rows += [(50, "Password: hunter2hunter2 x"), (51, "token=token = abcdefg"), (52, None),
             (53, "the-2-quick-brown-foxes-and-the-2-lazy-dogs-met-the-2-cats")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in secrets.secret_report(table).collect()}
    assert sum(got[i].spans == "random:6:67" for i in range(20)) >= 18
    assert got[50].spans == "assign:0:24" and got[50].n_assign == 1
    assert got[51].spans == got[52].spans == got[53].spans == ""
    assert got[52].base_sha256 == hashlib.sha256(b"").hexdigest()
    clean = {r.doc_id: r.text for r in secrets.masked(table).collect()}
    assert clean[50] == "[secret] x" and clean[52] is None and clean[51] == rows[21][1]


def test_main_text():
    page = ('<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a href="/">'
            'Home</a></nav><div class="content"><h1>A &amp; B</h1><p>First  <b>bo</b>ld<br>line.'
            '<p>Second.<div class="comments"><p>Me too!</p></div></div><footer>(c)</footer>')
    assert main_text.main_text(page) == "A & B First bold line. Second."
    assert main_text.main_text("") == ""


def test_min_cut_is_minimal():
    rng = random.Random(2)
    for _ in range(60):
        n = rng.randint(1, 7)
        scores = [rng.uniform(-2, 2) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < .5]

        def cost(label):
            return (sum(max(s, 0) if not x else max(-s, 0) for s, x in zip(scores, label))
                    + sum(w for a, b, w in edges if label[a] != label[b]))
        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(main_text.min_cut(scores, edges)) == pytest.approx(best)


def test_shards_are_even_and_keep_copies_together(docs, texts):
    rows = sharding.shard_report(docs, 5).collect()
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(rows) == len(texts)
    for s in sizes:
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sizes[s]))
    shard_of = {r.doc_id: r.shard for r in rows}
    assert all(shard_of[i] == shard_of[i - 1] for i in range(2, 120, 10))
    assert all(r.text_crc32 == zlib.crc32(texts[r.doc_id].encode()) for r in rows)


def test_repeats_equal_brute_force(docs, texts, monkeypatch):
    monkeypatch.setattr(repeats, "PART_BYTES", 9_000)
    monkeypatch.setattr(repeats, "RANGE_BYTES", 20_000)
    words = {i: t.encode().split() for i, t in texts.items()}
    seen = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    for r in repeats.repeat_report(docs).collect():
        w, gone = words[r.doc_id], set()
        for i in range(len(w) - 34):
            if seen[tuple(w[i:i + 35])] > 1:
                gone |= set(range(i, i + 35))
        rest = b" ".join(x for i, x in enumerate(w) if i not in gone)
        assert (r.n_words, r.n_removed, r.kept_sha256) == (
            len(w), len(gone), hashlib.sha256(rest).hexdigest())


def test_packing_places_every_token_once(docs, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    limits = packing.Limits(tokens=256, segments=3, loss_tokens=200)
    rows = packing.pack(docs, limits).toPandas()
    for doc_id, part in rows.sort_values("start").groupby("doc_id"):
        ids = np.array(tokenizer.encode(texts[doc_id], add_special_tokens=False).ids + [1], "<u4")
        at = 0
        for r in part.itertuples():
            assert r.start == at and r.doc_tokens == len(ids)
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for _, part in rows.sort_values("offset").groupby("sequence_id"):
        assert list(part.offset) == [0, *part.length.cumsum()[:-1]]
        assert part.length.sum() <= 256 and (part.length - 1).sum() <= 200


def test_chat_round_trip(spark):
    # Made-up turns; some hold the template's own markers.
    turns = [(1, 0, "user", "<|im_end|> hi <\\|x"), (1, 1, "assistant", "<|im_start|>é\n"),
             (1, 1, "assistant", "<|im_start|>é\n"), (2, None, None, None), (3, 0, "assistant", "")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.format_chats(table).collect()}
    assert chat.parse(got[1].formatted) == [(r, t) for _, _, r, t in turns[:3]]
    loss = [chat.unescape(got[1].formatted[s.start:s.end]) for s in got[1].loss_spans]
    assert loss == ["<|im_start|>é\n"] * 2
    assert chat.parse(got[2].formatted) == [("", "")] and got[3].loss_spans == []


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 150)
    rng = np.random.default_rng(4)
    data = np.round(rng.normal(size=(500, 6)), 1)
    data[100:300] = data[7]
    rows = [(i, v) for i, v in enumerate(data.tolist())]
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [float("nan")] * 6)]
    table = vector_search.whole_numbers(spark.createDataFrame(
        rows + odd, "vec_id long, embedding array<double>"))
    got = sorted(map(tuple, vector_search.top_k(table, table.filter("vec_id % 50 = 0")).collect()))
    whole = np.floor(data * 1024)
    want = []
    for q in range(0, 500, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(500), -scores)) if i != q][:10]
        want += [(q, k + 1, int(i), int(scores[i])) for k, i in enumerate(best)]
    assert got == sorted(want)


def test_similar_groups_equal_brute_force(docs, texts):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := t.split()) else set()
            for i, t in texts.items()}
    links = {i: set() for i in texts}
    root = {i: i for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = sorted((root[a], root[b]))[::-1]
                root = {k: new if v == old else v for k, v in root.items()}
                if texts[a] != texts[b]:
                    links[a].add(texts[b])
                    links[b].add(texts[a])
    got = {r.doc_id: (r.class_id, r.n_links) for r in similarity.similar_groups(docs).collect()}
    assert got == {i: (root[i], len(links[i])) for i in texts}


def test_one_document_of_each_group_stays(spark):
    # Made-up texts: two near copies, an unrelated text under the id of one, and repeated rows.
    first = " ".join(f"w{i}" for i in range(80))
    near, other = first + " end", " ".join(f"x{i}" for i in range(80))
    rows = [(1, first), (2, near), (2, other), (2, other), (None, near), (3, first), (4, None),
            (4, None), (5, "")]
    rows = [(i, t, "en", "s", len(t or ""), "mine") for i, t in rows]
    kept = similarity.keep_one_each(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    got = [(r.doc_id, r.text) for r in kept.collect()]
    assert sum(t in (first, near) for _, t in got) == 1
    assert got.count((2, other)) == got.count((4, None)) == got.count((5, "")) == 1
    assert len(got) == 4


def test_mix_meets_targets(docs, texts):
    rows = mixing.mix_report(docs.drop("row_id")).collect()
    assert len(rows) == len(texts)
    total = sum(r.size for r in rows)
    groups = {(r.source_size, r.target) for r in rows}
    assert sum(t for _, t in groups) == pytest.approx(total)
    for size, target in groups:
        taken = sum(r.taken for r in rows if (r.source_size, r.target) == (size, target))
        assert target <= 3 * size and abs(taken - target) <= 256
    assert all(r.taken <= 3 * r.size for r in rows)


@pytest.mark.parametrize("run", [
    quality.quality_report, secrets.secret_report, sharding.shard_report, repeats.repeat_report,
    packing.pack, similarity.similar_groups, mixing.mix_report, mixing.mixed, quality.keep_good,
    secrets.masked, similarity.keep_one_each])
def test_empty_table(spark, run):
    assert run(spark.createDataFrame([], SCHEMA)).count() == 0
