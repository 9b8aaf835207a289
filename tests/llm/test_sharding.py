"""Linked rows share a shard wherever there is room."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from clickcvr.llm import queries, sharding


@pytest.mark.parametrize("sizes, shards, spread", [
    ([2] * 60, 6, []),                # every row has a copy
    ([80] + [1] * 160, 24, [8]),      # a third of all rows: eight whole shards
    ([6, 4, 4, 3, 3], 2, []),         # fits in one way only
    ([7, 7, 7, 3], 2, [2]),           # three groups of more than half a shard
])
def test_groups_stay_whole(spark, sizes, shards, spread):
    links = [f"g{g}" for g, n in enumerate(sizes) for _ in range(n)]
    table = spark.createDataFrame(list(enumerate(links)), "row_id long, link string")
    rows = sharding.sharded(table, shards).collect()
    assert sorted(r.row_id for r in rows) == list(range(len(links)))
    counts = Counter(r.shard for r in rows)
    assert len(counts) == shards and max(counts.values()) - min(counts.values()) <= 1
    where = defaultdict(set)
    for r in rows:
        where[r.link].add(r.shard)
    assert sorted(len(s) for s in where.values() if len(s) > 1) == spread


def cut(shard_of, links):
    return sum(shard_of[a] != shard_of[b] for a, b in links)


def test_linked_documents_move_together(spark):
    """Rings of ten linked documents, some with a copy, end up in one shard nearly all."""
    n = 240
    texts = [f"text {i - 1 if i % 40 == 1 else i}" for i in range(n)]
    links = [(i, i // 10 * 10 + (i + 1) % 10) for i in range(n)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table = spark.createDataFrame(links + [(None, 3), (5, 9999), (7, 7)], "a long, b long")
    alone = {r.doc_id: r.shard for r in sharding.shard_report(docs, 4).collect()}
    rows = sharding.shard_report(docs, 4, table).collect()
    counts = Counter(r.shard for r in rows)
    assert len(rows) == n and set(counts.values()) == {n // 4}
    together = {r.doc_id: r.shard for r in rows}
    assert cut(together, links) < cut(alone, links) / 3
    assert all(together[i] == together[i - 1] for i in range(1, n, 40))


def test_pairs_of_near_copies_meet(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(200)], "doc_id long, text string")
    links = [(i, i + 100) for i in range(0, 60)]
    rows = sharding.shard_report(docs, 5, spark.createDataFrame(links, "a long, b long")).collect()
    assert set(Counter(r.shard for r in rows).values()) == {40}
    assert cut({r.doc_id: r.shard for r in rows}, links) == 0


def test_empty_links_change_nothing(spark):
    docs = spark.createDataFrame([(i, f"text {i % 7}") for i in range(30)], "doc_id long, text string")
    none = spark.createDataFrame([], "a long, b long")
    plain, linked = (sharding.shard_report(docs, 3, links).drop("grown_shard").collect()
                     for links in (None, none))
    assert sorted(plain) == sorted(linked)


def test_documents_with_a_common_line_meet(spark, tmp_path):
    """Each group of four has one line in common; blank lines and NULL texts link nothing."""
    n = 480
    rows = [(i, f"own line {i}\n \ncommon line {i % 120}") for i in range(n)] + [(n, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    links = {(r.a, r.b) for r in sharding.shared_lines(docs).collect()}
    assert all(a % 120 == b % 120 for a, b in links) and len({a for a, _ in links}) == n - 120
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.balanced_shards(spark, str(tmp_path)).collect()
    counts = Counter(r.shard for r in found)
    assert len(found) == n + 2 and max(counts.values()) - min(counts.values()) <= 1
    assert cut({r.doc_id: r.shard for r in found}, links) < len(links) / 4
