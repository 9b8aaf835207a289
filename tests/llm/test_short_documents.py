"""Very short documents fill sequences without much padding, and ids stay exact."""

from __future__ import annotations

from clickcvr.llm import packing, vector_search


def test_short_documents_need_little_padding(spark):
    large = 1152921504606846977
    rows = [(large + i, "a b") for i in range(3_000)] + [(None, "a b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = packing.pack(docs).toPandas()
    sizes = got.groupby("sequence_id")["length"].sum()
    padded = sum(n if n & (n - 1) == 0 else 2048 for n in sizes)
    assert padded < 1.1 * sizes.sum()
    ids = {r.doc_id for r in packing.pack(docs).select("doc_id").collect()}
    assert ids == {i for i, _ in rows}


def test_prompts_bear_no_loss(spark):
    # Made-up instruction data: the first tokens of each document are its prompt.
    rows = [(i, "word " * (20 + 7 * i % 90), 15 + i % 40) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, asked int").coalesce(1)
    limits = packing.Limits(tokens=512, segments=8, loss_tokens=100)
    got = packing.pack(docs, limits, prompt_tokens="asked").toPandas()
    prompt = {i: p for i, _, p in rows}
    got["loss"] = [max(0, r.start + r.length - max(r.start + 1, prompt[r.doc_id]))
                   for r in got.itertuples()]
    whole = got.groupby("sequence_id").agg({"length": "sum", "loss": "sum", "doc_id": "count"})
    assert whole["length"].max() <= 512 and whole["doc_id"].max() <= 8
    assert 90 <= whole["loss"].max() <= 100
    assert (got.groupby("doc_id")["length"].sum() == got.groupby("doc_id")["doc_tokens"].first()).all()


def test_repeated_query_finds_different_vectors(spark):
    rows = [(i, [i, 1]) for i in range(30)]
    table = spark.createDataFrame(rows + rows[:5], "vec_id long, v array<long>")
    got = vector_search.top_k(table, table.filter("vec_id = 3"), 10).collect()
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"])] == list(range(29, 19, -1))
    empty = table.limit(0)
    assert vector_search.top_k(empty, empty).count() == 0
