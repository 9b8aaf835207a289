"""Near copies among documents whose ids are shared, missing or large."""

from clickcvr.llm import similarity


def test_ids_shared_missing_and_large(spark):
    first = " ".join(f"w{i}" for i in range(80))
    near, other = first + " end", " ".join(f"x{i}" for i in range(80))
    large = 1152921504606846977
    rows = [(2, near), (2, other), (large, first), (None, first + " stop"), (7, other + " more")]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string").coalesce(1)
    got = {tuple(r) for r in similarity.similar_groups(docs).collect()}
    assert got == {(2, 2, 2, 1), (2, 2, 1, 1), (large, 2, 2, 1), (None, 2, 2, 1), (7, 2, 1, 1)}
