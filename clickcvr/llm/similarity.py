"""Documents that share most of their word n-grams, by MinHash banding.

Equal texts form one class, of which the smallest id takes part.  The MinHash
signature of a text is cut into bands; texts that agree in a whole band are
candidates.  The numbers of bands and rows follow from the wanted recall for a
pair that is just similar enough.  Candidates are gathered into components,
and within these the full n-gram sets are compared, so the result has no false
links.  Instead of pairs there is one row per document, with its group and its
number of links: a group of thousands stays thousands of rows.

NULL texts are empty; texts without words are only linked to nothing, and a
text shorter than an n-gram is one n-gram itself.  Repeated rows are members
of one class.  Inside, a document is known by a hash of its id and text, so
different texts may share an id or have none.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcvr.llm.components import components
from clickcvr.llm.wordhash import WordHasher, run_hashes, words_of
from clickcvr.session import cut_lineage

# Texts of a candidate component that are compared in one task.
BLOCK_TEXTS = 2_000


def banding(threshold: float, recall: float, most_hashes: int = 256) -> tuple[int, int]:
    """Bands and rows per band that find a pair at ``threshold`` with probability ``recall``.

    More rows mean fewer false candidates, so the most rows that
    ``most_hashes`` allow are taken.
    """
    best = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold ** rows))
        if bands * rows > most_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("no banding reaches this recall with so few hashes")
    return best


@functools.lru_cache(maxsize=1)
def _hasher() -> WordHasher:
    return WordHasher()


def ngrams(text: str, n: int) -> np.ndarray:
    """Sorted distinct n-gram hashes of a text."""
    words = _hasher().hashes(words_of(text))
    return np.unique(run_hashes(words, min(n, len(words)))) if len(words) else words


def band_hashes(grams: np.ndarray, bands: int, rows: int) -> list[int]:
    """Signed 64-bit hash of every band of the MinHash signature."""
    draw = np.random.default_rng(5).integers(1, 1 << 62, size=(2, bands * rows), dtype=np.uint64)
    factors, offsets = draw[0] * np.uint64(2) + np.uint64(1), draw[1]
    least = np.array([(grams * a + b).min() for a, b in zip(factors, offsets)], dtype=np.uint64)
    mixed = (least ^ (least >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    out = np.arange(bands, dtype=np.uint64)
    for column in mixed.reshape(bands, rows).T:
        out = (out ^ column) * np.uint64(0xBF58476D1CE4E5B9)
        out ^= out >> np.uint64(29)
    return out.view(np.int64).tolist()


def compare(texts: pd.DataFrame, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links and smallest linked row of every text among the rows of one task.

    ``texts`` has ``side`` and ``grams``: rows are compared across sides 0 and
    1, or with each other if all are on side 0.  Rows are sorted by set size,
    as similar sets have similar sizes; one row at a time marks its n-grams and
    counts the marks in the others.
    """
    sets = [np.frombuffer(g, np.uint64) for g in texts["grams"]]
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    side, sizes = texts["side"].to_numpy()[order], sizes[order]
    two = side.any()
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    codes = np.split(codes, np.cumsum([len(s) for s in sets])[:-1])
    codes = [codes[i] for i in order]
    ends = np.concatenate([[0], sizes.cumsum()])
    flat = np.concatenate(codes)
    mark = np.zeros(flat.max() + 1, np.int32)
    links, root = np.zeros(len(sets), np.int64), np.arange(len(sets))

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    last = np.searchsorted(sizes, sizes / threshold + 1e-9, side="right")
    for i in range(len(sets)):
        if last[i] <= i + 1:
            continue
        mark[codes[i]] = 1
        shared = np.add.reduceat(mark[flat[ends[i + 1]:ends[last[i]]]],
                                 ends[i + 1:last[i]] - ends[i + 1])
        mark[codes[i]] = 0
        union = sizes[i] + sizes[i + 1:last[i]] - shared
        near = shared >= threshold * union - 1e-9
        if two:
            near &= side[i + 1:last[i]] != side[i]
        found = np.flatnonzero(near) + i + 1
        links[i] += len(found)
        links[found] += 1
        for j in found:
            a, b = find(i), find(j)
            root[max(a, b)] = min(a, b)
    out_links, out_root = np.empty_like(links), np.empty_like(root)
    out_links[order] = links
    out_root[order] = order[[find(i) for i in range(len(sets))]]
    return out_links, out_root


def similar_groups(docs: DataFrame, n: int = 5, threshold: float = 0.8,
                   recall: float = 0.9999) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links`` and ``n_copies`` of every document.

    ``class_id`` is the smallest id among the documents that are linked to
    this one, directly or through others.  ``n_links`` counts the different
    texts that share ``threshold`` of their n-grams with this one, ``n_copies``
    the other documents with exactly this text.
    """
    bands, rows = banding(threshold, recall)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.xxhash64("doc_id", text).alias("key"), text.alias("text"))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            grams = [ngrams(t, n) for t in batch["text"]]
            batch["bands"] = [band_hashes(g, bands, rows) if len(g) else [] for g in grams]
            yield batch.drop(columns="text")

    # Ids travel as text, as pandas would round whole numbers beside a NULL.
    signed = cut_lineage(
        docs.select(F.xxhash64("doc_id", text).alias("key"),
                    F.col("doc_id").cast("string").alias("doc_id"),
                    F.md5(text).alias("digest"), text.alias("text"))
        .mapInPandas(sign, "key long, doc_id string, digest string, bands array<long>")
        .withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType)), "signatures")
    # A text without words has no bands; its copies have nothing in common.
    copies = signed.filter(F.size("bands") > 0).groupBy("digest").agg(
        F.min("key").alias("key"), F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    firsts = cut_lineage(copies.select("key", "digest"), "firsts")
    banded = signed.join(firsts, ["key", "digest"], "left_semi").dropDuplicates(
        ["key"]).select("key", F.explode("bands").alias("band"))
    heads = banded.groupBy("band").agg(F.min("key").alias("head"), F.count("*").alias("n"))
    candidates = banded.join(heads.filter("n > 1").select("band", "head"), "band").select(
        F.col("key").alias("a"), F.col("head").alias("b"))
    hung = components(candidates)
    members = cut_lineage(hung.unionByName(
        hung.select(F.col("root").alias("node"), "root").distinct()), "candidates")
    sizes = members.groupBy("root").agg(
        F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    placed = members.join(sizes, "root").select(
        F.col("node").alias("key"), "root", "blocks", block.alias("block"))

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["grams"] = [ngrams(t, n).tobytes() for t in batch["text"]]
            yield batch.drop(columns="text")

    # Every pair of blocks of a component meets in one task.  The candidates grow with the
    # corpus, so they are joined by sorting at every size; rows then lie by key already.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    sets = (texts.join(placed.hint("merge"), "key").dropDuplicates(["key"])
            .select("key", "root", "blocks", "block", "text").mapInPandas(
        gather, "key long, root long, blocks int, block int, grams binary")
        .withColumn("other", other)
        .select("key", "grams", "root", F.least("block", "other").alias("i"),
                F.greatest("block", "other").alias("j"),
                (F.col("block") > F.col("other")).cast("int").alias("side")))

    def verify(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key", ignore_index=True)
        if group["i"].iloc[0] != group["j"].iloc[0] and group["side"].nunique() < 2:
            return pd.DataFrame({"key": [], "links": [], "near": []}, dtype="int64")
        links, root = compare(group, threshold)
        return pd.DataFrame({"key": group["key"], "links": links,
                             "near": group["key"].to_numpy()[root]})[links > 0]

    checked = cut_lineage(sets.groupBy("root", "i", "j").applyInPandas(
        verify, "key long, links long, near long"), "links_checked")
    groups = components(checked.select(F.col("key").alias("a"), F.col("near").alias("b")))
    counts = checked.groupBy("key").agg(F.sum("links").alias("n_links"))
    classes = cut_lineage(
        copies.join(counts, "key", "left").join(groups.withColumnRenamed("node", "key"), "key", "left")
        .select("digest", "first_id", F.coalesce("root", "key").alias("root"), "n_links", "copies"),
        "classes")
    named = classes.groupBy("root").agg(F.min("first_id").alias("class_id"))
    classes = classes.join(named, "root").select(
        "digest", "class_id", "n_links", (F.col("copies") - 1).alias("n_copies"))
    return signed.select("doc_id", "digest").join(classes, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("n_copies", F.lit(0)).cast("long").alias("n_copies"))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """One document of each group, and all documents that belong to none.

    A document is known by its id and text together, as different texts may
    share an id or have none; a repeated row counts once.  The document with
    the smallest hash of the two stays, so reruns agree.  The list of dropped
    documents grows with the corpus, so it is joined by sorting at every size.
    """
    key = F.xxhash64("doc_id", "text")
    groups = similar_groups(docs.select(key.alias("doc_id"), "text"))
    surplus = cut_lineage(groups.filter("class_id != doc_id").select(
        F.col("doc_id").alias("__key")), "surplus")
    # Rows already lie by key after the join, so dropping repeats moves none.
    return (docs.withColumn("__key", key).join(surplus.hint("merge"), "__key", "left_anti")
            .dropDuplicates(["__key"]).select(*docs.columns))
