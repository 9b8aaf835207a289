"""The corpus operators applied to the tables of a data folder, with production settings.

Each function takes the session and the folder, reads one table whole, and
returns the operator's result for every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcvr.llm import (collocations, hash_forest, main_text, mixing, packing, quality, repeats,
                          secrets, sharding, similarity, vector_search)
from clickcvr.sources.tables import read_table


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per document and whether it passes the basic rules and its group's limits."""
    return quality.quality_report(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix weighted by source takes of each document."""
    return mixing.mix_report(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents in 24 even shards, equal texts and those with common lines together if they fit."""
    docs = read_table(spark, data_dir, "documents")
    return sharding.shard_report(docs, links=sharding.shared_lines(docs))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of 2048-token training sequences."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.extract(read_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    vectors = vector_search.whole_numbers(read_table(spark, data_dir, "embeddings"))
    return vector_search.top_k(vectors, vectors.filter("vec_id % 100 = 0"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left of every document once passages of 35 words that occur elsewhere are gone."""
    return repeats.repeat_report(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their five-word phrases."""
    return similarity.similar_groups(read_table(spark, data_dir, "documents"))


def secret_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    return secrets.secret_report(read_table(spark, data_dir, "documents"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words in each language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty near vectors of every twentieth one, found by hash prefixes."""
    vectors = read_table(spark, data_dir, "embeddings")
    return hash_forest.nearest(vectors, vectors.filter("vec_id % 20 = 0"))
