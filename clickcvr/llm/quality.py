"""Quality rules with limits learned from the corpus.

Every document is measured (symbols, repeated lines, repeated phrases, word
length).  Mergeable quantile sketches of the measures are built per language
and source.  A document is rejected when one of its measures lies far outside
the usual range of its own group, so a source of, say, code or tables is judged
by what is normal there.  The fewer documents a group has, the less is known
of its range and the wider are its limits.  Only DataFrame functions are used.

Rows with NULL texts, languages or sources are measured like any other: a NULL
text has no words and fails the basic rules, NULL groups form a group.
Repeated rows are judged one by one.  An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcvr.llm.text import BLANKS, words_of
from clickcvr.session import cut_lineage

SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Measure:
    """One measure, ``count`` over ``size``, with the room left around its usual range.

    The usual range of a group leaves out the share ``tail`` of its documents
    at either end, so it stays put while no more than that is junk.  It is
    widened on either side by ``spreads`` times its width.  A count of a few is
    chance, and weighs more in a short document: ``noise`` is how far the count
    itself may lie beyond the range.
    """

    name: str
    count: str
    size: str
    noise: int
    tail: float = 0.25
    spreads: float = 3.0

    @property
    def value(self) -> str:
        return f"{self.count} / nullif({self.size}, 0)"


# Most documents repeat no phrase, so the quartiles of that share are 0 and tell nothing about the
# others; its noise is a sentence of twenty words that occurs twice.
MEASURES = (
    Measure("symbol_share", "n_symbols", "word_chars", 5),
    Measure("word_length", "word_chars", "n_words", 20),
    Measure("dup_line_share", "n_dup_lines", "n_lines", 3),
    Measure("repeat_share", "n_repeat_words", "n_words", 40, tail=0.1),
)


def measured(docs: DataFrame) -> DataFrame:
    """Add the counts in ``COUNTS``, ``n_lines`` and ``base_failed`` to the documents.

    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice in the text.  Each window's hash and position share one long,
    so that sorting plain numbers brings equal windows together.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    df = docs.withColumns({
        "word_chars": F.length(F.translate(text, BLANKS, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        "__lines": lines,
        "__words": words_of(F.col("text")),
    })
    df = df.withColumns({
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_words": F.size("__words").cast("long"),
        "__bits": F.expr("cast(ceil(log2(size(__words) + 1)) AS int)"),
        "__windows": F.expr("""
            CASE WHEN size(__words) < 4 THEN cast(array() AS array<bigint>)
            ELSE sort_array(transform(sequence(0, size(__words) - 3), i ->
                shiftleft(xxhash64(get(__words, i), get(__words, i + 1), get(__words, i + 2)),
                          cast(ceil(log2(size(__words) + 1)) AS int)) | i)) END"""),
    }).drop("__lines", "__words")
    df = df.withColumn("__starts", F.expr("""
        sort_array(transform(
            filter(__windows, (x, i) ->
                coalesce(shiftright(x, __bits) = shiftright(get(__windows, i - 1), __bits), false)
                OR coalesce(shiftright(x, __bits) = shiftright(get(__windows, i + 1), __bits),
                            false)),
            x -> x & (shiftleft(1L, __bits) - 1)))"""))
    df = df.withColumn("n_repeat_words", F.expr("""
        aggregate(__starts, struct(0L AS n, 0L AS upto),
                  (a, p) -> struct(a.n + p + 3 - greatest(p, a.upto) AS n, p + 3 AS upto),
                  a -> a.n)""")).drop("__windows", "__starts", "__bits")
    return df.withColumn("base_failed", F.expr(
        "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"))


def fit_limits(rows: DataFrame, sketch_size: int = 400, certainty: float = 2.0) -> DataFrame:
    """Lowest and highest value of every measure, without noise, per ``lang`` and ``source``.

    ``rows`` are measured documents; those that fail the basic rules don't
    shape the limits.  The ends of the usual range are uncertain by
    ``certainty`` standard errors of their ranks, and the range is taken that
    much wider, up to all documents of a small group.  The result has one row
    per group, and is written and read back so that the planner knows its size.
    """
    good = rows.filter(~F.col("base_failed"))
    sketches = cut_lineage(good.groupBy("lang", "source").agg(
        F.count("*").alias("docs"),
        *[F.kll_sketch_agg_double(F.expr(m.value), F.lit(sketch_size)).alias(m.name)
          for m in MEASURES]), "quality_sketches")
    percentiles = F.array(*[F.lit(p / 100) for p in range(101)])
    sketches = sketches.select("lang", "source", "docs", *[
        F.kll_sketch_get_quantile_double(m.name, percentiles).alias(f"{m.name}_percentiles")
        for m in MEASURES])
    limits = []
    for m in MEASURES:
        error = certainty * F.sqrt(m.tail * (1 - m.tail) / F.col("docs"))
        percent = F.greatest(F.floor(100 * (F.lit(m.tail) - error)), F.lit(0)).cast("int")
        low, high = (F.get(f"{m.name}_percentiles", p) for p in (percent, 100 - percent))
        room = m.spreads * (high - low)
        limits += [(low - room).alias(f"{m.name}_min"), (high + room).alias(f"{m.name}_max")]
    return cut_lineage(sketches.select("lang", "source", *limits), "quality_limits")


def judged(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``kept`` to measured documents: false if a basic rule or a group limit fails."""
    limits = limits.withColumnsRenamed({"lang": "__l", "source": "__s"})
    inside = F.lit(True)
    for m in MEASURES:
        value, noise = F.expr(m.value), F.expr(f"{m.noise} / nullif({m.size}, 0)")
        inside &= F.coalesce(value.between(F.col(f"{m.name}_min") - noise,
                                           F.col(f"{m.name}_max") + noise), F.lit(True))
    added = [c for c in limits.columns]
    return rows.join(limits, F.col("lang").eqNullSafe(F.col("__l"))
                     & F.col("source").eqNullSafe(F.col("__s")), "left").withColumn(
        "kept", ~F.col("base_failed") & inside).drop(*added)


def verdicts(docs: DataFrame) -> DataFrame:
    """``doc_id``, the text's hash, the counts, ``base_failed`` and ``kept`` of every document."""
    rows = measured(docs.select("doc_id", "lang", "source", "text")).withColumn(
        "text_hash", F.xxhash64("text")).drop("text")
    rows = cut_lineage(rows, "quality_measures")
    return judged(rows, fit_limits(rows))


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict of every document, without its text."""
    return verdicts(docs).select("doc_id", *COUNTS, "base_failed", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with.

    Rows that repeat an id are told apart by their texts.  The list of rejected
    documents grows with the corpus, so it is joined by sorting at every size.
    """
    rejected = cut_lineage(verdicts(docs).filter("NOT kept").select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct(), "rejected")
    return docs.join(rejected.hint("merge"), docs["doc_id"].eqNullSafe(F.col("__id"))
                     & (F.xxhash64(docs["text"]) == F.col("__hash")), "left_anti")
