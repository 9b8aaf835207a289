"""Mixing sources to target weights with a low-discrepancy schedule.

Every source gets a target share of all words by its weight, at most
``max_epochs`` times its own size; what a small source can't take is shared
among the others by weight.  The documents of a source are shuffled, laid end
to end and cut into blocks of equal word counts.  The points of the golden
ratio sequence are mapped through the sources' cumulative shares, so each slot
of the schedule names a source and the sources alternate as evenly as their
weights allow; the k-th slot of a source takes its k-th block, starting over
when the blocks run out.  The last block is cut where the target is reached, so
small sources meet theirs as well.

A NULL text has no words and is never taken; a NULL source is a source of its
own, last in order.  Repeated rows are taken one by one.  The shuffle depends
on the rows alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcvr.llm.ranges import hashed_cell, running_start
from clickcvr.llm.text import word_count
from clickcvr.session import cut_lineage

WEIGHTS = (5, 2, 1)
GOLDEN = 0.6180339887498949
GRID = 4096
# Slots that are counted or listed together, and slots whose documents are written together.
RUN, WRITTEN = 50_000, 8_000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_epochs: int = 3) -> DataFrame:
    """One row per source: ``source_no``, its size and its target number of words.

    Sources are numbered in order of their names and weigh ``weights``,
    repeating.  The common level L with sum(min(cap, L * weight)) = all words
    is found by taking the sources in order of cap / weight: it is set by the
    first one that its share doesn't fill.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cap = F.col("source_size") * max_epochs
    table = (per_source.withColumn("source_no", F.row_number().over(by_name) - 1)
             .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                F.col("source_no") % len(weights) + 1)))
    fill = Window.orderBy(cap / F.col("weight"), "source_no")
    whole = Window.partitionBy()
    left = (F.sum("source_size").over(whole)
            - F.coalesce(F.sum(cap).over(fill.rowsBetween(Window.unboundedPreceding, -1)),
                         F.lit(0)))
    level = left / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    table = table.withColumn("__level", level).withColumn(
        "__level", F.max(F.when(F.col("__level") * F.col("weight") <= cap, F.col("__level")))
        .over(whole))
    return table.withColumn("target", F.least(cap.cast("double"),
                                              F.coalesce(F.col("__level"), F.lit(0.0))
                                              * F.col("weight"))).drop("__level", "weight")


def schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """One row per block that the mix takes: ``source_no``, ``turn``, ``block``, ``slot``, ``upto``.

    ``sources`` is a written table.  The last turn of a source takes only the
    first ``upto`` words of its block; elsewhere that is NULL.  A source whose
    last turns find no slot in the sequence takes them after its end.
    """
    spark = sources.sparkSession
    size, words = F.col("source_size"), F.round("target").cast("long")
    blocks = F.ceil(size / block_words)
    rest = words % size
    table = sources.filter("source_size > 0").select(
        "source_no", blocks.alias("blocks"), rest.alias("rest"),
        (F.floor(words / size) * blocks + F.ceil(rest / block_words)).alias("turns")
    ).filter("turns > 0")
    total = table.agg(F.sum("turns")).first()[0] or 0
    upto = F.sum("turns").over(Window.orderBy("source_no"))
    shares = table.withColumn("high", upto / F.lit(max(total, 1))).withColumn(
        "low", (upto - F.col("turns")) / F.lit(max(total, 1)))
    # Each point meets the few sources whose share touches its cell of a fixed grid.
    shares = shares.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * GRID), F.least(F.floor(F.col("high") * GRID), F.lit(GRID - 1)))))
    point = F.col("slot") * F.lit(GOLDEN)
    points = spark.range(total).withColumnRenamed("id", "slot").withColumn(
        "point", point - F.floor(point)).withColumn("cell", F.floor(F.col("point") * GRID))
    slots = cut_lineage(points.join(shares, "cell").filter("point >= low AND point < high")
                        .select("slot", "source_no"), "mix_slots")
    ranked = running_start(slots, "source_no", F.floor(F.col("slot") / RUN), ["slot"], "turn")
    # Turns are listed in runs of bounded length, dealt to many tasks.
    begin, last = F.col("begin"), F.col("turns") - 1
    every = table.withColumn("begin", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(RUN)))
                             ).repartition("source_no", "begin").withColumn(
        "turn", F.explode(F.sequence(begin, F.least(begin + RUN - 1, last))))
    final = (F.col("turn") == last) & (F.col("rest") > 0)
    return every.join(ranked, ["source_no", "turn"], "left").select(
        "source_no", "turn", (F.col("turn") % F.col("blocks")).alias("block"),
        F.coalesce("slot", F.lit(total)).alias("slot"),
        F.when(final, (F.col("rest") - 1) % block_words + 1).alias("upto"))


def mix_plan(rows: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = 3,
             block_words: int = 256) -> DataFrame:
    """How many words the mix takes of each row, repeats counted.

    ``rows`` is a written table with a unique ``row_id``, ``source`` and
    ``size``; the result adds ``source_size``, ``target``, ``taken`` and
    ``slots``, the row's places in the schedule in order, one for each time its
    first block is taken.
    """
    sources = cut_lineage(source_targets(rows, weights, max_epochs), "mix_sources")
    numbered = cut_lineage(
        rows.join(sources.withColumnRenamed("source", "__s"),
                  F.col("source").eqNullSafe(F.col("__s"))).drop("__s"), "mix_rows")
    placed = running_start(
        numbered.filter("size > 0").withColumn("__order", F.xxhash64("row_id", F.lit(1))),
        "source_no", hashed_cell(numbered.count(), "row_id"), ["__order", "row_id"],
        "start", "size")
    end = F.col("start") + F.col("size")
    pieces = placed.select("row_id", "source_no", "start", end.alias("end"), F.explode(F.sequence(
        F.floor(F.col("start") / block_words),
        F.floor((end - 1) / block_words))).alias("block"))
    uses = schedule(sources, block_words).groupBy("source_no", "block").agg(
        F.count_if(F.col("upto").isNull()).alias("whole"), F.max("upto").alias("upto"),
        F.sort_array(F.collect_list("slot")).alias("slots"))
    block_start = F.col("block") * block_words

    def words_before(limit):
        return F.greatest(F.lit(0), F.least(F.col("end"), block_start + limit)
                          - F.greatest(F.col("start"), block_start))

    taken = pieces.join(uses, ["source_no", "block"]).groupBy("row_id").agg(
        F.sum(words_before(F.lit(block_words)) * F.col("whole")
              + F.when(F.col("upto").isNull(), 0).otherwise(words_before(F.col("upto")))).alias("taken"),
        F.min_by("slots", "block").alias("slots"))
    return numbered.join(taken, "row_id", "left").withColumn(
        "taken", F.coalesce("taken", F.lit(0)).cast("long"))


def mix_report(docs: DataFrame) -> DataFrame:
    """Size, source size, target and words taken of every document."""
    rows = cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                       .withColumn("row_id", F.monotonically_increasing_id()), "mix_sizes")
    return mix_plan(rows).select(
        "doc_id", "size", "source_size", "target", "taken", F.get("slots", F.lit(0)).alias("first_slot"))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with their own columns.

    Whole documents are taken: a document cut by the end of its source's last
    turn counts if more than half of it lies before the cut.  The rows of each
    file lie in the order of the schedule, so that a reader meets the sources
    in their shares all along.
    """
    rows = cut_lineage(docs.select(F.struct("*").alias("row"))
                       .withColumn("row_id", F.monotonically_increasing_id()), "mix_documents")
    sizes = cut_lineage(rows.select("row_id", F.col("row.source").alias("source"),
                                    word_count(F.col("row.text")).alias("size")), "mix_sizes")
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    taken = mix_plan(sizes).filter("taken > 0").withColumn("copies", copies).filter(
        "copies > 0").select("row_id", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
                             .alias("copy"), "slots").select(
        "row_id", F.coalesce(F.get("slots", F.col("copy")), F.element_at("slots", -1)).alias("slot"))
    return (rows.join(taken, "row_id").repartition(F.floor(F.col("slot") / WRITTEN))
            .sortWithinPartitions("slot", "row_id").select("row.*"))
