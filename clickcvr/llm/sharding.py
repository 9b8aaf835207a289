"""Balanced shards that keep linked documents together.

Documents with equal texts form a group, and groups can be linked to others, for
instance as near copies or by references.  All documents start in an evenly
dealt shard; then each group votes for the shard that holds most of it, and
takes that shard's label as a whole.  Shards have room for equally many
documents, so votes are granted from the largest group down, and a group whose
shard is full goes to another one with room for all of it.  Documents without
links come last and fill the gaps.  A group is split only if no shard has room
for the whole of it, and then over as few as possible; one larger than a shard
fills whole shards.

Links between groups take further rounds: each group votes for the shard that
holds most of its neighbours, and the room is shared out anew, among groups of
one size to those with the most links first.  Of two linked groups in different
shards only one may follow the other in a round, or they would swap places for
ever.  The rounds end when the number of cut links stops falling.  Without such
links no group would vote for another shard, so one round is enough.

The room is shared out over the numbers of groups of each size and vote, a
small table; groups of the same kind are told apart by their rank only.

A NULL text has no bytes and is linked to other NULL texts; repeated rows are
placed one by one.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcvr.llm.ranges import CELL_ROWS, hashed_cell, running_start
from clickcvr.session import cut_lineage

# A group with more than this part of all rows is placed by a broadcast, not by a shuffle.
LARGE = 1 / 400
# Rounds in a row that may pass without cutting at least a hundredth fewer links.
PATIENCE = 2
PIECES = "array<struct<upto:bigint,shard:int>>"


def share_out(kinds: list[tuple[int, int, int]], rooms: list[int], votes: bool = True
              ) -> tuple[dict, dict]:
    """Places for all groups, given as (size, vote, number of groups).

    The first result has a list of (upto, shard) per (size, vote): groups
    ranked below ``upto``, and not below the one before, go to ``shard``.  The
    second has such a list per (size, vote, rank) of a split group, for the
    ranks of its members.  Without ``votes``, groups go where they fit best.
    """
    room, whole, split = list(rooms), defaultdict(list), {}
    sizes = defaultdict(dict)
    for size, vote, n in kinds:
        sizes[size][vote] = n
    for size in sorted(sizes, reverse=True):
        left, rank = sizes[size], dict.fromkeys(sizes[size], 0)

        def fill(vote, shard):
            n = min(left[vote], room[shard] // size)
            if n:
                left[vote] -= n
                rank[vote] += n
                room[shard] -= n * size
                whole[size, vote].append((rank[vote], shard))

        if votes:
            for vote in left:
                fill(vote, vote)
        for shard in sorted(range(len(room)), key=room.__getitem__):
            for vote in left:
                fill(vote, shard)
        for vote in left:
            for _ in range(left[vote]):
                pieces, done = [], 0
                while done < size:
                    fits = [s for s, x in enumerate(room) if x >= size - done]
                    shard = (min(fits, key=room.__getitem__) if fits
                             else max(range(len(room)), key=room.__getitem__))
                    n = min(room[shard], size - done)
                    room[shard] -= n
                    done += n
                    pieces.append((done, shard))
                split[size, vote, rank[vote]] = pieces
                rank[vote] += 1
                whole[size, vote].append((rank[vote], None))
    return whole, split


def _piece(pieces: str, rank: Column) -> Column:
    return F.get(F.filter(pieces, lambda p: p["upto"] > rank), F.lit(0))["shard"]


def _granted(groups: DataFrame, n_rows: int, shards: int) -> DataFrame:
    """``link``, ``size``, ``shard`` and, for a split group, its ``parts``.

    ``groups`` has link, size, the shard it votes for, and the links it would
    have there (``support``).
    """
    spark = groups.sparkSession
    groups = cut_lineage(groups.withColumn("kind", F.col("size") * shards + F.col("vote")),
                         "shard_groups")
    kinds = [tuple(r) for r in groups.groupBy("size", "vote").count().collect()]
    rooms = [n_rows // shards + (s < n_rows % shards) for s in range(shards)]
    whole, split = min((share_out(kinds, rooms, votes) for votes in (True, False)),
                       key=lambda plan: sum(map(len, plan[1].values())))

    plan = spark.createDataFrame([(size * shards + vote, pieces) for (size, vote), pieces
                                  in whole.items()], f"kind long, pieces {PIECES}")
    parts = spark.createDataFrame([(size * shards + vote, rank, pieces) for (size, vote, rank), pieces
                                   in split.items()], f"kind long, rank long, parts {PIECES}")
    # Cells in falling order of support, so that the best linked groups rank first.
    strength = F.floor(F.log2(F.col("support") + 1.0))
    cell = hashed_cell(n_rows, "link") - strength * -(-n_rows // CELL_ROWS)
    ranked = running_start(groups, "kind", cell, ["link"], "rank")
    return cut_lineage(
        ranked.join(F.broadcast(plan), "kind").join(F.broadcast(parts), ["kind", "rank"], "left")
        .select("link", "size", _piece("pieces", F.col("rank")).alias("shard"), "parts"),
        "shard_goals")


def _between(goals: DataFrame, links: DataFrame) -> DataFrame:
    """``links`` with the shards of both ends, ``here`` and ``there``; a split group
    counts as being where its first part is."""
    at = goals.select("link", F.coalesce("shard", _piece("parts", F.lit(0))).alias("at"))
    return (links.join(at.select(F.col("link").alias("a"), F.col("at").alias("here")), "a")
            .join(at.select(F.col("link").alias("b"), F.col("at").alias("there")), "b"))


def _followed(goals: DataFrame, between: DataFrame, turn: int) -> DataFrame:
    """Groups with a new vote, for the shard with most of their neighbours."""
    both = between.unionByName(between.select(
        F.col("b").alias("a"), F.col("a").alias("b"), "weight", F.col("there").alias("here"),
        F.col("here").alias("there")))
    may_follow = F.xxhash64("b", F.lit(turn)) < F.xxhash64("a", F.lit(turn))
    pulls = (both.filter((F.col("here") == F.col("there")) | may_follow)
             .groupBy(F.col("a").alias("link"), "here", "there").agg(F.sum("weight").alias("n"))
             .groupBy("link").agg(F.max(F.struct(
                 "n", (F.col("here") == F.col("there")).alias("stays"), "there")).alias("best")))
    return goals.join(pulls, "link", "left").select(
        "link", "size",
        F.coalesce("best.there", "shard", _piece("parts", F.lit(0))).alias("vote"),
        F.coalesce("best.n", F.lit(0)).alias("support"))


def _propagated(goals: DataFrame, links: DataFrame, n_rows: int, shards: int) -> DataFrame:
    """``goals`` after the rounds of votes along ``links`` (a, b and weight)."""
    def cut_links(between):
        return between.filter("here != there").agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]

    best, between = goals, cut_lineage(_between(goals, links), "shard_links")
    fewest, turn, idle = cut_links(between), 0, 0
    while fewest and idle < PATIENCE:
        turn += 1
        goals = _granted(_followed(goals, between, turn), n_rows, shards)
        between = cut_lineage(_between(goals, links), "shard_links")
        cut = cut_links(between)
        idle = 0 if cut < 0.99 * fewest else idle + 1
        if cut < fewest:
            best, fewest = goals, cut
    return best


def _placed(rows: DataFrame, n_rows: int, shards: int, links: DataFrame | None) -> DataFrame:
    """``row_id`` and the final ``shard`` of every row, from the ``vote`` each was dealt."""
    held = rows.groupBy("link", "vote").agg(F.count("*").alias("n"))
    goals = _granted(held.groupBy("link").agg(
        F.sum("n").alias("size"),
        F.max(F.struct("n", F.xxhash64("link", "vote").alias("tie"), "vote"))["vote"].alias("vote"),
        F.lit(0).alias("support")), n_rows, shards)
    if links is not None:
        ends = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        links = cut_lineage(links.filter("a != b").select(*ends).groupBy("a", "b").agg(
            F.count("*").alias("weight")), "shard_group_links")
        goals = _propagated(goals, links, n_rows, shards)

    # Split groups and large ones are few, as each fills a part of a shard.
    few = (F.col("size") > LARGE * n_rows) | F.col("parts").isNotNull()
    rows = rows.select("row_id", "link")
    apart = F.broadcast(goals.filter(few))
    usual = rows.join(apart, "link", "left_anti").join(goals.filter(~few), "link")
    large = rows.join(apart.filter("parts IS NULL"), "link")
    torn = cut_lineage(rows.join(apart.filter("parts IS NOT NULL"), "link"), "shard_splits")
    torn = running_start(torn, "link", hashed_cell(n_rows, "row_id"), ["row_id"], "member"
                         ).withColumn("shard", _piece("parts", F.col("member")))
    return (usual.select("row_id", "shard").unionAll(large.select("row_id", "shard"))
            .unionAll(torn.select("row_id", "shard")))


def sharded(rows: DataFrame, shards: int = 24, links: DataFrame | None = None) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1, row counts at most one apart) and ``slot``.

    ``rows`` has a unique ``row_id`` and ``link``, equal for the rows of a group.
    ``links`` names groups that should lie together if they can: pairs ``a`` and
    ``b`` of ``link`` values, repeated ones weighing more.
    ``slot`` numbers the rows of a shard from 0 without gaps.
    """
    rows = cut_lineage(rows.withColumn("__all", F.lit(0)), "shard_rows")
    n_rows = rows.count()
    cell = hashed_cell(n_rows, "row_id")
    dealt = cut_lineage(running_start(
        rows.select("row_id", "link", "__all"), "__all", cell, ["row_id"], "__place").select(
        "row_id", "link", (F.col("__place") % shards).cast("int").alias("vote")), "shard_votes")
    placed = _placed(dealt, n_rows, shards, links)
    state = cut_lineage(rows.drop("__all").join(placed, "row_id"), "shards")
    return running_start(state, "shard", cell, ["row_id"], "slot")


def shared_lines(docs: DataFrame) -> DataFrame:
    """Pairs ``a`` and ``b`` of document ids that connect all documents with a line in common.

    The documents of a line are dealt into cells.  Each is linked to the first
    of its cell, and these to the first of all, so that even a line that all
    documents have gives one link for each, and none of them has most links.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    cells = math.isqrt(docs.count()) + 1
    held = cut_lineage(
        docs.select("doc_id", F.explode(F.transform(lines, lambda x: F.xxhash64(x))).alias("line"))
        .groupBy("line", F.pmod(F.xxhash64("doc_id"), F.lit(cells)).alias("cell"))
        .agg(F.collect_set("doc_id").alias("ids")), "shard_lines")
    firsts = held.groupBy("line").agg(F.collect_set(F.array_min("ids")).alias("ids"))
    return held.select("ids").unionAll(firsts.select("ids")).filter(F.size("ids") > 1).select(
        F.explode("ids").alias("a"), F.array_min("ids").alias("b")).filter("a != b")


def shard_report(docs: DataFrame, shards: int = 24, links: DataFrame | None = None) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and its text's checksum.

    ``links`` has pairs ``a`` and ``b`` of document ids; NULL and unknown ids link nothing.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    group = F.coalesce(F.md5(F.col("text").cast("binary")), F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), group.alias("link"),
        F.monotonically_increasing_id().alias("row_id"))
    if links is not None:
        groups = docs.select("doc_id", group.alias("link")).distinct()
        for end in ("a", "b"):
            links = links.join(groups.select(F.col("doc_id").alias(end), F.col("link").alias(f"{end}_")),
                               end)
        links = links.select(F.col("a_").alias("a"), F.col("b_").alias("b"))
    return sharded(rows, shards, links).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
