"""The trie of shared conversation beginnings, as a table of its nodes.

A node is a sequence of turns with which one conversation or more begin.  The
conversations are sorted by their turns; how many turns two neighbours share
is an edge between them.  A union-find takes the edges from the deepest to the
shallowest, and every merge closes the paths below it and makes a branching
node.  This runs on sorted ranges of bounded size.  A node that reaches over
the edge of its range is counted there in part; these nodes lie on one path to
each end of a range, and only they are merged by a shuffle.

Turns are ordered by number (missing numbers first), then role, then a digest
of the turn.  NULL roles and texts are empty, repeated rows are repeated turns,
and rows without a conversation id are left out.  A task holds whole
conversations, as 24 bytes a turn, never their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcvr.llm.text import word_count
from clickcvr.operators.joins import left_join_per_key
from clickcvr.session import cut_lineage

RANGE_TURNS = 500_000
DIGEST = 16  # bytes of a turn in a path
PARTS = ("node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_words long, ends array<long>")
SUMS = ["n_convs", "n_children", "n_leaves", "saved_words"]


class Trie(NamedTuple):
    """``nodes``: ``conv_id`` (the smallest of the conversations that begin so), ``depth`` in turns,
    ``parent_conv_id`` (the same of the node above; NULL at the root), the numbers of conversations
    and children, of childless nodes at or below the node, and ``saved_words``: the words at or
    below it that need not be read again if every shared turn is read once.

    ``ends``: for every conversation ``member`` the node that it ends at, as ``conv_id`` and
    ``depth``.
    """

    nodes: DataFrame
    ends: DataFrame


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: the digests of its turns in a row, and the words of each.

    A last digest of set bits puts a conversation behind those that continue it.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), F.md5(F.concat(F.md5(role), text)).alias("digest"),
                    word_count(text).alias("words"))
    rows = turns.select("conv_id", turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    return (rows.filter("conv_id IS NOT NULL").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select("conv_id", F.col("t.words").alias("words"),
                    F.unhex(F.concat(F.array_join("t.digest", ""), F.lit("ff" * DIGEST)))
                    .alias("path")))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common."""
    n = min(len(a), len(b)) // DIGEST - 1
    if a[:n * DIGEST] == b[:n * DIGEST]:
        return n
    x, y = (np.frombuffer(p, np.uint64, 2 * n) for p in (a, b))
    return int((x != y).argmax()) // 2


def _prefix_digests(path: bytes) -> list[bytes]:
    """Digest of the first d turns, for every d."""
    digest, out = hashlib.md5(), [hashlib.md5().digest()]
    for at in range(0, len(path) - DIGEST, DIGEST):
        digest.update(path[at:at + DIGEST])
        out.append(digest.digest())
    return out


class RangeForest:
    """The nodes over one sorted range of paths.

    A component is a run of neighbouring rows, known by its first row.
    ``before`` is the last path of the range before, if there is one.
    """

    def __init__(self, ids: list[int], found: list[bytes], words: list[np.ndarray],
                 before: bytes | None):
        n = len(ids)
        self.ids, self.words = ids, [np.concatenate([[0], np.cumsum(w)]).tolist() for w in words]
        # Turns shared with the row before; the very first row of all shares not even the root.
        self.shared = [-1 if before is None else shared_turns(before, found[0])]
        self.shared += [shared_turns(a, b) for a, b in zip(found, found[1:])]
        self.depth = [len(p) // DIGEST - 1 for p in found]
        self.root, self.size, self.least = list(range(n)), [1] * n, list(ids)
        self.leaves = [int(s < d) for s, d in zip(self.shared, self.depth)]
        self.again = [0] * n  # words up to the end of the shared turns, over all rows but the first
        self.children = [0] * n
        self.below: list[list[int]] = [[] for _ in ids]  # nodes that wait for their parent
        self.ends = [[i] for i in ids]
        self.first, self.last = _prefix_digests(found[0]), _prefix_digests(found[-1])
        self.out: list[list] = []

    def find(self, row: int) -> int:
        while self.root[row] != row:
            self.root[row] = self.root[self.root[row]]
            row = self.root[row]
        return row

    def climb(self, c: int, top: int) -> None:
        """Write the nodes of a component from its depth up to the one below ``top``."""
        words = self.words[c]
        for d in range(self.depth[c], top, -1):
            continued = c == 0 and self.shared[0] >= d
            above = words[max(d - 1, 0)]
            saved = self.again[c] - (self.size[c] - 1) * above
            if continued:
                saved += words[self.shared[0]] - above
            key = parent = None
            if continued or c + self.size[c] == len(self.ids):
                side = self.first if continued else self.last
                key, parent = side[d], side[d - 1] if d else None
            for child in self.below[c]:
                if key is None:
                    self.out[child][4] = self.least[c]
                else:
                    self.out[child][1] = key
            self.below[c] = [len(self.out)]
            self.out.append([key, parent, self.least[c], d, None, self.size[c], self.children[c],
                             self.leaves[c], saved, sorted(self.ends[c])])
            self.children[c], self.ends[c] = int(not continued), []
        self.depth[c] = top

    def merge(self, row: int) -> None:
        """Join the components on both sides of the edge before ``row``."""
        a, b, depth = self.find(row - 1), self.find(row), self.shared[row]
        self.climb(a, depth)
        self.climb(b, depth)
        self.again[a] += self.again[b] + self.words[b][depth]
        self.root[b], self.least[a] = a, min(self.least[a], self.least[b])
        for column in (self.size, self.children, self.leaves, self.below, self.ends):
            column[a] += column[b]

    def nodes(self) -> list[list]:
        for row in sorted(range(1, len(self.ids)), key=lambda r: -self.shared[r]):
            self.merge(row)
        self.climb(0, -1)
        return self.out


def _grow(rows: pd.DataFrame, edge: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["path", "conv_id"])
    before = edge["before"].iloc[0] if len(edge) else None
    out = RangeForest(rows["conv_id"].tolist(), rows["path"].tolist(), rows["words"].tolist(),
                      before).nodes() if len(rows) else []
    table = pd.DataFrame(out, columns=[c.split()[0] for c in PARTS.split(", ")])
    return table.astype({"parent_conv_id": "Int64"})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie over ``turns`` (conv_id, turn, role, text).

    ``conversations`` may list further ids, of conversations without a turn.
    An empty table has no nodes, not even a root.
    """
    found = cut_lineage(paths(turns, conversations), "paths")
    size = found.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    ranged = cut_lineage(
        found.repartitionByRange(-(-size // RANGE_TURNS) or 1, "path", "conv_id")
        .withColumn("part", F.spark_partition_id()), "ranged_paths")
    # One row per range.
    edges = ranged.groupBy("part").agg(F.max("path").alias("path")).select(
        "part", F.lag("path").over(Window.orderBy("part")).alias("before"))
    parts = cut_lineage(ranged.groupBy("part").cogroup(edges.groupBy("part"))
                        .applyInPandas(_grow, PARTS), "trie_parts")

    inner, cut = parts.filter("node IS NULL"), parts.filter("node IS NOT NULL")
    merged = cut_lineage(
        cut.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                F.first("parent").alias("parent"),
                                *[F.sum(c).alias(c) for c in SUMS]), "trie_merged")
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"), "n_children")
    names = ["conv_id", "depth", "parent_conv_id", *SUMS]
    hanging = inner.filter("parent IS NOT NULL").select("parent", *names).unionByName(
        merged.withColumn("parent_conv_id", F.lit(None).cast("long")).select("parent", *names))
    hung = left_join_per_key(hanging, above.withColumnRenamed("n_children", "weight"), ["parent"],
                             "weight", salt_by=["conv_id", "depth"])
    nodes = inner.filter("parent IS NULL").select(*names).unionByName(
        hung.withColumn("parent_conv_id", F.col("above")).select(*names))

    ends = inner.select("conv_id", "depth", F.explode("ends").alias("member")).unionByName(
        cut.filter(F.size("ends") > 0).select("node", "ends")
        .join(merged.select("node", "conv_id", "depth"), "node")
        .select("conv_id", "depth", F.explode("ends").alias("member")))
    return Trie(nodes, ends)


def _end_digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of the ids at each node; rows come sorted, so one digest is open at a time."""
    names = ["conv_id", "depth", "ends_sha256"]
    node, digest = None, None
    for batch in batches:
        out = []
        for (conv_id, depth), group in batch.groupby(["conv_id", "depth"], sort=False):
            ids = ",".join(map(str, group["member"].tolist())).encode()
            if (conv_id, depth) == node:
                digest.update(b"," + ids)
                continue
            if node:
                out.append((*node, digest.hexdigest()))
            node, digest = (conv_id, depth), hashlib.sha256(ids)
        yield pd.DataFrame(out, columns=names)
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=names)


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes with a digest of the ids that end there, in ascending order and comma-joined."""
    trie = prefix_trie(turns, conversations)
    keys = ["conv_id", "depth"]
    digests = (trie.ends.repartition(*keys).sortWithinPartitions(*keys, "member")
               .mapInPandas(_end_digests, "conv_id long, depth long, ends_sha256 string"))
    return trie.nodes.join(digests, keys, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_words").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
