"""Removal of passages that occur more than once in the corpus.

A word goes if a window of ``window`` words that covers it also starts
anywhere else.  Blocks at fixed, non-overlapping positions serve as anchors:
they are half a window long, so every window holds a whole one.  First all
rolling windows of a block's length probe the anchors.  Around an anchor that
is found elsewhere, hits are extended: each full window over it is looked up
in turn, and neighbouring windows that repeat join into maximal repeats.

Documents are dealt into parts of bounded size.  For a lookup every part sorts
its hashes, drops repeats, and sends them out by hash range; what comes back
is one bit per question.  So a passage that a third of all documents share
counts once per part, and positions never leave their part.

A NULL text has no words.  Equal rows count as different places.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcvr.llm.wordhash import WordHasher, run_hashes, words_of

PART_BYTES, RANGE_BYTES = 8_000_000, 8_000_000
PROBES = "range int, part int, step int, keys binary, asks binary"
ANSWERS = "part int, step int, range int, bits binary"
REPORT = "doc_id long, n_words long, n_removed long, kept_sha256 string"
BLOCKS, WINDOWS = 0, 1


@functools.lru_cache(maxsize=1)
def _hasher() -> WordHasher:
    return WordHasher()


def _cuts(sorted_hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal hash ranges begins in a sorted array, and the end."""
    at = (sorted_hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    return np.searchsorted(at, np.arange(ranges + 1, dtype=np.uint64))


class Part:
    """The documents of one part, in a fixed order, with the hashes of their words."""

    def __init__(self, docs: pd.DataFrame, window: int, ranges: int):
        docs = docs.sort_values(["doc_id", "text"], kind="stable")
        self.ids, self.texts = docs["doc_id"].tolist(), docs["text"].tolist()
        self.window, self.block, self.ranges = window, (window + 1) // 2, ranges
        self.words = [_hasher().hashes(words_of(t)) for t in self.texts]

    def blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All rolling block hashes, those at the anchors, and those seen twice in this part."""
        runs = [run_hashes(w, self.block) for w in self.words]
        every, counts = np.unique(np.concatenate(runs), return_counts=True)
        return every, np.unique(np.concatenate([r[::self.block] for r in runs])), every[counts > 1]

    def windows(self, anchors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per document: starts and hashes of the windows over an anchor in ``anchors``."""
        out = []
        for words in self.words:
            hashes = run_hashes(words, self.window)
            if not len(hashes):
                out.append((np.empty(0, np.int64), hashes))
                continue
            hit = np.flatnonzero(_among(run_hashes(words, self.block)[::self.block], anchors))
            # A window covers the anchor at p if it starts at p or up to window - block before.
            edge = np.zeros(len(words) + 1, np.int32)
            np.add.at(edge, np.maximum(hit * self.block - (self.window - self.block), 0), 1)
            np.add.at(edge, hit * self.block + 1, -1)
            starts = np.flatnonzero(edge.cumsum()[:len(hashes)] > 0)
            out.append((starts, hashes[starts]))
        return out

    def probes(self, part: int, step: int, keys: np.ndarray, asks: np.ndarray | None,
               width: str) -> Iterator[tuple]:
        at = _cuts(keys, self.ranges)
        to = _cuts(asks, self.ranges) if asks is not None else None
        for r in np.flatnonzero(np.diff(at)):
            yield (int(r), part, step, keys[at[r]:at[r + 1]].astype(width).tobytes(),
                   None if to is None else asks[to[r]:to[r + 1]].astype(width).tobytes())


def _among(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Which values occur in a sorted table."""
    if not len(table):
        return np.zeros(len(values), bool)
    return table[np.minimum(np.searchsorted(table, values), len(table) - 1)] == values


def _answered(asks: np.ndarray, answers: pd.DataFrame, step: int, ranges: int) -> np.ndarray:
    """The questions of a part, sorted, that were found in another part."""
    yes, cuts = np.zeros(len(asks), bool), _cuts(asks, ranges)
    for r, bits in answers.loc[answers["step"] == step, ["range", "bits"]].itertuples(index=False):
        n = cuts[r + 1] - cuts[r]
        yes[cuts[r]:cuts[r + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8), count=n)
    return asks[yes]


def _look_up(width: str):
    """For one hash range: which of each part's questions occur in two parts or more."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        keys = np.sort(np.concatenate([np.frombuffer(k, width) for k in rows["keys"]]))
        shared = np.unique(keys[1:][keys[1:] == keys[:-1]])
        out = []
        for r, part, step, own, asks in rows.itertuples(index=False):
            asked = np.frombuffer(own if asks is None else asks, width)
            found = _among(asked, shared)
            if found.any():
                out.append((part, step, r, np.packbits(found).tobytes()))
        return pd.DataFrame(out, columns=["part", "step", "range", "bits"])
    return run


def remove_repeats(docs: DataFrame, window: int = 35, keep_text: bool = False) -> DataFrame:
    """Word counts and the digest of what is left of every document; its text too if wanted."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, ranges = -(-size // PART_BYTES) or 1, -(-size // RANGE_BYTES) or 1
    held = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int")).repartition("part")
    names = [c.split()[0] for c in PROBES.split(", ")]

    def anchors(part: Part, answers: pd.DataFrame) -> np.ndarray:
        _, asks, twice = part.blocks()
        return np.union1d(_answered(asks, answers, BLOCKS, ranges), asks[_among(asks, twice)])

    def send_blocks(rows: pd.DataFrame) -> pd.DataFrame:
        part = Part(rows, window, ranges)
        every, asks, _ = part.blocks()
        # Half of each hash will do: a false hit only adds windows to look up.
        return pd.DataFrame(part.probes(int(rows["part"].iloc[0]), BLOCKS, every, asks, "<u4"),
                            columns=names)

    def send_windows(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        part = Part(rows, window, ranges)
        keys = np.unique(np.concatenate(
            [h for _, h in part.windows(anchors(part, answers))] or [np.empty(0, np.uint64)]))
        return pd.DataFrame(part.probes(int(rows["part"].iloc[0]), WINDOWS, keys, None, "<u8")
                            if len(keys) else [], columns=names)

    def finish(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        part = Part(rows, window, ranges)
        windows = part.windows(anchors(part, answers))
        keys, counts = np.unique(np.concatenate(
            [h for _, h in windows] or [np.empty(0, np.uint64)]), return_counts=True)
        gone = np.union1d(_answered(keys, answers, WINDOWS, ranges), keys[counts > 1])
        out = []
        for doc_id, text, (starts, hashes) in zip(part.ids, part.texts, windows):
            words = words_of(text)
            edge = np.zeros(len(words) + window + 1, np.int32)
            first = starts[_among(hashes, gone)]
            edge[first] += 1
            edge[first + window] -= 1
            kept = edge.cumsum()[:len(words)] == 0
            rest = b" ".join([w for w, k in zip(words, kept.tolist()) if k])
            out.append((doc_id, len(words), len(words) - int(kept.sum()),
                        hashlib.sha256(rest).hexdigest(),
                        *([rest.decode("utf-8", "surrogatepass")] if keep_text else [])))
        return pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept_sha256",
                                          *(["text"] if keep_text else [])])

    by_part = held.groupBy("part")
    found = (by_part.applyInPandas(send_blocks, PROBES).groupBy("range")
             .applyInPandas(_look_up("<u4"), ANSWERS)).repartition("part")
    repeated = (by_part.cogroup(found.groupBy("part")).applyInPandas(send_windows, PROBES)
                .groupBy("range").applyInPandas(_look_up("<u8"), ANSWERS))
    return by_part.cogroup(found.unionByName(repeated).groupBy("part")).applyInPandas(
        finish, REPORT + (", text string" if keep_text else ""))


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document its words, those removed, and the digest of those kept."""
    return remove_repeats(docs)
