"""Phrases whose words occur together more often than alone, with exact counts.

Texts are cut into pieces at punctuation and line ends, and the runs of one to
three words within a piece are counted by language in two passes.  In the
first, every part of the corpus sends the hashes of its runs with their counts
to hash ranges.  Each range merges them in a Misra-Gries summary, whose
capacity exceeds the range's mass divided by the least count wanted, so every
frequent run survives.  Each part gets back one bit per run that it sent.  In
the second pass the parts send the survivors as text, and these are counted
exactly.

A phrase that a third of all documents hold is sent once per part.  Ranges and
parts have a bounded size at any size of the corpus.  A NULL text is empty, a
NULL language is ``und``; repeated rows count each time.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcvr.llm.repeats import _among as among
from clickcvr.llm.repeats import _cuts as range_cuts
from clickcvr.llm.wordhash import run_hashes
from clickcvr.operators.joins import left_join_per_key
from clickcvr.session import cut_lineage

PART_BYTES, RANGE_BYTES, SEGMENT_BYTES = 8_000_000, 24_000_000, 4_000_000
LONGEST = 3
SENT = "range int, part int, keys binary, counts binary"
ANSWERS = "part int, range int, bits binary"
COUNTED = "lang string, phrase string, n long"

# Lower case for A-Z, a line feed for whatever ends a piece, a space for a tab.
_PLAIN = bytes.maketrans((string.ascii_uppercase + ".,;:!?\x0b\x0c\r\t").encode(),
                         (string.ascii_lowercase + "\n" * 9 + " ").encode())
_BLANKS = re.compile(b"  +")
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Runs(NamedTuple):
    """The runs of words in a segment of text: their hashes, and where they start and end."""

    lang: str
    text: bytes
    n_words: int
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def segments(texts: list[str]) -> Iterator[bytes]:
    """The texts as plain bytes with single spaces, cut between pieces."""
    whole = _BLANKS.sub(b" ", "\n".join(texts).encode("utf-8", "surrogatepass").translate(_PLAIN))
    at = 0
    while at < len(whole):
        end = at + SEGMENT_BYTES
        if end < len(whole):
            end = whole.rfind(b"\n", at, end) + 1 or whole.find(b"\n", end) + 1 or len(whole)
        yield whole[at:end]
        at = end


def runs(lang: str, text: bytes) -> Runs:
    codes = np.frombuffer(text, np.uint8)
    ends_piece = codes == ord("\n")
    edges = np.flatnonzero(np.diff((codes != ord(" ")) & ~ends_piece, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    piece = np.searchsorted(np.flatnonzero(ends_piece), starts)
    # The hash of a word is a polynomial in its bytes, from two running sums, then mixed.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        _BYTE_VALUES[codes] * _powers(_BASE, len(codes)))])
    words = run_hashes((sums[ends] - sums[starts]) * _powers(_INVERSE, len(codes))[starts], 1)
    own = np.uint64(xxhash.xxh3_64_intdigest(lang.encode("utf-8", "surrogatepass")))
    hashes, first, last = [], [], []
    for n in range(1, LONGEST + 1):
        together = np.flatnonzero(piece[n - 1:] == piece[:max(0, len(piece) - n + 1)])
        hashes.append(run_hashes(words, n)[together] ^ own)
        first.append(starts[together])
        last.append(ends[together + n - 1])
    return Runs(lang, text, len(words), *map(np.concatenate, (hashes, first, last)))


class Summary:
    """Misra-Gries counters.  Each is too small by ``lost`` at most, which stays below
    the counted mass divided by the capacity; a key without a counter occurred no more than that."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys, counts = np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts])
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        self.keys, self.counts = keys[first], np.add.reduceat(counts[order], first)
        surplus = len(self.keys) - self.capacity
        if surplus > 0:
            least = np.partition(self.counts, surplus - 1)[surplus - 1]
            stay = self.counts > least
            self.keys, self.counts = self.keys[stay], self.counts[stay] - least
            self.lost += int(least)

    def frequent(self, least: int) -> np.ndarray:
        """All keys that may have occurred ``least`` times, sorted."""
        return self.keys[self.counts + self.lost >= least]


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every run of 1 to 3 words that occurs ``least`` times.

    The empty phrase stands for all words of a language.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, ranges = -(-size // PART_BYTES) or 1, -(-size // RANGE_BYTES) or 1
    by_part = docs.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)).cast("int").alias("part")
    ).repartition("part").groupBy("part")

    def read(rows: pd.DataFrame) -> list[Runs]:
        return [runs(lang, text) for lang, group in rows.groupby("lang")
                for text in segments(group["text"].tolist())]

    def together(found: list[Runs]) -> np.ndarray:
        return np.concatenate([r.hashes for r in found] or [np.empty(0, np.uint64)])

    def send(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = np.unique(together(read(rows)), return_counts=True)
        cuts = range_cuts(keys, ranges)
        # Half of each hash will do: keys that fall together only let more runs survive.
        return pd.DataFrame(
            [(int(r), int(rows["part"].iloc[0]), keys[cuts[r]:cuts[r + 1]].astype("<u4").tobytes(),
              counts[cuts[r]:cuts[r + 1]].astype("<u4").tobytes())
             for r in np.flatnonzero(np.diff(cuts))], columns=["range", "part", "keys", "counts"])

    def survive(sent: pd.DataFrame) -> pd.DataFrame:
        keys = [np.frombuffer(k, "<u4") for k in sent["keys"]]
        counts = [np.frombuffer(c, "<u4") for c in sent["counts"]]
        summary = Summary(sum(int(c.sum()) for c in counts) // least + 1)
        at = 0
        while at < len(keys):
            # Parts are merged in batches as large as the summary.
            to, n = at, 0
            while to < len(keys) and n < summary.capacity:
                n, to = n + len(keys[to]), to + 1
            summary.merge(np.concatenate(keys[at:to]), np.concatenate(counts[at:to]))
            at = to
        kept = summary.frequent(least)
        return pd.DataFrame({"part": sent["part"], "range": sent["range"],
                             "bits": [np.packbits(among(k, kept)).tobytes() for k in keys]})

    def count(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found, out = read(rows), []
        # By sorting, which is much faster here than the hash table used without counts.
        keys, _ = np.unique(together(found), return_counts=True)
        yes, cuts = np.zeros(len(keys), bool), range_cuts(keys, ranges)
        for r, bits in answers[["range", "bits"]].itertuples(index=False):
            yes[cuts[r]:cuts[r + 1]] = np.unpackbits(np.frombuffer(bits, np.uint8),
                                                     count=cuts[r + 1] - cuts[r])
        kept = keys[yes]
        for lang, text, n_words, hashes, starts, ends in found:
            hits = np.flatnonzero(among(hashes, kept))
            _, first, n = np.unique(hashes[hits], return_index=True, return_counts=True)
            at = hits[first]
            phrases = [text[a:b].decode("utf-8", "surrogatepass")
                       for a, b in zip(starts[at].tolist(), ends[at].tolist())]
            out.append(pd.DataFrame({"lang": lang, "phrase": ["", *phrases],
                                     "n": [n_words, *n.tolist()]}))
        return pd.concat(out) if out else pd.DataFrame({"lang": [], "phrase": [], "n": []}).astype(
            {"n": int})

    answers = by_part.applyInPandas(send, SENT).groupBy("range").applyInPandas(survive, ANSWERS)
    return (by_part.cogroup(answers.groupBy("part")).applyInPandas(count, COUNTED)
            .groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
            .filter((F.col("n") >= least) | (F.col("phrase") == "")))


def _joined(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, least: int = 10, most: int = 2000,
                 covered_percent: int = 50) -> DataFrame:
    """The ``most`` best phrases of two or three words of each language.

    A phrase is cut in two where that explains it best, that is, where
    score = floor(1,000,000 a² / (l r)) is lowest, for the counts a of the
    phrase and l and r of its parts.  A phrase is dropped if a longer one that
    holds it makes up ``covered_percent`` of its occurrences.  Ties go to the
    more frequent phrase, then to the first by its bytes.
    """
    counts = cut_lineage(phrase_counts(docs, least), "phrase_counts")
    totals = counts.filter("phrase = ''").select("lang", F.col("n").alias("total"))
    words = F.split("phrase", " ")
    phrases = counts.filter("phrase != ''").withColumn("words", words).filter(
        F.size("words") > 1).withColumnRenamed("n", "a")

    inner = phrases.filter(F.size("words") > 2).select(
        "lang", "a", F.explode(F.array(_joined(F.col("words"), 1, 2), _joined(F.col("words"), 2, 2)))
        .alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = phrases.join(inner, ["lang", "phrase"], "left").filter(
        F.coalesce(100 * F.col("longer") < covered_percent * F.col("a"), F.lit(True)))

    k = F.col("k")
    cuts = alone.select("lang", "phrase", "a", "words", F.explode(
        F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _joined(F.col("words"), F.lit(1), k).alias("left"),
        _joined(F.col("words"), k + 1, F.size("words") - k).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        part = counts.filter("phrase != ''").select(
            "lang", F.col("phrase").alias(side), F.col("n").alias(name))
        cuts = left_join_per_key(cuts, part, ["lang", side], name, salt_by=["phrase", "k"])
    # Decimals hold the products of any counts below 10^15.
    score = F.expr("1000000 * CAST(a AS DECIMAL(15)) * CAST(a AS DECIMAL(15))"
                   " DIV (CAST(l AS DECIMAL(15)) * CAST(r AS DECIMAL(15)))")
    scored = (cuts.groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
        F.col("total").alias("n"), "score")
