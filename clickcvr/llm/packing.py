"""Packing of tokenized documents into training sequences of a fixed length.

This is vector bin packing: a sequence has room for so many tokens, so many
segments and so many loss-bearing tokens at once.  The next piece to enter a
sequence is the one whose demands have the largest dot product with the room
that is left, so pieces that use what is plentiful go first.  When nothing
fits whole, a piece is cut to fill the rest.  Each task packs its own
documents from a pool of bounded size, so nothing is shuffled.

A NULL text is an empty one, which still has its end token.  Repeated rows are
packed one by one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcvr.llm.tokens import tokenizer_dir, word_encoder

SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


# Demand of a piece that has left the pool: it fits nowhere.
TAKEN = 1e18


@dataclass(frozen=True)
class Limits:
    """Room of one sequence.

    A token bears loss if it lies behind its document's prompt and is not the
    first of its piece, which has nothing before it to be predicted from.
    """

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048

    def room(self) -> np.ndarray:
        return np.array([self.tokens, self.segments, self.loss_tokens], dtype=float)


def choose(demands: np.ndarray, room: np.ndarray, limits: np.ndarray) -> int:
    """Index of the fitting row of ``demands`` with the best dot product, or -1."""
    score = (demands / limits) @ (room / limits)
    score[(demands > room).any(axis=1)] = -1.0
    best = int(score.argmax()) if len(score) else -1
    return best if best >= 0 and score[best] >= 0 else -1


def loss_tokens(start: int, length: int, prompt: int) -> int:
    """Loss-bearing tokens of the piece of a document that begins at ``start``."""
    return max(0, start + length - max(start + 1, prompt))


class Packer:
    """Packs pieces of documents and collects one output row per piece."""

    def __init__(self, limits: Limits, first_id: int, pool: int = 256):
        self.limits, self.next_id, self.pool_size = limits, first_id, pool
        self.longest = min(limits.tokens, limits.loss_tokens + 1)
        # (doc_id, start, ids as bytes, tokens of the document, tokens of its prompt)
        self.pool: list[tuple] = []
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: bytes, prompt: int = 0) -> None:
        total = len(ids) // 4
        for start in range(0, total, self.longest):
            piece = (doc_id, start, ids[4 * start:4 * (start + self.longest)], total, prompt)
            if len(piece[2]) == 4 * self.limits.tokens:
                self._emit([piece])
            else:
                self.pool.append(piece)
        while len(self.pool) >= self.pool_size:
            self._drain(self.pool_size // 2)

    def finish(self) -> None:
        self._drain(0)

    def _emit(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total, _ in pieces:
            n = len(ids) // 4
            self.rows.append((doc_id, start, n, zlib.crc32(ids), total, self.next_id, offset))
            offset += n
        self.next_id += 1

    @staticmethod
    def _demand(piece: tuple) -> tuple[int, int, int]:
        n = len(piece[2]) // 4
        return n, 1, loss_tokens(piece[1], n, piece[4])

    def _drain(self, keep: int) -> None:
        """Fill sequences from the pool until ``keep`` pieces are left."""
        limits, pool = self.limits.room(), self.pool
        demands = np.array([self._demand(p) for p in pool], dtype=float).reshape(-1, 3)
        left = len(pool)
        while left > keep:
            room, chosen = limits.copy(), []
            while left and (i := choose(demands, room, limits)) >= 0:
                chosen.append(pool[i])
                room -= demands[i]
                demands[i] = TAKEN
                left -= 1
            if left and room[1] >= 1 and room[0] >= 1:
                # No piece fits whole, so the longest one is cut where a limit is reached.
                i = int(np.where(demands[:, 0] == TAKEN, -1, demands[:, 0]).argmax())
                doc_id, start, ids, total, prompt = pool[i]
                cut = int(min(room[0], max(prompt - start, 1) + room[2]))
                chosen.append((doc_id, start, ids[:4 * cut], total, prompt))
                pool[i] = (doc_id, start + cut, ids[4 * cut:], total, prompt)
                demands[i] = self._demand(pool[i])
            # Short pieces can use up the segments long before the tokens.
            full = 2 * sum(len(p[2]) // 4 for p in chosen) > self.limits.tokens
            self._emit(chosen) if full and (left or keep) else self._emit_last(chosen)
        self.pool = [p for p, d in zip(pool, demands) if d[0] != TAKEN]

    def _emit_last(self, pieces: list[tuple]) -> None:
        """Cut a short sequence into powers of two, which need no padding."""
        rest = sum(len(p[2]) // 4 for p in pieces)
        while rest:
            size = room = 1 << (rest.bit_length() - 1)
            part = []
            while room:
                doc_id, start, ids, total, prompt = pieces.pop(0)
                part.append((doc_id, start, ids[:4 * room], total, prompt))
                if len(ids) > 4 * room:
                    pieces.insert(0, (doc_id, start + room, ids[4 * room:], total, prompt))
                room -= len(part[-1][2]) // 4
            self._emit(part)
            rest -= size


def pack(docs: DataFrame, limits: Limits = Limits(), end_id: int = 1,
         tokenizers: str | None = None, prompt_tokens: str | None = None) -> DataFrame:
    """One row per piece of a document with its place in a sequence.

    ``start`` counts the document's tokens before the piece, ``ids_crc32`` is
    the checksum of its ids, and ``offset`` its first position in the
    sequence.  ``tokenizers`` is the folder of tokenizer files.  For instruction
    data, ``prompt_tokens`` names a column with the number of leading tokens
    that bear no loss; without it, or where it is NULL, there are none.
    """
    folder = tokenizers or tokenizer_dir()
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(folder)
        packer = Packer(limits, TaskContext.get().partitionId() << 36)

        def rows():
            out = pd.DataFrame(packer.rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])
            packer.rows = []
            return out

        for batch in batches:
            for doc_id, text, prompt in zip(batch["doc_id"], batch["text"], batch["prompt"]):
                packer.add(doc_id, encoder.encode(text) + end, prompt)
            yield rows()
        packer.finish()
        yield rows()

    prompt = F.col(prompt_tokens) if prompt_tokens else F.lit(0)
    # Ids travel as text, as pandas would round whole numbers beside a NULL.
    return docs.select(F.col("doc_id").cast("string").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce(prompt, F.lit(0)).cast("long").alias("prompt")).mapInPandas(
        run, SCHEMA.replace("doc_id long", "doc_id string")).withColumn(
        "doc_id", F.col("doc_id").cast("long"))
