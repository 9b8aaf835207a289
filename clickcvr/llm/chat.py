"""Chat formatting with loss masks aligned to the assistant's texts.

A conversation is rendered whole, encoded once with character offsets, and the
sorted spans of the assistant's texts are intersected with the token spans by
binary search.  Turns are set off by marker tokens.  Marker strings inside a
text are escaped: ``<|`` gets a backslash after its first character, and one
more if it has some already, which can be undone exactly.

Turns are ordered by number (missing numbers first), then role and text.  NULL
roles and texts are empty strings; repeated rows are repeated turns.  Turns
without a conversation id form one conversation, whose id is NULL.  A
conversation without an assistant has an empty mask.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcvr.llm.tokens import chat_tokenizer, tokenizer_dir

START, BODY, END = MARKERS = ("<|im_start|>", "<|im_body|>", "<|im_end|>")
# Ids travel as text, as pandas would round whole numbers beside a NULL.
SCHEMA = ("conv_id string, formatted string, ids array<int>, loss_tokens array<int>, "
          "loss_spans array<struct<start:int,end:int>>")

_OPEN, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_body\|>(.*?)<\|im_end\|>", re.S)


def escape(text: str) -> str:
    return _OPEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


@dataclass
class Rendered:
    text: str
    spans: list[tuple[int, int]]  # of the texts that bear loss


def render(turns: list[tuple[str, str]], loss_role: str = "assistant") -> Rendered:
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = START + escape(role) + BODY, escape(text)
        if role == loss_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return Rendered("".join(parts), spans)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    return [(unescape(r), unescape(t)) for r, t in _TURN.findall(formatted)]


def loss_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """For each token, the number of the span that holds it, or -1.

    ``offsets`` and ``spans`` are sorted (start, end) rows.
    """
    if not len(spans) or not len(offsets):
        return np.full(len(offsets), -1)
    at = np.searchsorted(spans[:, 0], offsets[:, 0], side="right") - 1
    inside = (at >= 0) & (offsets[:, 1] <= spans[at, 1]) & (offsets[:, 1] > offsets[:, 0])
    return np.where(inside, at, -1)


def format_chats(turns: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """One row per conversation: its text, token ids, positions of the loss-bearing
    tokens, and the characters these cover.

    ``turns`` has conv_id, turn, role and text.  Conversations are sorted
    inside each partition and read as a stream.
    """
    folder = tokenizers or tokenizer_dir()

    def one(conv_id: str | None, rows: list[tuple[str, str]]) -> tuple:
        chat = render(rows)
        encoded = chat_tokenizer(folder, MARKERS).encode(chat.text, add_special_tokens=False)
        offsets = np.array(encoded.offsets, dtype=np.int64).reshape(-1, 2)
        owner = loss_mask(offsets, np.array(chat.spans, dtype=np.int64).reshape(-1, 2))
        masked = np.flatnonzero(owner >= 0)
        first = masked[np.flatnonzero(np.diff(owner[masked], prepend=-1))]
        last = masked[np.flatnonzero(np.diff(owner[masked], append=-1))]
        covered = [{"start": int(offsets[a, 0]), "end": int(offsets[b, 1])}
                   for a, b in zip(first, last)]
        return conv_id, chat.text, encoded.ids, masked.tolist(), covered

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in ("conv_id", "formatted", "ids", "loss_tokens", "loss_spans")]
        current, rows = None, []
        for batch in batches:
            out = []
            for conv_id, role, text in zip(batch["conv_id"].tolist(), batch["role"], batch["text"]):
                if rows and conv_id != current:
                    out.append(one(current, rows))
                    rows = []
                current = conv_id
                rows.append((role, text))
            yield pd.DataFrame(out, columns=names)
        if rows:
            yield pd.DataFrame([one(current, rows)], columns=names)

    plain = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                         F.coalesce("text", F.lit("")).alias("text"))
    return (plain.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select(F.col("conv_id").cast("string"), "role", "text").mapInPandas(run, SCHEMA)
            .withColumn("conv_id", F.col("conv_id").cast("long")))


def chat_report(turns: DataFrame) -> DataFrame:
    """Digests of every formatted conversation, read back from its text and mask."""
    schema = ("conv_id string, n_turns long, turns_sha256 string, loss_chars long, "
              "loss_sha256 string, formatted_chars long")

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for conv_id, text, spans in zip(batch["conv_id"], batch["formatted"],
                                            batch["loss_spans"]):
                turns = parse(text)
                loss = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                out.append((conv_id, len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)),
                            len(loss), digest(loss), len(text)))
            yield pd.DataFrame(out, columns=[c.split()[0] for c in schema.split(", ")])

    chats = format_chats(turns).select(F.col("conv_id").cast("string"), "formatted", "loss_spans")
    return chats.mapInPandas(run, schema).withColumn("conv_id", F.col("conv_id").cast("long"))
