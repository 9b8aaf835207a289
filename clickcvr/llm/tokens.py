"""Tokenizers for use inside Spark tasks, loaded once per Python worker."""

from __future__ import annotations

import base64
import functools
import json
import os

import numpy as np
import tiktoken
from tokenizers import AddedToken, Tokenizer, processors

# Split pattern of the 50k byte-level vocabulary.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def tokenizer_dir() -> str:
    """The folder of tokenizer files named by TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]


class WordEncoder:
    """Token ids of whole texts, as little-endian unsigned 32-bit integers.

    A text is encoded in one call.  Those that hold an added token, such as
    ``<|endoftext|>``, go to the full tokenizer, which gives it one id.
    """

    def __init__(self, folder: str):
        self._full = os.path.join(folder, "byte_bpe_50k.json")
        with open(self._full, encoding="utf-8") as f:
            self._added = [t["content"] for t in json.load(f)["added_tokens"]]
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
        self._encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks,
                                           special_tokens={})

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_file(self._full)

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self._added):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, dtype="<u4").tobytes()
        return self._encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()


@functools.lru_cache(maxsize=2)
def word_encoder(folder: str) -> WordEncoder:
    return WordEncoder(folder)


@functools.lru_cache(maxsize=2)
def chat_tokenizer(folder: str, markers: tuple[str, ...]) -> Tokenizer:
    """The same vocabulary with ``markers`` as single tokens, and exact character offsets."""
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    tokenizer.add_special_tokens([AddedToken(m, normalized=False, special=True) for m in markers])
    return tokenizer
