"""The fast encoder gives the ids of the full tokenizer with its default settings."""

from __future__ import annotations

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickcvr.llm.tokens import WordEncoder, tokenizer_dir, word_encoder


@pytest.mark.parametrize("text", [
    "", "One  two\n three", "one<|endoftext|>two", " <|endoftext|> ", "<|endoftext|", "é <|x|> 12"])
def test_ids_are_equal(text):
    full = Tokenizer.from_file(os.path.join(tokenizer_dir(), "byte_bpe_50k.json"))
    ids = np.frombuffer(word_encoder(tokenizer_dir()).encode(text), "<u4").tolist()
    assert ids == full.encode(text, add_special_tokens=False).ids


def test_a_text_is_encoded_in_one_call(monkeypatch):
    encoder, calls = WordEncoder(tokenizer_dir()), []
    encode = encoder._encoding.encode_to_numpy
    monkeypatch.setattr(encoder._encoding, "encode_to_numpy",
                        lambda text, **options: calls.append(text) or encode(text, **options))
    text = " ".join(f"word{i}" for i in range(100))
    encoder.encode(text)
    assert calls == [text]
