"""Ids equal the plain library call on any text."""

from __future__ import annotations

import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from reelscope.llm import tokens

# Made-up pieces of text around everything that splits, merges or changes length.
BITS = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "\x0b", "\x1c", "\x85", "\xa0", "　", "'s", "'S", "'ll", "'re're", "don't", "'", "x", "re",
        "İx1", "café", "café", "́", "ÉCOLE", "ß", "ŉ", "ſ", "µ", "×", "½", "日本",
        "“q”", "12", "3.5", "...", "_", "-", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "a" * 30]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("bits", [BITS, [b for b in BITS if b.isascii() and "|" not in b]])
def test_equals_plain_encoding(name, bits, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_RUNS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    pick = random.Random(4)
    texts = [None, "", *("".join(pick.choice(bits) for _ in range(pick.randint(0, 12))) for _ in range(4000))]
    plain = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    encoder = tokens.TextEncoder(path)
    found = [ids for at in range(0, len(texts), 300) for ids in encoder.encode(texts[at:at + 300])]
    assert found == [array("I", e.ids).tobytes() for e in plain]
