"""Token ids of whole texts, with each distinct word encoded once per worker.

The tokenizers used here first split a text into runs of letters, digits, signs
or white space, and encode every run by itself.  The same split made here lets
each run be looked up in a cache.  It is known to agree for Latin letters and
ASCII, in texts that hold no special token.  Other texts are encoded by the
tokenizer as they are, so all ids are those of the plain library call.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache, partial
from itertools import islice

import numpy as np
from tokenizers import Tokenizer

END_ID = 2
# Encoded runs kept per worker; the newer half is dropped beyond it, which costs time only.
CACHE_RUNS = 800_000
# Words encoded in one string.
TOGETHER = 64
# Latin letters that neither normalisation nor lower-casing turns into several characters.
_LETTERS = "a-zA-ZÀ-ÖØ-öø-įı-ňŊ-ſ"
_SPACE = "\t-\r "
_OTHER_TEXT = re.compile(f"[^{_SPACE}!-~{_LETTERS}]")
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
# How the byte tokenizer splits: words take the space before them along.
_WITH_SPACE = re.compile(
    f"{_ENDINGS}| ?[{_LETTERS}]+| ?[0-9]+| ?[^{_SPACE}0-9{_LETTERS}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# How the word tokenizer splits lower-cased text: white space is dropped and digits stand alone.
_WITHOUT_SPACE = re.compile(f"{_ENDINGS}|[{_LETTERS}]+|[0-9]|[^{_SPACE}0-9{_LETTERS}]+")
_FORM = partial(array, "I")


def _as_bytes(ids: list[int]) -> bytes:
    return _FORM(ids).tobytes()


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.runs: dict[str, bytes] = {}
        # Bytes of text each id stands for; an end-of-word mark stands for none.
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.width = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.width[list(vocabulary.values())] = [len(t.removesuffix("</w>")) for t in vocabulary]
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.keeps_space = self.width[self.tokenizer.encode(" a", add_special_tokens=False).ids].sum() == 2
        self.split = _WITH_SPACE if self.keeps_space else _WITHOUT_SPACE

    def _split(self, text: str) -> list[str] | None:
        """The runs of a text, or None where only the tokenizer knows them."""
        if _OTHER_TEXT.search(text) or any(s in text for s in self.special):
            return None
        return self.split.findall(text if self.keeps_space else text.lower())

    def _encode_all(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, runs: list[str]) -> None:
        """Encode new runs: words many at a time, cutting their ids by the bytes they stand for, others alone."""
        words = [r for r in runs if (r[0] == " " and r[1:].isalpha() if self.keeps_space else r.isalpha())]
        others = list(set(runs).difference(words))
        groups = [words[at:at + TOGETHER] for at in range(0, len(words), TOGETHER)]
        texts = [("" if self.keeps_space else " ").join(g) for g in groups]
        for group, text, ids in zip(groups, texts, self._encode_all(texts)):
            ends = np.cumsum(list(map(len, group if text.isascii() else [w.encode() for w in group])))
            cut = [0, *((np.searchsorted(np.cumsum(self.width[ids]), ends) + 1) * 4).tolist()]
            raw = _as_bytes(ids)
            self.runs.update(zip(group, [raw[a:b] for a, b in zip(cut, cut[1:])]))
        for at in range(0, len(others), 10_000):
            some = others[at:at + 10_000]
            self.runs.update(zip(some, map(_as_bytes, self._encode_all(some))))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as bytes; a missing text is an empty one."""
        cut = [self._split(t or "") for t in texts]
        if len(self.runs) > CACHE_RUNS:
            # Frequent runs come early, so the older half is the more useful one.
            self.runs = dict(islice(self.runs.items(), CACHE_RUNS // 2))
        self._learn(list(set().union(*filter(None, cut)).difference(self.runs)))
        whole = iter(self._encode_all([t for t, runs in zip(texts, cut) if runs is None]))
        find = self.runs.__getitem__
        return [_as_bytes(next(whole)) if runs is None else b"".join(map(find, runs)) for runs in cut]


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per worker process and file; Spark runs a task per core, so it uses one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(tokenizer_file)
