"""Encoding many texts with a public tokenizer inside Spark tasks.

A tokenizer that splits at white space encodes the parts between such splits on
their own. So each distinct part is encoded once in a worker process and
looked up after that, which gives the same ids as encoding each text whole.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache

import numpy as np

#: A part ends where a space, tab or line break follows something that isn't white space. Other
#: white space doesn't end one, because tokenizers don't all take the same characters for it.
PART = re.compile(r"\s*\S+(?:[^\S \t\r\n]\s*\S*)*|\s+")
#: Parts that a worker process remembers, and the longest that it does.
MAX_PARTS = 600_000
MAX_PART_LENGTH = 64
#: Parts that go to the tokenizer at once; its own results take about a kilobyte for each.
PARTS_AT_ONCE = 10_000


class TextEncoder:
    """Ids of whole texts, without added special tokens, truncation or padding."""

    def __init__(self, data: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(data.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_parts = self._splits_at_spaces()
        self.known: dict[str, bytes] = {}
        self.lengths: dict[str, int] = {}

    def _splits_at_spaces(self) -> bool:
        """Whether the tokenizer never joins what stands on both sides of a part's end."""
        probe = "Ab  c,\n d'e 12 3\t\tf.  Ghi \n\n j k"
        return all(
            self._whole([text])[0].tolist() == np.concatenate(self._whole(PART.findall(text))).tolist()
            for text in (probe, probe[::-1])
        ) and "ByteLevel" in str(self.tokenizer.pre_tokenizer)

    def _whole(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in encoded]

    def _packed(self, parts: list[str]) -> list[bytes]:
        """Ids of each part as bytes, which take less memory than arrays and are joined faster."""
        found: list[bytes] = []
        for start in range(0, len(parts), PARTS_AT_ONCE):
            found += [ids.tobytes() for ids in self._whole(parts[start : start + PARTS_AT_ONCE])]
        return found

    def _look_up(self, texts: list[str], known: dict, work) -> list[list]:
        """The result of ``work`` for each part of each text, done once for each part."""
        split = [PART.findall(t) for t in texts]
        new = list({p for parts in split for p in parts}.difference(known))
        if len(known) + len(new) > MAX_PARTS:
            known.clear()
            new = list({p for parts in split for p in parts})
        known.update(zip(new, work(new)))
        found = [list(map(known.__getitem__, parts)) for parts in split]
        for p in new:
            if len(p) > MAX_PART_LENGTH:
                del known[p]
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        if not self.by_parts:
            return self._whole(texts)
        return [np.frombuffer(b"".join(parts), np.uint32) for parts in self._look_up(texts, self.known, self._packed)]

    def count(self, texts: list[str]) -> list[int]:
        """Number of ids of each text."""

        def lengths(parts: list[str]) -> list[int]:
            return [len(e) for e in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

        if not self.by_parts:
            return lengths(texts)
        return [sum(parts) for parts in self._look_up(texts, self.lengths, lengths)]


@lru_cache(maxsize=2)
def encoder(data: bytes) -> TextEncoder:
    """The worker process's encoder for the contents of a tokenizer file."""
    return TextEncoder(data)


def version(data: bytes) -> str:
    """Digest that tells tokenizer files apart."""
    return hashlib.sha256(data).hexdigest()
