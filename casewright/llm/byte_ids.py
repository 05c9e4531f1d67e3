"""Token ids of the byte-level vocabulary, fast enough for a whole corpus.

Most words of a corpus repeat, so a worker keeps the ids of every word it has
met and joins them.  A token never reaches across a space that stands alone
between two words; texts with other runs of white space take the plain path.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np

#: The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
#: Words remembered by a worker before it starts anew; about 150 MB.
MAX_WORDS = 600_000
_WIDE_GAP = re.compile(r" \s")


class ByteEncoder(dict):
    """Maps a word to the ids of the word with a space before it, as bytes."""

    def __init__(self, tokenizer_dir: str):
        import tiktoken

        super().__init__()
        self._dir, self._full = tokenizer_dir, None
        with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._plain = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})

    def _ids(self, text: str) -> bytes:
        return np.array(self._plain.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        ids = self[word] = self._ids(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if SPECIAL in text:
            return np.array(self._library().encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if text[-1:] == " " or _WIDE_GAP.search(text):
            return self._ids(text)
        first, *rest = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, rest))

    def _library(self):
        if self._full is None:
            from tokenizers import Tokenizer

            self._full = Tokenizer.from_file(os.path.join(self._dir, "byte_bpe_50k.json"))
            self._full.no_truncation()
            self._full.no_padding()
        return self._full
