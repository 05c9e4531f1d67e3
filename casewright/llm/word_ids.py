"""Token ids of the word vocabulary, fast enough for a whole corpus.

Tokens of this vocabulary never reach across white space, so a worker keeps
the ids of every chunk between two spaces that it has met and joins them.  New
chunks go through a byte-level encoder: the end of a word is a byte of its own
there, and the first merges join it to the word's last byte, which gives the
vocabulary's word-end symbols.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from casewright.llm.word_bpe import PATTERN, WORD_END, byte_symbols

#: Chunks remembered by a worker before it starts anew, and the longest that is worth it.
MAX_CHUNKS, LONGEST = 600_000, 64
#: Ends a word in the byte-level encoder.
END = "\x1f"
#: Python splits at these characters and the vocabulary doesn't; a marker may open a special token.
_UNUSUAL = re.compile("[\x1c-\x1f]|<\\|")


class WordEncoder(dict):
    """Maps a chunk of text without white space to its ids, as bytes."""

    def __init__(self, tokenizer_dir: str):
        super().__init__()
        path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        with open(path, encoding="utf-8") as file:
            vocab = json.load(file)["model"]["vocab"]
        byte_of = {symbol: bytes([b]) for b, symbol in enumerate(byte_symbols())}
        ranks = {}
        for token, rank in vocab.items():
            body = token.removesuffix(WORD_END)
            if all(symbol in byte_of for symbol in body):
                ranks[b"".join(byte_of[s] for s in body) + END.encode() * (body != token)] = rank
        self._words = tiktoken.Encoding("words", pat_str=f"[^{END}]+{END}", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, chunk: str) -> bytes:
        words = PATTERN.findall(unicodedata.normalize("NFC", chunk).replace("Σ", "σ").lower())
        ids = np.array(self._words.encode_ordinary(END.join(words) + END if words else ""), "<u4").tobytes()
        if len(chunk) <= LONGEST:
            if len(self) >= MAX_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit numbers."""
        if _UNUSUAL.search(text):
            return np.array(self._library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.__getitem__, text.split()))
