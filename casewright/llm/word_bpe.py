"""Byte-pair encoding of a corpus's distinct words by prefix-sharing trie traversal.

The encoding of a word is fixed by the last token of each of its prefixes: the
encoding of a prefix is the encoding of a shorter one plus that token.  Two
tokens may stand side by side only if the merges, applied to their joined
symbols, leave exactly these two, and for each prefix one token alone
satisfies that.  Words are visited in sorted order, which is the depth-first
order of their trie, so the states of a shared prefix are computed once.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.sources.tables import read_table

WORD_END = "</w>"
#: The split pattern of the vocabulary; white space separates and is dropped.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: Separators for Python that the vocabulary's pattern takes as characters.
CONTROL_SEPARATORS = regex.compile("[\x1c-\x1f]")
#: Words that a worker remembers, and characters of text that it takes up at a time.
MAX_WORDS, BLOCK_CHARS = 500_000, 4_000_000
ENCODED = "doc_id long, ids array<int>, decoded string"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the others take the
    code points from 256 on in order.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(spare)) for b in range(256)]


class WordTrieEncoder:
    """Encodes sets of words; built from a tokenizers JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.vocab: dict[str, int] = model["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self.longest = max(len(t.removesuffix(WORD_END)) for t in self.vocab)
        self.symbols = dict(enumerate(byte_symbols()))
        self._adjacent: dict[tuple[str, str], bool] = {}

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges by rank."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, 1 << 60), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == 1 << 60:
                break
            pair, out, i = (symbols[at], symbols[at + 1]), [], 0
            while i < len(symbols):
                if tuple(symbols[i:i + 2]) == pair:
                    out.append(pair[0] + pair[1])
                    i += 2
                else:
                    out.append(symbols[i])
                    i += 1
            symbols = out
        return symbols

    def adjacent(self, left: str, right: str) -> bool:
        """Whether `right` may follow `left` ('' at the start of a word)."""
        known = self._adjacent.get((left, right))
        if known is None:
            if len(self._adjacent) > 1_000_000:
                self._adjacent.clear()
            body = right.removesuffix(WORD_END)
            symbols = [*left, *body]
            if body != right:
                symbols[-1] += WORD_END
            known = self._adjacent[left, right] = self.merged(symbols) == ([left, right] if left else [right])
        return known

    def last_token(self, word: str, end: int, states: list[str], suffix: str = "") -> str:
        """The last token of word[:end]; `states` holds those of the shorter prefixes."""
        for start in range(max(0, end - self.longest), end):
            token = word[start:end] + suffix
            if token in self.vocab and self.adjacent(states[start], token):
                return token
        raise ValueError(f"no encoding of {word[:end]!r}")

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[str]]]:
        """Yield each distinct word with its tokens."""
        symbols = self.symbols
        mapped = sorted(("".join([symbols[b] for b in w.encode()]), w) for w in set(words))
        before, states = "", [""]  # states[i]: the last token of the first i symbols on the path
        for word, original in mapped:
            del states[len(commonprefix((before, word))) + 1:]
            while len(states) < len(word):
                states.append(self.last_token(word, len(states), states))
            tokens = [self.last_token(word, len(word), states, WORD_END)]
            at = len(word) - len(tokens[0].removesuffix(WORD_END))
            while at:
                tokens.append(states[at])
                at -= len(states[at])
            before = word
            yield original, tokens[::-1]


class CorpusEncoder:
    """Encodes and decodes texts as the tokenizers library does with the same file."""

    def __init__(self, path: str):
        self._path, self._full = path, None
        self._trie = WordTrieEncoder(path)
        self._chunks: dict[str, tuple[str, str]] = {}

    def normalized(self, text: str) -> str:
        """Composed characters in lower case, letter by letter."""
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def _learn(self, chunks: set[str]) -> None:
        """Make sure that `_chunks` knows all of these; a word is a chunk too."""
        known = self._chunks
        if len(known) > MAX_WORDS:
            known.clear()
        parts = {c: [c] if c.isalpha() else PATTERN.findall(c) for c in chunks if c not in known}
        vocab = self._trie.vocab
        for word, tokens in self._trie.encode(w for found in parts.values() for w in found if w not in known):
            known[word] = " ".join([str(vocab[t]) for t in tokens]), " ".join(tokens)
        for chunk, found in parts.items():
            if chunk not in known:
                of = [known[w] for w in found]
                known[chunk] = " ".join([ids for ids, _ in of]), " ".join([text for _, text in of])

    def encode_all(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """For each text its decimal ids joined by a space, and the decoded text."""
        split = [None if "<|" in t or CONTROL_SEPARATORS.search(t) else self.normalized(t).split() for t in texts]
        self._learn({chunk for chunks in split if chunks for chunk in chunks})
        for text, chunks in zip(texts, split):
            if chunks is None:
                ids = self._library().encode(text, add_special_tokens=False).ids
                yield " ".join(map(str, ids)), self._full.decode(ids, skip_special_tokens=False)
            else:
                found = [self._chunks[c] for c in chunks]
                yield " ".join([f[0] for f in found]), " ".join([f[1] for f in found])

    def _library(self):
        """The library itself, for texts that may hold special tokens."""
        if self._full is None:
            from tokenizers import Tokenizer

            self._full = Tokenizer.from_file(self._path)
            self._full.no_truncation()
            self._full.no_padding()
        return self._full


def blocks(batch: pa.RecordBatch, chars: int) -> Iterator[tuple[list, list[str]]]:
    """The (id, text) columns of a batch in blocks of about so many characters; null texts are empty."""
    ids, texts, held = [], [], 0
    for key, text in zip(batch.column(0), batch.column(1)):
        ids.append(key.as_py())
        texts.append(text.as_py() or "")
        held += len(texts[-1])
        if held >= chars:
            yield ids, texts
            ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def id_lists(joined: list[str]) -> pa.ListArray:
    """Decimal ids joined by a space, as a list of numbers per text."""
    ends = np.cumsum([0, *(ids.count(" ") + 1 if ids else 0 for ids in joined)])
    numbers = pc.split_pattern(pa.array([" ".join(filter(None, joined))]), " ").flatten() if ends[-1] else pa.array([], pa.string())
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), numbers.cast(pa.int32()))


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The token ids of every document, and the text that they decode to.

    Reads `doc_id` and `text`; a null text is empty and has no tokens.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CorpusEncoder(tokenizer_path)
        for batch in batches:
            for keys, texts in blocks(batch, BLOCK_CHARS):
                ids, decoded = zip(*encoder.encode_all(texts))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), id_lists(ids), pa.array(decoded, pa.string())],
                                                 names=["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ENCODED)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    return encode_texts(docs, tokenizer_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def run_encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document, encoded and decoded with the word vocabulary."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(read_table(spark, tables_dir, "documents"), path)
