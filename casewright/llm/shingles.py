"""Hashed word shingles of whole texts, a block of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_GOLDEN, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
#: Text bytes hashed at a time; a single longer text forms its own block.
BLOCK_BYTES = 1_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole number."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return (x ^ (x >> np.uint64(29))) * _GOLDEN


def _byte_values(fold_case: bool) -> np.ndarray:
    """A random number per byte, 0 for white space."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * _GOLDEN)
    if fold_case:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    values[[0x20, *range(0x09, 0x0E)]] = 0
    return values


#: With A-Z taken as a-z, and with every byte for itself.
FOLDED_BYTES, EXACT_BYTES = _byte_values(True), _byte_values(False)


def word_hashes(data: np.ndarray, starts: np.ndarray, byte_values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The words of the UTF-8 `data` of texts that begin at `starts`: hash, number of the text, first byte."""
    values = byte_values[data]
    inside = values != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = starts[starts < len(data)]
    first[begins] = inside[begins]
    at = np.flatnonzero(first)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), at
    spans = np.diff(np.append(at, len(data)))
    place = np.arange(at[0], len(data)) - np.repeat(at, spans)
    powers = np.full(int(spans.max()), _MIX, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    hashes = np.add.reduceat(values[at[0]:] * powers[place], at - at[0])
    return mix(hashes), np.searchsorted(starts, at, side="right") - 1, at


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in order.

    A text with fewer words has its whole sequence as one shingle; one
    without words, or null, has none.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    done = 0
    while done < len(texts):
        end = max(done + 1, int(np.searchsorted(offsets, offsets[done] + BLOCK_BYTES, side="right")) - 1)
        part = offsets[done:end + 1]
        hashes, owner, _ = word_hashes(data[part[0]:part[-1]], part[:-1] - part[0], FOLDED_BYTES)
        counts = np.bincount(owner, minlength=end - done)
        n = max(0, len(hashes) - words + 1)
        joined = np.zeros(n, np.uint64)
        for i in range(words):
            joined = mix(joined + hashes[i:i + n])
        at = 0
        for count in counts.tolist():
            if count >= words:
                yield np.unique(joined[at:at + count - words + 1])
            elif count:
                whole = np.array([count], np.uint64)
                for i in range(at, at + count):
                    whole = mix(whole + hashes[i:i + 1])
                yield whole
            else:
                yield np.zeros(0, np.uint64)
            at += count
        done = end
