"""Sets of word shingles as 64-bit hashes, computed for whole Arrow batches in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE, _STEP = 0x9E3779B97F4A7C15 | 1, np.uint64(0xD6E8FEB86659FD93)
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    factors = np.full(n, _BASE, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def word_codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each word data[start:end] of bytes whose letters A-Z count as a-z."""
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    firsts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    letters = _LOWER[data[place + np.repeat(starts, lengths)]]
    return mix(np.add.reduceat((letters.astype(np.uint64) + np.uint64(1)) * _powers(int(lengths.max()))[place], firsts))


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word of a text whose letters A-Z count as a-z."""
    out, at = [], 0
    while at < len(text):
        end = min(at + SLICE_BYTES, len(text))
        while end < len(text) and not _SPACE[text[end]]:  # a slice ends between words
            end += 1
        data = np.frombuffer(text, np.uint8, end - at, at)
        inside = ~_SPACE[data]
        edge = np.diff(np.concatenate([[0], inside.view(np.int8), [0]]))
        starts, ends = np.nonzero(edge == 1)[0], np.nonzero(edge == -1)[0]
        out.append(word_codes(data, starts, ends))
        at = end
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct shingles; fewer words than ``width`` are one shingle, none give an empty set."""
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = total * _STEP + words[k:len(words) - width + 1 + k]
    return np.unique(mix(total))


def shingled(batch: pa.RecordBatch, column: str, width: int) -> Iterator[np.ndarray]:
    """The shingle set of each text of a batch; null counts as empty."""
    for text in batch.column(column).cast(pa.large_binary()):
        yield shingle_set(word_hashes(text.as_py() or b""), width)
