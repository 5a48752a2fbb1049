"""Token ids in patched frame-of-reference blocks of 128.

Each block stores its minimum and the differences to it, packed at a width
that a percentile of the differences chooses: of the percentiles offered, the
one with the smallest block. Differences that need more bits are patched from
an exception list of (position, value). An index of block starts lets a reader
decode any block alone.

Layout, little-endian: n ids (u4), then per block minimum (u4), start in the
body (u4), width (u1) and number of exceptions (u1), then the exceptions'
positions (u1) and values (u4), then the body.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
PERCENTILES = (50, 75, 90, 95, 98, 100)
_EXCEPTION_BYTES = 5


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of 128 values below 2**width as rows of 16 * width bytes."""
    lanes = np.ascontiguousarray(values.reshape(-1, 64).T).astype(np.uint64)
    out = np.zeros((width, lanes.shape[1]), np.uint64)
    for i, lane in enumerate(lanes):
        word, shift = divmod(i * width, 64)
        out[word] |= lane << np.uint64(shift)
        if shift + width > 64:
            out[word + 1] |= lane >> np.uint64(64 - shift)
    return np.ascontiguousarray(out.T).astype("<u8").view(np.uint8).reshape(len(values), -1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(np.ascontiguousarray(packed).view("<u8").reshape(-1, width).T)
    out = np.empty((64, words.shape[1]), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        value = words[word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | (words[word + 1] << np.uint64(64 - shift))
        out[i] = value & mask
    return np.ascontiguousarray(out.T).reshape(-1, BLOCK)


def encode(ids: np.ndarray) -> bytes:
    n = len(ids)
    if not n:
        return np.array([0], "<u4").tobytes()
    blocks = np.concatenate([ids, np.full(-n % BLOCK, ids[-1], ids.dtype)]).astype(np.uint32).reshape(-1, BLOCK)
    minimum = blocks.min(axis=1)
    rest = blocks - minimum[:, None]
    bits = np.frexp(rest.astype(np.float64))[1].astype(np.uint8)
    ordered = np.sort(bits, axis=1)
    widths = ordered[:, [-(-BLOCK * p // 100) - 1 for p in PERCENTILES]]
    patched = np.stack([(bits > widths[:, [i]]).sum(axis=1) for i in range(len(PERCENTILES))], axis=1)
    best = np.argmin(widths * (BLOCK // 8) + patched * _EXCEPTION_BYTES, axis=1)
    width = widths[np.arange(len(blocks)), best]
    high = bits > width[:, None]
    at = np.nonzero(high)
    values = rest[at]
    rest[at] = 0
    sizes = width.astype(np.uint32) * (BLOCK // 8)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.uint32)
    body = np.zeros(int(sizes.sum()), np.uint8)
    for w in np.unique(width[width > 0]).tolist():
        own = np.nonzero(width == w)[0]
        body[starts[own][:, None] + np.arange(w * (BLOCK // 8), dtype=np.uint32)] = _pack(rest[own], w)
    return b"".join(x.tobytes() for x in (
        np.array([n], "<u4"), minimum.astype("<u4"), starts.astype("<u4"), width, high.sum(axis=1).astype(np.uint8),
        at[1].astype(np.uint8), values.astype("<u4"), body))


def decode(data: bytes) -> np.ndarray:
    n = int(np.frombuffer(data, "<u4", 1)[0])
    blocks, at = -(-n // BLOCK), 4

    def take(dtype: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, dtype, count, at)
        at += found.nbytes
        return found

    minimum, starts, width, patched = take("<u4", blocks), take("<u4", blocks), take("u1", blocks), take("u1", blocks)
    positions, values = take("u1", int(patched.sum())), take("<u4", int(patched.sum()))
    body = take("u1", len(data) - at)
    rest = np.zeros((blocks, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        own = np.nonzero(width == w)[0]
        rest[own] = _unpack(body[starts[own][:, None] + np.arange(w * (BLOCK // 8), dtype=np.uint32)], w)
    rest[np.repeat(np.arange(blocks), patched), positions] = values
    return (rest + minimum[:, None]).reshape(-1)[:n]
