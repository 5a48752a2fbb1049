"""Groups of equal keys read from sorted Arrow batches, one group in memory at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def key_groups(batches: Iterator[pa.RecordBatch], keys: list[str], columns: list[str]) -> Iterator[list[pa.Array]]:
    """The columns of each run of equal keys in sorted batches, also across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [np.asarray(batch.column(k)) for k in keys]
        changed = np.zeros(batch.num_rows, bool)
        for v in values:
            changed[1:] |= v[1:] != v[:-1]
        first = tuple(v[0] for v in values)
        cuts = [0, *np.nonzero(changed)[0].tolist(), batch.num_rows]
        if held and first != last:
            yield [_joined(held, c) for c in columns]
            held = []
        for start, end in zip(cuts, cuts[1:]):
            if start:
                yield [_joined(held, c) for c in columns]
                held = []
            held.append(batch.slice(start, end - start))
        last = tuple(v[-1] for v in values)
    if held:
        yield [_joined(held, c) for c in columns]


def _joined(parts: list[pa.RecordBatch], column: str) -> pa.Array:
    return parts[0].column(column) if len(parts) == 1 else pa.concat_arrays([p.column(column) for p in parts])
