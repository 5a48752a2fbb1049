"""Related documents packed into fixed training windows by lexical retrieval.

Documents are dealt out by a locality key (the least hash of their token
pairs), so texts with common passages meet in one partition. Each partition
builds BM25 inverted indexes over consecutive shards of documents. A window
starts with a seed document; its best-ranked unused neighbours follow until the
window is full. The last neighbour is cut to fit and its rest seeds the next
window, so only the last window of a partition can be short. That one is cut
into sequences whose lengths are powers of two, which need no padding.

Defined results: a null text is empty and holds the end id alone. Repeated rows
and ids stay, each packed in full. Ties in the ranking go to the earlier
document in locality order. An empty table gives an empty result. Columns
besides id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonomist.llm.encoder import encoded_rows, id_type, tokenizer_spec
from taxonomist.session import ship_package, work_dir

WINDOW_TOKENS = 2048
SHARD_TOKENS = 1 << 20
K1, B = 1.2, 0.75
PIECES = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, ids binary")


def _locality(tokens: np.ndarray) -> int:
    pairs = tokens[:-1].astype(np.uint64) << np.uint64(32) | tokens[1:].astype(np.uint64)
    mixed = (pairs * np.uint64(0x9E3779B97F4A7C15)) ^ (pairs * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(29))
    return int(mixed.min() >> np.uint64(1)) if len(pairs) else 0


def _encoded(spec: str, end_id: int, special_as_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.array([r[0] for r in rows], pa.int64()), pa.array([_locality(r[1]) for r in rows], pa.int64()),
                pa.array([r[1].tobytes() for r in rows], pa.binary()),
            ], ["doc_id", "locality", "tokens"])

        for row in encoded_rows(batches, spec, end_id, special_as_text):
            rows.append(row)
            size += len(row[1])
            if size >= SHARD_TOKENS:
                yield out()
                rows, size = [], 0
        if rows:
            yield out()

    return run


class Index:
    """BM25 over the documents of one shard, by token id."""

    def __init__(self, docs: list[np.ndarray]):
        n, lengths = len(docs), np.array([len(d) for d in docs])
        owner = np.repeat(np.arange(n), lengths)
        keys, tf = np.unique(np.concatenate(docs).astype(np.int64) * n + owner, return_counts=True)
        term, self.doc, self.n = keys // n, keys % n, n
        self.starts = np.nonzero(np.diff(term, prepend=-1))[0]
        self.terms, self.df = term[self.starts], np.diff(self.starts, append=len(term))
        # Terms in over half of the documents weigh nothing.
        self.idf = np.log(np.maximum((n - self.df + 0.5) / (self.df + 0.5), 1.0))
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        self.weight = np.repeat(self.idf, self.df) * tf * (K1 + 1) / (tf + norm[self.doc])

    def scores(self, seed: np.ndarray) -> np.ndarray:
        """Each document's score for the seed's distinct terms."""
        ordered = np.sort(seed)
        terms = ordered[np.diff(ordered, prepend=ordered[:1] + 1) != 0]
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        at = at[(self.terms[at] == terms) & (self.idf[at] > 0)]
        df = self.df[at]
        postings = np.arange(df.sum()) + np.repeat(self.starts[at] - np.cumsum(df) + df, df)
        return np.bincount(self.doc[postings], self.weight[postings], self.n)

    def ranked(self, seed: np.ndarray) -> Iterator[int]:
        """Documents that share a term with the seed, best first, ties in order."""
        scores = self.scores(seed)
        found = np.nonzero(scores)[0]
        return iter(found[np.argsort(-scores[found], kind="stable")].tolist())


def fill_windows(docs: list[tuple], carried: list[tuple], window: int) -> Iterator[list[tuple]]:
    """Full windows of pieces (doc_id, ids, start, length) from one shard of (doc_id, ids).

    ``carried`` holds the pieces of the unfinished window, on entry from the
    shard before and on return for the next one.
    """
    index = Index([ids for _, ids in docs])
    unused, first = np.ones(len(docs), bool), 0
    room = window - sum(piece[3] for piece in carried)
    ranked = index.ranked(carried[0][1]) if carried else iter(())
    for _ in docs:
        pick = next((at for at in ranked if unused[at]), None)
        if pick is None:  # no neighbour is left: the next document in order
            while not unused[first]:
                first += 1
            pick = first
        unused[pick] = False
        doc_id, ids = docs[pick]
        start, left = 0, len(ids)
        while left >= room:
            yield [*carried, (doc_id, ids, start, room)]
            start, left, room, ranked = start + room, left - room, window, iter(())
            carried.clear()
        if left:
            if not carried:
                ranked = index.ranked(ids)
            carried.append((doc_id, ids, start, left))
            room -= left


def _packed(window: int, dtype: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, carried = TaskContext.get().partitionId() << 36, []
        for docs in _shards(batches, dtype):
            rows = []
            for pieces in fill_windows(docs, carried, window):
                rows += _rows(pieces, sequence)
                sequence += 1
            if rows:
                yield _batch(rows)
        rows = []
        for pieces in binary_lengths(carried):
            rows += _rows(pieces, sequence)
            sequence += 1
        if rows:
            yield _batch(rows)

    return run


def _rows(pieces: list[tuple], sequence: int) -> Iterator[tuple]:
    offset = 0
    for doc_id, ids, start, length in pieces:
        yield doc_id, start, length, len(ids), sequence, offset, ids[start:start + length].astype("<u4").tobytes()
        offset += length


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64()] * 6 + [pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                      [field.split()[0] for field in PIECES.split(", ")])


def _shards(batches: Iterator[pa.RecordBatch], dtype: str) -> Iterator[list[tuple]]:
    docs, size = [], 0
    for batch in batches:
        for doc_id, tokens in zip(batch.column("doc_id"), batch.column("tokens")):
            docs.append((doc_id.as_py(), np.frombuffer(tokens.as_py(), dtype)))
            size += len(docs[-1][1])
            if size >= SHARD_TOKENS:
                yield docs
                docs, size = [], 0
    if docs:
        yield docs


def binary_lengths(pieces: list[tuple]) -> Iterator[list[tuple]]:
    """The pieces of a short window as sequences whose lengths are falling powers of two."""
    left = sum(piece[3] for piece in pieces)
    queue = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        taken = []
        while room:
            doc_id, ids, start, length = queue.pop()
            part = min(length, room)
            taken.append((doc_id, ids, start, part))
            room -= part
            if part < length:
                queue.append((doc_id, ids, start + part, length - part))
        yield taken


def pack_documents(docs: DataFrame, end_id: int = 1, window: int = WINDOW_TOKENS, tokenizer: str | None = None,
                   id_col: str = "doc_id", text_col: str = "text", special_as_text: bool = True) -> DataFrame:
    """One row per piece: doc_id, start, length, doc_tokens, sequence_id, offset, ids (u4, little-endian)."""
    spark = docs.sparkSession
    ship_package(spark)
    path, spec = work_dir(spark, "encoded-documents"), tokenizer_spec(tokenizer)
    (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
     .mapInArrow(_encoded(spec, end_id, special_as_text), "doc_id bigint, locality bigint, tokens binary")
     .write.option("compression", "zstd").parquet(path))
    order = ["locality", "doc_id"]
    return (spark.read.parquet(path).repartitionByRange(*order).sortWithinPartitions(*order, F.xxhash64("tokens"))
            .mapInArrow(_packed(window, id_type(spec)), PIECES))
