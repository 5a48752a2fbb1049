"""Token ids of documents as binary segments in ascending document order.

A range shuffle deals the texts out by document id, so every task writes one
shard of the id order: segments of whole documents whose ids are packed as in
``token_blocks``, beside the documents' ids and lengths. A document's position
among all tokens is its position in the shard plus the tokens of earlier shards.

Defined results: a null text is empty and holds the end id alone. Null document
ids come first; repeated ids stay, each with its own span. An empty table gives
an empty file. Columns besides id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxonomist.llm import token_blocks
from taxonomist.llm.encoder import encoded_rows, tokenizer_spec
from taxonomist.session import ship_package

SEGMENT_TOKENS = 1 << 18
SEGMENTS = ("shard int, segment int, first_token bigint, n_tokens bigint, "
            "doc_ids array<bigint>, doc_tokens array<bigint>, blocks binary")


def _segments(spec: str, end_id: int, special_as_text: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, count, first = TaskContext.get().partitionId(), 0, 0
        ids, parts, size = [], [], 0

        def segment() -> pa.RecordBatch:
            packed = token_blocks.encode(np.concatenate(parts))
            return pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([count], pa.int32()), pa.array([first], pa.int64()),
                pa.array([size], pa.int64()), pa.array([ids], pa.list_(pa.int64())),
                pa.array([[len(p) for p in parts]], pa.list_(pa.int64())), pa.array([packed], pa.binary()),
            ], ["shard", "segment", "first_token", "n_tokens", "doc_ids", "doc_tokens", "blocks"])

        for doc_id, tokens in encoded_rows(batches, spec, end_id, special_as_text):
            ids.append(doc_id)
            parts.append(tokens)
            size += len(tokens)
            if size >= SEGMENT_TOKENS:
                yield segment()
                first, count, ids, parts, size = first + size, count + 1, [], [], 0
        if ids:
            yield segment()

    return run


def write_tokens(docs: DataFrame, path: str, end_id: int = 0, tokenizer: str | None = None,
                 id_col: str = "doc_id", text_col: str = "text", special_as_text: bool = True) -> None:
    """Encode every whole text and write the token segments to a new folder ``path``."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    (rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
     .mapInArrow(_segments(tokenizer_spec(tokenizer), end_id, special_as_text), SEGMENTS).write.parquet(path))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            lengths = np.array(row["doc_tokens"], np.int64)
            ends = np.cumsum(lengths)
            tokens = token_blocks.decode(row["blocks"]).astype("<u4")
            spans = [tokens[e - n:e].tobytes() for e, n in zip(ends, lengths)]
            yield pa.RecordBatch.from_arrays([
                pa.array([row["shard"]] * len(spans), pa.int32()), pa.array(row["doc_ids"], pa.int64()),
                pa.array(row["first_token"] + ends - lengths), pa.array(lengths), pa.array(spans, pa.binary()),
            ], ["shard", "doc_id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): ids are little-endian unsigned 32-bit integers."""
    ship_package(spark)
    segments = spark.read.schema(SEGMENTS).parquet(path)
    # One row for each task that wrote, so the table of shards is small by construction.
    shards = segments.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))
    docs = segments.mapInArrow(_documents, "shard int, doc_id bigint, start bigint, n_tokens bigint, ids binary")
    return docs.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
