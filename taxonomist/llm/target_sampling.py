"""Documents drawn so that the sample resembles a target collection.

Each document is weighed by how much likelier its hashed features are in the
target than in the whole corpus. Adding Gumbel noise, which depends on the
seed and the id alone, and taking the highest scores draws documents without
replacement, in proportion to their weight.

1. Features are counted per bucket over all documents and over the target.
   The log ratios of the buckets form an array that scores every document.
2. A quantile sketch brackets the cutoff. Exact counts above and inside the
   bracket validate it; while it misses the cutoff it is widened.
3. Only the bracket is sorted to locate the cutoff.

Defined results: a null text has no features and weight 0. A null id counts as
empty in the noise and comes last among ties. Repeated rows are drawn each on
their own. An empty target gives the same weight rule with all its counts 0.
An empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonomist.operators.selection import global_index
from taxonomist.session import ship_package, work_dir

BUCKETS = 10_000
KNOWN_FEATURES = 500_000  # features whose bucket a task remembers
SKETCH_ACCURACY = 10_000

#: Letters A-Z as a-z; every other ASCII character but a-z and 0-9 as a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


class _Remembered(dict):
    """A value for each feature, by the bucket that its CRC-32 gives."""

    def __init__(self, values: list[int]):
        super().__init__()
        self.values_by_bucket = values

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= KNOWN_FEATURES:
            self.clear()
        value = self[feature] = self.values_by_bucket[zlib.crc32(feature) % len(self.values_by_bucket)]
        return value


def features(text: bytes, longest: int) -> tuple[int, list[bytes]]:
    """The number of words, and all runs of 1 to ``longest`` words."""
    words = text.translate(_WORD_BYTES).split()
    found = words
    for width in range(2, longest + 1):
        found = found + [b" ".join(run) for run in zip(*[words[k:] for k in range(width)])]
    return len(words), found


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> list[int]:
    """How many features of all ``texts`` (column text) fall into each bucket."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_of = _Remembered(list(range(buckets)))
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()):
                found = features(text.as_py() or b"", longest)[1]
                total += np.bincount(np.fromiter(map(bucket_of.__getitem__, found), np.int32, len(found)), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets, dtype=np.int32)), pa.array(total)], ["bucket", "n"])

    ship_package(texts.sparkSession)
    rows = texts.select("text").mapInArrow(counted, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    found = dict(rows.collect())  # one row for each bucket
    return [found.get(b, 0) for b in range(buckets)]


def bucket_gains(corpus: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the corpus."""
    n, all_corpus, all_target = len(corpus), float(sum(corpus) + len(corpus)), float(sum(target) + len(target))
    return [math.floor(1000 * math.log((target[b] + 1.0) * all_corpus / ((corpus[b] + 1.0) * all_target))) for b in range(n)]


def weigh(docs: DataFrame, gains: list[int], longest: int = 1) -> DataFrame:
    """(id, n_words, n_features, weight) for ``docs`` (id, text): the floored mean gain of each one's features."""
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain_of = _Remembered(gains)
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.large_binary()):
                n_words, found = features(text.as_py() or b"", longest)
                rows.append((n_words, len(found), sum(map(gain_of.__getitem__, found)) // max(len(found), 1)))
            columns = zip(*rows) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in columns]],
                                             ["id", "n_words", "n_features", "weight"])

    ship_package(docs.sparkSession)
    return docs.select("id", "text").mapInArrow(weighed, "id bigint, n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(identity: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate fixed by the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(identity.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def bracket(scores: DataFrame, wanted: int, total: int, accuracy: int = SKETCH_ACCURACY) -> tuple[int, int, int]:
    """(low, high, above): the ``wanted``-th highest score lies in [low, high], with ``above`` scores beyond it."""
    share, margin = 1 - wanted / total, 2 / accuracy
    while True:
        ends = [max(share - margin, 0.0), min(share + margin, 1.0)]
        low, high = scores.agg(F.percentile_approx("score", ends, accuracy)).first()[0]
        if ends == [0.0, 1.0]:
            low, high = scores.agg(F.min("score"), F.max("score")).first()
        above, inside = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            return low, high, above
        margin *= 8


def draw_highest(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """``scored`` (id, weight, n_features, score, ...) with ``rank``: 1 for the highest of the drawn rows, else null.

    Of n eligible rows, floor(percent * n / 100) are drawn; ties go to the smaller id.
    """
    able = scored.where(eligible)
    total = able.count()
    wanted = total * percent // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select("*", unranked)
    low, high, above = bracket(able, wanted, total)
    order = [F.desc("score"), F.asc_nulls_last("id"), F.asc("weight"), F.asc("n_features")]
    last = global_index(able.where(F.col("score").between(low, high)), order).where(F.col("idx") == wanted - above - 1).first()
    same_score = F.col("id") <= last["id"] if last["id"] is not None else F.lit(True)
    drawn = eligible & ((F.col("score") > last["score"]) | ((F.col("score") == last["score"]) & F.coalesce(same_score, F.lit(False))))
    # Rows that repeat the last one's id and score can reach beyond the number wanted.
    ranked = global_index(scored.where(drawn), order).withColumn("rank", F.when(F.col("idx") < wanted, F.col("idx") + 1)).drop("idx")
    return ranked.unionByName(scored.where(~F.coalesce(drawn, F.lit(False))).select("*", unranked))


def sample_like(docs: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, min_words: int = 20,
                longest: int = 1, buckets: int = BUCKETS, id_col: str = "doc_id", text_col: str = "text",
                target_text_col: str = "text") -> DataFrame:
    """One row per document: id, n_words, n_features, weight, score, and its rank if it is drawn."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    wanted = target.select(F.col(target_text_col).cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(texts, longest, buckets), bucket_counts(wanted, longest, buckets))
    path = work_dir(spark, "weighed-documents")
    (weigh(texts, gains, longest).withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed))
     .write.parquet(path))
    return draw_highest(spark.read.parquet(path), F.col("n_words") >= min_words, percent)
