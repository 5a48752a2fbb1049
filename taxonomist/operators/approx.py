"""Corpus sizing statistics and feed delivery checks.

Distinct words per class use HyperLogLog++ sketches (``approx_count_distinct``
with 1% relative standard deviation); the sketches merge map-side, so a
class holding a third of the corpus costs one sketch per task in the shuffle.
Frequent words use exact document frequencies, which are already computed by
a partially aggregated count and cost no more than a frequency sketch here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonomist.functions.text import is_dotted, parent_code
from taxonomist.sources import jsonl

DISTINCT_RSD = 0.01


def distinct_words_per_class(postings: DataFrame, classes: DataFrame) -> DataFrame:
    """node, n_docs and the estimated number of distinct terms of its valid documents."""
    valid = postings.where(is_dotted(F.col("category")))
    nodes = F.array(F.col("category"), parent_code(F.col("category")))
    est = (valid.select("word", F.explode(nodes).alias("node"))
           .groupBy("node").agg(F.approx_count_distinct("word", DISTINCT_RSD).alias("approx_words")))
    return (classes.join(est, "node", "left")
            .select("node", "n_docs", F.coalesce("approx_words", F.lit(0)).cast("long")
                    .alias("approx_words")))


def frequent_words(postings: DataFrame, n_docs: Column, share: float) -> DataFrame:
    """Words in at least ``share`` of the documents, with their document frequency."""
    df = postings.groupBy("word").agg(F.count(F.lit(1)).alias("approx_df"))
    return df.where(F.col("approx_df") >= F.lit(share) * n_docs.cast("double"))


def feed_delivery_report(feed: DataFrame) -> DataFrame:
    """Per delivered file: rows, distinct lines, redeliveries, rejected lines, arrival span."""
    parsed = jsonl.parse_lines(feed.select("file_name", "line_no", "received_at", "line"))
    return (parsed.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("line_no").alias("n_lines"),
                 F.count_distinct(F.when(~F.col("parsed.good"), F.col("line_no"))).alias("n_rejected"),
                 F.min("received_at").alias("first_received_at"),
                 F.max("received_at").alias("last_received_at"))
            .select("file_name", "n_rows", "n_lines",
                    (F.col("n_rows") - F.col("n_lines")).alias("n_redelivered"), "n_rejected",
                    "first_received_at", "last_received_at"))


# Reference SQL (DuckDB): per-file delivery counts.
FEED_DELIVERY_REPORT_SQL = """
SELECT file_name, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines,
       count(*) - count(DISTINCT line_no) AS n_redelivered,
       count(DISTINCT line_no) FILTER (WHERE NOT good) AS n_rejected,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM (SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS good
      FROM feed_lines)
GROUP BY file_name
"""
