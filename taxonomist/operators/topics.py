"""Groups of texts that use the same words, found without categories by spherical k-means.

A topic's centre is the sum of its texts' term weights. Texts move to the most
similar centre until nearly all are where they belong. Every round compares
blocks of texts with the centres; the texts' weights are never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxonomist.operators.similarity import centre_products, text_blocks
from taxonomist.session import materialize

#: Rounds end when at most this share of the texts would still move.
MAX_MOVING = 0.005


def _similarities(texts: DataFrame, blocks: tuple[DataFrame, int], topics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Centres of length 1 (topic, word, centre), and every text's cosine with each centre that shares a word."""
    sums = materialize(texts.join(topics, "key").select("topic", F.inline("words"))
                       .groupBy("topic", "word").agg(F.sum("weight").alias("total")))
    length = sums.groupBy("topic").agg(F.sqrt(F.sum(F.col("total") * F.col("total"))).alias("length"))
    centres = sums.join(F.broadcast(length), "topic").select("topic", "word", (F.col("total") / F.col("length")).alias("centre"))
    vectors = centres.groupBy("topic").agg(F.collect_list(F.struct("word", F.col("centre").alias("weight"))).alias("words"))
    near = centre_products(blocks, vectors).select("key", "topic", F.round("product", 9).alias("similarity"))
    return centres, near


def group_by_topic(weights: DataFrame, k: int = 20, n_words: int = 10) -> tuple[DataFrame, DataFrame]:
    """At most ``k`` topics of texts given as (key, word, weight), each text of length 1.

    Returns (key, topic, similarity with the topic's centre), and per topic its
    number of texts and heaviest words. Topics count from 0 by falling size.
    The first centres are the ``k`` texts with the smallest hash.
    """
    texts = materialize(weights.groupBy("key").agg(F.collect_list(F.struct("word", "weight")).alias("words")))
    blocks = text_blocks(texts, k)
    seeds = texts.select("key").orderBy(F.xxhash64("key"), "key").limit(k)
    topics = materialize(seeds.select("key", (F.row_number().over(Window.orderBy("key")) - 1).alias("topic")))
    while True:
        centres, near = _similarities(texts, blocks, topics)
        now = near.join(topics.select("key", F.col("topic").alias("now")), "key", "left")
        best = now.groupBy("key").agg(
            F.max_by("topic", F.struct("similarity", F.equal_null("topic", "now"), -F.col("topic"))).alias("topic"),
            F.max("now").alias("now"), F.max(F.when(F.col("topic") == F.col("now"), F.col("similarity"))).alias("similarity"))
        # A text that shares no word with any centre joins one by its hash.
        moved = materialize(texts.select("key").join(best, "key", "left").withColumn(
            "topic", F.coalesce("topic", F.pmod(F.xxhash64("key"), F.lit(k)).cast("int"))))
        total, moving = moved.agg(F.count("*"), F.count_if(~F.equal_null("topic", "now"))).first()
        if moving <= total * MAX_MOVING:
            break
        topics = moved.select("key", "topic")

    found = moved.where("now is not null").select("key", F.col("now").alias("old"), "similarity")
    sizes = found.groupBy("old").agg(F.count("*").alias("n_texts"))
    numbers = materialize(sizes.withColumn("topic", F.row_number().over(Window.orderBy(F.desc("n_texts"), "old")) - 1))
    heaviest = Window.partitionBy("old").orderBy(F.desc("centre"), "word")
    words = (centres.withColumnRenamed("topic", "old").withColumn("place", F.row_number().over(heaviest)).where(F.col("place") <= n_words)
             .groupBy("old").agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda x: x["word"]).alias("words")))
    return (found.join(F.broadcast(numbers), "old").select("key", "topic", "similarity"),
            numbers.join(words, "old").select("topic", "n_texts", "words"))
