"""Document vectors over the selected vocabulary.

The vocabulary has at most ``k`` words, so it is broadcast; a document's
vector is assembled from its postings with ``collect_set`` of indices, which
is bounded by ``k`` per document whatever the document's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonomist.functions.lookup import checked_broadcast

DOC_KEY = ("id", "category")


def doc_join(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on (id, category) with null categories equal; keeps the left key."""
    r = right.withColumnRenamed("id", "_rid").withColumnRenamed("category", "_rcat")
    cond = (left["id"] == r["_rid"]) & left["category"].eqNullSafe(r["_rcat"])
    return left.join(r, cond, how).drop("_rid", "_rcat")


def restrict_to_vocabulary(tf: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Term counts of vocabulary words with their index and IDF."""
    vocab = checked_broadcast(vocabulary.select("word", "idx", "idf"))
    return tf.join(vocab, "word").select("id", "category", "word", "idx", "tf", "idf")


def present_indices(words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(id, category, indices) for documents holding at least one vocabulary word.

    ``words`` (word, id, category) may repeat; only vocabulary words are shuffled.
    """
    vocab = checked_broadcast(vocabulary.select("word", "idx"))
    return (words.join(vocab, "word").groupBy(*DOC_KEY)
            .agg(F.array_sort(F.collect_set("idx")).alias("indices")))


def binary_vectors(docs: DataFrame, words: DataFrame, vocabulary: DataFrame, size: int) -> DataFrame:
    """0/1 vectors: one row per document with terms; indices ascending, values implied.

    ``size`` is the vector length: the vocabulary's largest index plus one.
    Columns: id, category, parent, size, indices.
    """
    with_terms = docs.where(F.col("n_terms") > 0).select("id", "category", "parent")
    joined = doc_join(with_terms, present_indices(words, vocabulary))
    return joined.select(
        "id", "category", "parent", F.lit(size).alias("size"),
        F.coalesce(F.col("indices"), F.array().cast("array<int>")).alias("indices"))


def tfidf_vectors(docs: DataFrame, tf: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Raw tf * idf per vocabulary word, unnormalised; every document gets a row."""
    restricted = restrict_to_vocabulary(tf, vocabulary)
    entries = (restricted.groupBy(*DOC_KEY)
               .agg(F.sort_array(F.collect_list(
                   F.struct("idx", (F.col("tf") * F.col("idf")).alias("value")))).alias("e")))
    joined = doc_join(docs.select(*DOC_KEY), entries)
    e = F.coalesce(F.col("e"), F.array().cast("array<struct<idx:int,value:double>>"))
    return joined.select("id", "category",
                         F.transform(e, lambda x: x["idx"]).alias("indices"),
                         F.transform(e, lambda x: x["value"]).alias("values"))


def empty_vector_report(docs: DataFrame, words: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Documents with no terms, or with terms but no vocabulary word."""
    present = present_indices(words, vocabulary).select(*DOC_KEY, F.lit(True).alias("hit"))
    joined = doc_join(docs.select("id", "category", "n_terms"), present)
    kind = (F.when(F.col("n_terms") == 0, "no_terms")
            .when(F.col("hit").isNull(), "no_vocabulary_words"))
    return (joined.select("id", "category", kind.alias("kind"), "n_terms")
            .where(F.col("kind").isNotNull()))
