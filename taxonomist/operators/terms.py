"""Postings, document and term frequencies, IDF and the corpus term space.

Everything here is an explode followed by a partially aggregated group-by:
a very common word contributes one partial count per task to the shuffle,
not one row per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonomist.functions.lookup import checked_broadcast

MIN_DF = 2


def row_words(rows: DataFrame) -> DataFrame:
    """Each distinct word once per row; documents merged from several rows may repeat one."""
    return rows.select(F.explode(F.array_distinct("terms")).alias("word"), "id", "category")


def distinct_postings(rows: DataFrame, merged: DataFrame | None = None) -> DataFrame:
    """Each distinct word once per document (id, category) containing it.

    ``merged`` lists the documents (id, category) made of several rows. Only
    their words can repeat, so only they are shuffled to become distinct.
    """
    if merged is None:
        return row_words(rows).distinct()
    keys = checked_broadcast(merged.select(F.col("id").alias("_id"), F.col("category").alias("_category")))
    same = F.equal_null("id", "_id") & F.equal_null("category", "_category")
    several = row_words(rows.join(keys, same, "left_semi")).distinct()
    return row_words(rows.join(keys, same, "left_anti")).unionByName(several)


def word_category_counts(postings: DataFrame) -> DataFrame:
    """a(word, category): documents of exactly that code containing the word."""
    return postings.groupBy("word", "category").agg(F.count(F.lit(1)).alias("a"))


def document_frequency(postings: DataFrame) -> DataFrame:
    return postings.groupBy("word").agg(F.count(F.lit(1)).alias("df"))


def inverted_index(postings: DataFrame) -> DataFrame:
    """Posting list per word, sorted by id then category (null category first).

    The list of a word is one value, so a word found in most documents makes
    one large row; ``df`` alone is computed with partial aggregation.
    """
    return postings.groupBy("word").agg(
        F.count(F.lit(1)).alias("df"),
        F.sort_array(F.collect_list(F.struct("id", "category"))).alias("postings"))


def filter_min_df(df_table: DataFrame, min_df: int = MIN_DF) -> DataFrame:
    return df_table.where(F.col("df") >= min_df)


def term_frequency(rows: DataFrame, words: DataFrame | None = None) -> DataFrame:
    """Raw occurrences of each word per document, over its distinct rows.

    With ``words`` (column word), all others are left out before the shuffle.
    """
    found = rows.select("id", "category", F.explode("terms").alias("word"))
    if words is not None:
        found = found.join(checked_broadcast(words.select("word")), "word", "left_semi")
    return found.groupBy("id", "category", "word").agg(F.count(F.lit(1)).alias("tf"))


def idf_integer(n_docs: Column, df: Column) -> Column:
    """ln(N div df): the quotient is truncated before the logarithm."""
    return F.log(F.call_function("div", n_docs.cast("long"), df.cast("long")).cast("double"))


def idf_real(n_docs: Column, df: Column) -> Column:
    return F.log(n_docs.cast("double") / df.cast("double"))


def term_idf(df_table: DataFrame, n_docs: Column, real_division: bool = False) -> DataFrame:
    idf = idf_real if real_division else idf_integer
    return df_table.select("word", "df", idf(n_docs, F.col("df")).alias("idf"))


def term_space(doc_tokens: DataFrame, stop_words: DataFrame | None = None) -> DataFrame:
    """Corpus-wide df and total occurrences per word; each input row is a document.

    The tokens of a row are sorted and exploded once; the first of each run of
    equal words adds to ``df``, every one to ``total_tf``. Stop words (exact
    match) leave through a hash anti join before the shuffle.
    """
    ordered = doc_tokens.select(F.array_sort("tokens").alias("tokens"))
    is_first = lambda word, i: F.coalesce(F.get("tokens", i - 1) != word, F.lit(True))
    found = ordered.select(F.inline(F.transform("tokens", lambda word, i: F.struct(
        word.alias("word"), is_first(word, i).alias("first")))))
    if stop_words is not None:
        stops = stop_words.select("word").where(F.col("word").isNotNull()).distinct()
        found = found.join(checked_broadcast(stops), "word", "left_anti")
    return found.groupBy("word").agg(F.count_if("first").alias("df"), F.count(F.lit(1)).alias("total_tf"))


# Reference SQL (DuckDB): df and occurrences of non-stop tokens, each distinct row a document.
TERM_SPACE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS d,
         list_concat(
           regexp_extract_all(coalesce(title, ''), '[\x{4E00}-\x{9FFF}]|(?:[^\P{L}\x{4E00}-\x{9FFF}]|\p{N})+'),
           regexp_extract_all(coalesce(content, ''), '[\x{4E00}-\x{9FFF}]|(?:[^\P{L}\x{4E00}-\x{9FFF}]|\p{N})+')
         ) AS tokens
  FROM (SELECT DISTINCT * FROM articles)
), toks AS (SELECT d, unnest(tokens) AS word FROM docs)
SELECT word, count(DISTINCT d) AS df, count(*) AS total_tf
FROM toks
WHERE word NOT IN (SELECT word FROM stop_words)
GROUP BY word
"""
