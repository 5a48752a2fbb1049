"""Corpus documents, label checks and category counts.

An article row becomes part of a *document*: rows with the same id and the
same normalised code are one document, and exact repeats of a row count once.
Documents are never assembled into one array of terms; every later count is
taken from the distinct rows (``term rows``) keyed by ``(id, category)``, so
no task ever holds a whole document or a whole class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonomist.functions.segment import Segmenter
from taxonomist.functions.text import is_dotted, normalize_code, parent_code

FIELDS = ("id", "title", "content", "ccnc_cat", "ccnc_label")


def row_key(*cols: str) -> Column:
    """SHA-256 of an unambiguous encoding of the fields (nulls equal)."""
    parts = [F.coalesce(F.concat(F.lit("S"), F.length(c).cast("string"), F.lit(":"), F.col(c)),
                        F.lit("N")) for c in cols]
    return F.sha2(F.concat(*parts), 256)


def normalize_labels(articles: DataFrame) -> DataFrame:
    """One row per article row: id, dot-normalised category and its parent."""
    category = normalize_code(F.col("ccnc_cat"))
    return articles.select("id", category.alias("category"),
                           parent_code(category).alias("parent"))


def distinct_rows(articles: DataFrame) -> DataFrame:
    """Articles with exact repeated rows removed (nulls equal).

    The shuffle key is the article id, raw code and a digest of the row, so a
    hot id or code is still spread over many tasks and long texts are not
    compared as grouping keys.
    """
    return (articles.withColumn("row_key", row_key(*FIELDS))
            .dropDuplicates(["id", "ccnc_cat", "row_key"]))


def term_rows(articles: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Distinct article rows with their document key and stop-word-free terms.

    Columns: id, category, parent, ccnc_label, row_key, terms.
    """
    rows = segmenter.add_terms(distinct_rows(articles), "row_key")
    category = normalize_code(F.col("ccnc_cat"))
    return rows.select("id", category.alias("category"), parent_code(category).alias("parent"),
                       "ccnc_label", "row_key", "terms")


def corpus_documents(rows: DataFrame) -> DataFrame:
    """One row per document: id, category, parent, name, n_rows, n_terms, valid."""
    docs = rows.groupBy("id", "category").agg(
        F.max("ccnc_label").alias("name"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.size("terms")).cast("long").alias("n_terms"),
    )
    return docs.select(
        "id", "category", parent_code(F.col("category")).alias("parent"), "name",
        "n_rows", "n_terms", is_dotted(F.col("category")).alias("valid"))


def document_codes(articles: DataFrame) -> DataFrame:
    """The documents by their labels alone: id, category, parent, valid. Reads no text."""
    docs = articles.select("id", normalize_code(F.col("ccnc_cat")).alias("category")).distinct()
    return docs.select("id", "category", parent_code(F.col("category")).alias("parent"),
                       is_dotted(F.col("category")).alias("valid"))


def invalid_labels(docs: DataFrame) -> DataFrame:
    """Documents whose code is missing or has no dot; they keep counting in N."""
    return (docs.where(~F.col("valid"))
            .select("id", "category",
                    F.when(F.col("category").isNull(), "missing").otherwise("no_dot")
                    .alias("reason")))


def class_counts(docs: DataFrame) -> DataFrame:
    """Documents per leaf (level 2) and per parent (level 1), valid documents only.

    One rollup pass: partial counts are combined map-side, so a hot leaf adds
    one row per task to the shuffle.
    """
    rolled = (docs.where(F.col("valid"))
              .rollup("parent", "category")
              .agg(F.count(F.lit(1)).alias("n_docs"), F.grouping_id().alias("gid")))
    return (rolled.where(F.col("gid") < 3)
            .select(F.when(F.col("gid") == 0, F.col("category")).otherwise(F.col("parent"))
                    .alias("node"),
                    F.when(F.col("gid") == 0, 2).otherwise(1).cast("int").alias("level"),
                    "n_docs"))


def corpus_size(articles: DataFrame, docs: DataFrame) -> DataFrame:
    """One row of corpus counts: raw rows, distinct rows, documents and their kinds."""
    n_rows = articles.agg(F.count(F.lit(1))).scalar()
    n_distinct = distinct_rows(articles).agg(F.count(F.lit(1))).scalar()
    return docs.agg(
        n_rows.cast("long").alias("n_rows"),
        n_distinct.cast("long").alias("n_distinct_rows"),
        F.count(F.lit(1)).alias("n_docs"),
        F.count_if(F.col("valid")).alias("n_valid"),
        F.count_if(~F.col("valid")).alias("n_invalid"),
        F.count_if(F.col("n_terms") == 0).alias("n_empty"),
    )


def parent_distribution(docs: DataFrame) -> DataFrame:
    """Documents per parent code, with no validity filter (null included)."""
    return docs.groupBy("parent").agg(F.count(F.lit(1)).alias("n_docs"))


def leaf_distribution(docs: DataFrame) -> DataFrame:
    """Documents per full code, with no validity filter (null included)."""
    return docs.groupBy("category").agg(F.count(F.lit(1)).alias("n_docs"))


def duplicate_articles(articles: DataFrame) -> DataFrame:
    """Ids on two or more rows: row counts, distinct rows and their codes."""
    keyed = articles.select("id", row_key(*FIELDS).alias("row_key"),
                            normalize_code(F.col("ccnc_cat")).alias("category"))
    out = (keyed.groupBy("id")
           .agg(F.count(F.lit(1)).alias("n_rows"),
                F.count_distinct("row_key").alias("n_distinct"),
                F.array_sort(F.collect_set("category")).alias("categories"))
           .where(F.col("n_rows") >= 2))
    return out.withColumn("conflicting", F.size("categories") > 1)


def xml_term_rows(articles: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Rows of a parsed XML corpus, each its own document keyed by ``doc_key``.

    Columns: id (the document key), category, parent, ccnc_label, terms.
    """
    rows = segmenter.add_terms(articles, "doc_key")
    return rows.select(F.col("doc_key").alias("id"), F.col("ccnc_cat").alias("category"),
                       parent_code(F.col("ccnc_cat")).alias("parent"), "ccnc_label", "terms")


# Reference SQL (DuckDB): codes with ASCII dots and their parents, one row per article row.
NORMALIZE_LABELS_SQL = """
SELECT id, replace(ccnc_cat, '．', '.') AS category,
       split_part(replace(ccnc_cat, '．', '.'), '.', 1) AS parent
FROM articles
"""

# Reference SQL (DuckDB): ids on two or more article rows.
DUPLICATE_ARTICLES_SQL = """
SELECT id, count(*) AS n_rows,
       count(DISTINCT {'i': id, 't': title, 'c': content, 'k': ccnc_cat, 'l': ccnc_label}) AS n_distinct,
       coalesce(list_sort(list(DISTINCT replace(ccnc_cat, '．', '.'))
                          FILTER (WHERE ccnc_cat IS NOT NULL)), []) AS categories,
       coalesce(len(list(DISTINCT replace(ccnc_cat, '．', '.'))
                    FILTER (WHERE ccnc_cat IS NOT NULL)) > 1, false) AS conflicting
FROM articles
GROUP BY id
HAVING count(*) >= 2
"""
