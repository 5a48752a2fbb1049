"""Stored artefacts: vocabulary, class counts, models, predictions, reports.

Every writer replaces earlier output (Spark's overwrite mode deletes the
target first). Text forms keep the line formats of the classic jobs; the
typed Parquet forms are what later jobs read.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

# --- vocabulary -------------------------------------------------------------

_VOCAB_LINE = (r"^\{'index':(-?\d+),'word':'((?:[^'\\]|\\.)*)','idf':([^,]+),"
               r"'tf':(-?\d+),'mi':([^}]+)\}$")


def _quote_word(word: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(word, r"\\", r"\\\\"), "'", r"\\'")


def vocabulary_lines(vocab: DataFrame) -> DataFrame:
    """``{'index':I,'word':'W','idf':X,'tf':DF,'mi':S}`` with doubles at 6 places."""
    line = F.format_string("{'index':%d,'word':'%s','idf':%.6f,'tf':%d,'mi':%.6f}",
                           F.col("idx"), _quote_word(F.col("word")), F.col("idf"),
                           F.col("df"), F.col("score"))
    return vocab.select(line.alias("value"))


def write_vocabulary(vocab: DataFrame, text_path: str, table_path: str) -> None:
    vocabulary_lines(vocab).write.mode("overwrite").text(text_path)
    vocab.write.mode("overwrite").parquet(table_path)


def parse_vocabulary_lines(lines: DataFrame) -> DataFrame:
    """Parse vocabulary lines; bad lines are dropped and each word kept once,
    with its largest index."""
    g = [F.regexp_extract(F.col("value"), _VOCAB_LINE, i) for i in range(1, 6)]
    ok = F.col("value").rlike(_VOCAB_LINE)
    parsed = lines.where(ok).select(
        g[0].cast("int").alias("idx"),
        F.regexp_replace(g[1], r"\\(.)", "$1").alias("word"),
        g[3].cast("long").alias("df"),
        g[2].cast("double").alias("idf"),
        g[4].cast("double").alias("score"))
    best = parsed.groupBy("word").agg(F.max_by(F.struct("idx", "df", "idf", "score"),
                                               F.col("idx")).alias("v"))
    return best.select("v.idx", "word", "v.df", "v.idf", "v.score")


def read_vocabulary_text(spark: SparkSession, path: str) -> DataFrame:
    return parse_vocabulary_lines(spark.read.text(path))


# --- class counts -----------------------------------------------------------

def class_count_lines(counts: DataFrame) -> DataFrame:
    return counts.select(F.concat(F.lit("("), F.col("node"), F.lit(","),
                                  F.col("n_docs").cast("string"), F.lit(")")).alias("value"))


def write_class_counts(counts: DataFrame, text_path: str, table_path: str | None = None) -> None:
    class_count_lines(counts).write.mode("overwrite").text(text_path)
    if table_path:
        counts.write.mode("overwrite").parquet(table_path)


def read_class_counts_text(spark: SparkSession, path: str) -> DataFrame:
    """``(code,count)`` lines back to node, level, n_docs (code up to the last comma)."""
    pattern = r"^\((.*),(\d+)\)$"
    lines = spark.read.text(path).where(F.col("value").rlike(pattern))
    node = F.regexp_extract("value", pattern, 1)
    return lines.select(node.alias("node"),
                        F.when(node.contains("."), 2).otherwise(1).cast("int").alias("level"),
                        F.regexp_extract("value", pattern, 2).cast("long").alias("n_docs"))


# --- models -----------------------------------------------------------------

def save_models(models: DataFrame, path: str) -> None:
    """Replace the stored model set with ``models`` (one table, one row per node)."""
    models.write.mode("overwrite").parquet(path)


def taxonomy_nodes(taxonomy: DataFrame) -> DataFrame:
    parents = taxonomy.select(F.col("parent").alias("node"))
    kids = taxonomy.select(F.explode("children").alias("node"))
    return parents.unionByName(kids).distinct()


def load_models(spark: SparkSession, path: str, taxonomy: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(models of taxonomy nodes, taxonomy nodes without a stored model)."""
    stored = spark.read.parquet(path)
    nodes = taxonomy_nodes(taxonomy)
    models = stored.join(nodes, "node", "left_semi")
    missing = nodes.join(stored.select("node"), "node", "left_anti")
    return models, missing


def report_missing_models(missing: DataFrame, path: str) -> DataFrame:
    """Store the taxonomy nodes without a model, log how many there are, and return the stored table."""
    missing.write.mode("overwrite").parquet(path)
    stored = missing.sparkSession.read.schema("node string").parquet(path)
    count = stored.count()
    if count:
        log.warning("%d taxonomy nodes have no model; they are listed in %s", count, path)
    return stored


# --- predictions and reports --------------------------------------------------

def prediction_line(category: Column, ident: Column, predicted: Column) -> Column:
    """``(category_id,type_leaf_leaf)``; a null category is written as ''."""
    leaves = F.array_join(F.transform(F.array_sort(predicted), lambda x: F.concat(F.lit("_"), x)), "")
    return F.concat(F.lit("("), F.coalesce(category, F.lit("")), F.lit("_"), ident,
                    F.lit(",type"), leaves, F.lit(")"))


def write_predictions(predictions: DataFrame, path: str) -> None:
    """Write prediction lines as text, deleting earlier output first."""
    (predictions.select(prediction_line(F.col("category"), F.col("id"), F.col("predicted"))
                        .alias("value"))
     .write.mode("overwrite").text(path))


def write_report(lines: DataFrame, path: str) -> None:
    """A headerless text report, one line per row of column ``line``."""
    lines.select(F.col("line").alias("value")).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(F.col("value").alias("line"))
