"""JSON-lines articles: strict parsing, quarantine and writing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonomist.functions.jsonline import ARTICLE_FIELDS, parse_article_json


def parse_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``parsed``: struct of ``good`` and the five article fields."""
    return lines.withColumn("parsed", parse_article_json(F.col(line_col)))


def good_articles(parsed: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Usable lines as articles: the ``keep`` columns then the five fields."""
    return (parsed.where(F.col("parsed.good"))
            .select(*keep, *[F.col(f"parsed.{f}").alias(f) for f in ARTICLE_FIELDS]))


def rejected_lines(parsed: DataFrame,
                   keep: tuple[str, ...] = ("received_at", "file_name", "line_no", "line")) -> DataFrame:
    """Lines that are not exactly one JSON object, unchanged."""
    return parsed.where(~F.col("parsed.good")).select(*keep)


def read_news_jsonl(feed: DataFrame) -> DataFrame:
    """One row per usable feed line, repeats and redeliveries kept."""
    return good_articles(parse_lines(feed))


def quarantine_bad_json(feed: DataFrame) -> DataFrame:
    """One row per rejected feed line, repeats kept."""
    return rejected_lines(parse_lines(feed))


def split_feed(feed: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store usable lines as articles and rejected lines unchanged; returns both stored tables."""
    parsed = parse_lines(feed).persist()
    stored = []
    for name, rows in (("articles", good_articles(parsed)), ("quarantine", rejected_lines(parsed))):
        rows.write.mode("overwrite").parquet(f"{out_dir}/{name}")
        stored.append(feed.sparkSession.read.schema(rows.schema).parquet(f"{out_dir}/{name}"))
    parsed.unpersist()
    return stored[0], stored[1]


def read_jsonl_files(spark: SparkSession, path: str) -> DataFrame:
    """Articles from JSON-lines text files; rejected lines are left out."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return good_articles(parse_lines(lines), keep=())


QUOTED_FIELDS = ("title", "content", "ccnc_label")


def article_json(prefix: str = "", single_quotes: bool = False) -> F.Column:
    """One JSON object with the five string fields; null fields are omitted.

    Quotes, backslashes and control characters are escaped. ``single_quotes``
    optionally rewrites double quotes in title, content and label to single
    quotes first, for consumers of older files that did so.
    """
    def field(f):
        c = F.col(prefix + f)
        return F.translate(c, '"', "'") if single_quotes and f in QUOTED_FIELDS else c

    return F.to_json(F.struct(*[field(f).alias(f) for f in ARTICLE_FIELDS]))


def write_jsonl(articles: DataFrame, path: str, single_quotes: bool = False) -> None:
    """Write articles as JSON lines, replacing earlier output."""
    (articles.select(article_json(single_quotes=single_quotes).alias("value"))
     .write.mode("overwrite").text(path))


def xml_to_jsonl(articles: DataFrame, path: str, single_quotes: bool = False) -> DataFrame:
    """Write parsed XML articles as JSON-lines files; returns (id, line)."""
    lines = articles.select("id", article_json(single_quotes=single_quotes).alias("line"))
    lines.select(F.col("line").alias("value")).write.mode("overwrite").text(path)
    return lines


# Reference SQL (DuckDB): feed lines that are not exactly one JSON object.
# (DuckDB also accepts NaN and Infinity, which the strict reader rejects.)
QUARANTINE_BAD_JSON_SQL = """
SELECT received_at, file_name, line_no, line
FROM feed_lines
WHERE NOT (CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END)
"""
