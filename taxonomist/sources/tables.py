"""Named Parquet tables in one folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxonomist.session import is_dir

ARTICLE_SCHEMA = ("id string, title string, content string, "
                  "ccnc_cat string, ccnc_label string")

FEED_SCHEMA = ("received_at timestamp, file_name string, line_no bigint, line string")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_articles(spark: SparkSession, folder: str, name: str = "articles") -> DataFrame:
    """The labelled corpus with its fixed five-field schema, never inferred."""
    return spark.read.schema(ARTICLE_SCHEMA).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """A streaming read of the table's files: new files are new input."""
    path = table_path(folder, name)
    if is_dir(spark, path):
        return spark.readStream.schema(schema).parquet(path)
    return (spark.readStream.schema(schema)
            .option("pathGlobFilter", f"{name}.parquet")
            .parquet(folder.rstrip("/")))


def stream_folder(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """A streaming read of every Parquet file that lands in ``folder``."""
    return spark.readStream.schema(schema).parquet(folder)
