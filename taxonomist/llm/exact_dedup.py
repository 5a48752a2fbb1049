"""Exact de-duplication of documents as a stateful stream.

Texts are equal when they match after each run of white space becomes one
space. Every document arrives as a narrow row: the SHA-256 digest of that
text, its id, and a content locator (file and row index). A streaming
aggregation without expiry keeps one state row per digest in the RocksDB
state store: the smallest arrival and the number of arrivals. A document
whose digest is already held is a hit; locators lead back to the full texts of
such groups, which are compared. Documents whose digest matches although their
text differs are grouped again by their whole text, so a collision never
drops a document.

Defined results: a null text equals an empty one; among equal texts the
smallest id stays, null ids come last, and rows with the same id are told
apart by their locator, so exactly one row of each group stays. An empty
table gives an empty result. Other columns, whatever their names, are not read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taxonomist.llm.text import one_space, whole_text
from taxonomist.session import work_dir

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",  # for all partitions of an executor
    "spark.sql.streaming.stateStore.maintenanceInterval": "15s",  # states of an ended stream are unloaded then
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # no reserved space for each partition's log
}
LARGE_GROUP = 1000    # copies
MOST_LARGE = 100_000  # large groups sent to every task
PLACE = ("_located_file", "_located_row")
LOCATOR = "file string, row bigint"
ARRIVAL = f"digest string, no_id boolean, id bigint, {LOCATOR}"
GROUPS = "digest string, first struct<no_id boolean, id bigint, file string, row bigint>, size bigint"


def text_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def located(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns ``PLACE``; rows that come from no file are stored first."""
    if set(PLACE) <= set(docs.columns):
        return docs
    place = [F.col("_metadata.file_path").alias(PLACE[0]), F.col("_metadata.row_index").alias(PLACE[1])]
    try:
        return docs.select("*", *place)
    except AnalysisException:
        path = work_dir(docs.sparkSession, "located-documents")
        docs.write.parquet(path)
        return docs.sparkSession.read.parquet(path).select("*", *place)


def start_index(arrivals: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Feed a stream of arrivals into the digest index and write every changed group.

    A group only grows and its first arrival only gets smaller, so the index
    is the largest size and the smallest arrival written for each digest, also
    after a batch was written twice.
    """
    groups = arrivals.groupBy("digest").agg(
        F.min(F.struct("no_id", "id", "file", "row")).alias("first"), F.count("*").alias("size"))

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("append").parquet(out_dir)

    return (groups.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def _run_index(spark: SparkSession, arrivals_dir: str) -> DataFrame:
    out_dir, checkpoint = work_dir(spark, "digest-groups"), work_dir(spark, "digest-state")
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for k, v in STATE_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        stream = spark.readStream.schema(ARRIVAL).parquet(arrivals_dir)
        start_index(stream, out_dir, checkpoint).awaitTermination()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    no_groups = spark.range(0).select(F.from_json(F.lit("{}"), GROUPS).alias("g")).select("g.*")
    no_groups.write.mode("append").parquet(out_dir)  # an empty table still has its schema
    return (spark.read.schema(GROUPS).parquet(out_dir).groupBy("digest")
            .agg(F.min("first").alias("first"), F.max("size").alias("size")))


def _with_group(arrivals: DataFrame, groups: DataFrame, large: int = LARGE_GROUP) -> DataFrame:
    """Each arrival with its group. The copies of a large group are spread over tasks.

    At most ``MOST_LARGE`` groups can exceed the size bound, which grows with the number of arrivals, so these are broadcast.
    """
    bound = max(large, arrivals.count() // MOST_LARGE)
    copied = F.broadcast(groups.where(F.col("size") > bound))
    others = arrivals.join(copied, "digest", "left_anti")
    return arrivals.join(copied, "digest").unionByName(others.join(groups.where(F.col("size") <= bound), "digest"))


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest: Callable[[Column], Column] = text_digest) -> DataFrame:
    """One row per document: id, file, row, digest, keep_id, group_size, kept."""
    spark = docs.sparkSession
    texts = located(docs).select(F.col(id_col).cast("long").alias("id"), F.col(PLACE[0]).alias("file"),
                                 F.col(PLACE[1]).alias("row"), one_space(whole_text(text_col)).alias("text"))
    arrivals_dir = work_dir(spark, "digest-arrivals")
    (texts.select(digest(F.col("text")).alias("digest"), F.col("id").isNull().alias("no_id"), "id", "file", "row")
     .write.parquet(arrivals_dir))
    arrivals = spark.read.schema(ARRIVAL).parquet(arrivals_dir)
    groups = _run_index(spark, arrivals_dir)

    found_dir = work_dir(spark, "digest-decisions")
    _with_group(arrivals, groups).write.parquet(found_dir)
    found = spark.read.parquet(found_dir)

    # Hits only: a group's full texts are all the same when its least and greatest are.
    shared = found.where("size > 1").select("digest", "file", "row")
    differing = (texts.drop("id").join(shared, ["file", "row"]).groupBy("digest")
                 .agg(F.min("text").alias("least"), F.max("text").alias("greatest"))
                 .where("least != greatest").select("digest"))
    collided_dir = work_dir(spark, "digest-collisions")
    differing.write.parquet(collided_dir)
    collided = spark.read.schema("digest string").parquet(collided_dir)
    if not collided.isEmpty():
        found = _group_by_text(texts, found, collided)

    return found.select(
        "id", "file", "row", "digest", F.col("first.id").alias("keep_id"), F.col("size").alias("group_size"),
        ((F.col("first.file") == F.col("file")) & (F.col("first.row") == F.col("row"))).alias("kept"))


def _group_by_text(texts: DataFrame, found: DataFrame, collided: DataFrame) -> DataFrame:
    """Decisions with the documents of the given digests grouped by their whole text."""
    again = found.join(collided, "digest", "left_semi").select("digest", "no_id", "id", "file", "row")
    again = again.join(texts.select("file", "row", "text"), ["file", "row"])
    groups = again.groupBy("text").agg(
        F.min(F.struct("no_id", "id", "file", "row")).alias("first"), F.count("*").alias("size"))
    return found.join(collided, "digest", "left_anti").unionByName(again.join(groups, "text").drop("text"))


def keep_first_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row left of every group of equal texts, all columns unchanged."""
    placed = located(docs)
    dropped = group_copies(placed, id_col, text_col).where("not kept").select(
        F.col("file").alias(PLACE[0]), F.col("row").alias(PLACE[1]))
    return placed.join(dropped, list(PLACE), "left_anti").select(*[f"`{c}`" for c in docs.columns])
