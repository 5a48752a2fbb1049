"""The operators of this subpackage applied to whole tables.

Every function takes (spark, folder of Parquet tables) and returns one table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonomist.llm import (
    chat_format, exact_dedup, html_extract, mixing, near_dedup, packing, quality_rules, target_sampling, token_output, url_filter,
    weak_quality,
)
from taxonomist.llm.collocations import collocations
from taxonomist.llm.personal_data import KINDS, learn_field, personal_data
from taxonomist.session import work_dir
from taxonomist.sources.tables import read_table

#: Address rules of the crawl: the longest rule that fits decides.
URL_RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
             ("net/es/", "block"), ("net/fr/", "block")]
MIN_LOG_RATIO = -0.06


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal documents: which row stays, and how many rows share its text."""
    found = exact_dedup.group_copies(read_table(spark, sf_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def judged_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality figures of every document, and whether it resembles the trusted ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    trusted = quality_rules.trusted_ids(read_table(spark, sf_dir, "labels"))
    ratios = quality_rules.fit_ratio(docs, trusted)
    return quality_rules.judge(docs, ratios, MIN_LOG_RATIO).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "log_ratio")


def judged_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page's address with its verdict, by rule or by path template."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select(
        "page.page_id", "host", "path", "rule", "verdict", "template", "purity")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training, with digests of what the output reads back as."""
    made = chat_format.format_conversations(conversations)
    turns = chat_format.read_turns(F.col("formatted"))
    made = made.select("conv_id", "valid", "segments", "formatted", turns.alias("turns"))
    flat = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = chat_format.learned_text(F.col("segments"))
    return made.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(flat, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"), "valid")


def token_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents written as packed token ids and read back: each one's span and checksum."""
    path = work_dir(spark, "token-segments")
    token_output.write_tokens(read_table(spark, sf_dir, "documents"), path, end_id=0, special_as_text=False)
    return token_output.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents packed into windows of 2048 tokens: one row per piece."""
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"), end_id=1, window=2048, special_as_text=False)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: 85 % of common three-word shingles link two of them."""
    found = near_dedup.near_duplicates(read_table(spark, sf_dir, "documents"), width=3, percent=85)
    return found.withColumnRenamed("id", "doc_id")


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mixture with set source shares takes from every document."""
    mixed = mixing.mix_documents(read_table(spark, sf_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mixed.select(F.col("id").alias("doc_id"), "size", "source_size", "target",
                        (F.col("copies") * F.col("size") + F.col("extra")).alias("taken"))


def weakly_labelled_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality score from a classifier trained on weak labels, and whether it is kept."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scorer = weak_quality.fit_scorer(docs, read_table(spark, sf_dir, "labels"))
    score = weak_quality.quality_score(scorer, F.col("text"))
    return docs.select("doc_id", score.alias("score")).withColumn("kept", F.col("score") >= 0.5)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = html_extract.extract_text(read_table(spark, sf_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def common_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language that stand together far more often than their parts would by chance."""
    return collocations(read_table(spark, sf_dir, "documents"), min_count=100, longest=5, top=2000)


def private_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the pattern matches, and all spans."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("matched", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return personal_data(docs, learn_field(docs)).select(
        F.col("id").alias("doc_id"), *[count(kind) for kind in KINDS],
        F.sha2(listed("matched"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def benchmark_like_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts, with every document's weight and score."""
    drawn = target_sampling.sample_like(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"),
                                        percent=10, seed=2024, min_words=20, longest=1, buckets=10_000)
    return drawn.select(F.col("id").alias("doc_id"), "n_features", "weight", "score", "rank")
