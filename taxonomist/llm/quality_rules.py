"""Text-quality figures and a likelihood-ratio filter for whole documents.

The filter compares two multinomial models over hashed word n-grams (one and
two words): one of a trusted target set, one of the raw corpus. A document's
score is its summed log-likelihood ratio per n-gram; a fixed threshold decides
on every document. Counts cover all documents; the models have a fixed number
of buckets, whatever the size of the corpus.

Defined results: a null text has no words. A document without words scores 0.
Repeated rows are judged alike. With no trusted document every score is 0, so
only the base rules decide. Repeated windows are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonomist.functions.lookup import json_literal
from taxonomist.llm.text import SPACE_CHARS, whole_text, without, words

BUCKETS = 1 << 15
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MAX_TRUSTED = 20_000
PSEUDO_COUNT = 30.0  # expected occurrences added to both models: rare n-grams weigh little


def base_figures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with word and symbol counts, repeated lines and words in repeated windows.

    Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, and the
    working columns ``_hashes`` (one per word) and ``_grams`` (n-gram buckets).
    """
    text = F.col("_text")
    d = docs.withColumn("_text", whole_text(text_col))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(without(line, SPACE_CHARS)) > 0)
    d = d.withColumns({
        "_hashes": F.transform(words(text), lambda w: F.xxhash64(w)),
        "_lines": F.when(F.contains(text, F.lit("\n")), lines).otherwise(F.array().cast("array<string>")),
        "word_chars": F.length(without(text, SPACE_CHARS)).cast("long"),
        "n_symbols": (F.length(text) - F.length(without(text, SYMBOLS))).cast("long"),
    }).drop("_text")
    at = lambda i: F.get("_hashes", i)
    n = F.size("_hashes")
    upto = lambda last: F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    bucket = lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int")
    d = d.withColumns({
        "n_words": n.cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.transform(upto(n - WINDOW), lambda i: F.xxhash64(*[at(i + k) for k in range(WINDOW)])),
        "_grams": F.concat(F.transform("_hashes", bucket),
                           F.transform(upto(n - 2), lambda i: bucket(F.xxhash64(at(i), at(i + 1))))),
    }).drop("_lines")
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    d = d.withColumn("_ordered", F.when(repeats, ordered)).drop("_windows")
    same = lambda x, i: F.coalesce(F.get("_ordered", i)["h"] == x["h"], F.lit(False))
    starts = F.array_sort(F.transform(
        F.filter("_ordered", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["i"]))
    covered = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + s + WINDOW - F.greatest(a["end"], s)).alias("n"), (s + WINDOW).alias("end")),
        lambda a: a["n"])
    return d.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_ordered")


def trusted_ids(labels: DataFrame, id_col: str = "doc_id", limit: int = MAX_TRUSTED) -> DataFrame:
    """At most ``limit`` ids of documents labelled good and not toxic, chosen by a hash of the id."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0").select(F.col(id_col).alias("_trusted")).distinct()
    return good.orderBy(F.xxhash64("_trusted"), "_trusted").limit(limit)


def fit_ratio(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[float]:
    """Per bucket, the log ratio of its share in the trusted set to its share in the corpus."""
    hashes = F.transform(words(whole_text(text_col)), lambda w: F.xxhash64(w))
    rows = (docs.select(F.col(id_col).alias("_id"), hashes.alias("h"))
            .join(F.broadcast(trusted), F.col("_id") == F.col("_trusted"), "left")
            .select(F.col("_trusted").isNotNull().cast("long").alias("good"), "h"))
    single = F.transform("h", lambda x: F.pmod(x, F.lit(BUCKETS)).cast("int"))
    double = F.transform(F.when(F.size("h") > 1, F.sequence(F.lit(0), F.size("h") - 2)),
                         lambda i: F.pmod(F.xxhash64(F.get("h", i), F.get("h", i + 1)), F.lit(BUCKETS)).cast("int"))
    counts = (rows.select("good", F.explode(F.concat(single, F.coalesce(double, F.array().cast("array<int>")))).alias("b"))
              .groupBy("b").agg(F.count("*").alias("n"), F.sum("good").alias("good")))
    found = {r["b"]: (r["n"], r["good"]) for r in counts.collect()}  # at most BUCKETS rows
    share = sum(good for _, good in found.values()) / max(1, sum(n for n, _ in found.values()))
    ratios = [0.0] * BUCKETS
    for b, (n, good) in found.items():
        if share:
            ratios[b] = round(math.log((good + PSEUDO_COUNT) / (n * share + PSEUDO_COUNT)), 4)
    return ratios


def judge(docs: DataFrame, ratios: list[float], threshold: float, text_col: str = "text") -> DataFrame:
    """``docs`` with its figures, ``base_failed``, ``log_ratio`` and ``kept``.

    Store the result before filtering on these columns: Spark would copy the
    figures into the filter, where array steps run again for every element.
    """
    weights = json_literal(ratios, "array<double>")
    d = base_figures(docs, text_col)
    summed = F.aggregate("_grams", F.lit(0.0), lambda a, b: a + F.get(weights, b))
    d = d.withColumn("log_ratio", F.when(F.size("_grams") > 0, summed / F.size("_grams")).otherwise(0.0))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (d.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("log_ratio") >= threshold))
            .drop("_hashes", "_grams"))
