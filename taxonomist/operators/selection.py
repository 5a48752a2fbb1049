"""Supervised feature selection by smoothed pointwise mutual information.

For a word w and a class c, with N documents, ``df`` documents containing w,
``n_c`` documents in c and ``a`` documents of c containing w::

    ratio(w, c) = (a*N + 1) / (df*n_c + 1)        pmi = ln(ratio)

A word's score is its best ratio over all classes. Pairs with ``a = 0`` only
matter through the smallest class (their ratio is ``1/(df*n_c + 1)``), so
the best ratio is taken over the pairs with ``a > 0`` plus that one term,
and the word-by-class grid is never built for selection. Ratios are ordered
exactly (see ``functions.ratio``); ties break by word in code-point order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxonomist.functions.lookup import checked_broadcast, json_literal, with_each
from taxonomist.functions.ratio import (log_ratio, pmi_denominator,
                                        pmi_numerator, ratio_sort, with_ratio)
from taxonomist.functions.text import parent_code
from taxonomist.operators.terms import MIN_DF, idf_integer
from taxonomist.session import materialize

TOP_N = 500


def candidate_words(word_counts: DataFrame, min_df: int = MIN_DF) -> DataFrame:
    """(word, df) for words in at least ``min_df`` documents, from a(word, category)."""
    return (word_counts.groupBy("word").agg(F.sum("a").cast("long").alias("df"))
            .where(F.col("df") >= min_df))


def class_grid(candidates: DataFrame, classes: DataFrame, counts: DataFrame) -> DataFrame:
    """Every candidate word against every class, with a (zeros included).

    ``counts`` holds a(word, node) for the non-zero pairs only.
    """
    sizes = classes.select("node", F.col("n_docs").alias("n_c"))
    grid = with_each(candidates.select("word", "df"), sizes, "node:string,n_c:bigint")
    return (grid.join(counts, ["word", "node"], "left")
            .select("word", "node", F.coalesce("a", F.lit(0)).cast("long").alias("a"),
                    "df", "n_c"))


def exact_class_counts(word_counts: DataFrame) -> DataFrame:
    return word_counts.select("word", F.col("category").alias("node"), "a")


def ancestor_class_counts(word_counts: DataFrame) -> DataFrame:
    """a(word, node) where a document counts for its code and for its parent."""
    nodes = F.array_distinct(F.array(F.col("category"), parent_code(F.col("category"))))
    return (word_counts.select("word", F.explode(nodes).alias("node"), "a")
            .where(F.col("node").isNotNull())
            .groupBy("word", "node").agg(F.sum("a").alias("a")))


def term_class_counts(word_counts: DataFrame, classes: DataFrame,
                      min_df: int = MIN_DF) -> DataFrame:
    """Full grid of candidate words and classes with exact-code counts."""
    return class_grid(candidate_words(word_counts, min_df), classes,
                      exact_class_counts(word_counts))


def term_ancestor_counts(word_counts: DataFrame, classes: DataFrame,
                         min_df: int = MIN_DF) -> DataFrame:
    """Full grid where a document also counts for its parent class."""
    return class_grid(candidate_words(word_counts, min_df), classes,
                      ancestor_class_counts(word_counts))


def with_pmi(grid: DataFrame, n_docs: Column) -> DataFrame:
    """Adds the exact numerator ``_p``, denominator ``_q`` and ``pmi`` = ln(_p/_q)."""
    scored = (grid.withColumn("_p", pmi_numerator(F.col("a"), n_docs))
              .withColumn("_q", pmi_denominator(F.col("df"), F.col("n_c"))))
    return scored.withColumn("pmi", log_ratio(F.col("_p"), F.col("_q")))


def term_class_pmi(grid: DataFrame, n_docs: Column) -> DataFrame:
    return with_pmi(grid, n_docs).select("word", "node", "a", "pmi")


def term_ancestor_pmi(grid: DataFrame, n_docs: Column) -> DataFrame:
    """word, node, df, idf, score; ``_p`` and ``_q`` keep the exact ratio for ranking."""
    return (with_pmi(grid, n_docs)
            .select("word", "node", "df", idf_integer(n_docs, F.col("df")).alias("idf"),
                    F.col("pmi").alias("score"), "_p", "_q"))


# Doubles carry the ratio to within a few units of 2**-53; pairs within this
# relative distance of a maximum are re-ranked exactly.
NEAR = 1e-9


def double_ratio(p: Column, q: Column) -> Column:
    return p.cast("double") / q.cast("double")


def best_ratio(word_counts: DataFrame, classes: DataFrame, n_docs: Column,
               min_df: int = MIN_DF) -> DataFrame:
    """(word, df, ratio) with each candidate's best exact ratio over all classes.

    Pairs are first ranked by their double-precision ratio; only pairs within
    ``NEAR`` of their word's best double are compared exactly, which keeps
    decimal arithmetic off almost every row. A word with any class hit beats
    the zero-count term of the smallest class ((N+1)(df*n_min+1) >= df*n_c+1
    since N*n_min >= n_c), so that term only fills in for words with no hit.
    """
    candidates = candidate_words(word_counts, min_df)
    nodes = classes.select(F.col("node").alias("category"), F.col("n_docs").alias("n_c"))
    hits = word_counts.join(checked_broadcast(nodes), "category")
    p = pmi_numerator(F.col("a"), n_docs)
    q = pmi_denominator(F.col("df"), F.col("n_c"))
    pairs = hits.join(candidates, "word").withColumn("_r", double_ratio(p, q))
    best_double = F.max("_r").over(Window.partitionBy("word"))
    near = pairs.withColumn("_rmax", best_double).where(F.col("_r") >= F.col("_rmax") * (1 - NEAR))
    best_hit = (with_ratio(near, p, q, "hit").groupBy("word", "df")
                .agg(F.max("hit").alias("hit")))
    joined = candidates.join(best_hit, ["word", "df"], "left")
    n_min = classes.agg(F.min("n_docs")).scalar()
    scored = with_ratio(joined, F.lit(1), pmi_denominator(F.col("df"), n_min), "zero")
    return (scored.select("word", "df", F.coalesce("hit", "zero").alias("ratio"))
            .where(F.col("ratio.q").isNotNull()))


def term_max_pmi(best: DataFrame) -> DataFrame:
    return best.select("word", "df", log_ratio(F.col("ratio.p"), F.col("ratio.q")).alias("score"))


def _order(key: str = "ratio", *tie_breaks: str) -> list[Column]:
    return ratio_sort(key) + [F.col(c).asc() for c in tie_breaks]


def top_terms(best: DataFrame, k: int = TOP_N) -> DataFrame:
    """The k best words by exact ratio, then word; a bounded top-k."""
    return best.orderBy(*_order("ratio", "word")).limit(k)


def build_vocabulary(best: DataFrame, n_docs: Column, k: int = TOP_N) -> DataFrame:
    """idx, word, df, idf (integer rule) and score of the k selected words."""
    top = top_terms(best, k)
    rank = Window.orderBy(*_order("ratio", "word"))
    return top.select(
        (F.row_number().over(rank) - 1).cast("int").alias("idx"), "word", "df",
        idf_integer(n_docs, F.col("df")).alias("idf"),
        log_ratio(F.col("ratio.p"), F.col("ratio.q")).alias("score"))


def global_index(df: DataFrame, order: list[Column], name: str = "idx",
                 partitions: int | None = None) -> DataFrame:
    """A gap-free 0-based position in ``order`` over a table of any size.

    Rows are range-partitioned and sorted within partitions, the result is
    checkpointed so partition boundaries stay fixed, and each row's position
    is its partition's offset plus its place inside the partition. Only one
    count per partition reaches the driver.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = materialize(df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order))
    placed = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid"))
    sizes = dict(placed.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid in range(max(sizes, default=-1) + 1):
        offsets.append(running)
        running += sizes.get(pid, 0)
    if not offsets:
        return placed.drop("_pid", "_mid").withColumn(name, F.lit(None).cast("int"))
    offset = F.element_at(json_literal(offsets, "array<bigint>"), F.col("_pid") + 1)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return placed.withColumn(name, (offset + local)).drop("_pid", "_mid")


def assign_feature_index(best: DataFrame) -> DataFrame:
    """Every candidate word ranked by best ratio into a gap-free 0-based index."""
    ranked = global_index(best.select("word", "ratio"), _order("ratio", "word"))
    return ranked.select(F.col("idx").cast("int").alias("idx"), "word")


def top_term_class_pairs(word_counts: DataFrame, classes: DataFrame, n_docs: Column,
                         k: int = TOP_N, min_df: int = MIN_DF) -> DataFrame:
    """The k best (word, class) pairs by ancestor-counted ratio; a word may appear for several classes.

    Only pairs with a common document are scored, unless the k-th best of them
    is at most 1/2, the highest ratio of a pair without one. That takes fewer
    than k candidates found in classes, as each has a ratio of 1 or more with
    some class; then the whole grid is ranked. A top-k by the double ratio
    comes first; only pairs within ``NEAR`` of its last are compared exactly.
    """
    counts = ancestor_class_counts(word_counts)
    candidates = candidate_words(word_counts, min_df)
    sizes = classes.select("node", F.col("n_docs").alias("n_c"))
    r = double_ratio(F.col("_p"), F.col("_q"))

    def last_of_best(pairs: DataFrame) -> float:
        best = pairs.select(r.alias("r")).orderBy(F.desc("r")).limit(k)
        n, last = best.agg(F.count("r"), F.min("r")).first()
        return last if n == k else 0.0

    pairs = with_pmi(counts.join(checked_broadcast(sizes), "node").join(candidates, "word"), n_docs)
    last = last_of_best(pairs)
    if last * (1 - NEAR) <= 0.5:
        pairs = with_pmi(class_grid(candidates, classes, counts), n_docs)
        last = last_of_best(pairs)
    order = _order("ratio", "word", "node")
    near = pairs.where(r >= last * (1 - NEAR))
    top = with_ratio(near, F.col("_p"), F.col("_q")).orderBy(*order).limit(k)
    return top.select((F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("rank"),
                      "word", "node", "df", idf_integer(n_docs, F.col("df")).alias("idf"),
                      F.col("pmi").alias("score"))


def vocabulary_by_class(word_counts: DataFrame, classes: DataFrame, n_docs: Column,
                        k: int = 20, min_df: int = MIN_DF) -> DataFrame:
    """The k best candidate words of each class by exact ratio (a > 0), ties by word.

    ``row_number() <= k`` over a window per class is planned with a partial
    group limit before the shuffle, so a large class sends at most k rows per
    task.
    """
    candidates = candidate_words(word_counts, min_df)
    nodes = classes.select(F.col("node").alias("category"), F.col("n_docs").alias("n_c"))
    pairs = word_counts.join(checked_broadcast(nodes), "category").join(candidates, "word")
    p = pmi_numerator(F.col("a"), n_docs)
    q = pmi_denominator(F.col("df"), F.col("n_c"))
    scored = with_ratio(pairs.withColumnRenamed("category", "node"), p, q)
    rank = Window.partitionBy("node").orderBy(*_order("ratio", "word"))
    top = scored.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") <= k)
    return top.select("node", (F.col("rank") - 1).cast("int").alias("rank"), "word", "a", "df",
                      log_ratio(F.col("ratio.p"), F.col("ratio.q")).alias("score"))
