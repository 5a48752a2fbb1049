"""Scoring and hierarchical, multi-label classification.

A document receives every leaf accepted by its own model *and* by its
parent's model; several parents may fire, a parent alone yields nothing and
a missing model rejects. The model table (one row per taxonomy node) reaches
the tasks as a constant, read in place by the higher-order functions, so
classification is a per-row expression: no shuffle, no Python and no per-row
copy of the weights. A model table above the size of one constant is applied
in groups, storing the rows between them, so no task ever holds all models.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxonomist.functions.lookup import MAX_CONSTANT_VALUES, constant_groups
from taxonomist.functions.text import is_dotted, parent_code
from taxonomist.operators.svm import sparse_margin
from taxonomist.operators.vectors import doc_join
from taxonomist.session import materialize

MODEL_STRUCT = "node:string,parent:string,weights:array<double>,intercept:double"


def _accepts(m: Column, indices: Column) -> Column:
    margin = sparse_margin(indices, m["weights"]) + m["intercept"]
    return F.round(margin, 9) > 0


def accepted_models(indices: Column, models: Column) -> Column:
    """(node, parent) of every model accepting the document; each margin computed once."""
    idx = F.coalesce(indices, F.array().cast("array<int>"))
    return F.transform(F.filter(models, lambda m: _accepts(m, idx)),
                       lambda m: F.struct(m["node"].alias("node"), m["parent"].alias("parent")))


def gate_leaves(accepted: Column) -> Column:
    """Sorted leaves whose parent model is also among the accepted models."""
    parents = F.transform(F.filter(accepted, lambda a: a["parent"].isNull()), lambda a: a["node"])
    kids = F.filter(accepted, lambda a: a["parent"].isNotNull()
                    & F.array_contains(parents, a["parent"]))
    return F.array_sort(F.transform(kids, lambda a: a["node"]))


def with_accepted(df: DataFrame, indices: str, models: DataFrame, out: str = "_accepted",
                  max_values: int = MAX_CONSTANT_VALUES) -> DataFrame:
    """Adds ``out``: (node, parent) of every model that accepts the row. ``max_values`` bounds the weights in a task."""
    staged = df
    for i, group in enumerate(constant_groups(models, MODEL_STRUCT, max_values)):
        accepted = accepted_models(F.col(indices), group)
        if i == 0:
            staged = staged.withColumn(out, accepted)
        else:
            staged = materialize(staged).withColumn(out, F.concat(out, accepted))
    return staged


def predict(df: DataFrame, indices: str, models: DataFrame, out: str = "predicted",
            max_values: int = MAX_CONSTANT_VALUES) -> DataFrame:
    """Adds ``out``: the hierarchically gated leaves of each row.

    Margins are evaluated in one projection and gated in the next, so no
    margin is computed twice.
    """
    staged = with_accepted(df, indices, models, max_values=max_values)
    return staged.withColumn(out, gate_leaves(F.col("_accepted"))).drop("_accepted")


def score_documents(vectors: DataFrame, models: DataFrame) -> DataFrame:
    """Margin and accept decision of every model for every vectorised document."""
    def scored(m):
        margin = sparse_margin(F.col("indices"), m["weights"]) + m["intercept"]
        return F.struct(m["node"].alias("node"), margin.alias("margin"))

    ex = reduce(DataFrame.unionByName, [
        vectors.select("id", "category", F.explode(F.transform(group, scored)).alias("s"))
        for group in constant_groups(models, MODEL_STRUCT)])
    return ex.select("id", "category", "s.node", "s.margin",
                     (F.round(F.col("s.margin"), 9) > 0).alias("accepted"))


def classify_documents(docs: DataFrame, vectors: DataFrame, models: DataFrame) -> DataFrame:
    """One row per document: id, category and its predicted leaves."""
    joined = doc_join(docs.select("id", "category"), vectors.select("id", "category", "indices"))
    return predict(joined, "indices", models).select("id", "category", "predicted")


def evaluate(predictions: DataFrame) -> DataFrame:
    """Per-leaf tp, fp, fn, precision, recall and F1 over labelled rows."""
    rows = predictions.where(F.col("category").isNotNull())
    predicted = rows.select(F.explode("predicted").alias("leaf"), "category").select(
        "leaf", (F.col("leaf") == F.col("category")).cast("long").alias("tp"),
        (F.col("leaf") != F.col("category")).cast("long").alias("fp"), F.lit(0).cast("long").alias("fn"))
    truth = rows.select(
        F.col("category").alias("leaf"), F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("fp"),
        (~F.array_contains("predicted", F.col("category"))).cast("long").alias("fn"))
    agg = (predicted.unionByName(truth).groupBy("leaf")
           .agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn")))

    def ratio(num: Column, den: Column) -> Column:
        return F.when(den > 0, num.cast("double") / den.cast("double"))

    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return agg.select("leaf", "tp", "fp", "fn", ratio(tp, tp + fp).alias("precision"),
                      ratio(tp, tp + fn).alias("recall"), ratio(2 * tp, 2 * tp + fp + fn).alias("f1"))


def missed_labels(rows: DataFrame) -> DataFrame:
    """Per true leaf, where its rows lose it.

    ``rows`` has category, indices and ``_accepted`` (see ``with_accepted``).
    Each row counts in the first group that fits: no vocabulary word, rejected
    by the parent's model, rejected by the leaf's own model, found.
    """
    accepts = lambda node, parent: F.exists("_accepted", lambda m: (m["node"] == node) & F.equal_null(m["parent"], parent))
    parent = parent_code(F.col("category"))
    group = (F.when(F.size("indices") == 0, "n_no_vocabulary")
             .when(~accepts(parent, F.lit(None)), "n_parent_rejected")
             .when(~accepts(F.col("category"), parent), "n_leaf_rejected")
             .otherwise("n_found"))
    found = rows.where(F.col("category").isNotNull()).select(F.col("category").alias("leaf"), group.alias("group"))
    count = lambda name: F.count_if(F.col("group") == name).alias(name)
    return found.groupBy("leaf").agg(F.count(F.lit(1)).alias("n_articles"), *[
        count(name) for name in ("n_no_vocabulary", "n_parent_rejected", "n_leaf_rejected", "n_found")])


def accuracy_by_day(rows: DataFrame) -> DataFrame:
    """Per day, how many articles reach the models and how many labelled ones get their label.

    ``rows`` has day, category, indices (vocabulary words) and predicted; further predicted leaves do no harm.
    """
    labelled = is_dotted(F.col("category"))
    count = lambda condition, name: F.count_if(condition).alias(name)
    days = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_articles"), count(F.size("indices") == 0, "n_no_vocabulary"),
        count(F.size("predicted") > 0, "n_predicted"), count(labelled, "n_labelled"),
        count(labelled & F.array_contains("predicted", F.col("category")), "n_correct"))
    return days.withColumn("recall", F.when(F.col("n_labelled") > 0, F.col("n_correct") / F.col("n_labelled")))


def compare_evaluations(old: DataFrame, new: DataFrame) -> DataFrame:
    """Two results of ``evaluate`` side by side: per leaf the counts and F1 of both, counts 0 where a leaf is absent."""
    figures = lambda df, name: df.select("leaf", *[F.col(c).alias(f"{name}_{c}") for c in ("tp", "fp", "fn", "f1")])
    both = figures(old, "old").join(figures(new, "new"), "leaf", "full")
    counts = [F.coalesce(f"{name}_{c}", F.lit(0)).alias(f"{name}_{c}") for name in ("old", "new") for c in ("tp", "fp", "fn")]
    return both.select("leaf", *counts, "old_f1", "new_f1")
