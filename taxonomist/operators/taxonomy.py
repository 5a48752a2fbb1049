"""The two-level taxonomy and the one-versus-rest training examples.

Codes are compared by whole segment: a document belongs to parent ``p`` when
the text before its first dot equals ``p``, so ``4`` never claims ``41.03``
and ``17.1`` never claims ``17.12``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonomist.functions.lookup import checked_broadcast, with_each
from taxonomist.functions.text import parent_code


def build_taxonomy(docs: DataFrame) -> DataFrame:
    """parent -> sorted distinct leaf codes, over validly labelled documents."""
    return (docs.where(F.col("valid")).groupBy("parent")
            .agg(F.array_sort(F.collect_set("category")).alias("children")))


def build_taxonomy_with_childless(docs: DataFrame) -> DataFrame:
    """As ``build_taxonomy`` plus bare-code parents with an empty child list."""
    tax = build_taxonomy(docs)
    bare = (docs.where(~F.col("valid") & F.col("parent").isNotNull() & (F.col("parent") != ""))
            .select("parent").distinct()
            .join(tax.select("parent"), "parent", "left_anti")
            .select("parent", F.array().cast("array<string>").alias("children")))
    return tax.unionByName(bare)


def leaves(taxonomy: DataFrame) -> DataFrame:
    """(parent, node) for every leaf."""
    return taxonomy.select("parent", F.explode("children").alias("node"))


def filter_subtree(vectors: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """(node, id, category) for documents under each parent node."""
    parents = checked_broadcast(taxonomy.select(F.col("parent").alias("node")))
    return (vectors.join(parents, vectors["parent"] == parents["node"])
            .select("node", "id", "category"))


def parent_examples(vectors: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Every (parent node, document): label 1 when the document is under it."""
    ex = with_each(vectors, taxonomy.select(F.col("parent").alias("node")), "node:string")
    label = F.coalesce((F.col("parent") == F.col("node")), F.lit(False)).cast("int")
    return ex.select("node", "id", "category", label.alias("label"), F.lit(1).alias("level"))


def child_examples(vectors: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """For each leaf, the documents under its parent: label 1 for the leaf itself."""
    leaf = checked_broadcast(leaves(taxonomy).withColumnRenamed("parent", "leaf_parent"))
    ex = vectors.join(leaf, vectors["parent"] == leaf["leaf_parent"])
    label = F.coalesce((F.col("category") == F.col("node")), F.lit(False)).cast("int")
    return ex.select("node", "id", "category", label.alias("label"), F.lit(2).alias("level"))


def one_vs_rest_labels(vectors: DataFrame, taxonomy: DataFrame) -> DataFrame:
    return (parent_examples(vectors, taxonomy).unionByName(child_examples(vectors, taxonomy))
            .select("node", "id", "category", "label"))


def training_example_counts(vectors: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """n, positives and negatives per model, without listing the examples.

    Parents see every vectorised document; leaves see the documents under their
    parent. Counts come from per-parent and per-leaf document counts.
    """
    by_parent = vectors.groupBy("parent").agg(F.count(F.lit(1)).alias("n_under"))
    by_leaf = vectors.groupBy("category").agg(F.count(F.lit(1)).alias("n_leaf"))
    total = vectors.agg(F.count(F.lit(1))).scalar()
    parents = (taxonomy.select(F.col("parent").alias("node"))
               .join(by_parent.withColumnRenamed("parent", "node"), "node", "left")
               .select("node", F.lit(1).alias("level"), total.alias("n"),
                       F.coalesce("n_under", F.lit(0)).alias("n_pos")))
    kids = (leaves(taxonomy)
            .join(by_parent, "parent", "left")
            .join(by_leaf.withColumnRenamed("category", "node"), "node", "left")
            .select("node", F.lit(2).alias("level"), F.coalesce("n_under", F.lit(0)).alias("n"),
                    F.coalesce("n_leaf", F.lit(0)).alias("n_pos")))
    both = parents.unionByName(kids)
    return both.select("node", F.col("level").cast("int"), F.col("n").cast("long"),
                       F.col("n_pos").cast("long"),
                       (F.col("n") - F.col("n_pos")).cast("long").alias("n_neg"))


def codes_without_model(uses: dict[str, DataFrame], taxonomy: DataFrame,
                        example_counts: DataFrame) -> DataFrame:
    """Category codes in use that no trained leaf model covers.

    ``uses`` maps the name of a count column to a table with one ``code`` per
    row. A leaf is covered when its model has training examples.
    """
    seen = [codes.select("code", F.lit(name).alias("use")) for name, codes in uses.items()]
    counts = (reduce(DataFrame.unionByName, seen).where(F.col("code").isNotNull()).groupBy("code")
              .agg(*[F.count_if(F.col("use") == name).alias(name) for name in uses]))
    covered = (leaves(taxonomy).join(example_counts.where((F.col("level") == 2) & (F.col("n") > 0)), "node")
               .select(F.col("node").alias("code")))
    parents = taxonomy.select("parent", F.lit(True).alias("known"))
    left = counts.join(covered, "code", "left_anti").withColumn("parent", parent_code(F.col("code")))
    return left.join(parents, "parent", "left").select(
        "code", F.coalesce("known", F.lit(False)).alias("parent_known"), *uses)


def taxonomy_from_class_codes(classes: DataFrame) -> DataFrame:
    """The taxonomy rebuilt from stored class codes: leaves grouped by parent."""
    leaf = classes.where(F.col("node").contains("."))
    return (leaf.groupBy(F.substring_index("node", ".", 1).alias("parent"))
            .agg(F.array_sort(F.collect_set("node")).alias("children")))
