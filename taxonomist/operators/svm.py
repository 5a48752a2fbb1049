"""Linear SVMs by full-batch subgradient descent, all models trained together.

The fit rule (hinge loss, L2 penalty 0.01, step 1/sqrt(t), no intercept, zero
start), for labels y in {-1, +1} and the n rows of one model::

    g  = sum of y*x over rows with y*(w.x) < 1     (margin rounded to 9 places)
    w' = (1 - 0.01*eta)*w + eta*g/n,  eta = 1/sqrt(t),  t = 1..iterations
    stop after t >= 2 when |w' - w| < 0.001 * max(|w'|, 1), keeping w'

Every iteration is one distributed pass over the examples for *all* models
still running: the current weights are broadcast, each task adds up one
gradient per model over its examples, and only the sums of those reach the
driver for the update. Models whose weights together
exceed the size of one constant are trained in groups, one after another, so
neither the driver nor a task holds more than one group.
With 0/1 features the gradient sums are integers, so the result does not
depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from taxonomist.functions.lookup import MAX_CONSTANT_VALUES, json_literal
from taxonomist.session import materialize, ship_package

ITERATIONS = 10
STEP = 1.0
REG = 0.01
TOLERANCE = 0.001
#: The first margin that is 1 when rounded to 9 places.
FULL_MARGIN = 0.9999999995
#: Examples whose margins a task computes at once.
SLICE_ROWS = 1_000
MODEL_SCHEMA = "node string, parent string, n bigint, weights array<double>, intercept double"
DENSE_SCHEMA = "label int, n bigint, weights array<double>, intercept double"


def _update(w: np.ndarray, g: np.ndarray, n: int, t: int) -> np.ndarray:
    eta = STEP / math.sqrt(t)
    return (1.0 - REG * eta) * w + eta * g / n


def _converged(w_new: np.ndarray, w_old: np.ndarray) -> bool:
    return float(np.linalg.norm(w_new - w_old)) < TOLERANCE * max(float(np.linalg.norm(w_new)), 1.0)


def _groups(models: DataFrame, dim: int, max_values: int) -> Iterator[list[Row]]:
    """The rows of ``models`` in groups whose weights fit into one constant."""
    rows = models.toLocalIterator(prefetchPartitions=True)
    while group := list(islice(rows, max(1, max_values // max(dim, 1)))):
        yield group


def _trained_table(data: DataFrame, groups: Iterator[list[tuple]], schema: str) -> DataFrame:
    """The trained groups as one table; several groups are stored as they finish."""
    spark = data.sparkSession
    tables: list[DataFrame] = []
    for rows in groups:
        if len(tables) == 1:
            tables[0] = materialize(tables[0])
        table = spark.createDataFrame(rows, schema)
        tables.append(materialize(table) if tables else table)
    data.unpersist()
    return reduce(DataFrame.unionByName, tables) if tables else spark.createDataFrame([], schema)


def sparse_margin(indices: Column, weights: Column) -> Column:
    """Sum of the weights at the document's feature indices (0/1 features)."""
    return F.aggregate(indices, F.lit(0.0),
                       lambda s, i: s + F.coalesce(F.get(weights, i), F.lit(0.0)))


def hinge_active(y: Column, margin: Column) -> Column:
    return y * F.round(margin, 9) < 1


def train_hierarchy(vectors: DataFrame, taxonomy: DataFrame, dim: int, iterations: int = ITERATIONS,
                    max_values: int = MAX_CONSTANT_VALUES) -> DataFrame:
    """One model per parent (all documents) and per leaf (its parent's documents).

    ``vectors``: id, category, parent, indices (0/1 features, length ``dim``).
    Returns node, parent (null for parents), n, weights, intercept.
    """
    data = materialize(vectors.groupBy("category", "parent", "indices")
                       .agg(F.count(F.lit(1)).alias("copies"))).persist()
    total = data.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    under = data.groupBy("parent").agg(F.sum("copies").alias("n"))
    parents = taxonomy.select(F.col("parent").alias("node"), F.lit(None).cast("string").alias("parent"),
                              F.lit(total).cast("long").alias("n"))
    leaves = (taxonomy.select("parent", F.explode("children").alias("node")).join(under, "parent", "left")
              .select("node", "parent", F.coalesce("n", F.lit(0)).cast("long").alias("n")))
    nodes = parents.unionByName(leaves).orderBy("node")
    examples = data.where(F.size("indices") > 0)  # the others never change a gradient
    return _trained_table(data, (_train_nodes(examples, group, dim, iterations)
                                 for group in _groups(nodes, dim, max_values)), MODEL_SCHEMA)


def _add_gradients(rows: pa.RecordBatch, models: list[tuple], sums: dict[str, np.ndarray]) -> None:
    """Adds what the examples in ``rows`` contribute to the gradient of each model (node, parent, weights)."""
    lists = rows["indices"]
    idx = lists.flatten().to_numpy(zero_copy_only=False)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    copies = rows["copies"].to_numpy(zero_copy_only=False)
    category, parent = (np.array(rows[c].to_pylist(), dtype=object) for c in ("category", "parent"))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    within = {None: (idx, owner, sizes, copies, parent)}
    for p in {p for p in parent if p is not None}:
        mine = parent == p
        n, entries = np.count_nonzero(mine), mine[owner]
        within[p] = (idx[entries], np.repeat(np.arange(n), sizes[mine]), sizes[mine], copies[mine], category[mine])
    for node, under, weights in models:
        if under in within:
            at, row, size, times, label = within[under]
            y = np.where(label == node, 1.0, -1.0)
            margin = np.bincount(row, weights[at], len(size))
            part = np.where(y * margin < FULL_MARGIN, y * times, 0.0)
            sums[node] += np.bincount(at, np.repeat(part, size), len(weights))


def _gradients(examples: DataFrame, models: list[tuple], dim: int) -> dict[str, np.ndarray]:
    """The summed gradient of each model (node, parent, weights) that has examples."""
    shared = examples.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {node: np.zeros(dim) for node, _, _ in shared.value}
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                _add_gradients(batch.slice(start, SLICE_ROWS), shared.value, sums)
        for node, g in sums.items():
            if g.any():
                yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([g], pa.list_(pa.float64()))], ["node", "g"])

    parts = examples.select("category", "parent", "indices", "copies").mapInArrow(run, "node string, g array<double>")
    rows = parts.groupBy("node").agg(Summarizer.sum(array_to_vector("g")).alias("g")).collect()
    shared.destroy()
    return {r.node: r.g.toArray() for r in rows}


def _train_nodes(examples: DataFrame, nodes: list[Row], dim: int, iterations: int) -> list[tuple]:
    """(node, parent, n, weights, intercept) of each node, trained on equal examples counted once."""
    ship_package(examples.sparkSession)
    weights = {m.node: np.zeros(dim) for m in nodes}
    active = {m.node for m in nodes if m.n > 0}
    for t in range(1, iterations + 1):
        if not active:
            break
        g = _gradients(examples, [(m.node, m.parent, weights[m.node]) for m in nodes if m.node in active], dim)
        for m in nodes:
            if m.node in active:
                new = _update(weights[m.node], g.get(m.node, np.zeros(dim)), m.n, t)
                if t >= 2 and _converged(new, weights[m.node]):
                    active.discard(m.node)
                weights[m.node] = new
    return [(m.node, m.parent, m.n, weights[m.node].tolist(), 0.0) for m in nodes]


def train_dense_one_vs_rest(rows: DataFrame, features: str, label: str, iterations: int = ITERATIONS,
                            max_values: int = MAX_CONSTANT_VALUES) -> DataFrame:
    """One model per distinct non-null label on dense vectors (y = +1 for that label).

    Null elements count 0 and shorter vectors are zero-padded to the longest.
    Returns label, n, weights, intercept.
    """
    base = rows.where(F.col(features).isNotNull())
    dim = base.agg(F.max(F.size(features))).first()[0] or 0
    x = F.transform(F.sequence(F.lit(0), F.lit(max(dim - 1, 0))),
                    lambda i: F.coalesce(F.get(F.col(features), i).cast("double"), F.lit(0.0)))
    data = materialize(base.select(x.alias("x"), F.col(label).alias("label"))).persist()
    n = data.count()
    labels = data.select("label").where(F.col("label").isNotNull()).distinct().orderBy("label")
    return _trained_table(data, (_train_labels(data, [r.label for r in group], n, dim, iterations)
                                 for group in _groups(labels, dim, max_values)), DENSE_SCHEMA)


def _train_labels(data: DataFrame, labels: list[int], n: int, dim: int, iterations: int) -> list[tuple]:
    """(label, n, weights, intercept) of each label over all rows of ``data``."""
    weights = {c: np.zeros(dim) for c in labels}
    active = set(labels) if dim > 0 else set()
    for t in range(1, iterations + 1):
        if not active:
            break
        models = json_literal([{"c": int(c), "w": [float(v) for v in weights[c]]}
                               for c in sorted(active)], "array<struct<c:int,w:array<double>>>")

        def example(m):
            y = F.when(F.coalesce(F.col("label") == m["c"], F.lit(False)), 1.0).otherwise(-1.0)
            margin = F.aggregate(F.zip_with(m["w"], F.col("x"), lambda a, b: a * b),
                                 F.lit(0.0), lambda s, v: s + v)
            return F.struct(m["c"].alias("c"), y.alias("y"), margin.alias("margin"))

        ex = data.select("x", F.explode(F.transform(models, example)).alias("e"))
        ex = ex.select("x", "e.c", "e.y", "e.margin")
        grads = (ex.where(hinge_active(F.col("y"), F.col("margin")))
                 .select("c", array_to_vector(F.transform("x", lambda v: v * F.col("y"))).alias("v"))
                 .groupBy("c").agg(Summarizer.sum(F.col("v")).alias("g"))
                 .collect())
        g = {c: np.zeros(dim) for c in active}
        for row in grads:
            g[row["c"]] = row["g"].toArray()
        for c in sorted(active):
            new = _update(weights[c], g[c], n, t)
            done = t >= 2 and _converged(new, weights[c])
            weights[c] = new
            if done:
                active.discard(c)
    return [(int(c), int(n), weights[c].tolist(), 0.0) for c in labels]
