"""A mixture of sources with set shares of words, by entropy balancing.

Among all document rates that meet every source's word target, the mix takes
the ones closest to rate 1 in relative entropy, weighted by document size. The
solution tilts documents exponentially by the dual coefficients of their
constraints. A document belongs to one source, so the Hessian is diagonal and
Newton's iterations run in parallel, one source per row. Rates become whole
copies; the fraction left is given to documents in hash order until the target
is reached, the last one of them in part.

Defined results: a null text has no words and nothing is taken from it. Null is
a source of its own, ranked last. Repeated rows and ids stay, each with its own
share. Documents without any word give targets of 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxonomist.llm.exact_dedup import PLACE, located
from taxonomist.llm.text import n_words, whole_text

NEWTON_STEPS = 60
BUCKETS = 4096


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """(source, source_size, target) for one row per source (source, source_size).

    Sources in code-point order weigh ``weights`` in turn and share ``share``
    times all words. No target exceeds ``most`` times its source; the excess is
    shared again by weight. That is the least of the bound and weight * level,
    where the level is the highest one found when sources fill up in order.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*[F.lit(float(w)) for w in weights])
    s = sizes.withColumn("w", F.get(table, F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))))
    s = s.withColumn("bound", most * F.col("source_size"))
    fills = Window.orderBy(F.col("bound") / F.col("w"), F.col("source").asc_nulls_last())
    earlier, later = fills.rowsBetween(Window.unboundedPreceding, -1), fills.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    left = share * F.sum("source_size").over(whole) - F.coalesce(F.sum("bound").over(earlier), F.lit(0.0))
    s = s.withColumn("level", left / F.sum("w").over(later))
    return s.select("source", "source_size",
                    F.least("bound", F.col("w") * F.max("level").over(whole)).alias("target"))


def balanced_rates(targets: DataFrame) -> DataFrame:
    """``targets`` with ``rate``: exp of the dual coefficient at which source_size * rate = target."""
    ratio = F.col("target") / F.col("source_size")
    # Newton's step on the dual source_size * exp(x) - target * x, upwards by 1 at most: a full one would overshoot.
    dual = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0),
                       lambda x, _: x + F.least(ratio * F.exp(-x) - 1, F.lit(1.0)))
    return targets.withColumn("rate", F.when(F.col("target") > 0, F.exp(dual)).otherwise(0.0))


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                  id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: id, source, size, source_size, target, copies (whole) and extra (words of one more).

    Columns named in ``carry`` are added unchanged.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       n_words(whole_text(text_col)).alias("size"), *carry)
    rows = rows.withColumn("order", F.xxhash64("id", "size")).withColumn("bucket", F.pmod("order", F.lit(BUCKETS)))
    # Buckets split large sources: sums over buckets first, then over the rows of each bucket.
    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    rates = balanced_rates(source_targets(
        buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, share, most))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("before", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)))
    copies = F.floor(F.col("rate") + 1e-9)
    plan = (buckets.join(rates, F.equal_null(buckets["source"], rates["source"])).drop(rates["source"])
            .withColumn("copies", copies)
            .withColumn("due", F.greatest(F.lit(0), F.round("target").cast("long") - F.col("copies") * F.col("source_size"))))
    keyed = plan.select(F.struct("source", "bucket").alias("key"), "source_size", "target", "copies",
                        (F.col("due") - F.col("before")).alias("due"))
    inside = Window.partitionBy("source", "bucket").orderBy("order", "id", "size")
    running = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    rows = rows.withColumn("running", running).withColumn("key", F.struct("source", "bucket"))
    extra = F.greatest(F.lit(0), F.least(F.col("size"), F.col("due") - F.col("running")))
    return rows.join(keyed, F.equal_null(rows["key"], keyed["key"])).select(
        "id", "source", "size", "source_size", "target", "copies", extra.alias("extra"), *carry)


def first_words(text, count):
    """The text up to the end of its ``count``-th word, with its own white space."""
    parts = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    return F.array_join(F.slice(parts, F.lit(1), count.cast("int")), "")


def mixed_rows(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
               id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
               whole_documents: bool = False) -> DataFrame:
    """The mixture itself: every document's row as often as the mix takes it, a last partial copy cut after its words.

    With ``whole_documents`` no text is cut: a partial copy is taken whole or
    not at all, whichever is nearer to the source's target.
    Rows are told apart by their place in their files, so ids may repeat or be null.
    """
    placed = located(docs)
    mixed = mix_documents(placed, weights, share, most, id_col, text_col, source_col, carry=PLACE)
    if whole_documents:
        mixed = mixed.withColumn("extra", F.when(2 * F.col("extra") >= F.col("size"), F.col("size")).otherwise(0))
    whole = F.col("copies") + (F.col("extra") == F.col("size")).cast("long")
    part = F.when((F.col("extra") > 0) & (F.col("extra") < F.col("size")), F.array(F.col("extra"))).otherwise(F.array().cast("array<bigint>"))
    taken = mixed.where("size > 0").select(
        *PLACE, F.explode(F.concat(F.array_repeat(F.lit(None).cast("bigint"), whole.cast("int")), part)).alias("_words"))
    text = F.when(F.col("_words").isNull(), F.col(text_col)).otherwise(first_words(F.col(text_col), F.col("_words")))
    return placed.join(taken, list(PLACE)).select(*[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])
