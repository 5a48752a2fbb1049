"""Allow or block web addresses by rules and by a path-template tree.

Rules name a host and a path start; the longest rule that fits decides. For
all other addresses a tree of path templates decides. Per host, level by
level, a segment that makes up a sufficient share of its branch stays literal
and all others become a wildcard. Labelled addresses (here: those that a rule
decides) give each template a share of bad addresses, smoothed towards the
same template on all hosts and towards the whole table. Sibling templates of
one host whose shares do not differ significantly are merged, and a template
is rejected when its smoothed share reaches the threshold.

Defined results: a null address or one without ``://`` has an empty host and
path and still belongs to a template (of the empty host). Repeated addresses
are judged alike. The tree is as deep as the longest path. With no labelled
address nothing is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxonomist.functions.lookup import checked_broadcast
from taxonomist.llm.text import LOWER, UPPER
from taxonomist.session import materialize, work_dir

BROADCAST_BRANCHES = 500_000
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class TreeSettings:
    literal_share: float = 0.02  # a literal segment has at least this share of its branch
    literal_count: int = 3    # ... and at least this many addresses
    prior_weight: float = 5.0  # labelled addresses that a prior counts for
    similar_z: float = 1.96   # shares closer than this many standard errors are merged
    reject_share: float = 0.8


def host_of(url: Column) -> Column:
    host = F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1)
    return F.translate(host, UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule (``host/path start``) that fits, as struct(rule, verdict), or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        rule_host, _, rest = rule.partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))) & F.startswith(path, F.lit(f"/{rest}"))
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _shared_start(least: Column, greatest: Column) -> Column:
    """How many leading segments two paths have in common."""
    differs = F.zip_with(least, greatest, lambda a, b: ~F.equal_null(a, b))
    at = F.array_position(differs, True)
    return F.when(at == 0, F.size(least)).otherwise(at - 1).cast("int")


def path_templates(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """``paths`` (host, path, n, ...) with ``template``: literal segments and wildcards.

    Each round first passes all segments that the paths of a branch share, then
    decides on the one where they part. Paths that have ended, and those of
    branches too small for a literal segment, leave after the round.
    """
    spark, out_dir = paths.sparkSession, work_dir(paths.sparkSession, "path-templates")
    branch = ["host", "template"]
    cur = paths.withColumn("_rest", F.array_remove(F.split("path", "/"), "")).withColumn("template", F.lit(""))
    while True:
        cur = materialize(cur)
        open_paths = cur.where(F.size("_rest") > 0)
        total = F.sum("n").alias("_total")
        large = materialize(open_paths.groupBy(*branch).agg(total, F.min("_rest").alias("least"), F.max("_rest").alias("greatest"))
                            .where(F.col("_total") >= settings.literal_count)
                            .select(*branch, _shared_start(F.col("least"), F.col("greatest")).alias("_shared")))
        large = checked_broadcast(large, BROADCAST_BRANCHES)
        ended = cur.join(large, branch, "left").where(F.col("_shared").isNull() | (F.size("_rest") == 0))
        (ended.withColumn("template", F.concat("template", F.repeat(F.lit("/*"), F.size("_rest"))))
         .drop("_rest", "_shared").write.mode("append").parquet(out_dir))
        if large.isEmpty():
            return spark.read.parquet(out_dir)

        passed = F.transform(F.slice("_rest", F.lit(1), F.col("_shared")), lambda s: F.concat(F.lit("/"), s))
        cur = (open_paths.join(large, branch).withColumn("template", F.concat("template", F.array_join(passed, "")))
               .withColumn("_rest", F.slice("_rest", F.col("_shared") + 1, F.size("_rest")))
               .drop("_shared").withColumn("_segment", F.get("_rest", F.lit(0))))
        counts = cur.where(F.col("_segment").isNotNull()).groupBy(*branch, "_segment").agg(F.sum("n").alias("_n"))
        totals = counts.groupBy(*branch).agg(F.sum("_n").alias("_total"))
        literal = (counts.where(F.col("_n") >= settings.literal_count).join(totals, branch)
                   .where(F.col("_n") >= settings.literal_share * F.col("_total"))
                   .select(*branch, "_segment", F.lit(True).alias("_literal")))
        part = F.when(F.col("_segment").isNull(), "").when(
            F.col("_literal"), F.concat(F.lit("/"), F.col("_segment"))).otherwise("/*")
        cur = (cur.join(checked_broadcast(literal, BROADCAST_BRANCHES), [*branch, "_segment"], "left")
               .withColumn("template", F.concat("template", part))
               .withColumn("_rest", F.slice("_rest", F.lit(2), F.size("_rest"))).drop("_literal", "_segment"))


def template_purity(leaves: DataFrame, settings: TreeSettings) -> DataFrame:
    """(host, template, purity): smoothed bad share after merging similar siblings.

    ``leaves`` has host, template, n, labelled and bad. Siblings are templates
    of a host with the same pattern of levels; literal shares bound their number.
    """
    w = settings.prior_weight
    everywhere = leaves.groupBy("template").agg(F.sum("labelled").alias("_l"), F.sum("bad").alias("_b"))
    base = leaves.agg((F.sum("bad") / F.greatest(F.sum("labelled"), F.lit(1))).alias("x")).scalar()
    prior = (F.col("_b") + w * F.coalesce(base, F.lit(0.0))) / (F.col("_l") + w)
    own = (leaves.join(everywhere.select("template", prior.alias("prior")), "template")
           .withColumn("share", (F.col("bad") + w * F.col("prior")) / (F.col("labelled") + w))
           .withColumn("level", F.regexp_replace("template", "[^/]+", "*")))
    siblings = Window.partitionBy("host", "level").orderBy("share", "template")
    weight = F.col("labelled") + w
    before, weight_before = F.lag("share").over(siblings), F.lag(weight).over(siblings)
    pooled = (F.col("share") * weight + before * weight_before) / (weight + weight_before)
    error = F.sqrt(pooled * (1 - pooled) * (1 / weight + 1 / weight_before))
    own = own.withColumn("_apart", F.coalesce((F.col("share") - before > settings.similar_z * error).cast("int"), F.lit(0)))
    own = own.withColumn("branch", F.sum("_apart").over(siblings))
    merged = own.groupBy("host", "level", "branch").agg(
        (F.sum(F.col("share") * weight) / F.sum(weight)).alias("purity"))
    return own.join(merged, ["host", "level", "branch"]).select("host", "template", "purity")


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], url_col: str = "url",
               settings: TreeSettings = TreeSettings()) -> DataFrame:
    """``pages`` columns with host, path, rule, template, purity and verdict."""
    held = F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias("page")
    urls = (pages.select(held, host_of(F.col(f"`{url_col}`")).alias("host"), path_of(F.col(f"`{url_col}`")).alias("path"))
            .withColumn("found", longest_rule(F.col("host"), F.col("path"), rules)))
    paths = urls.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.count("found.verdict").alias("labelled"),
        F.count_if(F.col("found.verdict") == "block").alias("bad"))
    placed = path_templates(paths, settings)
    leaves = placed.groupBy("host", "template").agg(*[F.sum(c).alias(c) for c in ("n", "labelled", "bad")])
    judged = placed.select("host", "path", "template").join(template_purity(leaves, settings), ["host", "template"])
    by_tree = F.when(F.col("purity") >= settings.reject_share, "block").otherwise("allow")
    return urls.join(judged, ["host", "path"]).select(
        "page", "host", "path", F.col("found.rule").alias("rule"), "template", "purity",
        F.coalesce(F.col("found.verdict"), by_tree).alias("verdict"))
