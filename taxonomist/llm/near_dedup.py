"""Near-duplicate documents: exact Jaccard links found through a min-hash inverted join.

1. Each document becomes a set of word shingles, a signature of 64 min-hash
   coordinates (one byte each), and the keys of its posted coordinates.
   Documents with equal sets are one node from here on.
2. Nodes are posted under each coordinate-value pair. A posted coordinate
   combines two min-hashes, so texts that share only a passage seldom meet.
   Only a prefix of 12 coordinates is posted: two texts with similarity 0.8 or
   more miss all of them with a chance below 5 in a million.
3. Within a posting, signatures are merged by counting equal coordinates. A
   leader takes in all members above the match threshold; members close to it
   are settled and skipped from then on, which loses no neighbour (triangle
   inequality), so no posting emits all its pairs.
4. Connected postings form clusters. Links inside a cluster are checked on the
   full shingle sets, in blocks of bounded size, and joined to components. Blocks
   of a large cluster are joined through their best-linked texts; only texts that
   stay apart are compared with the whole cluster.

Postings above a size limit are first merged in salted parts, then their
leaders are merged. Nothing is capped: every document passes every step.

Defined results: a null text, or one without words, has an empty set and no
links. Rows with the same id are one node and share its component. A null id
stays as it is, linked with nothing. An empty table gives an empty result.
Columns besides id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxonomist.llm.batches import key_groups
from taxonomist.llm.components import connected_components
from taxonomist.llm.shingles import mix, shingled
from taxonomist.session import materialize, ship_package, work_dir

COORDINATES = 64
POSTED, JOINED = 12, 2
LINK_MATCH, SETTLED_MATCH, LEADER_MATCH = 0.45, 0.75, 0.3
POSTING_ROWS = 50_000
BLOCK_DOCS, BLOCK_SHINGLES = 1_000, 1_000_000
COLUMNS_AT_ONCE = 4096
SKETCH = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature binary, keys array<bigint>"

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of 64 hash orders over the set."""
    least = np.full(COORDINATES, np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 4096):
        part = shingles[at:at + 4096]
        least = np.minimum(least, (part[None, :] * _FACTORS[:, None]).min(axis=1))
    return least


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, a, b, signatures, keys = [], [], [], [], []
            for s in shingled(batch, "text", width):
                least = signature(s)
                sizes.append(len(s))
                a.append(s.sum(dtype=np.uint64))
                b.append(mix(s + np.uint64(1)).sum(dtype=np.uint64))
                signatures.append((mix(least) & np.uint64(255)).astype(np.uint8).tobytes())
                posted = least[:POSTED * JOINED].reshape(POSTED, JOINED)
                key = np.arange(POSTED, dtype=np.uint64)
                for k in range(JOINED):
                    key = mix(key * np.uint64(31) + posted[:, k])
                keys.append(key.view(np.int64) if len(s) else key[:0].view(np.int64))
            hashes = [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), *hashes, pa.array(signatures, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["id", "n_shingles", "set_a", "set_b", "signature", "keys"])

    return run


def _edge_batch(nodes: list, others: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(np.concatenate(others))], ["node", "other"])


def merge_posting(ids: np.ndarray, signatures: np.ndarray, link: float) -> tuple[np.ndarray, np.ndarray]:
    """For each member the smallest id it is connected to, and whether it had to lead.

    Every member is settled by a leader or leads itself.
    """
    label, led, left = ids.copy(), np.zeros(len(ids), bool), np.arange(len(ids))
    while len(left):
        leader, left = left[0], left[1:]
        led[leader] = True
        if not len(left):
            break
        match = (signatures[left] == signatures[leader]).mean(axis=1)
        linked = left[match >= link]
        if len(linked):
            joined = np.unique(np.append(label[linked], label[leader]))
            label[np.isin(label, joined)] = joined[0]
        left = left[match < SETTLED_MATCH]
    return label, led


def _merged(link: float, leaders: bool):
    """Edges (node, other) that connect each posting part; with ``leaders``, each leader also has an edge to itself."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, others, size = [], [], 0
        for ids, signatures in key_groups(batches, ["key", "part"], ["id", "signature"]):
            if len(ids) == 1 and not leaders:
                continue
            ids = np.asarray(ids)
            table = np.frombuffer(b"".join(signatures.to_pylist()), np.uint8).reshape(len(ids), -1)
            label, led = merge_posting(ids, table, link)
            linked = label != ids
            nodes += [ids[linked], ids[led & leaders]]
            others += [label[linked], ids[led & leaders]]
            size += len(nodes[-1]) + len(nodes[-2])
            if size > 100_000:
                yield _edge_batch(nodes, others)
                nodes, others, size = [], [], 0
        if size:
            yield _edge_batch(nodes, others)

    return run


def _merge_postings(postings: DataFrame, link: float, leaders: bool = False) -> DataFrame:
    dealt = postings.repartition("key", "part").sortWithinPartitions("key", "part", F.xxhash64("key", "id"))
    return dealt.mapInArrow(_merged(link, leaders), "node bigint, other bigint")


def candidate_edges(nodes: DataFrame) -> DataFrame:
    """Edges that connect all nodes (id, signature, keys) whose texts may be similar."""
    spark = nodes.sparkSession
    postings = nodes.select("id", "signature", F.explode("keys").alias("key"))
    large = postings.groupBy("key").count().where(F.col("count") > POSTING_ROWS)
    path = work_dir(spark, "large-postings")
    large.write.parquet(path)
    large = spark.read.schema("key bigint, count bigint").parquet(path)
    if large.isEmpty():
        return _merge_postings(postings.withColumn("part", F.lit(0)), LINK_MATCH)
    parts = F.ceil(F.col("count") / POSTING_ROWS)
    postings = postings.join(large, "key", "left").withColumn(
        "part", F.coalesce(F.pmod(F.xxhash64("id"), parts), F.lit(0)).cast("int"))
    small = _merge_postings(postings.where("count is null").drop("count"), LINK_MATCH)
    salted = _merge_postings(postings.where("count is not null").drop("count"), LINK_MATCH, leaders=True)
    led = salted.where("node = other").select(F.col("node").alias("id")).distinct()
    again = postings.where("count is not null").drop("count").join(led, "id").withColumn("part", F.lit(0))
    return small.unionByName(salted.where("node != other")).unionByName(_merge_postings(again, LEADER_MATCH))


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of the pairs with 100 * intersection >= percent * union."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[code] > 1
    owner = np.repeat(np.arange(n), sizes)[shared]
    kinds, code = np.unique(code[shared], return_inverse=True)
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    common = np.zeros((n, n), np.float32)
    for first in range(0, len(kinds), COLUMNS_AT_ONCE):
        a, b = np.searchsorted(code, [first, first + COLUMNS_AT_ONCE])
        table = np.zeros((n, min(COLUMNS_AT_ONCE, len(kinds) - first)), np.float32)
        table[owner[a:b], code[a:b] - first] = 1
        common += table @ table.T
    common = common.astype(np.int64)
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def stars(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the row of its component that has the most links."""
    label = np.full(len(linked), -1)
    for i in range(len(linked)):
        if label[i] < 0:
            label[i], edge = i, np.array([i])
            while len(edge):
                edge = np.nonzero(linked[edge].any(axis=0) & (label < 0))[0]
                label[edge] = i
    order = np.lexsort((-linked.sum(axis=1), label))
    found, first = np.unique(label[order], return_index=True)
    return order[first][np.searchsorted(found, label)]


def _confirmed(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in key_groups(batches, ["cluster", "low", "high"], ["id", "text"]):
            if len(ids) > 1:
                ids = np.asarray(ids)
                sets = list(shingled(pa.RecordBatch.from_arrays([texts], ["text"]), "text", width))
                label = stars(similar_pairs(sets, percent))
                joined = np.nonzero(label != np.arange(len(ids)))[0]
                if len(joined):
                    yield _edge_batch([ids[joined]], [ids[label[joined]]])

    return run


def _with_block(members: DataFrame, *groups: str) -> DataFrame:
    """Members (id, n_shingles and the groups) with their block and the number of blocks of their group."""
    sizes = members.groupBy(*groups).agg(F.count("*").alias("docs"), F.sum("n_shingles").alias("shingles"))
    blocks = F.greatest(F.ceil(F.col("docs") / BLOCK_DOCS), F.ceil(F.col("shingles") / BLOCK_SHINGLES)).cast("int")
    return members.join(sizes.select(*groups, blocks.alias("blocks")), list(groups)).withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))


def _unlinked_pairs(members: DataFrame, links: DataFrame) -> DataFrame:
    """Block pairs that hold every pair of members (id, cluster, n_shingles) which ``links`` leave in different components.

    Members of a cluster's largest component need no comparison with one
    another, so only blocks of the others meet all blocks.
    """
    inside = links.join(members.select(F.col("id").alias("node")), "node", "left_semi")
    components = connected_components(inside)
    labelled = members.join(components, F.col("id") == F.col("node"), "left").select(
        "id", "cluster", "n_shingles", F.coalesce("component", "id").alias("component"))
    largest = (labelled.groupBy("cluster", "component").agg(F.count("*").alias("docs")).groupBy("cluster")
               .agg(F.max_by("component", F.struct("docs", "component")).alias("largest"), F.count("*").alias("components"))
               .where("components > 1").drop("components"))
    split = _with_block(labelled.join(largest, "cluster").withColumn("rest", F.col("component") != F.col("largest")), "cluster", "rest")
    counts = split.groupBy("cluster").agg(F.max(F.when(F.col("rest"), F.col("blocks"))).alias("n_rest"),
                                          F.max(F.when(~F.col("rest"), F.col("blocks"))).alias("n_largest"))
    rows = split.join(counts, "cluster").withColumn("block", F.col("block") + F.when(F.col("rest"), 0).otherwise(F.col("n_rest")))
    others = F.sequence(F.lit(0), F.col("n_rest") + F.when(F.col("rest"), F.col("n_largest")).otherwise(0) - 1)
    rows = rows.withColumn("other", F.explode(F.array_remove(others, F.col("block"))))
    return rows.select("id", "cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def cluster_links(texts: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (node, other) that connect all members (id, cluster, n_shingles) of a cluster which similar texts connect.

    Blocks of a cluster are checked on their own. Of a cluster with several
    blocks, the best-linked text of each component goes on to the next round,
    so a large group of near copies takes work in proportion to its size.
    Texts that are still in different components at the end are then compared.
    """
    spark = texts.sparkSession
    path, keys = work_dir(spark, "links"), ["cluster", "low", "high"]

    def confirm(tasks: DataFrame) -> DataFrame:
        (texts.join(tasks, "id").repartition(*keys).sortWithinPartitions(*keys, "id")
         .mapInArrow(_confirmed(width, percent), "node bigint, other bigint").write.mode("append").parquet(path))
        return spark.read.schema("node bigint, other bigint").parquet(path)

    large, before = None, None
    while True:
        blocked = _with_block(members, "cluster")
        links = confirm(blocked.select("id", "cluster", F.col("block").alias("low"), F.col("block").alias("high")))
        several = blocked.where("blocks > 1").select("id", "cluster", "n_shingles")
        if large is None:
            large = materialize(several)
        members = materialize(several.join(links.select(F.col("node").alias("id")), "id", "left_anti"))
        left = members.count()
        if not left or (before and left > before / 2):
            break
        before = left
    return links if large.isEmpty() else confirm(_unlinked_pairs(large, links))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, component_id (smallest id reachable over links), kept."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    path = work_dir(spark, "sketches")
    texts.mapInArrow(_sketches(width), SKETCH).write.parquet(path)
    sketches = spark.read.schema(SKETCH).parquet(path)

    same = ["set_a", "set_b", "n_shingles"]
    usable = sketches.where("n_shingles > 0 and id is not null")
    nodes_path = work_dir(spark, "distinct-sets")
    (usable.groupBy(*same).agg(F.min(F.struct("id", "signature", "keys")).alias("s")).select(*same, "s.*")
     .write.parquet(nodes_path))
    nodes = spark.read.parquet(nodes_path)

    clusters = connected_components(candidate_edges(nodes)).select(F.col("node").alias("id"), F.col("component").alias("cluster"))
    links = cluster_links(texts, nodes.select("id", "n_shingles").join(clusters, "id"), width, percent)
    equal = usable.join(nodes.select(*same, F.col("id").alias("other")), same).where("id != other").select(
        F.col("id").alias("node"), "other")
    components = connected_components(links.unionByName(equal))
    found = F.coalesce("component", "id")
    return sketches.join(components, F.col("id") == F.col("node"), "left").select(
        "id", "n_shingles", found.alias("component_id"), F.coalesce(found == F.col("id"), F.lit(True)).alias("kept"))


def keep_one_of_each(docs: DataFrame, width: int = 5, percent: int = 80,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the near-duplicates of a document that stays, all columns unchanged."""
    dropped = near_duplicates(docs, width, percent, id_col, text_col).where("not kept").select(F.col("id").alias("_dropped"))
    return docs.join(dropped, docs[id_col] == F.col("_dropped"), "left_anti")
