"""Properties of the corpus jobs: results do not depend on the input's
partitioning or row order; parent counts are the sums of their leaves; every
predicted leaf has an accepting parent; optional quote rewriting."""

import os

import pytest
from pyspark.sql import functions as F

from taxonomist.operators import scoring
from taxonomist.plans.corpus import CorpusModel
from taxonomist.sources import jsonl
from taxonomist.sources.tables import read_articles, read_table


@pytest.fixture(scope="module")
def tables(spark, data_root):
    path = os.path.join(data_root, "odd")
    return (read_articles(spark, path), read_table(spark, path, "lexicon"),
            read_table(spark, path, "stop_words"))


def test_vocabulary_and_models_survive_repartitioning(spark, tables):
    arts, lexicon, stops = tables
    a = CorpusModel.from_tables(spark, arts, lexicon, stops)
    b = CorpusModel.from_tables(spark, arts.repartition(7, "content").orderBy(F.rand(3)),
                                lexicon, stops)
    va = sorted(tuple(r) for r in a.vocabulary.collect())
    vb = sorted(tuple(r) for r in b.vocabulary.collect())
    assert va == vb
    wa = {r.node: list(r.weights) for r in a.models.collect()}
    wb = {r.node: list(r.weights) for r in b.models.collect()}
    assert wa.keys() == wb.keys()
    for node in wa:
        assert wa[node] == pytest.approx(wb[node], abs=1e-9)


def test_parent_counts_are_sums_of_leaves(spark, tables):
    arts, lexicon, stops = tables
    m = CorpusModel.from_tables(spark, arts, lexicon, stops)
    counts = {r.node: (r.level, r.n_docs) for r in m.classes.collect()}
    sums = {}
    for node, (level, n) in counts.items():
        if level == 2:
            p = node.split(".", 1)[0]
            sums[p] = sums.get(p, 0) + n
    assert {p: n for p, (lv, n) in counts.items() if lv == 1} == sums
    preds = scoring.classify_documents(m.documents, m.binary_vectors, m.models)
    scores = scoring.score_documents(m.binary_vectors, m.models)
    accepted = {(r.id, r.category, r.node) for r in scores.where("accepted").collect()}
    for r in preds.collect():
        for leaf in r.predicted:
            assert (r.id, r.category, leaf.split(".", 1)[0]) in accepted
            assert (r.id, r.category, leaf) in accepted


def test_single_quote_option(spark):
    # Made-up article with double quotes in every text field.
    arts = spark.createDataFrame([("1", 'a "b"', '"c"', "14.03", 'x "y"')],
                                 "id string, title string, content string, ccnc_cat string, ccnc_label string")
    plain = arts.select(jsonl.article_json().alias("l")).first().l
    single = arts.select(jsonl.article_json(single_quotes=True).alias("l")).first().l
    assert '\\"b\\"' in plain and "a 'b'" in single and "x 'y'" in single


def test_no_classes_no_vocabulary(spark):
    # Made-up articles whose codes have no dot, so no class exists.
    arts = spark.createDataFrame([(str(i), "wheat farm", "harvest", "14", None) for i in range(4)],
                                 "id string, title string, content string, ccnc_cat string, ccnc_label string")
    empty = spark.createDataFrame([], "word string")
    m = CorpusModel.from_tables(spark, arts, empty, empty)
    assert m.classes.count() == 0
    assert m.best.count() == 0
    assert m.vocabulary.count() == 0


def test_reloaded_models_predict_the_same(spark, tables, scratch):
    from taxonomist.sources import artifacts

    arts, lexicon, stops = tables
    m = CorpusModel.from_tables(spark, arts, lexicon, stops)
    artifacts.save_models(m.models, f"{scratch}/models")
    loaded, missing = artifacts.load_models(spark, f"{scratch}/models", m.taxonomy)
    assert missing.count() == 0
    a = {(r.id, r.category): list(r.predicted) for r in
         scoring.classify_documents(m.documents, m.binary_vectors, m.models).collect()}
    b = {(r.id, r.category): list(r.predicted) for r in
         scoring.classify_documents(m.documents, m.binary_vectors, loaded).collect()}
    assert a == b


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_global_index_is_gap_free_and_ordered(spark, parts):
    from taxonomist.operators.selection import global_index

    # Made-up scores with many ties, broken by word.
    rows = [(f"w{i:03d}", i % 5) for i in range(200)]
    df = spark.createDataFrame(rows, "word string, score int")
    got = global_index(df, [F.col("score").desc(), F.col("word").asc()], partitions=parts).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r.idx, r.word) for r in got) == [(i, w) for i, (w, _s) in enumerate(want)]
