"""Accuracy on held-out articles, codes without a model, and plans that need no text."""

import re
import zlib

import pytest

from taxonomist.functions.segment import make_segmenter
from taxonomist.operators import taxonomy
from taxonomist.plans import catalog, jobs
from taxonomist.plans.corpus import CorpusModel

from . import brute


def test_holdout_matches_separate_training_and_row_wise_labels(spark, data_root):
    folder = f"{data_root}/sf0.001"
    table = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    lexicon, stops = table("lexicon"), table("stop_words")
    rows = table("articles").orderBy("id", "content").toPandas().drop_duplicates("id")
    held = rows["id"].map(lambda i: zlib.crc32(i.encode()) % 5 == 0)
    schema = table("articles").schema
    frame = lambda part: spark.createDataFrame([tuple(None if v != v else v for v in r) for r in part.itertuples(index=False)], schema)

    trained = CorpusModel.from_tables(spark, frame(rows[~held]), lexicon, stops)
    labels = jobs.classify_articles(frame(rows[held]), make_segmenter(spark, lexicon, stops), trained.vocabulary,
                                    trained.models).collect()
    want = {}
    for r in labels:
        if r.category and "." in r.category:
            for leaf in {r.category, *r.predicted}:
                counts = want.setdefault(leaf, [0, 0, 0])
                counts[0 if leaf == r.category and leaf in r.predicted else 1 if leaf in r.predicted else 2] += 1
    got = jobs.holdout_evaluation(spark, frame(rows), lexicon, stops).collect()
    assert {r.leaf: [r.tp, r.fp, r.fn] for r in got} == want and want


def test_vocabulary_settings_equal_separate_training(spark, data_root):
    """Each combination against plain-Python training; most words of this small corpus are rarer than 20 documents."""
    folder = f"{data_root}/sf0.001"
    tables = [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("articles", "lexicon", "stop_words")]
    words = [{r.word for r in t.collect()} for t in tables[1:]]
    docs = brute.documents(tables[0].toPandas(), *words)
    fifth = lambda key: zlib.crc32(key[0].encode()) % 5
    train = {k: d for k, d in docs.items() if fifth(k) >= 2}
    tested = {k: d for k, d in docs.items() if fifth(k) == 1 and k[1] and "." in k[1]}
    want = []
    for min_df, top_n in ((2, 20), (2, 300), (10**6, 20), (10**6, 300)):
        vocab = brute.vocabulary(train, brute.class_counts(train), min_df, top_n)
        index = {w: i for i, w, *_ in vocab}
        models = brute.models(brute.vectors(train, vocab), brute.taxonomy(train), len(vocab)) if vocab else {}
        tp = fp = fn = empty = 0
        for (_, code), d in tested.items():
            found = sorted({index[t] for t in d["terms"] if t in index})
            leaves = brute.classify(found, models)
            empty, tp, fp, fn = empty + (not found), tp + (code in leaves), fp + len(set(leaves) - {code}), fn + (code not in leaves)
        want.append((min_df, top_n, len(vocab), empty, tp, fp, fn, 2 * tp / (2 * tp + fp + fn)))
    best = min(want, key=lambda r: (-r[7], r[1], r[0]))
    found = jobs.choose_vocabulary_settings(spark, *tables, min_dfs=(2, 10**6), top_ns=(20, 300)).collect()
    assert [tuple(r) for r in found] == [(*r, r is best) for r in want]


def test_codes_without_model(spark):
    codes = lambda *c: spark.createDataFrame([(x,) for x in c], "code string")
    tree = spark.createDataFrame([("1", ["1.1", "1.2"])], "parent string, children array<string>")
    counts = spark.createDataFrame([("1", 1, 5), ("1.1", 2, 5), ("1.2", 2, 0)], "node string, level int, n long")
    got = taxonomy.codes_without_model(
        {"n_training": codes("1.1", "1.2", "1"), "n_feed": codes("1.2", "1.3", None), "n_test": codes("2.1", "", "2.1")},
        tree, counts)
    assert {tuple(r) for r in got.collect()} == {
        ("1.2", True, 1, 1, 0), ("1", True, 1, 0, 0), ("1.3", True, 0, 1, 0), ("2.1", False, 0, 0, 2), ("", False, 0, 0, 1)}


@pytest.mark.parametrize("query", [catalog.class_counts, catalog.leaf_distribution, catalog.parent_distribution,
                                   catalog.invalid_labels, catalog.build_taxonomy, catalog.build_taxonomy_with_childless])
def test_label_queries_read_no_text(spark, data_root, query):
    plan = query(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()
    read = re.findall(r"ReadSchema: struct<(.*?)>", plan)
    assert read and {field.split(":")[0] for fields in read for field in fields.split(",")} <= {"id", "ccnc_cat"}
    assert "ArrowEvalPython" not in plan
