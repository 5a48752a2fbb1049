"""The Spark plans against the one-at-a-time versions in ``brute`` on the
smallest tables and on the copy with nulls, repeats and repeated keys."""

import math
import os

import pytest

from taxonomist.operators import scoring
from taxonomist.plans.corpus import CorpusModel
from taxonomist.sources.tables import read_articles, read_table

from . import brute

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} missing")
    arts = read_articles(spark, folder)
    lexicon = read_table(spark, folder, "lexicon")
    stops = read_table(spark, folder, "stop_words")
    model = CorpusModel.from_tables(spark, arts, lexicon, stops)
    lex = {r.word for r in lexicon.collect()}
    stop = {r.word for r in stops.collect()}
    docs = brute.documents(arts.toPandas(), lex, stop)
    return model, docs


def test_documents(case):
    model, docs = case
    got = {(r.id, r.category): (r.n_rows, r.n_terms, r.name, r.valid)
           for r in model.documents.collect()}
    want = {k: (d["rows"], len(d["terms"]), d["name"], k[1] is not None and "." in k[1])
            for k, d in docs.items()}
    assert got == want


def test_class_counts(case):
    model, docs = case
    got = {r.node: r.n_docs for r in model.classes.collect()}
    assert got == brute.class_counts(docs)


def test_vocabulary(case):
    model, docs = case
    want = brute.vocabulary(docs, brute.class_counts(docs))
    got = sorted((r.idx, r.word, r.df, r.idf, r.score) for r in model.vocabulary.collect())
    assert [g[:3] for g in got] == [w[:3] for w in want]
    for g, w in zip(got, want):
        assert math.isclose(g[3], w[3], abs_tol=1e-9) and math.isclose(g[4], w[4], abs_tol=1e-9)


def test_vectors_models_and_labels(case):
    model, docs = case
    vocab = brute.vocabulary(docs, brute.class_counts(docs))
    vecs = brute.vectors(docs, vocab)
    got_vecs = {(r.id, r.category): list(r.indices) for r in model.binary_vectors.collect()}
    assert got_vecs == vecs
    mods = brute.models(vecs, brute.taxonomy(docs), len(vocab))
    got = {r.node: (r.parent, r.n, r.weights) for r in model.models.collect()}
    assert set(got) == set(mods)
    for node, (parent, n, w) in mods.items():
        assert got[node][0] == parent and got[node][1] == n
        assert got[node][2] == pytest.approx(list(w), abs=1e-6)
    preds = scoring.classify_documents(model.documents, model.binary_vectors, model.models)
    got_preds = {(r.id, r.category): list(r.predicted) for r in preds.collect()}
    want_preds = {k: brute.classify(vecs.get(k, []), mods) for k in docs}
    assert got_preds == want_preds
