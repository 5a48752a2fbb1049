"""A ten-document corpus worked through by hand: counts, vocabulary, vectors,
weights and hierarchical predictions. The articles are invented for the test."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxonomist.functions.segment import make_segmenter
from taxonomist.operators import corpus, scoring, selection, terms, vectors
from taxonomist.operators.svm import _gradients, train_hierarchy
from taxonomist.plans.corpus import CorpusModel

DOCS = [
    ("1", "14.03", "wheat", "the wheat harvest farm"),
    ("2", "14.03", "harvest", "wheat farm price"),
    ("3", "14.18", "forest", "the forest timber farm"),
    ("4", "14.18", "timber", "forest coast"),
    ("5", "39.11", "goal", "the goal match team"),
    ("6", "39.11", "match", "goal team price"),
    ("7", "39.15", "swim", "the pool team"),
    ("8", "39.15", "pool", "swim swim medal"),
    ("9", "39.15", "the", "the"),
    ("10", "14.03", "", "zebra"),
]

VOCAB = [
    (0, "forest", 2, 1.435085, 1.609438), (1, "goal", 2, 1.435085, 1.609438),
    (2, "match", 2, 1.435085, 1.609438), (3, "timber", 2, 1.435085, 1.609438),
    (4, "harvest", 2, 1.098612, 1.609438), (5, "pool", 2, 1.098612, 1.609438),
    (6, "swim", 2, 1.098612, 1.609438), (7, "team", 3, 1.098612, 1.098612),
    (8, "wheat", 2, 1.098612, 1.609438), (9, "price", 2, 0.788457, 1.609438),
    (10, "farm", 3, 0.741937, 1.098612),
]

W14 = [0.530992, -0.365445, -0.365445, 0.530992, 0.365445, -0.530992, -0.530992,
       -0.548168, 0.365445, 0, 0.548168]
W1403 = [-0.657802, 0, 0, -0.657802, 0.496545, 0, 0, 0, 0.496545, 0.192099, 0.167644]
W3911 = [0, 0.480247, 0.480247, 0, 0, -0.651250, -0.651250, 0.069121, 0, 0.240124, 0]


@pytest.fixture(scope="module")
def model(spark):
    arts = spark.createDataFrame([(i, t, c, cat, None) for i, cat, t, c in DOCS],
                                 "id string, title string, content string, ccnc_cat string, ccnc_label string")
    lexicon = spark.createDataFrame([], "word string")
    stops = spark.createDataFrame([("the",)], "word string")
    seg = make_segmenter(spark, lexicon, stops)
    return CorpusModel.from_articles(arts, seg)


def test_class_counts(model):
    got = {r.node: (r.level, r.n_docs) for r in model.classes.collect()}
    assert got == {"14": (1, 5), "14.03": (2, 3), "14.18": (2, 2), "39": (1, 5),
                   "39.11": (2, 2), "39.15": (2, 3)}
    assert model.n_docs == 10


def test_vocabulary(model):
    got = sorted((r.idx, r.word, r.df, r.score, r.idf) for r in model.vocabulary.collect())
    assert [g[:3] for g in got] == [v[:3] for v in VOCAB]
    for g, v in zip(got, VOCAB):
        assert g[3] == pytest.approx(v[3], abs=1e-6)
        assert g[4] == pytest.approx(v[4], abs=1e-6)


def test_top_n_cuts_through_ties(model):
    top = selection.top_terms(model.best, 6).select("word").collect()
    assert [r.word for r in top] == ["forest", "goal", "match", "timber", "harvest", "pool"]


def test_binary_vectors(model):
    got = {r.id: list(r.indices) for r in model.binary_vectors.collect()}
    assert got == {"1": [4, 8, 10], "2": [4, 8, 9, 10], "3": [0, 3, 10], "4": [0, 3],
                   "5": [1, 2, 7], "6": [1, 2, 7, 9], "7": [5, 6, 7], "8": [5, 6], "10": []}


def test_weights(model):
    w = {r.node: (r.n, list(r.weights)) for r in model.models.collect()}
    def neg(v):
        return [-x for x in v]

    expected = {"14": W14, "39": neg(W14), "14.03": W1403, "14.18": neg(W1403),
                "39.11": W3911, "39.15": neg(W3911)}
    assert set(w) == set(expected)
    for node, weights in expected.items():
        assert w[node][1] == pytest.approx(weights, abs=1e-6), node
    assert w["14"][0] == 9 and w["14.03"][0] == 5 and w["39.11"][0] == 4


def test_predictions(model):
    preds = scoring.classify_documents(model.documents, model.binary_vectors, model.models)
    got = {r.id: list(r.predicted) for r in preds.collect()}
    assert got == {"1": ["14.03"], "2": ["14.03"], "3": ["14.18"], "4": ["14.18"],
                   "5": ["39.11"], "6": ["39.11"], "7": ["39.15"], "8": ["39.15"],
                   "9": [], "10": []}


def test_parent_gate(model):
    scores = scoring.score_documents(model.binary_vectors, model.models)
    row = scores.where((F.col("id") == "2") & (F.col("node") == "39.11")).first()
    assert row.accepted and row.margin == pytest.approx(0.240124, abs=1e-6)
    parent = scores.where((F.col("id") == "2") & (F.col("node") == "39")).first()
    assert not parent.accepted


def test_idf_variants(model):
    real = {r.word: r.idf for r in terms.term_idf(model.document_frequency, model.n, True).collect()}
    assert real["team"] == pytest.approx(1.203973, abs=1e-6)
    assert real["farm"] == pytest.approx(1.203973, abs=1e-6)


def test_ancestor_and_exact_pmi_for_farm(model):
    anc = selection.term_ancestor_pmi(
        selection.term_ancestor_counts(model.word_counts, model.classes), model.n)
    row = anc.where((F.col("word") == "farm") & (F.col("node") == "14")).first()
    assert row.score == pytest.approx(0.661398, abs=1e-6)
    exact = selection.term_class_pmi(
        selection.term_class_counts(model.word_counts, model.classes), model.n)
    row = exact.where((F.col("word") == "farm") & (F.col("node") == "14")).first()
    assert row.pmi == pytest.approx(-2.772589, abs=1e-6)


def test_top_pairs_repeat_words(model):
    top = selection.top_term_class_pairs(model.word_counts, model.classes, model.n, 12).collect()
    farm = sorted(r.node for r in top if r.word == "farm")
    assert farm == ["14", "14.03"]
    assert [r.rank for r in top] == list(range(12))


@pytest.mark.parametrize("k", [1, 12, 50, 500])
def test_top_pairs_equal_the_ranked_grid(model, k):
    """With k above the number of common pairs, pairs without a common document follow."""
    grid = selection.term_ancestor_counts(model.word_counts, model.classes).collect()
    want = sorted(grid, key=lambda r: (-Fraction(r.a * 10 + 1, r.df * r.n_c + 1), r.word, r.node))[:k]
    assert k < 50 or any(r.a == 0 for r in want)
    got = selection.top_term_class_pairs(model.word_counts, model.classes, model.n, k).orderBy("rank").collect()
    assert [(r.word, r.node) for r in got] == [(r.word, r.node) for r in want]


def test_models_in_groups_equal_one_group(model):
    """Weights of all models above the size of one constant: three models at a time."""
    dim = model.vocabulary_size
    grouped = train_hierarchy(model.binary_vectors, model.taxonomy, dim, max_values=3 * dim)
    assert sorted(grouped.collect()) == sorted(model.models.collect())
    one_by_one = scoring.predict(model.binary_vectors, "indices", grouped, max_values=1)
    together = scoring.predict(model.binary_vectors, "indices", model.models)
    assert {r.id: r.predicted for r in one_by_one.collect()} == {r.id: r.predicted for r in together.collect()}


def test_gradients_of_all_models_in_one_pass(spark):
    """Parents learn from all examples, leaves from their parent's; a margin of 1 after rounding adds nothing."""
    examples = spark.createDataFrame([("1.1", "1", [0, 1], 2), ("1.2", "1", [1], 1), ("2.1", "2", [0, 2], 1), (None, None, [2], 3)],
                                     "category string, parent string, indices array<int>, copies bigint")
    models = [("1", None, np.array([0.9999999996, 0.0, 0.0])), ("1.1", "1", np.zeros(3)), ("3.1", "3", np.zeros(3))]
    found = {node: g.tolist() for node, g in _gradients(examples, models, 3).items()}
    assert found == {"1": [-1.0, 1.0, -4.0], "1.1": [2.0, 1.0, 0.0]}


def test_empty_vector_report(model):
    rep = {r.id: r.kind for r in vectors.empty_vector_report(
        model.documents, model.postings, model.vocabulary).collect()}
    assert rep == {"9": "no_terms", "10": "no_vocabulary_words"}


def test_max_pmi_equals_full_grid(model):
    grid = selection.term_class_pmi(selection.term_class_counts(model.word_counts, model.classes),
                                    model.n)
    full = {r.word: r.m for r in grid.groupBy("word").agg(F.max("pmi").alias("m")).collect()}
    fast = {r.word: r.score for r in selection.term_max_pmi(model.best).collect()}
    assert set(full) == set(fast)
    for w in full:
        assert fast[w] == pytest.approx(full[w], abs=1e-12)


def test_corpus_documents_counts(model):
    docs = {r.id: (r.n_rows, r.n_terms, r.valid) for r in model.documents.collect()}
    assert docs["9"] == (1, 0, True)
    assert docs["8"] == (1, 4, True)
    assert corpus.invalid_labels(model.documents).count() == 0
