"""The stored jobs on the worked ten-document corpus: reruns, stored terms, lost labels, retraining, reports.

All articles and feed lines are made up for the tests."""

import datetime as dt
import json
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from taxonomist.functions.text import tokenize_title_content
from taxonomist.operators import scoring, taxonomy, terms
from taxonomist.plans import catalog, jobs
from taxonomist.plans.corpus import CorpusModel
from taxonomist.session import scratch_dir
from taxonomist.sources import artifacts, xml
from taxonomist.sources.tables import ARTICLE_SCHEMA

from .test_worked_corpus import DOCS, VOCAB, W14

NOW = dt.datetime(2026, 3, 2)


def articles(spark, docs):
    return spark.createDataFrame([(i, t, c, cat, None) for i, cat, t, c in docs], ARTICLE_SCHEMA)


@pytest.fixture(scope="module")
def lists(spark):
    return spark.createDataFrame([], "word string"), spark.createDataFrame([("the",), (None,), ("the",)], "word string")


def expected_terms(docs):
    return Counter((i, cat, tuple(sorted(w for w in f"{t} {c}".split() if w != "the"))) for i, cat, t, c in docs)


def feed_row(line_no, doc, **more):
    i, cat, t, c = doc
    return NOW, "f", line_no, json.dumps({"id": i, "title": t, "content": c, "ccnc_cat": cat} | more)


@pytest.fixture(scope="module")
def trained(spark, lists, tmp_path_factory):
    """Jobs one and two, run first on other articles and then again into the same folders."""
    root = str(tmp_path_factory.mktemp("jobs"))
    for docs in (DOCS[:4] + [("77", "99.01", "old", "old articles")], DOCS):
        jobs.generate_space_job(spark, articles(spark, docs), *lists, f"{root}/space")
        jobs.train_model_job(spark, articles(spark, docs), *lists, f"{root}/space", f"{root}/models")
    return root


def test_reruns_replace_the_stored_space_and_models(spark, trained):
    space = jobs.SpacePaths(f"{trained}/space")
    assert [(r.idx, r.word, r.df) for r in spark.read.parquet(space.vocabulary_table).orderBy("idx").collect()] == [v[:3] for v in VOCAB]
    assert artifacts.read_vocabulary_text(spark, space.vocabulary_text).count() == len(VOCAB)
    assert {r.node for r in artifacts.read_class_counts_text(spark, space.class_counts_text).collect()} == {
        "14", "14.03", "14.18", "39", "39.11", "39.15"}
    weights = {r.node: r.weights for r in spark.read.parquet(f"{trained}/models").collect()}
    assert len(weights) == 6 and weights["14"] == pytest.approx(W14, abs=1e-6)


TESTS = [("a", "14.03", "wheat", "harvest"), ("b", "14.03", "nothing", "known"), ("c", "14.03", "goal", "match"),
         ("d", "14.03", "forest", "timber"), ("e", None, "wheat", ""), ("f", "77.01", "wheat", ""), ("g", "14.18", "forest", "")]


def test_classify_job_reruns_and_reports_lost_labels(spark, lists, trained, scratch):
    tests = articles(spark, TESTS)
    args = spark, tests, *lists, f"{trained}/space", f"{trained}/models"
    for _ in range(2):
        stored, missing = jobs.classify_job(*args, scratch)
        assert {r.id: r.predicted for r in stored.collect()} == {
            "a": ["14.03"], "b": [], "c": ["39.11"], "d": ["14.18"], "e": ["14.03"], "f": ["14.03"], "g": ["14.18"]}
        assert missing.count() == 0 and artifacts.read_lines(spark, f"{scratch}/predictions_text").count() == len(TESTS)
    report = {r.leaf: tuple(r)[1:] for r in jobs.missed_label_report(*args).collect()}
    assert report == {"14.03": (4, 1, 1, 1, 1), "77.01": (1, 0, 1, 0, 0), "14.18": (1, 0, 0, 0, 1)}
    assert {r.leaf: (r.tp + r.fn, r.tp) for r in scoring.evaluate(stored).collect() if r.tp + r.fn} == {
        leaf: (n[0], n[4]) for leaf, n in report.items()}


def test_retraining_leaves_the_set_in_use_alone(spark, lists, trained, scratch):
    feed = articles(spark, [("20", "77.01", "rocket", "orbit"), ("21", "77．01", "rocket", "orbit moon"), ("22", None, "moon", "moon"),
                            (None, "77.01", "moon", "moon"), ("23", "77", "moon", "moon")])
    tests = articles(spark, TESTS + [("h", "77.01", "rocket", "orbit")])
    stored = lambda: [sorted(map(str, spark.read.parquet(f"{trained}/{t}").collect())) for t in ("space/vocabulary", "space/class_counts", "models")]
    before = stored()
    result = jobs.retrain_with_feed(spark, articles(spark, DOCS), feed, *lists, tests, f"{trained}/space", f"{trained}/models", scratch)
    found = {r.leaf: r for r in result.collect()}
    assert stored() == before
    old = jobs.classify_job(spark, tests, *lists, f"{trained}/space", f"{trained}/models", f"{scratch}/check")[0]
    assert {leaf: (r.old_tp, r.old_fp, r.old_fn, r.old_f1) for leaf, r in found.items() if r.old_tp + r.old_fp + r.old_fn} == {
        r.leaf: (r.tp, r.fp, r.fn, r.f1) for r in scoring.evaluate(old).collect()}
    assert (found["77.01"].old_tp, found["77.01"].new_tp) == (0, 1)
    grown = CorpusModel.from_tables(spark, articles(spark, DOCS + [("20", "77.01", "rocket", "orbit"), ("21", "77.01", "rocket", "orbit moon")]), *lists)
    assert sorted(grown.vocabulary.collect()) == sorted(spark.read.parquet(f"{scratch}/space/vocabulary").collect())


def test_words_of_merged_documents_count_once(spark):
    rows = [("1", "a", ["x", "y", "x"]), ("1", "a", ["x", "z"]), ("1", None, ["x"]), ("1", None, ["x"]), ("2", "a", ["x", "x"]), (None, "a", ["q"])]
    rows = spark.createDataFrame(rows, "id string, category string, terms array<string>")
    merged = rows.groupBy("id", "category").count().where("count > 1")
    found = terms.distinct_postings(rows, merged)
    assert sorted(map(str, found.collect())) == sorted(map(str, terms.distinct_postings(rows).collect()))


def test_term_space_counts_words_and_documents(spark):
    rng = random.Random(1)
    docs = [[rng.choice("abcde") for _ in range(rng.randrange(12))] for _ in range(60)] + [["a"] * 50, [], None]
    stops = spark.createDataFrame([("b",), (None,), ("b",)], "word string")
    found = terms.term_space(spark.createDataFrame([(d,) for d in docs], "tokens array<string>"), stops)
    total, by_doc = Counter(), Counter()
    for d in docs:
        total.update(d or [])
        by_doc.update(set(d or []))
    assert {r.word: (r.df, r.total_tf) for r in found.collect()} == {w: (by_doc[w], total[w]) for w in "acde"}


def test_tokens_of_mixed_scripts(spark):
    rows = [("中文A1，ＡＢ１", "x_y don't"), (None, "é é 一䷿"), ("", None), ("3.14 😀", "\tok\r\n")]
    found = spark.createDataFrame(rows, "t string, c string").select(tokenize_title_content(F.col("t"), F.col("c")).alias("tokens"))
    assert [r.tokens for r in found.collect()] == [
        ["中", "文", "A1", "ＡＢ１", "x", "y", "don", "t"], ["é", "e", "一"], [], ["3", "14", "ok"]]


def test_subtree_holds_the_documents_of_each_parent(spark):
    codes = ["4.07", "41.03", "4", None, "4.1", "48.01", "9.9"]
    vectors = spark.createDataFrame([(str(i), c, c and c.split(".")[0], [i]) for i, c in enumerate(codes)],
                                    "id string, category string, parent string, indices array<int>")
    tree = spark.createDataFrame([("4", ["4.07", "4.1"]), ("41", ["41.03"]), ("48", ["48.01"])], "parent string, children array<string>")
    found = taxonomy.filter_subtree(vectors, tree).collect()
    assert Counter((r.node, r.id) for r in found) == Counter(
        {(p, str(i)): 1 for i, c in enumerate(codes) if c for p in ("4", "41", "48") if c.split(".")[0] == p})


def test_count_reports(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    found = {}
    for r in catalog.write_count_reports(spark, folder).collect():
        found.setdefault(r.report, set()).add(r.line)
    codes = Counter((r.id, r.ccnc_cat and r.ccnc_cat.replace("．", ".")) for r in spark.read.parquet(f"{folder}/articles.parquet").collect())
    leaves = Counter(code for _, code in codes if code is not None)
    assert found["leaf"] == {f"{code},{n}" for code, n in leaves.items()}
    keys = Counter(tuple(r.line.split("\t")[:2]) and tuple(r.line.split("\t")[1:3])
                   for r in spark.read.parquet(f"{folder}/answer_lines.parquet").collect() if len(r.line.rstrip("\t").split("\t")) >= 3)
    assert found["answer"] == {f"{p}_{c},{n}" for (p, c), n in keys.items()}
    assert found["term"] == {f"{r.word}\t{r.df}" for r in catalog.term_space(spark, folder).where("df >= 3").collect()}
    for lines in (["a", "b"], ["c"]):  # a rerun replaces the report
        artifacts.write_report(spark.createDataFrame([(x,) for x in lines], "line string"), f"{scratch}/report")
    assert [r.line for r in artifacts.read_lines(spark, f"{scratch}/report").collect()] == ["c"]


@pytest.mark.parametrize("range_chunks", [1, 7, 10_000])
def test_one_file_in_many_ranges(spark, monkeypatch, range_chunks):
    monkeypatch.setattr(xml, "RANGE_CHUNKS", range_chunks)
    rng = random.Random(4)
    body = "".join(f'<doc id="{i}"><title>title {i}</title></doc>\n' for i in range(80))
    cuts = [6 * n for n in sorted(rng.sample(range(1, len(body) // 6), 150))]  # an opening is cut at most once
    parts = [(n * 3, body[a:b]) for n, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(body)]))]
    rng.shuffle(parts)
    chunks = spark.createDataFrame([("f", n, part) for n, part in parts], "file_name string, chunk_no long, body string")
    found = xml.read_news_xml(chunks).collect()
    assert sorted((int(r.id), r.title, r.doc_key) for r in found) == [(i, f"title {i}", f"f#{i + 1}") for i in range(80)]


def test_xml_is_written_without_python(spark, scratch):
    text = 'a\x00b\x1f ퟿ <i>&amp;</i> "q" ]]> 😀'
    rows = spark.createDataFrame([("1", text, None, "14.03", " x "), (None, "", "c", None, None)], ARTICLE_SCHEMA)
    xml.write_xml(rows, scratch)
    found = sorted((r.id, r.title, r.content, r.ccnc_cat) for r in xml.read_xml_files(spark, scratch).collect())
    assert found == [("", "", "c", ""), ("1", re.sub("[\x00\x1f]", " ", text).replace("  ", " "), "", "14.03")]
    assert re.search("<docs>", "".join(r.value for r in spark.read.text(scratch, wholetext=True).collect()))


def test_scratch_folder_goes_with_its_block(spark):
    with scratch_dir(spark, "test") as path:
        spark.range(3).write.parquet(path)
        assert spark.read.parquet(path).count() == 3
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(path)
