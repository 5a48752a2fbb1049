"""Reports on how well labels, vocabulary and models fit the articles."""

import datetime
import math
from collections import defaultdict

import pytest

from taxonomist.functions.segment import make_segmenter
from taxonomist.plans import catalog, jobs

from . import brute


@pytest.mark.parametrize("zone", ["UTC", "Asia/Seoul"])
def test_feed_accuracy_by_utc_day(spark, zone):
    at = lambda *time: datetime.datetime(2026, 3, *time, tzinfo=datetime.timezone.utc)
    rows = [(at(1, 23, 59), "aa", "1．1"), (at(1, 0), "aa bb", "1.2"), (at(1, 5), "bb", None), (at(2, 0), None, "1"), (at(2, 1), "zz", None)]
    words = lambda *found: spark.createDataFrame([(w, i) for i, w in enumerate(found)], "word string, idx int")
    models = spark.createDataFrame([("1", None, [1.0, 0.0], 0.0), ("1.1", "1", [1.0, -1.0], 0.0), ("1.2", "1", [0.0, 1.0], 0.0)],
                                   "node string, parent string, weights array<double>, intercept double")
    feed = spark.createDataFrame(rows, "first_received_at timestamp, title string, ccnc_cat string").selectExpr("*", "'' AS content", "'x' AS id")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = jobs.feed_accuracy_by_day(feed, make_segmenter(spark, words("一"), words("zz")), words("aa", "bb"), models).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(tuple(r) for r in found) == [
        (datetime.date(2026, 3, 1), 3, 0, 2, 2, 2, 1.0), (datetime.date(2026, 3, 2), 2, 2, 0, 0, 0, None)]


def suspects(docs):
    """One document at a time, from (id, category) -> terms."""
    df = defaultdict(int)
    for terms in docs.values():
        for w in set(terms):
            df[w] += 1
    units = {}
    for key, terms in docs.items():
        w = {t: terms.count(t) * math.log(len(docs) // df[t]) for t in set(terms)}
        length = math.sqrt(sum(x * x for x in w.values()))
        if length:
            units[key] = {t: x / length for t, x in w.items() if x}
    out = {}
    for (i, own), w in units.items():
        near = {}
        for c in {c for _, c in units if c and "." in c}:
            total = defaultdict(float)
            for (j, other), v in units.items():
                if other == c and j != i:
                    for t, x in v.items():
                        total[t] += x
            size = math.sqrt(sum(x * x for x in total.values()))
            near[c] = round(sum(x * total.get(t, 0.0) for t, x in w.items()) / size, 9) if size else 0.0
        best = min(near, key=lambda c: (-near[c], c))
        if near[best] > 0 and best != own:
            out[i, own] = (best, near[best], near.get(own))
    return out


def check(found, want):
    got = {(r.id, r.category): (r.suggested, r.similarity, r.own_similarity) for r in found}
    assert got.keys() == want.keys() and want
    for key, (best, near, own) in want.items():
        assert got[key][0] == best and got[key][1:] == (pytest.approx(near, abs=2e-9), own if own is None else pytest.approx(own, abs=2e-9))


def test_suspect_labels_of_a_corpus(spark, data_root):
    folder = f"{data_root}/sf0.001"
    table = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    docs = brute.documents(table("articles").toPandas(), *({r.word for r in table(n).collect()} for n in ("lexicon", "stop_words")))
    check(catalog.suspect_labels(spark, folder).collect(), suspects({k: d["terms"] for k, d in docs.items()}))
