"""Related documents against cosines computed one pair at a time."""

import json
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from taxonomist.functions.segment import segment_text
from taxonomist.plans import catalog

from . import brute


def unit(terms, idf):
    weights = {w: n * idf[w] for w, n in Counter(terms).items() if idf.get(w)}
    length = math.sqrt(sum(x * x for x in weights.values()))
    return {w: x / length for w, x in weights.items()}


def check(found, articles, docs, k):
    """Every row's cosine is exact, and the k best are listed in order."""
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault((r.file_name, r.line_no), []).append(r)
    for key, a in articles.items():
        cosine = {d: sum(x * v.get(w, 0.0) for w, x in a.items()) for d, v in docs.items()}
        want = sorted((x for x in cosine.values() if x > 0), reverse=True)[:k]
        rows = got.pop(key, [])
        assert [r["rank"] for r in rows] == list(range(1, len(want) + 1))
        assert [r.similarity for r in rows] == pytest.approx(want, abs=1e-9)
        assert [cosine[r.id, r.category] for r in rows] == pytest.approx(want, abs=1e-9)
        assert len({(r.id, r.category) for r in rows}) == len(rows)
    assert not got


def test_related_articles_of_a_feed(spark, data_root):
    folder = f"{data_root}/sf0.001"
    table = lambda name: spark.read.parquet(f"{folder}/{name}.parquet")
    lexicon, stops = ({r.word for r in table(n).collect()} for n in ("lexicon", "stop_words"))
    docs = {k: d["terms"] for k, d in brute.documents(table("articles").toPandas(), lexicon, stops).items()}
    df = Counter(w for t in docs.values() for w in set(t))
    idf = {w: math.log(len(docs) // n) for w, n in df.items()}
    longest, articles = max(map(len, lexicon)), {}
    good = {(r.file_name, r.line_no) for r in catalog.ingest_feed_stream(spark, folder).collect()}
    for r in table("feed_lines").collect():
        if (r.file_name, r.line_no) in good:
            fields = json.loads(r.line)
            terms = [w for f in ("title", "content") for w in segment_text(fields.get(f), lexicon, longest) if w not in stops]
            articles[r.file_name, r.line_no] = unit(terms, idf)
    check(catalog.related_articles(spark, folder).collect(), articles, {k: unit(t, idf) for k, t in docs.items()}, 10)
