"""Word discovery against a plain-Python version that looks at every place of every string."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from taxonomist.plans import catalog, jobs


def found_words(rows, known, min_count=10, min_cohesion=20, min_freedom=1.5):
    runs = [run for row in set(rows) for text in row[1:] for run in re.findall("[一-鿿]+", text or "")]
    count, before, after = Counter(), defaultdict(Counter), defaultdict(Counter)
    for r, run in enumerate(runs):
        for i in range(len(run)):
            for j in range(i + 1, min(i + 4, len(run)) + 1):
                s = run[i:j]
                count[s] += 1
                before[s][run[i - 1] if i else (r, i)] += 1
                after[s][run[j] if j < len(run) else (r, i)] += 1
    total, out = sum(map(len, runs)), {}
    for s, n in count.items():
        if len(s) > 1 and n >= min_count:
            cohesion = min(Fraction(n * total, count[s[:k]] * count[s[k:]]) for k in range(1, len(s)))
            entropy = lambda c: -sum(x / n * math.log(x / n) for x in c.values())
            freedom = round(min(entropy(before[s]), entropy(after[s])), 9)
            if cohesion >= min_cohesion and freedom >= min_freedom:
                out[s] = (n, float(cohesion), freedom, s in known)
    return out


def check(found, want):
    got = {r.word: (r.n, r.cohesion, r.freedom, r.known) for r in found}
    assert got.keys() == want.keys() and want
    for word, (n, cohesion, freedom, known) in want.items():
        assert got[word] == (n, pytest.approx(cohesion), pytest.approx(freedom, abs=2e-9), known)


def test_words_of_a_corpus(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    articles, lexicon = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("articles", "lexicon"))
    rows = [tuple(r) for r in articles.select("id", "title", "content").collect()]
    old = {r.word: r.freq for r in lexicon.collect()}
    want = found_words(rows, old.keys())
    check(catalog.discover_words(spark, folder).collect(), want)

    for _ in range(2):  # a second run replaces the first one's output
        jobs.discover_words(articles, lexicon, scratch)
    stored = spark.read.parquet(f"{scratch}/lexicon").collect()
    assert len(stored) == len({r.word for r in stored})
    assert {r.word: r.freq for r in stored} == old | {w: v[0] for w, v in want.items() if not v[3]}
