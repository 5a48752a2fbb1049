"""Topics of texts, checked against centres computed in plain Python."""

import math
import random
from collections import Counter, defaultdict

import pytest

from taxonomist.operators import topics


def unit(words):
    counts = Counter(words)
    length = math.sqrt(sum(n * n for n in counts.values()))
    return {w: n / length for w, n in counts.items()}


def cosine_with(centre, text):
    return sum(x * centre[w] for w, x in text.items()) / math.sqrt(sum(x * x for x in centre.values()))


def mean_similarity(texts, label):
    centres = defaultdict(lambda: defaultdict(float))
    for key, text in texts.items():
        for w, x in text.items():
            centres[label[key]][w] += x
    return centres, sum(cosine_with(centres[label[k]], t) for k, t in texts.items()) / len(texts)


def test_texts_are_with_the_nearest_centre(spark):
    rng = random.Random(1)
    texts = {i: unit([f"t{i % 4}-{rng.randrange(12)}" for _ in range(8)] + [f"c{rng.randrange(9)}" for _ in range(3)]) for i in range(200)}
    texts[200] = unit(["alone"])  # shares no word with any other text
    rows = [(k, w, x) for k, t in texts.items() for w, x in t.items()]
    weights = spark.createDataFrame(rows, "key long, word string, weight double")
    found, report = topics.group_by_topic(weights, k=8)
    found = {r.key: r for r in found.collect()}
    label = {k: r.topic for k, r in found.items()}
    assert label.keys() == texts.keys()

    centres, mean = mean_similarity(texts, label)
    own = {k: cosine_with(centres[label[k]], t) for k, t in texts.items()}
    assert {k: r.similarity for k, r in found.items()} == pytest.approx(own, abs=1e-8)
    settled = sum(own[k] >= max(cosine_with(c, t) for c in centres.values()) - 1e-8 for k, t in texts.items())
    assert settled >= 0.99 * len(texts)
    assert mean >= 0.95 * mean_similarity(texts, {k: k % 4 for k in texts})[1]

    sizes, report = Counter(label.values()), {r.topic: r for r in report.collect()}
    assert sorted(sizes) == list(range(len(sizes))) and sizes == {t: r.n_texts for t, r in report.items()}
    assert [sizes[t] for t in sorted(sizes)] == sorted(sizes.values(), reverse=True)
    for t, r in report.items():
        heaviest = sorted(centres[t].values(), reverse=True)[:10]
        assert [centres[t][w] for w in r.words] == pytest.approx(heaviest)


def test_no_texts_and_fewer_texts_than_topics(spark):
    weights = spark.createDataFrame([(1, "a", 1.0), (2, "b", 1.0)], "key long, word string, weight double")
    assert sorted(r.topic for r in topics.group_by_topic(weights)[0].collect()) == [0, 1]
    assert topics.group_by_topic(weights.limit(0))[0].count() == 0
