"""Phrases, personal data and target samples against plain-Python versions on small, odd rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from taxonomist.llm import collocations, personal_data, target_sampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_texts(n):
    """Random words with fixed phrases between them, repeated words, nulls and blanks."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(12)] + ["ÉT", "Été"]
    phrases = ["New  York\tCity", "of the", "w1 of the w2", "a a a a", "to be or not to"]
    text = lambda: "".join(rng.choice([*words, *phrases]) + rng.choice([" ", " ", "  ", "\t", ", ", ".\n", ";"]) for _ in range(40))
    return [None, "", " \n", "?!", *[text() for _ in range(n)]]


def expected_phrases(rows, min_count, longest, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for width in range(1, longest + 1):
                counts.update((lang, tuple(words[i:i + width])) for i in range(len(words) - width + 1))
    often = {(lang, p): a for (lang, p), a in counts.items() if len(p) > 1 and a >= min_count}
    out = {}
    for (lang, p), a in often.items():
        cuts = [(1000 * a * totals[lang] // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        inside = any(other == lang and len(q) > len(p) and b >= a and any(q[i:i + len(p)] == p for i in range(len(q)))
                     for (other, q), b in often.items())
        if not inside:
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]], totals[lang]))
    return {(lang, rank, p.decode(), -a, l, r, n, -score) for lang, found in out.items()
            for rank, (score, a, p, l, r, n) in enumerate(sorted(found)[:top], 1)}


@pytest.mark.parametrize("slice_bytes, entries, bits", [(2 << 20, 1 << 20, 1 << 27), (64, 50, 512)])
def test_collocations_equal_plain_counts(spark, monkeypatch, slice_bytes, entries, bits):
    monkeypatch.setattr(collocations, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(collocations, "BUFFER_BYTES", 20 * slice_bytes)
    monkeypatch.setattr(collocations, "PARTITION_ENTRIES", entries)
    monkeypatch.setattr(collocations, "FILTER_BITS", bits)
    rows = [([None, "und", "en", "de"][i % 4], t) for i, t in enumerate(made_up_texts(120) + ["w3 w4 w5 " * 3000])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int")
    found = collocations.collocations(docs, min_count=10, longest=5, top=30).collect()
    assert set(map(tuple, found)) == expected_phrases(rows, 10, 5, 30) and len(found) == len(set(found)) > 30
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    n, a, l, r = 9 * 10**15 + 1, 10**13 + 7, 10**13 + 9, 3 * 10**13 + 1
    rows = [("en", "", n), ("en", "x y", a), ("en", "x", l), ("en", "y", r)]
    found = collocations.scored_phrases(spark.createDataFrame(rows, "lang string, phrase string, f bigint")).first()
    assert found.score == 1000 * a * n // (l * r)


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(1)
    keys = np.concatenate([rng.integers(0, 10**6, 50_000), np.repeat(np.arange(30), 200)]).astype(np.uint64)
    rng.shuffle(keys)
    summary = collocations.Summary(len(keys) // 200 + 1)
    for part in np.array_split(keys, 97):
        summary.add(*collocations._counted(part))
    assert set(range(30)) <= set(summary.frequent(200).tolist())
    assert len(summary.keys) <= summary.capacity and summary.error < 200


def expected_sample(rows, target, percent, min_words, longest, buckets):
    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        return words, [" ".join(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]

    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = (Counter(bucket(f) for text in texts for f in features(text)[1]) for texts in ([x for _, x in rows], target))
    S, T = s.total(), t.total()
    out = []
    for doc_id, text in rows:
        words, found = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in map(bucket, found)]
        weight = math.floor(sum(gains) / len(gains)) if gains else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words)))
    able = sorted((r for r in out if r[4] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    ranks = {r: i + 1 for i, r in enumerate(able[:percent * len(able) // 100])}
    return Counter((*r[:4], ranks.get(r)) for r in out)


@pytest.mark.parametrize("percent, longest, accuracy", [(10, 1, 10_000), (50, 2, 20), (100, 1, 10_000), (0, 1, 10_000)])
def test_target_sample_equals_plain_python(spark, monkeypatch, percent, longest, accuracy):
    monkeypatch.setattr(target_sampling, "SKETCH_ACCURACY", accuracy)
    rows = list(enumerate(made_up_texts(150) + ["Word-" * 50_000])) + [(None, "w1 w2 " * 20)]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id bigint, text string, score int, rank int")
    target = spark.createDataFrame([("New York city, of the",), (None,), ("w3 w3",)], "text string")
    found = target_sampling.sample_like(docs, target, percent, min_words=20, longest=longest, buckets=100)
    expected = expected_sample(rows, [r.text for r in target.collect()], percent, 20, longest, 100)
    assert Counter(map(tuple, found.select("id", "n_features", "weight", "score", "rank").collect())) == expected
    assert target_sampling.sample_like(docs.limit(0), target).count() == 0


def test_repeated_rows_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(1, "a b c")] * 10, "doc_id bigint, text string")
    found = target_sampling.sample_like(docs, docs, percent=50, min_words=1)
    assert sorted(r["rank"] for r in found.collect() if r["rank"]) == [1, 2, 3, 4, 5]


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else (2 * int(c)) % 10 + (2 * int(c)) // 10 for i, c in enumerate(reversed(digits))) % 10 == 0


def expected_matches(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return ([("email", *m.span()) for m in EMAIL.finditer(text)]
            + [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
            + [("card", *m.span()) for m in CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
            + [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m)) <= 15])


def test_patterns_equal_their_plain_form():
    rng = random.Random(11)
    parts = ["a", "b.", "@", "@x.de", "7", "12", "255", "300", ".", "-", " ", "+", "(", ")", "4111 1111 1111 1111", "1.2.3.4", "é", "\n", "00"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 14)))
        assert personal_data.pattern_spans(text) == expected_matches(text), text


#: Made-up personal data: none of it belongs to anyone.
PRIVATE = [("card", "4111 1111 1111 1111"), ("card", "5500005555555559"), ("card", "4012888888881881"), ("card", "378282246310005"),
           ("phone", "+1 (202) 555-0143"), ("phone", "+44 20 7946 0958"), ("phone", "+49 30 5550 1234"), ("ip", "192.0.2.17"),
           ("ip", "198.51.100.254"), ("ip", "203.0.113.9"), ("email", "ann.lee@example.com"), ("email", "b_7@mail.example.org")]


@pytest.fixture(scope="module")
def field():
    return personal_data.fit_field(personal_data.training_examples(PRIVATE))


def test_parts_outside_known_spans():
    rng = random.Random(2)
    parts = ["1234567", "+1 202 5550143", "12", " ", ", ", "a@b.cd", "x@y", "192.0.2.1", "4111111111111111", "word"]
    for _ in range(3_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 12)))
        known = personal_data.pattern_spans(text)
        taken = {i for _, a, b in known for i in range(a, b)}
        free = sorted({i for a, b in personal_data.stretches(text) for i in range(a, b)} - taken)
        runs = [[i for i in free if i - free.index(i) == k] for k in sorted({i - n for n, i in enumerate(free)})]
        spans = [(r[0], r[-1] + 1) for r in runs]
        found = personal_data.left_over(text, known)
        assert {i for s in found for i in range(*s)} <= set(free)
        assert {i for a, b in spans if len(re.findall("[0-9]", text[a:b])) >= 7 for i in range(a, b)} <= {i for s in found for i in range(*s)}, text


def test_field_finds_what_patterns_miss(field):
    def added(text):
        known, spans = personal_data.find_spans(text, field)
        return [(kind, text[a:b]) for kind, a, b in spans if (kind, a, b) not in known]

    assert added("paid with 4111 1111 1111 1112 today") == [("card", "4111 1111 1111 1112")]
    assert added("two: 4929348385146307 4716461583322104 end") == [("card", "4929348385146307"), ("card", "4716461583322104")]
    assert added("call (303) 555-0188 now") == [("phone", "(303) 555-0188")]
    assert added("write to root@localhost please") == [("email", "root@localhost")]
    for clean in ("On 2024-05-17 12:30:45 it rained", "1 234 567 people", "pi is 3.14159265", "in 1998-2004 and 2010", "12/05/2021 - 14/05/2021"):
        assert added(clean) == []


def test_best_division_equals_trying_all(field):
    """Dynamic programming against every way to choose spans that do not overlap."""
    def best(table, at, before):
        if at == len(table.positions) - 1:
            return 0.0
        ways = [best(table, at + 1, "")]
        for end, found in enumerate(table.ending):
            ways += [field.move(before, kind) + field.score(kind, f) + best(table, end, kind) for i, kind, f in found if i == at]
        return max(ways)

    for text in ("4111 1111 1111 1112", "12 555-0143 7.7.7.7", "+1 (202) 555-0143 192.0.2"):
        table = personal_data.lattice(text, 0, len(text))
        score, before, last = 0.0, "", 0
        for kind, a, b in field.spans(text, 0, len(text)):
            score += field.move(before if a == last else "", kind) + field.score(kind, personal_data.span_features(text, a, b))
            before, last = kind, b
        assert score == pytest.approx(best(table, 0, ""))


def test_spans_of_a_table(spark, field):
    texts = [None, "", "nothing", "x ann@example.com 192.0.2.1", "ann@example.com " * 2, "7" * 3_000, "1 " * 20_000, "a" * 10**6 + "@b.c"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, spans string")
    found = {r.id: r for r in personal_data.personal_data(docs, personal_data.learn_field(docs)).collect()}
    assert {i: [tuple(s) for s in found[i].matched] for i in found} == {i: expected_matches(t or "") for i, t in enumerate(texts) if i != 7} | {
        7: [("email", 0, 10**6 + 4)]}
    assert all(set(r.matched) <= set(r.spans) for r in found.values())
    assert personal_data.learn_field(docs.limit(0)).weights == {}
    assert personal_data.personal_data(docs.limit(0), field).count() == 0
