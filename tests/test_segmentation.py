"""Dictionary segmentation: the documented example, greedy maximality on real
text, and the distributed-lexicon path against the broadcast one."""

import os

import pyarrow as pa
import pytest

from taxonomist.functions import segment
from taxonomist.functions.segment import make_segmenter, segment_text
from taxonomist.operators import corpus
from taxonomist.sources.tables import read_articles, read_table


def test_example_sentence():
    assert segment_text("我爱吃苹果", frozenset(["苹果"]), 2) == ["我", "爱", "吃", "苹果"]


def test_other_scripts_and_marks():
    # Made-up text mixing scripts, a combining accent, emoji and full-width forms.
    text = "ab_c d́é 😀Ｆ１ x²​y"
    assert segment_text(text, frozenset(), 0) == ["ab", "c", "d", "é", "Ｆ１", "x²", "y"]


def test_tokens_of_many_texts_are_handed_on_in_parts(monkeypatch):
    """A task holds the tokens of a few texts, however many come in one batch."""
    monkeypatch.setattr(segment, "MAX_HELD_TOKENS", 10)
    rows = pa.array([["a b", None], ["c d e", "f"]] * 50)
    parts = list(segment.token_lists(rows, lambda t: (t or "").split()))
    assert max(len(p.flatten().flatten()) for p in parts) <= 14
    assert [row for p in parts for row in p.to_pylist()] == [[["a", "b"], []], [["c", "d", "e"], ["f"]]] * 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_greedy_longest_match(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    lex = frozenset(r.word for r in read_table(spark, path, "lexicon").collect())
    max_len = max(len(w) for w in lex)
    for row in read_articles(spark, path).limit(40).collect():
        text = row.content or ""
        toks = segment_text(text, lex, max_len)
        pos = 0
        for t in toks:
            pos = text.index(t, pos)
            if "一" <= t[0] <= "鿿":
                assert len(t) == 1 or t in lex
                longer = [text[pos:pos + n] for n in range(len(t) + 1, max_len + 1)]
                assert not any(len(w) == n and w in lex and all("一" <= c <= "鿿" for c in w)
                               for n, w in enumerate(longer, start=len(t) + 1))
            pos += len(t)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_distributed_lexicon_matches_broadcast(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    arts = corpus.distinct_rows(read_articles(spark, path))
    lexicon, stops = read_table(spark, path, "lexicon"), read_table(spark, path, "stop_words")
    small = make_segmenter(spark, lexicon, stops)
    big = make_segmenter(spark, lexicon, stops, max_lexicon_rows=10)
    assert big.distributed and not small.distributed
    a = {r.row_key: list(r.terms) for r in small.add_terms(arts, "row_key").collect()}
    b = {r.row_key: list(r.terms) for r in big.add_terms(arts, "row_key").collect()}
    assert a == b
    per_field = big.add_terms(arts, "row_key", out=None, drop_stop_words=False).collect()
    lex = frozenset(r.word for r in lexicon.collect())
    for r in per_field:
        assert list(r.title_tokens) == segment_text(r.title, lex, 4)
        assert list(r.content_tokens) == segment_text(r.content, lex, 4)


def test_long_lists_without_a_row_key(spark):
    """A stop list above its bound leaves by a join; repeated and empty rows keep their own terms."""
    rows = [("甲乙丙 the cat", "乙丙"), ("甲乙丙 the cat", "乙丙"), ("the", None), (None, "")]
    texts = spark.createDataFrame(rows, "title string, content string")
    lexicon = spark.createDataFrame([("甲乙",), ("乙丙",)], "word string")
    stops = spark.createDataFrame([("the",), ("丙",)], "word string")
    small, big = make_segmenter(spark, lexicon, stops), make_segmenter(spark, lexicon, stops, max_stop_words=1)
    assert big.distributed and not small.distributed
    for seg in (small, big):
        got = sorted(list(r.terms) for r in seg.add_terms(texts, None).collect())
        assert got == [[], [], ["甲乙", "cat", "乙丙"], ["甲乙", "cat", "乙丙"]]
