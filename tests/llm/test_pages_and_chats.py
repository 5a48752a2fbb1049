"""Web pages, addresses and conversations on small made-up rows."""

import itertools
import random

import pytest

from taxonomist.llm import chat_format, html_extract, url_filter
from taxonomist.llm.page_text import read_blocks
from pyspark.sql import functions as F

# Made up for the test: control strings, escapes and odd turn orders.
TURNS = [(1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", "####\\ </turn>\n<\\/turn> \\"),
         (2, 1, "assistant", "b"), (2, 0, "user", None), (2, 1, "assistant", "b"), (3, 0, "a: b\\", "x"),
         (None, None, None, ""), (4, 0, "system", "s"), (4, 1, "user", "q"), (4, 2, "assistant", "r")]


def test_conversations_read_back_exactly(spark):
    turns = spark.createDataFrame(TURNS, "conv_id bigint, turn bigint, role string, text string")
    made = chat_format.format_conversations(turns).select(
        "*", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.learned_text(F.col("segments")).alias("learned"))
    found = {r.conv_id: r for r in made.collect()}
    for conv in {t[0] for t in TURNS}:
        rows = sorted((t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        assert [tuple(t) for t in found[conv].turns] == [r[1:] for r in rows]
        assert found[conv].learned == "".join(text for _, role, text in rows if role == "assistant")
        assert "".join(s.text for s in found[conv].segments) == found[conv].formatted
    assert {c: r.valid for c, r in found.items()} == {1: True, 2: False, 3: False, None: False, 4: True}


PAGE = """<html><head><title>no</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>menu</a></nav>
<article><header><h1>Head  line</h1><p>by someone</p></header><p>One &amp; <b>tw</b>o<br>three<p>four
 five<div class="user-comments"><p>no</p></div><form>no</form><script>var t="</p>no";</script></article><aside>no</aside>"""


def test_article_text_without_furniture():
    assert " ".join(b.text for b in read_blocks(PAGE)) == "Head line One & two three four five"


def test_wrappers_find_constant_text_and_link_lists(spark):
    page = "<body><div class=top>Same words</div><div class=x><a>l1</a></div><div class=body><p>text {0}</p><p>more {0}</p></div>"
    rows = [(i, "http://h/x", page.format(i)) for i in range(8)] + [(8, None, None), (9, "http://other/", "<p>Same words</p>")]
    found = {r.page_id: r.text for r in html_extract.extract_text(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {i: f"text {i} more {i}" for i in range(8)} | {8: "", 9: "Same words"}


def page_texts(spark, pages):
    rows = [(i, "http://h/x", page) for i, page in enumerate(pages)]
    found = html_extract.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_only_blocks_in_furniture_slots_are_dropped(spark):
    page = "<body><h1>T{0}</h1><p>Long text {0}</p><ul><li>x{0}</li></ul><p><a>More stories</a></p></body>"
    assert page_texts(spark, [page.format(i) for i in range(8)]) == [f"T{i} Long text {i} x{i}" for i in range(8)]


def test_wrappers_also_decide_inside_articles_and_named_elements(spark):
    page = "<body><nav><a>menu</a></nav><article><h1>T{0}</h1><p>text {0}</p><div>Read on in our app</div></article>"
    assert page_texts(spark, [page.format(i) for i in range(8)]) == [f"T{i} text {i}" for i in range(8)]
    page = "<body><nav><a>menu</a></nav><div class='social-story'><p>text {0}</p></div><footer>Same words</footer>"
    assert page_texts(spark, [page.format(i) for i in range(8)]) == [f"text {i}" for i in range(8)]


def test_ids_of_single_pages_do_not_add_slots():
    page = lambda i: read_blocks(f"<body><div id='post-{i}a'><p>text {i}</p></div><div id='x_{i}'>more</div></body>", True)
    assert [b.path for b in page(1)] == [b.path for b in page(27)]


def test_alignment_makes_optional_and_repeated_groups():
    slots = lambda *paths: [html_extract.Slot(p, "t", 1, 1, 0, False) for p in paths]
    wrapper = html_extract.align(html_extract.fold(slots("a", "b", "c", "b", "c")), slots("a", "d", "b", "c"))
    assert [(s.path, s.repeated, s.optional) for s in wrapper] == [
        ("a", False, False), ("d", False, True), ("b", True, False), ("c", True, False)]


RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow")]


@pytest.mark.parametrize("url, host, path, rule", [
    ("http://A.Example.com/en/1?q=/x", "a.example.com", "/en/1", "example.com/en/"),
    ("http://www.example.com/en/", "www.example.com", "/en/", "www.example.com/en/"),
    ("https://notexample.com/en/#a", "notexample.com", "/en/", "com/"),
    ("http://example.com", "example.com", "", None), ("no address", "", "", None), (None, "", "", None)])
def test_longest_rule_wins(spark, url, host, path, rule):
    rows = spark.createDataFrame([(1, url)], "template bigint, url string")
    found = url_filter.judge_urls(rows, RULES).first()
    assert (found.host, found.path, found.rule) == (host, path, rule)


def test_templates_learn_from_labelled_addresses(spark):
    rules = [("h.net/bad/a", "block"), ("h.net/good/a", "allow")]
    urls = [(f"http://h.net/{kind}/{start}{i}",) for kind in ("bad", "good") for start in "ab" for i in range(40)]
    found = url_filter.judge_urls(spark.createDataFrame(urls, "url string"), rules)
    assert {(r.path.split("/")[1], r.verdict) for r in found.where("rule is null").collect()} == {("bad", "block"), ("good", "allow")}


def test_templates_reach_the_deepest_segment(spark):
    rules = [("h.net/a/b/c/d/bad/a", "block"), ("h.net/a/b/c/d/good/a", "allow")]
    urls = [(f"http://h.net/a/b/c/d/{kind}/{start}{i}",) for kind in ("bad", "good") for start in "ab" for i in range(60)]
    found = url_filter.judge_urls(spark.createDataFrame(urls, "url string"), rules).where("rule is null").collect()
    assert {(r.template, r.verdict) for r in found} == {("/a/b/c/d/bad/*", "block"), ("/a/b/c/d/good/*", "allow")}


def templates_by_level(paths, settings):
    """The tree of one host, one segment at a time."""
    found = {p: "" for p in paths}
    for level in range(max(len(p.split("/")) for p in paths)):
        parts = {p: [s for s in p.split("/") if s][level:level + 1] for p in paths}
        before = dict(found)
        for p in paths:
            if parts[p]:
                branch = [q for q in paths if parts[q] and before[q] == before[p]]
                n, total = sum(paths[q] for q in branch if parts[q] == parts[p]), sum(paths[q] for q in branch)
                literal = n >= max(settings.literal_count, settings.literal_share * total)
                found[p] += "/" + parts[p][0] if literal else "/*"
    return found


def test_templates_equal_a_tree_built_segment_by_segment(spark):
    rng, settings = random.Random(5), url_filter.TreeSettings(literal_share=0.2)
    paths = {"/".join(["", *rng.choices("abcde", [9, 4, 2, 1, 1], k=rng.randrange(7))]): rng.randrange(1, 4) for _ in range(150)}
    paths |= {"/x/y/z/1": 2, "/x/y/z/2": 1, "//x//y/": 1, "/only/once": 1}
    rows = spark.createDataFrame([("h", p, n) for p, n in paths.items()], "host string, path string, n long")
    found = {r.path: r.template for r in url_filter.path_templates(rows, settings).collect()}
    assert found == templates_by_level(paths, settings)
    assert url_filter.path_templates(rows.limit(0), settings).count() == 0


def test_a_very_deep_path_takes_few_rounds(spark):
    deep = "/a/b" * 500
    rows = spark.createDataFrame([("h", f"{deep}/{i}", 1) for i in range(60)] + [("h", "/c" * 1000, 3)], "host string, path string, n long")
    settings = url_filter.TreeSettings()
    assert {r.template for r in url_filter.path_templates(rows, settings).collect()} == {f"{deep}/*", "/c" * 1000}


@pytest.mark.parametrize("template", [
    chat_format.ChatTemplate("<|start|>", "<|sep|>", "<|end|>"), chat_format.ChatTemplate("[$1 ", "|", "^$]\n")])
def test_any_template_is_escaped(spark, template):
    """Made-up turns that hold the marks of their own template."""
    marks = [template.open_mark, template.role_end, template.end_mark, "\\", "x"]
    texts = ["".join(p) for p in itertools.product(marks, repeat=3)] + [template.end_mark[:-1], template.end_mark[1:] * 2]
    turns = spark.createDataFrame([(i, 0, t, t + template.end_mark) for i, t in enumerate(texts)], "conv_id int, turn int, role string, text string")
    made = chat_format.format_conversations(turns, template).select("conv_id", chat_format.read_turns(F.col("formatted"), template).alias("turns"))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in made.collect()} == {i: [(t, t + template.end_mark)] for i, t in enumerate(texts)}


def test_marks_that_cannot_be_escaped_are_refused():
    for mark in ("aba", "|", "<\\end>"):
        with pytest.raises(ValueError):
            chat_format.ChatTemplate(end_mark=mark)
