"""Sources and sinks: strict JSON lines, lenient XML, the answer key, and the
stored artefacts. Lines and documents here are made up for the tests."""

import json
import os
import re

import pyarrow as pa
import pytest

from taxonomist.functions import jsonline
from taxonomist.functions.jsonline import parse_line
from taxonomist.sources import answer_key, artifacts, jsonl, xml
from taxonomist.sources.tables import read_table

FEED_SCHEMA = "received_at timestamp, file_name string, line_no bigint, line string"


def _feed(spark, lines):
    rows = [(None, "f", i, x) for i, x in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


@pytest.mark.parametrize("line", ["{", "null", "[1]", '"x"', "", "   ", '{"id": "1"}}',
                                  '{"id": "1", "title": "a"', '{"ccnc_cat": 08.04}',
                                  "{'id': '1'}", '{"a": NaN}', "﻿{}"])
def test_rejected_lines(line):
    assert parse_line(line)[0] is False


@pytest.mark.parametrize("tail, good", [("", True), ("]", False), (" {}", False), (", NaN", False)])
def test_deeply_nested_json(tail, good):
    """Made-up lines nested deeper than a recursive parser can follow."""
    nested = "[" * 50_000 + '{"id": "]\\"["}' + "]" * 50_000
    line = '{"id": 14.10, "title": "a ] \\" [", "content": ' + nested + "}" + tail
    assert parse_line(line) == ((True, "14.10", 'a ] " [', None, None, None) if good else (False,) + (None,) * 5)
    assert parse_line(line.replace("]]", "]}", 1))[0] is False
    assert parse_line("[" * 50_000)[0] is False
    assert parse_line(nested)[0] is False


def test_accepted_lines():
    assert parse_line("{}") == (True, None, None, None, None, None)
    good, ident, title, content, cat, label = parse_line(
        ' {"id": 7, "title": "a\\"b", "content": true, "ccnc_cat": 14.10, "x": [1],'
        ' "ccnc_label": null, "title": "last"}\t')
    assert (good, ident, title, content, cat, label) == (True, "7", "last", None, "14.10", None)


def test_parsed_lines_are_handed_on_in_parts(monkeypatch):
    """A task holds the fields of a few lines, however many come in one batch."""
    monkeypatch.setattr(jsonline, "MAX_HELD_CHARS", 30)
    lines = ['{"id": "1", "title": "a"}', None, "[1]", '{"id": 2}'] * 50
    parts = list(jsonline.parsed_parts(pa.array(lines)))
    assert max(map(len, parts)) <= 4
    assert [tuple(row.values()) for p in parts for row in p.to_pylist()] == [parse_line(line) for line in lines]
    assert not list(jsonline.parsed_parts(pa.array([], pa.string())))


def test_jsonl_split(spark):
    feed = _feed(spark, ["{}", "{", '{"id":"1","ccnc_cat":"14.03"}', "null"])
    good = jsonl.read_news_jsonl(feed).collect()
    bad = jsonl.quarantine_bad_json(feed).collect()
    assert sorted(r.line_no for r in good) == [0, 2]
    assert sorted(r.line for r in bad) == ["null", "{"]


def test_lines_are_parsed_once(spark, capsys):
    """Filtering the usable lines must not parse every line a second time."""
    jsonl.read_news_jsonl(_feed(spark, ["{}"])).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_jsonl_round_trip(spark, scratch):
    # Invented articles with quotes, backslashes, tabs and line breaks.
    rows = [("1", 'say "hi"\\', "a\tb\r\nc", "14.03", None), ("2", None, "", None, "x|y")]
    arts = spark.createDataFrame(rows, "id string, title string, content string, "
                                 "ccnc_cat string, ccnc_label string")
    jsonl.write_jsonl(arts, f"{scratch}/j")
    back = jsonl.read_jsonl_files(spark, f"{scratch}/j").collect()
    assert sorted(tuple(r) for r in back) == sorted(rows, key=lambda r: r[0])


XML_BODY = """<doc id="1"><title>A &amp; B</title><content>x & y <p>z</p>&nbsp;w</content>
<ccnc_cat>01．10</ccnc_cat><ccnc_label>p|c</ccnc_label></doc>
<DOC id='2'><Title> t1 </Title><title>t2</title><content>&lt;b&gt;  q\n r</content>
<ccnc_cat>14.03</ccnc_cat></DOC>
<doc id="3"><title>no end</title><content>lost tag
<doc id="4"><title>four</title><ccnc_cat>39.11</ccnc_cat><ccnc_cat>x</ccnc_cat></doc>"""


def test_xml_lenient(spark):
    chunks = spark.createDataFrame([("f", 0, XML_BODY)], "file_name string, chunk_no long, body string")
    got = {r.id: r for r in xml.read_news_xml(chunks).collect()}
    assert set(got) == {"1", "2", "3", "4"}
    assert got["1"].title == "A & B" and got["1"].content == "x & y z w"
    assert got["1"].ccnc_cat == "01.10" and got["1"].ccnc_label == "p|c"
    assert got["2"].title == "t1 t2" and got["2"].content == "<b> q r"
    assert got["2"].ccnc_label == ""
    assert got["3"].title == "no end"
    assert got["4"].ccnc_cat == "39.11 x" and got["4"].content == ""


def test_xml_document_spanning_chunks(spark):
    half = len(XML_BODY) // 2
    whole = spark.createDataFrame([("f", 0, XML_BODY)], "file_name string, chunk_no long, body string")
    split = spark.createDataFrame([("f", 1, XML_BODY[half:]), ("f", 0, XML_BODY[:half])],
                                  "file_name string, chunk_no long, body string")
    a = sorted(tuple(r) for r in xml.read_news_xml(whole).drop("doc_key").collect())
    b = sorted(tuple(r) for r in xml.read_news_xml(split).drop("doc_key").collect())
    assert a == b


def test_xml_cut_anywhere(spark):
    body = '<doc id="1"><title>a</title></doc>\n<DOC id="2"><title>b</title></DOC><doc id="3"><title>c</title></doc>'
    rows = [row for cut in range(1, len(body))
            for row in ((f"{cut}", 0, body[:cut]), (f"{cut}", 1, body[cut:]))]
    chunks = spark.createDataFrame(rows, "file_name string, chunk_no long, body string")
    got = {}
    for r in xml.read_news_xml(chunks).collect():
        got.setdefault(r.file_name, []).append((r.id, r.title))
    assert {k: sorted(v) for k, v in got.items()} == {
        f"{cut}": [("1", "a"), ("2", "b"), ("3", "c")] for cut in range(1, len(body))}


def test_xml_text_keeps_comparison_signs(spark):
    body = '<doc id="1"><title>if a < b and c > d</title><content>x <b>y</b> <!-- <i> --> 1<2</content></doc>'
    chunks = spark.createDataFrame([("f", 0, body)], "file_name string, chunk_no long, body string")
    (got,) = xml.read_news_xml(chunks).collect()
    assert (got.title, got.content) == ("if a < b and c > d", "x y 1<2")


def test_feed_split_stores_both_tables(spark, scratch):
    feed = spark.createDataFrame(
        [("f", 1, '{"id": "1", "title": "t"}'), ("f", 2, "{"), ("f", 2, "{")],
        "file_name string, line_no long, line string").selectExpr("timestamp'2020-01-01' received_at", "*")
    for _ in range(2):  # a rerun replaces the earlier output
        good, bad = jsonl.split_feed(feed, scratch)
        assert [(r.id, r.title) for r in good.collect()] == [("1", "t")]
        assert [(r.line_no, r.line) for r in bad.collect()] == [(2, "{"), (2, "{")]


def _python_xml(body):
    """A second, regex-over-the-whole-file reading of the same rules."""
    out = []
    starts = [m.start() for m in re.finditer(r"(?i)<doc[\s>/]", body)]
    for i, s in enumerate(starts):
        seg = body[s:starts[i + 1] if i + 1 < len(starts) else len(body)]
        seg_body = re.split(r"(?i)</doc\s*>", seg, maxsplit=1)[0]
        m = re.match(r"""(?is)<doc\b[^>]*?\sid\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", seg)
        ident = "".join(g or "" for g in m.groups()) if m else ""
        fields = []
        for name in ("title", "content", "ccnc_cat", "ccnc_label"):
            parts = re.findall(rf"(?is)<{name}(?:\s[^>]*)?>(.*?)</{name}\s*>", seg_body)
            text = re.sub(r"<[^>]*>", "", " ".join(parts))
            for e, c in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"),
                         ("&nbsp;", " "), ("&amp;", "&")):
                text = text.replace(e, c)
            text = re.sub(r"[ \t\n\r\f]+", " ", text).strip(" ")
            fields.append(text.replace("．", ".") if name == "ccnc_cat" else text)
        out.append((ident, *fields))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_xml_corpus_matches_whole_file_reading(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    chunks = read_table(spark, path, "xml_corpus")
    want = []
    files = {}
    for r in chunks.collect():
        files.setdefault(r.file_name, []).append((r.chunk_no, r.body))
    for name, parts in files.items():
        want += [(name, *d) for d in _python_xml("".join(b for _c, b in sorted(parts)))]
    got = xml.read_news_xml(chunks).drop("doc_key").collect()
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_answer_key(spark):
    lines = [("a", 0, "1\t14\t03"), ("a", 1, "1\t14\t18"), ("a", 2, "2\t39"),
             ("a", 3, "3\t39\t11\tx"), ("a", 4, ""), ("a", 5, "4\t17\t12\t\t")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    key = {r.id: r.category for r in answer_key.read_answer_key(df).collect()}
    assert key == {"1": "14.18", "4": "17.12"}
    dist = {(r.parent, r.child): r.n_lines for r in answer_key.answer_key_distribution(df).collect()}
    assert dist == {("14", "03"): 1, ("14", "18"): 1, ("39", "11"): 1, ("17", "12"): 1}


def test_attach_labels_keeps_unanswered(spark):
    tests = spark.createDataFrame([("1", "t", "c"), ("9", "u", "d")], "id string, title string, content string")
    answers = spark.createDataFrame([("1", "14", "03", "14.03"), ("5", "1", "2", "1.2")],
                                    "id string, parent string, child string, category string")
    got = {r.id: (r.ccnc_cat, r.ccnc_label) for r in answer_key.attach_labels(tests, answers).collect()}
    assert got == {"1": ("14.03", "14.03"), "9": (None, None)}


def test_vocabulary_text_round_trip(spark, scratch):
    vocab = spark.createDataFrame(
        [(0, "it's", 2, 1.009, 0.5), (1, "a_b", 3, 0.0, 1.25), (2, "back\\slash", 2, 2.0000004, 3.0)],
        "idx int, word string, df long, idf double, score double")
    artifacts.write_vocabulary(vocab, f"{scratch}/t", f"{scratch}/p")
    lines = sorted(r.value for r in spark.read.text(f"{scratch}/t").collect())
    assert "{'index':1,'word':'a_b','idf':0.000000,'tf':3,'mi':1.250000}" in lines
    back = {r.word: (r.idx, r.df, r.idf, r.score)
            for r in artifacts.read_vocabulary_text(spark, f"{scratch}/t").collect()}
    assert back == {"it's": (0, 2, 1.009, 0.5), "a_b": (1, 3, 0.0, 1.25),
                    "back\\slash": (2, 2, 2.0, 3.0)}


def test_vocabulary_reader_drops_bad_lines_and_keeps_largest_index(spark):
    lines = spark.createDataFrame([("{'index':1,'word':'w','idf':1.0,'tf':2,'mi':0.0}",),
                                   ("{'index':4,'word':'w','idf':2.0,'tf':2,'mi':0.0}",),
                                   ("garbage",)], "value string")
    got = artifacts.parse_vocabulary_lines(lines).collect()
    assert [(r.word, r.idx, r.idf) for r in got] == [("w", 4, 2.0)]


def test_class_counts_round_trip(spark, scratch):
    counts = spark.createDataFrame([("14", 1, 5), ("14.03", 2, 3), (" 08.04", 2, 1)],
                                   "node string, level int, n_docs long")
    artifacts.write_class_counts(counts, f"{scratch}/c")
    back = sorted(tuple(r) for r in artifacts.read_class_counts_text(spark, f"{scratch}/c").collect())
    assert back == sorted(tuple(r) for r in counts.collect())


def test_prediction_lines(spark, scratch):
    preds = spark.createDataFrame([("3", "14.18", ["14.18"]), ("10", None, []),
                                   ("4", "39.11", ["39.15", "14.03"])],
                                  "id string, category string, predicted array<string>")
    artifacts.write_predictions(preds, f"{scratch}/p")
    got = sorted(r.line for r in artifacts.read_lines(spark, f"{scratch}/p").collect())
    assert got == ["(14.18_3,type_14.18)", "(39.11_4,type_14.03_39.15)", "(_10,type)"]


def test_models_round_trip_reports_missing(spark, scratch):
    models = spark.createDataFrame([("14", None, 3, [0.1, -0.25], 0.0), ("99", None, 1, [1.0, 2.0], 0.0)],
                                   "node string, parent string, n bigint, weights array<double>, intercept double")
    tax = spark.createDataFrame([("14", ["14.03"])], "parent string, children array<string>")
    artifacts.save_models(models, f"{scratch}/m")
    loaded, missing = artifacts.load_models(spark, f"{scratch}/m", tax)
    assert [(r.node, list(r.weights)) for r in loaded.collect()] == [("14", [0.1, -0.25])]
    assert [r.node for r in missing.collect()] == ["14.03"]


def test_xml_export_round_trip(spark, scratch):
    rows = [("1", "A & <b>", 'q"uote', "14.03", "14.03"), ("2", "t", "c", None, None)]
    arts = spark.createDataFrame(rows, "id string, title string, content string, "
                                 "ccnc_cat string, ccnc_label string")
    xml.write_xml(arts, f"{scratch}/x")
    text = "".join(r.value for r in spark.read.text(f"{scratch}/x", wholetext=True).collect())
    assert text.count("<docs>") >= 1
    back = sorted((r.id, r.title, r.content, r.ccnc_cat, r.ccnc_label)
                  for r in xml.read_xml_files(spark, f"{scratch}/x").collect())
    assert back == [("1", "A & <b>", 'q"uote', "14.03", "14.03"), ("2", "t", "c", "", "")]


def test_json_lines_written_from_xml_parse_back(spark, data_root):
    chunks = read_table(spark, os.path.join(data_root, "sf0.001"), "xml_corpus")
    arts = xml.read_news_xml(chunks)
    lines = arts.select("id", "title", "content", "ccnc_cat", "ccnc_label",
                        jsonl.article_json().alias("line")).collect()
    for r in lines:
        obj = json.loads(r.line)
        assert parse_line(r.line)[1:] == (r.id, r.title, r.content, r.ccnc_cat, r.ccnc_label)
        assert set(obj) <= {"id", "title", "content", "ccnc_cat", "ccnc_label"}


def test_xml_document_over_three_chunks(spark):
    cut1, cut2 = XML_BODY.index("x & y"), XML_BODY.index("</content>")
    whole = spark.createDataFrame([("f", 0, XML_BODY)], "file_name string, chunk_no long, body string")
    parts = spark.createDataFrame([("f", 0, XML_BODY[:cut1]), ("f", 1, XML_BODY[cut1:cut2]),
                                   ("f", 2, XML_BODY[cut2:])],
                                  "file_name string, chunk_no long, body string")
    a = sorted(tuple(r) for r in xml.read_news_xml(whole).drop("doc_key").collect())
    b = sorted(tuple(r) for r in xml.read_news_xml(parts).drop("doc_key").collect())
    assert a == b and len(a) == 4
