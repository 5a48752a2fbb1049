"""Strict parsing of one JSON article per line.

A line is usable only if it is exactly one RFC 8259 JSON object with white
space around it. Spark's JSON reader is more lenient (it accepts trailing
tokens and rewrites numbers such as ``14.10`` to ``14.1``), so validation and
field extraction run in a small Arrow UDF over Python's standard
parser, with numbers kept as their literal text. The result always has the
fixed five-field article schema; nothing is inferred.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxonomist.session import ship_package

ARTICLE_FIELDS = ("id", "title", "content", "ccnc_cat", "ccnc_label")

# A task holds about so many characters of lines and their fields as Python strings.
MAX_HELD_CHARS = 1_000_000

PARSED_SCHEMA = T.StructType(
    [T.StructField("good", T.BooleanType())]
    + [T.StructField(f, T.StringType()) for f in ARTICLE_FIELDS])


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


_decoder = json.JSONDecoder(parse_int=str, parse_float=str, parse_constant=_reject_constant)


def _clean(value):
    """Strings stay; numbers arrive as their literal text; other values are null."""
    if isinstance(value, str):
        try:
            value.encode("utf-8")
        except UnicodeEncodeError:
            value = value.encode("utf-8", "replace").decode("utf-8")
        return value
    return None


_MARKS = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|[\[{]|[\]}]', re.S)


def _decode_deep(line: str):
    """Decodes JSON nested deeper than the parser's stack, one container at a time.

    Each closed container is checked alone and then stands as ``null`` in the
    one around it; article fields never take nested values, so none is lost.
    """
    open_parts: list[list[str]] = [[]]
    done = 0
    for mark in _MARKS.finditer(line):
        open_parts[-1].append(line[done:mark.start()])
        done = mark.end()
        if mark[0] in ("[", "{"):
            open_parts.append([mark[0]])
        elif mark[0] in ("]", "}") and len(open_parts) > 1:
            container = "".join(open_parts.pop()) + mark[0]
            _decoder.decode(container)
            open_parts[-1].append("null" if len(open_parts) > 1 else container)
        else:
            open_parts[-1].append(mark[0])
    if len(open_parts) > 1:
        raise ValueError("not JSON: a container is not closed")
    return _decoder.decode("".join(open_parts[0]) + line[done:])


def _decode(line: str):
    try:
        return _decoder.decode(line)
    except RecursionError:
        return _decode_deep(line)


def parse_line(line: str | None) -> tuple:
    """(good, id, title, content, ccnc_cat, ccnc_label) for one line."""
    if line is None:
        return (False,) + (None,) * len(ARTICLE_FIELDS)
    try:
        obj = _decode(line)
    except ValueError:
        return (False,) + (None,) * len(ARTICLE_FIELDS)
    if not isinstance(obj, dict):
        return (False,) + (None,) * len(ARTICLE_FIELDS)
    return (True,) + tuple(_clean(obj.get(f)) for f in ARTICLE_FIELDS)


def _columns(rows: list[tuple]) -> pa.StructArray:
    kinds = [pa.bool_()] + [pa.string()] * len(ARTICLE_FIELDS)
    return pa.StructArray.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], ["good", *ARTICLE_FIELDS])


def parsed_parts(lines: pa.Array) -> Iterator[pa.StructArray]:
    """The parsed lines in order, handed on whenever ``MAX_HELD_CHARS`` have come together."""
    held, size = [], 0
    for line in lines:
        text = line.as_py()
        held.append(parse_line(text))
        size += len(text or "")
        if size >= MAX_HELD_CHARS:
            yield _columns(held)
            held, size = [], 0
    if held:
        yield _columns(held)


@F.arrow_udf(PARSED_SCHEMA)
def _parse_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for lines in batches:
        yield from parsed_parts(lines)


def parse_article_json(line: Column) -> Column:
    """Struct of ``good`` and the five article fields for a JSON line.

    Marked as non-deterministic, since Spark would otherwise parse every line
    once to filter by ``good`` and again for the fields, in a second Python worker.
    """
    ship_package()
    return _parse_udf.asNondeterministic()(line)
