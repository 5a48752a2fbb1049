"""Lenient reading of XML article corpora stored as ordered text chunks.

A file is the concatenation of its chunks in ``chunk_no`` order; it has no
root element and its markup may be sloppy (bare ``&``, tags in other cases,
repeated or missing fields). Spark's XML reader rejects or loses such
records, so documents are cut out with patterns instead:

* each chunk is split just before every ``<doc`` opening tag;
* every piece gets the number of the document it belongs to, counted over
  the whole file, so a document that continues into the next chunk is stitched
  back together by a group-by over chunk edges only. The count is a running
  sum in two levels: within ranges of chunks, then over the ranges of a file,
  so one large file is spread over many tasks. It is computed once, on a
  narrow projection, stored, and broadcast back when small;
* a document ends at its ``</doc>`` or at the next opening tag, so a
  neighbour's missing end tag never swallows it.

Field text: inner tags removed, the five XML entities decoded (``&amp;``
last, so nothing is decoded twice), ``&nbsp;`` as a space, a bare ``&``
kept, white space runs collapsed and trimmed; repeated elements are joined
with a space and a missing element gives ``''``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from taxonomist.functions.lookup import checked_broadcast
from taxonomist.functions.text import normalize_code
from taxonomist.session import materialize

_OPENING = r"(?i)(?=<doc[\s>/])"
_STARTS_OPEN = r"(?is)^<doc[\s>/].*"
_CUT_OPENING = r"(?i)<(?:d(?:oc?)?)?$"
_ID = r"""(?is)^<doc\b[^>]*?\sid\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))"""
_NOT_IN_XML = r"[^\x09\x0A\x0D\x20-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
_BODY = r"(?is)^(.*?)(?:</doc\s*>|$)"

LABELLED_FIELDS = ("title", "content", "ccnc_cat", "ccnc_label")
MAX_BROADCAST_CHUNKS = 2_000_000
RANGE_CHUNKS = 10_000
UNLABELLED_FIELDS = ("title", "content")


def _element_pattern(name: str) -> str:
    return rf"(?is)<{name}(?:\s[^>]*)?>(.*?)</{name}\s*>"


def clean_text(raw: Column) -> Column:
    """Inner tags removed, entities decoded, white space collapsed and trimmed."""
    s = F.regexp_replace(raw, r"(?s)<!--.*?-->|</?[A-Za-z][^>]*>|<[!?][^>]*>", "")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"),
                         ("&nbsp;", " "), ("&amp;", "&")):
        s = F.replace(s, F.lit(entity), F.lit(char))
    return F.trim(F.regexp_replace(s, r"[ \t\n\r\f]+", " "))


def element_text(body: Column, name: str) -> Column:
    parts = F.regexp_extract_all(body, F.lit(_element_pattern(name)), 1)
    return clean_text(F.array_join(parts, " "))


def chunk_offsets(counts: DataFrame) -> DataFrame:
    """(file_name, chunk_no, cut, before): documents opened before each chunk, and the ``<doc`` cut off in front of it.

    ``counts`` has file_name, chunk_no, n_open, head and tail for each chunk.
    """
    counts = materialize(counts.withColumn("range", F.floor(F.col("chunk_no") / RANGE_CHUNKS)))
    in_range = Window.partitionBy("file_name", "range").orderBy("chunk_no")
    in_file = Window.partitionBy("file_name").orderBy("range")
    ranges = ["file_name", "range"]

    last = counts.groupBy(*ranges).agg(F.max_by("tail", "chunk_no").alias("tail"))
    counts = counts.join(last.select(*ranges, F.lag("tail").over(in_file).alias("tail_before")), ranges)
    cut = F.when(F.row_number().over(in_range) == 1, F.col("tail_before")).otherwise(F.lag("tail").over(in_range))
    counts = counts.withColumn("cut", F.coalesce(cut, F.lit("")))
    completed = (F.col("cut") != "") & F.concat("cut", "head").rlike(_STARTS_OPEN)
    counts = counts.withColumn("cut", F.when(completed, F.col("cut")).otherwise(""))
    counts = counts.withColumn("n_open", F.col("n_open") + (F.col("cut") != "").cast("int"))

    def earlier(window: WindowSpec) -> Column:
        return F.coalesce(F.sum("n_open").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    sums = counts.groupBy(*ranges).agg(F.sum("n_open").alias("n_open"))
    return (counts.join(sums.select(*ranges, earlier(in_file).alias("before_range")), ranges)
            .select("file_name", "chunk_no", "cut", (F.col("before_range") + earlier(in_range)).alias("before")))


def doc_records(chunks: DataFrame) -> DataFrame:
    """(file_name, doc_no, text) per ``<doc>`` element, stitched across chunks.

    Only a chunk's first piece (when it continues an earlier document) and its
    last piece (which may continue into the next chunk) are grouped; every other
    piece is a whole document and never leaves its task. A ``<doc`` that one chunk
    begins and the next one ends is put in front of the latter.
    """
    pieces = chunks.select(
        "file_name", "chunk_no",
        F.split(F.col("body"), _OPENING, -1).alias("pieces"))
    pieces = pieces.select(
        "file_name", "chunk_no", "pieces",
        F.when(F.get(F.col("pieces"), 0).rlike(_STARTS_OPEN), 1).otherwise(0).alias("o0"))
    offsets = materialize(chunk_offsets(pieces.select(
        "file_name", "chunk_no", (F.size("pieces") - 1 + F.col("o0")).alias("n_open"),
        F.substring(F.get("pieces", F.lit(0)), 1, 5).alias("head"),
        F.regexp_extract(F.element_at("pieces", -1), _CUT_OPENING, 0).alias("tail"))))
    placed = pieces.join(checked_broadcast(offsets, MAX_BROADCAST_CHUNKS), ["file_name", "chunk_no"])
    placed = placed.withColumn("o0", F.when(F.col("cut") != "", 1).otherwise(F.col("o0")))
    exploded = placed.select("file_name", "chunk_no", "before", "o0", "cut",
                             F.size("pieces").alias("n"),
                             F.posexplode("pieces").alias("i", "piece"))
    exploded = exploded.withColumn(
        "piece", F.when(F.col("i") == 0, F.concat("cut", "piece")).otherwise(F.col("piece")))
    doc_no = F.col("before") + F.col("o0") + F.col("i")
    keyed = exploded.select("file_name", "chunk_no", "i", doc_no.alias("doc_no"), "piece",
                            ((F.col("i") == F.col("n") - 1)
                             | ((F.col("i") == 0) & (F.col("o0") == 0))).alias("edge"))
    keyed = keyed.where(F.col("doc_no") > 0)
    whole = keyed.where(~F.col("edge")).select("file_name", "doc_no", F.col("piece").alias("text"))
    stitched = (keyed.where(F.col("edge"))
                .groupBy("file_name", "doc_no")
                .agg(F.array_sort(F.collect_list(F.struct("chunk_no", "i", "piece"))).alias("parts")))
    text = F.array_join(F.transform("parts", lambda p: p["piece"]), "")
    return whole.unionByName(stitched.select("file_name", "doc_no", text.alias("text")))


def parse_records(records: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    body = F.regexp_extract(F.col("text"), _BODY, 1)
    ident = F.concat(*[F.regexp_extract(F.col("text"), _ID, g) for g in (1, 2, 3)])
    cols = [F.col("file_name"), F.col("doc_no"), ident.alias("id")]
    for name in fields:
        value = element_text(body, name)
        if name == "ccnc_cat":
            value = normalize_code(value)
        cols.append(value.alias(name))
    return records.select(*cols)


def read_news_xml(chunks: DataFrame) -> DataFrame:
    """Labelled articles: file_name, id, title, content, ccnc_cat, ccnc_label.

    ``doc_key`` (file name and position) identifies each document.
    """
    parsed = parse_records(doc_records(chunks), LABELLED_FIELDS)
    return parsed.select(
        "file_name", "id", *LABELLED_FIELDS,
        F.concat_ws("#", F.col("file_name"), F.col("doc_no").cast("string")).alias("doc_key"))


def read_unlabelled_xml(chunks: DataFrame) -> DataFrame:
    """Unlabelled test articles: file_name, id, title, content."""
    parsed = parse_records(doc_records(chunks), UNLABELLED_FIELDS)
    return parsed.select("file_name", "id", *UNLABELLED_FIELDS)


def write_xml(articles: DataFrame, path: str, root: str = "docs",
              fields: tuple[str, ...] = LABELLED_FIELDS) -> None:
    """Write one XML document per output file, with a root element around the ``<doc id=...>`` elements.

    Null fields are left out. Characters that XML cannot hold become spaces.
    """
    text = lambda name: F.regexp_replace(F.col(name).cast("string"), _NOT_IN_XML, " ").alias(name)
    rows = articles.select(F.coalesce(text("id"), F.lit("")).alias("_id"), *[text(f) for f in fields])
    rows.write.mode("overwrite").option("rootTag", root).option("rowTag", "doc").option("declaration", "").xml(path)


def read_xml_files(spark, path: str) -> DataFrame:
    """Read XML files written by ``write_xml`` (or any file of ``<doc>`` elements)."""
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.lit(0).cast("long").alias("chunk_no"),
        F.col("value").alias("body"))
    return read_news_xml(files)
