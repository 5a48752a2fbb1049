"""Dictionary segmentation of Han text and stop-word removal.

Chinese script has no spaces, so words are cut from each run of Han
characters by greedy longest match against a lexicon: at each position the
longest lexicon word starting there is taken, else the single character.
Outside Han runs a token is a maximal run of letters and digits.

The cut is a sequential walk over each run, which Spark's built-in
expressions cannot state without quadratic array copies, so it runs as an
Arrow UDF. The lexicon and the stop list are dimension tables:
their row counts are checked before they are broadcast to the executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxonomist.functions.lookup import row_count_within
from taxonomist.session import materialize, ship_package

# Runs of Han characters (U+4E00..U+9FFF), or runs of other letters/digits.
_PIECE = re.compile("[\u4e00-\u9fff]+|[^\\W_\u4e00-\u9fff]+")

DEFAULT_MAX_LEXICON_ROWS = 5_000_000
DEFAULT_MAX_STOP_WORDS = 1_000_000
# A task holds about so many tokens as Python strings, which take ten times the memory of Arrow's.
MAX_HELD_TOKENS = 100_000


def cut_han_run(run: str, lexicon: frozenset, max_len: int) -> list[str]:
    """Greedy longest-match cut of one Han run."""
    out = []
    i, n = 0, len(run)
    while i < n:
        for size in range(min(max_len, n - i), 1, -1):
            piece = run[i:i + size]
            if piece in lexicon:
                out.append(piece)
                i += size
                break
        else:
            out.append(run[i])
            i += 1
    return out


def segment_text(text: str | None, lexicon: frozenset, max_len: int) -> list[str]:
    """Tokens of one text in order, with repeats."""
    if not text:
        return []
    out: list[str] = []
    for piece in _PIECE.findall(text):
        if "\u4e00" <= piece[0] <= "\u9fff":
            if max_len >= 2:
                out.extend(cut_han_run(piece, lexicon, max_len))
            else:
                out.extend(piece)
        else:
            out.append(piece)
    return out


def _word_list(df: DataFrame) -> DataFrame:
    return df.select("word").where(F.col("word").isNotNull()).distinct()


@dataclass
class Segmenter:
    """Lexicon tokens and stop-word-free terms of text columns.

    With a lexicon and a stop list within the broadcast bounds, ``add_terms``
    segments row by row without a shuffle. Above them both stay distributed:
    each Han run's candidate substrings are joined with the lexicon, each run
    is cut with only the words found in it, and stop words leave by a join.
    """

    spark: SparkSession
    broadcast: object
    lexicon: DataFrame
    max_len: int
    stop_words: DataFrame | None

    @property
    def distributed(self) -> bool:
        return self.broadcast is None

    def add_terms(self, df: DataFrame, key: str | None, fields: tuple[str, ...] = ("title", "content"),
                  out: str | None = "terms", drop_stop_words: bool = True) -> DataFrame:
        """Adds the tokens of ``fields``: one column ``out`` (fields in order) or,
        with ``out=None``, one ``<field>_tokens`` column per field.

        ``key`` must be non-null and unique per row; without one, the rows are
        numbered and stored first where a join needs a key.
        """
        if not self.distributed:
            tokens = _segment_udf(self.broadcast, drop_stop_words)(F.array(*fields))
            if out is None:
                rows = df.withColumn("_tokens", tokens)
                return rows.select(*df.columns, *[F.col("_tokens")[i].alias(f"{f}_tokens") for i, f in enumerate(fields)])
            return df.withColumn(out, F.flatten(tokens))
        if key is None:
            numbered = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
            return _join_segment(self, numbered, "_row", fields, out, drop_stop_words).drop("_row")
        return _join_segment(self, df, key, fields, out, drop_stop_words)


def token_lists(rows: pa.Array, tokens_of: Callable[[str | None], list[str]]) -> Iterator[pa.Array]:
    """The tokens of each text of each row, handed on whenever ``MAX_HELD_TOKENS`` have come together."""
    kind = pa.list_(pa.list_(pa.string()))
    held, size = [], 0
    for texts in rows:
        held.append([tokens_of(text) for text in texts.as_py()])
        size += sum(map(len, held[-1]))
        if size >= MAX_HELD_TOKENS:
            yield pa.array(held, kind)
            held, size = [], 0
    yield pa.array(held, kind)


def _segment_udf(bc, drop_stop_words: bool):
    @F.arrow_udf("array<array<string>>")
    def segment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lexicon, max_len, stops = bc.value

        def tokens_of(text: str | None) -> list[str]:
            tokens = segment_text(text, lexicon, max_len)
            return [w for w in tokens if w not in stops] if drop_stop_words else tokens

        for rows in batches:
            yield from token_lists(rows, tokens_of)

    return segment


_HAN = "\\x{4E00}-\\x{9FFF}"
_PIECE_PATTERN = f"[{_HAN}]+|[\\p{{L}}\\p{{N}}&&[^{_HAN}]]+"


def _cut_udf(max_len: int):
    @F.pandas_udf("array<string>")
    def cut(runs: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([cut_han_run(r, frozenset(f) if f is not None else frozenset(), max_len)
                          for r, f in zip(runs, found)])

    return cut


def _words_of(i: int | None) -> Column:
    """The collected words in text order, of field number ``i`` or of all fields."""
    words = F.col("_words") if i is None else F.filter("_words", lambda w: w["field"] == i)
    return F.transform(words, lambda w: w["word"])


def _join_segment(seg: "Segmenter", df: DataFrame, key: str, fields: tuple[str, ...],
                  out: str | None, drop_stop_words: bool) -> DataFrame:
    texts = df.select(key, F.inline(F.array(*[
        F.struct(F.lit(i).alias("field"), F.coalesce(F.col(f), F.lit("")).alias("text"))
        for i, f in enumerate(fields)])))
    pieces = texts.select(key, "field", F.posexplode(
        F.regexp_extract_all("text", F.lit(_PIECE_PATTERN), 0)).alias("pos", "piece"))
    is_han = F.col("piece").rlike(f"^[{_HAN}]")
    han = pieces.where(is_han)
    starts = han.select(key, "field", "pos", "piece",
                        F.explode(F.sequence(F.lit(0), F.length("piece") - 1)).alias("i"))
    sizes = F.sequence(F.lit(2), F.lit(max(seg.max_len, 2)))
    cands = (starts.select(key, "field", "pos", "piece", "i", F.explode(sizes).alias("l"))
             .where(F.col("i") + F.col("l") <= F.length("piece"))
             .select(key, "field", "pos",
                     F.substring(F.col("piece"), F.col("i") + 1, F.col("l")).alias("word")))
    found = (cands.join(_word_list(seg.lexicon), "word", "left_semi")
             .groupBy(key, "field", "pos").agg(F.collect_set("word").alias("found")))
    cut = (han.join(found, [key, "field", "pos"], "left")
           .select(key, "field", "pos",
                   _cut_udf(seg.max_len)(F.col("piece"), F.col("found")).alias("toks")))
    plain = pieces.where(~is_han).select(key, "field", "pos", F.array("piece").alias("toks"))
    words = cut.unionByName(plain).select(key, "field", "pos", F.posexplode("toks").alias("i", "word"))
    if drop_stop_words and seg.stop_words is not None:
        words = words.join(_word_list(seg.stop_words), "word", "left_anti")
    grouped = words.groupBy(key).agg(
        F.array_sort(F.collect_list(F.struct("field", "pos", "i", "word"))).alias("_words"))
    if out is None:
        cols = [_words_of(i).alias(f"{f}_tokens") for i, f in enumerate(fields)]
    else:
        cols = [_words_of(None).alias(out)]
    per_row = grouped.select(key, *cols)
    joined = df.join(per_row, key, "left")
    names = [f"{f}_tokens" for f in fields] if out is None else [out]
    empty = F.array().cast("array<string>")
    for n in names:
        joined = joined.withColumn(n, F.coalesce(F.col(n), empty))
    return joined


def make_segmenter(spark: SparkSession, lexicon: DataFrame, stop_words: DataFrame | None,
                   max_lexicon_rows: int = DEFAULT_MAX_LEXICON_ROWS,
                   max_stop_words: int = DEFAULT_MAX_STOP_WORDS) -> Segmenter:
    """Build the segmenter from the lexicon(word) and stop_words(word) tables.

    Stop words match exactly as stored: case-sensitive, untrimmed, so an entry
    with a leading space or a byte-order mark matches no token. Both lists are
    broadcast when they have at most ``max_lexicon_rows`` and ``max_stop_words``
    words, else they stay distributed tables (see ``Segmenter``).
    """
    ship_package(spark)
    words = _word_list(lexicon)
    small = row_count_within(words, max_lexicon_rows) and (
        stop_words is None or row_count_within(_word_list(stop_words), max_stop_words))
    if small:
        stops = frozenset() if stop_words is None else frozenset(r[0] for r in _word_list(stop_words).collect())
        lex = frozenset(r[0] for r in words.collect())
        max_len = max((len(w) for w in lex), default=0)
        bc = spark.sparkContext.broadcast((lex, max_len, stops))
        return Segmenter(spark, bc, lexicon, max_len, stop_words)
    max_len = words.agg(F.max(F.length("word"))).first()[0] or 0
    return Segmenter(spark, None, lexicon, int(max_len), stop_words)
