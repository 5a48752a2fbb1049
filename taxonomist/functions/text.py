"""Column expressions on codes and text. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The full-width full stop that some sources use inside category codes.
FULLWIDTH_DOT = "．"

# Han characters that are segmented (one token each without a lexicon).
HAN_CLASS = r"\x{4E00}-\x{9FFF}"

# One token: a single Han character, or a maximal run of other letters and
# digits (Unicode categories L and N), kept as written.
TOKEN_PATTERN = rf"[{HAN_CLASS}]|[\p{{L}}\p{{N}}&&[^{HAN_CLASS}]]+"


def normalize_code(code: Column) -> Column:
    """Replace every full-width dot with an ASCII dot; nothing else changes."""
    return F.translate(code, FULLWIDTH_DOT, ".")


def parent_code(category: Column) -> Column:
    """The text before the first dot, or the whole code; null stays null."""
    return F.substring_index(category, ".", 1)


def is_dotted(category: Column) -> Column:
    """True when the code has a child part; false for null codes."""
    return F.coalesce(category.contains("."), F.lit(False))


def tokenize(text: Column) -> Column:
    """Tokens of one text in order; null or empty text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN_PATTERN), 0)


def tokenize_title_content(title: Column, content: Column) -> Column:
    """Title tokens followed by content tokens; the title has no extra weight."""
    return F.concat(tokenize(title), tokenize(content))


# Reference SQL (DuckDB) for the lexicon-free tokenisation of distinct article rows.
TOKENIZE_CORPUS_SQL = r"""
SELECT id, ccnc_cat,
       list_concat(
         regexp_extract_all(coalesce(title, ''), '[\x{4E00}-\x{9FFF}]|(?:[^\P{L}\x{4E00}-\x{9FFF}]|\p{N})+'),
         regexp_extract_all(coalesce(content, ''), '[\x{4E00}-\x{9FFF}]|(?:[^\P{L}\x{4E00}-\x{9FFF}]|\p{N})+')
       ) AS tokens
FROM (SELECT DISTINCT * FROM articles)
"""
