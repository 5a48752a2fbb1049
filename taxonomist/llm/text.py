"""Column expressions shared by the text operators.

White space is space, tab, line feed, vertical tab, form feed and carriage
return; a word is a maximal run of other characters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_CHARS = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    return F.array_remove(F.split(text, SPACE_RUN), "")


def n_words(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def without(text: Column, characters: str) -> Column:
    """The text with every listed character removed."""
    return reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), characters, text)


def one_space(text: Column) -> Column:
    """Each run of white space as one space."""
    return F.regexp_replace(text, SPACE_RUN, " ")
