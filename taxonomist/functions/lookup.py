"""Small dimension tables shipped to every task, behind an explicit size check.

A broadcast is only used for tables whose size is bounded by construction
(the vocabulary has at most ``k`` words) or checked here at run time; above
the bound the caller gets a plain shuffle join. Tables read by higher-order
functions travel as constants, cut into groups of bounded size.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
#: Values (numbers or strings) in one constant.
MAX_CONSTANT_VALUES = 5_000_000


def row_count_within(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows (reads at most limit+1 rows)."""
    return df.limit(limit + 1).count() <= limit


def checked_broadcast(df: DataFrame, limit: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``limit`` rows, else ``df`` as is."""
    return F.broadcast(df) if row_count_within(df, limit) else df


def json_literal(value, schema: str) -> Column:
    """A model-sized Python value as one constant expression of ``schema``.

    ``from_json`` of a constant string is folded into a single literal by the
    optimizer, so higher-order functions read it in place and no row carries a
    copy. Doubles survive the trip exactly (shortest round-trip decimal form).
    """
    return F.from_json(F.lit(json.dumps(value, allow_nan=False)), schema)


def constant_groups(df: DataFrame, schema: str, max_values: int = MAX_CONSTANT_VALUES) -> Iterator[Column]:
    """The rows of ``df`` as constant arrays of structs, each of at most ``max_values`` values.

    ``schema`` lists the struct's fields (``name:type``), which are columns of
    ``df``. The driver holds one group at a time; an empty table gives one
    empty array.
    """
    def constant(rows: list[dict]) -> Column:
        return json_literal(rows, f"array<struct<{schema}>>")

    fields = [f.split(":")[0] for f in schema.split(",")]
    group: list[dict] = []
    values, groups = 0, 0
    for row in df.select(*fields).toLocalIterator(prefetchPartitions=True):
        size = sum(len(v) if isinstance(v, list) else 1 for v in row)
        if group and values + size > max_values:
            yield constant(group)
            group, values, groups = [], 0, groups + 1
        group.append(row.asDict())
        values += size
    if group or not groups:
        yield constant(group)


def with_each(df: DataFrame, table: DataFrame, schema: str,
              max_values: int = MAX_CONSTANT_VALUES) -> DataFrame:
    """Every row of ``df`` beside every row of a dimension table, for results defined as that grid."""
    return reduce(DataFrame.unionByName, [df.select("*", F.inline(group))
                                          for group in constant_groups(table, schema, max_values)])
