"""Exact ordering of the smoothed PMI ratio ``(a*N + 1) / (df*n_c + 1)``.

Products of counts overflow 64-bit integers at corpus scale, and distinct
ratios can agree in every bit of a double. The ratio is therefore kept as an
exact fraction in ``decimal(38,0)`` and ordered by a key of its integer part
followed by 16-digit groups of its decimal expansion, obtained by long
division. Equal fractions give equal keys; distinct fractions whose
denominators multiply to below 10**(16*FRACTION_GROUPS) give distinct keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = "decimal(38,0)"
FRACTION_GROUPS = 3
_GROUP = 10 ** 16


def exact(c: Column) -> Column:
    return c.cast(EXACT)


def _div(p: Column, q: Column) -> Column:
    return F.call_function("div", p, q)


KEY_FIELDS = ("whole",) + tuple(f"frac{i}" for i in range(FRACTION_GROUPS))


def ratio_key_columns(p: Column, q: Column) -> list[Column]:
    """Integer part and 16-digit fraction groups of p/q (p >= 0, q > 0, integral)."""
    p, q = exact(p), exact(q)
    whole = _div(p, q)
    cols = [whole.alias("whole")]
    rem = p - exact(whole) * q
    for i in range(FRACTION_GROUPS):
        scaled = rem * F.lit(_GROUP).cast(EXACT)
        digit = _div(scaled, q)
        cols.append(digit.alias(f"frac{i}"))
        rem = scaled - exact(digit) * q
    return cols


def with_ratio(df: DataFrame, p: Column, q: Column, name: str = "ratio") -> DataFrame:
    """Adds ``name``: struct(whole, frac0.., p, q) of the exact fraction p/q.

    Each long-division step is its own projection, so p, q and any scalar
    subquery inside them are evaluated once per row.
    """
    out = df.withColumn("_p", exact(p)).withColumn("_q", exact(q))
    out = out.withColumn("_w", _div(F.col("_p"), F.col("_q")))
    out = out.withColumn("_r", F.col("_p") - exact(F.col("_w")) * F.col("_q"))
    fields = [F.col("_w").alias("whole")]
    for i in range(FRACTION_GROUPS):
        out = out.withColumn("_s", F.col("_r") * F.lit(_GROUP).cast(EXACT))
        out = out.withColumn(f"_f{i}", _div(F.col("_s"), F.col("_q")))
        out = out.withColumn("_r", F.col("_s") - exact(F.col(f"_f{i}")) * F.col("_q"))
        fields.append(F.col(f"_f{i}").alias(f"frac{i}"))
    packed = F.struct(*fields, F.col("_p").alias("p"), F.col("_q").alias("q"))
    temps = ["_p", "_q", "_w", "_r", "_s"] + [f"_f{i}" for i in range(FRACTION_GROUPS)]
    return out.withColumn(name, packed).drop(*temps)


def ratio_sort(key: str, descending: bool = True) -> list[Column]:
    """Sort expressions on the fields of a ratio-key struct column."""
    cols = [F.col(f"{key}.{f}") for f in KEY_FIELDS]
    return [c.desc() if descending else c.asc() for c in cols]


def pmi_numerator(a: Column, n_docs: Column) -> Column:
    return exact(a) * exact(n_docs) + F.lit(1).cast(EXACT)


def pmi_denominator(df: Column, n_c: Column) -> Column:
    return exact(df) * exact(n_c) + F.lit(1).cast(EXACT)


def log_ratio(p: Column, q: Column) -> Column:
    """ln(p/q) in double precision, for reporting."""
    return F.log(p.cast("double") / q.cast("double"))
