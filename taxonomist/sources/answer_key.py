"""The test set's answer key: ``id TAB parent TAB child`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _is_blank(line) -> F.Column:
    return line.rlike(r"^\s*$")


def read_answer_key(lines: DataFrame) -> DataFrame:
    """One code per id, from its last valid line in (file_name, line_no) order.

    Trailing tabs are stripped before splitting; blank lines and lines without
    exactly three fields are skipped; fields are kept as written.
    """
    fields = F.split(F.regexp_replace(F.col("line"), r"\t+$", ""), "\t", -1)
    kept = (lines.select("file_name", "line_no", "line", fields.alias("f"))
            .where(~_is_blank(F.col("line")) & (F.size("f") == 3)))
    latest = kept.groupBy(F.col("f")[0].alias("id")).agg(
        F.max_by(F.struct(F.col("f")[1].alias("parent"), F.col("f")[2].alias("child")),
                 F.struct("file_name", "line_no")).alias("a"))
    return latest.select("id", "a.parent", "a.child",
                         F.concat(F.col("a.parent"), F.lit("."), F.col("a.child")).alias("category"))


def answer_key_distribution(lines: DataFrame) -> DataFrame:
    """Lines per (parent, child), every line with at least three fields counted."""
    fields = F.split(F.col("line"), "\t", -1)
    kept = (lines.select(fields.alias("f"), "line")
            .where(~_is_blank(F.col("line")) & (F.size("f") >= 3)))
    return (kept.groupBy(F.col("f")[1].alias("parent"), F.col("f")[2].alias("child"))
            .agg(F.count(F.lit(1)).alias("n_lines")))


def attach_labels(tests: DataFrame, answers: DataFrame) -> DataFrame:
    """Left join of test articles to answers on id; no answer gives null codes."""
    a = answers.select(F.col("id").alias("_aid"), F.col("category").alias("_code"))
    joined = tests.join(a, tests["id"] == a["_aid"], "left")
    return joined.select("id", "title", "content", F.col("_code").alias("ccnc_cat"),
                         F.col("_code").alias("ccnc_label"))


# Reference SQL (DuckDB): the last valid answer line per id.
READ_ANSWER_KEY_SQL = r"""
WITH kept AS (
  SELECT file_name, line_no, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM answer_lines
  WHERE NOT regexp_full_match(line, '\s*')
), ranked AS (
  SELECT f, row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) AS r
  FROM kept WHERE len(f) = 3
)
SELECT f[1] AS id, f[2] AS parent, f[3] AS child, f[2] || '.' || f[3] AS category
FROM ranked WHERE r = 1
"""

# Reference SQL (DuckDB): answer lines per (parent, child), every line counted.
ANSWER_KEY_DISTRIBUTION_SQL = r"""
SELECT f[2] AS parent, f[3] AS child, count(*) AS n_lines
FROM (SELECT line, string_split(line, chr(9)) AS f FROM answer_lines)
WHERE NOT regexp_full_match(line, '\s*') AND len(f) >= 3
GROUP BY 1, 2
"""
