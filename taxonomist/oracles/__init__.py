"""Reference SQL (DuckDB dialect) of the queries that plain SQL can state.

Each statement lives beside the code of its query and reads the input tables
as views named after them; this module only gathers them by query name.
"""

from taxonomist.functions.text import TOKENIZE_CORPUS_SQL
from taxonomist.operators.approx import FEED_DELIVERY_REPORT_SQL
from taxonomist.operators.corpus import DUPLICATE_ARTICLES_SQL, NORMALIZE_LABELS_SQL
from taxonomist.operators.terms import TERM_SPACE_SQL
from taxonomist.sources.answer_key import ANSWER_KEY_DISTRIBUTION_SQL, READ_ANSWER_KEY_SQL
from taxonomist.sources.jsonl import QUARANTINE_BAD_JSON_SQL

ORACLE_SQL: dict[str, str] = {
    "normalize_labels": NORMALIZE_LABELS_SQL,
    "duplicate_articles": DUPLICATE_ARTICLES_SQL,
    "tokenize_corpus": TOKENIZE_CORPUS_SQL,
    "term_space": TERM_SPACE_SQL,
    "read_answer_key": READ_ANSWER_KEY_SQL,
    "answer_key_distribution": ANSWER_KEY_DISTRIBUTION_SQL,
    "answer_key_statistics_job": ANSWER_KEY_DISTRIBUTION_SQL,
    "quarantine_bad_json": QUARANTINE_BAD_JSON_SQL,
    "feed_delivery_report": FEED_DELIVERY_REPORT_SQL,
}
