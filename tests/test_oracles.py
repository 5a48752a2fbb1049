"""Queries against their reference SQL, run in DuckDB over the same tables."""

import datetime as dt
import os

import duckdb
import pytest

from taxonomist.oracles import ORACLE_SQL
from taxonomist.plans import catalog

TABLES = ["articles", "stop_words", "lexicon", "feed_lines", "answer_lines"]


def _norm(v):
    if isinstance(v, float):
        return 0.0 if v == 0 else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_query_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    want = con.execute(ORACLE_SQL[name]).fetchall()
    got = getattr(catalog, name)(spark, path).collect()
    assert _rows(got) == _rows(want)
