"""Comparing query results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from tallyhouse.sources.feeds import FEED_COLUMNS, OTHER_FEEDS


def duckdb_over(feed_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every feed registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in [*FEED_COLUMNS, *OTHER_FEEDS]:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feed_dir}/{name}.parquet')")
    return con


def normalize(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return round(float(v), 6)
    return v


def rows_of_spark(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return cols, [tuple(normalize(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duckdb(con, sql, drop=()):
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    keep = [i for i, n in enumerate(names) if n not in drop]
    return [names[i] for i in keep], [tuple(normalize(r[i]) for i in keep) for r in rel.fetchall()]


def assert_same_rows(spark_rows, sql_rows, limit: int = 5):
    got, want = Counter(spark_rows), Counter(sql_rows)
    if got != want:
        extra = list((got - want).elements())[:limit]
        missing = list((want - got).elements())[:limit]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(want.values())} expected\n"
            f"unexpected: {extra}\nmissing: {missing}")
