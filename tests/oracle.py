"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import math
import os
from collections import Counter

import duckdb

from sluice.plans import sql_file

TABLES = ("statuses", "status_payloads", "access_lines")


def duck(tables_dir: str, *statements: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    for s in statements[:-1]:
        con.execute(s)
    cur = con.execute(statements[-1])
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tzinfo") and hasattr(v, "timestamp"):
        return round(v.timestamp(), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    return v


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def oracle_rows(tables_dir: str, name: str, prelude=("parsed_access_lines",)):
    stmts = [sql_file(p) for p in prelude] + [sql_file(name)]
    cols, rows = duck(tables_dir, *stmts)
    return cols, [tuple(_norm(x) for x in r) for r in rows]


def assert_same(df, tables_dir: str, name: str, prelude=("parsed_access_lines",)):
    cols, expected = oracle_rows(tables_dir, name, prelude)
    assert list(df.columns) == cols, (df.columns, cols)
    got = spark_rows(df)
    ce, cg = Counter(expected), Counter(got)
    missing = list((ce - cg).elements())[:5]
    extra = list((cg - ce).elements())[:5]
    assert not missing and not extra, f"{name}: {len(got)} rows vs {len(expected)}; missing {missing} extra {extra}"
    return len(got)
