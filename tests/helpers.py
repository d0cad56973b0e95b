import datetime
import decimal
import math
from collections import defaultdict

import duckdb


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows):
    return [tuple(_norm(x) for x in r) for r in rows]


def rows_of(df):
    return normalize(df.collect())


def duck_rows(con, sql):
    return normalize(con.execute(sql).fetchall())


def _split(row):
    exact = tuple("<float>" if isinstance(v, float) else v for v in row)
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _close(a, b):
    return all(
        (math.isnan(x) and math.isnan(y)) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9) for x, y in zip(a, b)
    )


def assert_same_rows(got, want, limit=5):
    """Multiset equality; float fields compare with a relative tolerance
    because sums of doubles depend on summation order."""
    g, w = defaultdict(list), defaultdict(list)
    for r in got:
        e, f = _split(r)
        g[e].append(f)
    for r in want:
        e, f = _split(r)
        w[e].append(f)
    problems = []
    for key in set(g) | set(w):
        a, b = sorted(g.get(key, [])), sorted(w.get(key, []))
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append((key, a[:3], b[:3]))
    if problems:
        raise AssertionError(f"rows differ: got {len(got)}, want {len(want)}; first differences: {problems[:limit]}")


def duck(data_dir: str, names) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for n in names:
        con.execute(f"create view {n} as select * from '{data_dir}/{n}.parquet'")
    return con
