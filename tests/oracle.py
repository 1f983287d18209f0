"""Compare a Spark DataFrame with a DuckDB statement over the same tables."""

import glob
import math
import os

import duckdb


def duck(base_dir: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 4)) for x in row)


def _close(a, b, rel=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return abs(fa - fb) <= rel * max(1.0, abs(fa), abs(fb))
    if isinstance(a, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def compare(df, con, sql, rel=1e-6):
    """Return a list of mismatch descriptions (empty when equal as multisets)."""
    cols = df.columns
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    exp_rows = res.fetchall()
    if names != cols:
        return [f"columns differ: {cols} vs {names}"]
    got.sort(key=_key)
    exp = sorted(exp_rows, key=_key)
    if len(got) != len(exp):
        return [f"row count {len(got)} vs {len(exp)}"]
    bad = []
    for g, e in zip(got, exp):
        if not all(_close(a, b, rel) for a, b in zip(g, e)):
            bad.append(f"{g} != {e}")
            if len(bad) > 5:
                break
    return bad
