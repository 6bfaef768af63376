"""Compare a Spark result with DuckDB reference SQL over the same stored tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb


def duck(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(base_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _exact(rows):
    return [tuple(None if isinstance(x, float) else x for x in r) for r in rows]


def _floats_close(a, b) -> bool:
    """Rows already match on their non-float fields; compare floats with a relative tolerance."""
    def groups(rows):
        out = {}
        for r in rows:
            key = tuple(None if isinstance(x, float) else x for x in r)
            out.setdefault(key, []).append(tuple(x for x in r if isinstance(x, float)))
        return {k: sorted(v) for k, v in out.items()}

    ga, gb = groups(a), groups(b)
    for key, fa in ga.items():
        fb = gb.get(key, [])
        if len(fa) != len(fb):
            return False
        for x, y in zip(fa, fb):
            if not all(math.isclose(p, q, rel_tol=1e-9, abs_tol=1e-12) for p, q in zip(x, y)):
                return False
    return True


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_matches(df, base_dir: str, sql: str, ordered_by: list[str] | None = None) -> int:
    """Equal column names and equal rows as multisets; optionally equal order on keys."""
    s_cols, s_rows = rows_of(df)
    d_cols, d_raw = duck(base_dir, sql)
    d_rows = [tuple(_norm(x) for x in r) for r in d_raw]
    assert s_cols == d_cols, (s_cols, d_cols)
    cs, cd = Counter(_exact(s_rows)), Counter(_exact(d_rows))
    if cs != cd or not _floats_close(s_rows, d_rows):
        only_s = list((cs - cd).elements())[:5]
        only_d = list((cd - cs).elements())[:5]
        raise AssertionError(
            f"{len(s_rows)} vs {len(d_rows)} rows; spark only {only_s}; duckdb only {only_d}"
        )
    if ordered_by:
        idx = [s_cols.index(c) for c in ordered_by]
        s_keys = [tuple(r[i] for i in idx) for r in s_rows]
        d_keys = [tuple(r[i] for i in idx) for r in d_rows]
        assert s_keys == d_keys, "row order differs"
    return len(s_rows)
