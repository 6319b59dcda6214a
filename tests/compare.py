"""Comparing Spark results with DuckDB reference SQL and with Python brute force."""

from __future__ import annotations

import datetime as dt
import glob
import json
import math
import os

import duckdb


def duck(tables_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _canon(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dict):
        return {str(k): _canon(x) for k, x in v.items()}
    if hasattr(v, "asDict"):
        return {k: _canon(x) for k, x in v.asDict(recursive=False).items()}
    if isinstance(v, (list, tuple)):
        return [_canon(x) for x in v]
    if isinstance(v, (bytes, bytearray)):
        return v.hex()
    return v


def canon_rows(rows) -> list[str]:
    out = []
    for r in rows:
        d = r.asDict(recursive=False) if hasattr(r, "asDict") else dict(r)
        out.append(json.dumps(_canon(d), sort_keys=True, ensure_ascii=False))
    return sorted(out)


def assert_same_rows(actual, expected, limit: int = 5) -> None:
    a, e = canon_rows(actual), canon_rows(expected)
    if a == e:
        return
    from collections import Counter
    ca, ce = Counter(a), Counter(e)
    extra = list((ca - ce).elements())[:limit]
    missing = list((ce - ca).elements())[:limit]
    raise AssertionError(f"{len(a)} rows vs {len(e)} expected\nextra: {extra}\nmissing: {missing}")
