"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLE_NAMES = (
    "trade_ticks", "trade_messages", "alert_messages", "instruments",
    "instrument_feed", "daily_bars", "alert_history", "model_versions",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, int):
        return float(v) if abs(v) < 2**53 else v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    return v


def _json_norm(v, digits):
    if isinstance(v, str) and v[:1] == "{":
        try:
            return _norm(json.loads(v), digits)
        except ValueError:
            return v
    return v


def spark_rows(df, json_columns=()) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    rows = []
    for r in df.collect():
        d = r.asDict(recursive=True)
        rows.append(tuple(d[c] for c in cols))
    return cols, rows


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalised(cols, rows, json_columns=(), digits: int = 8) -> Counter:
    idx = [cols.index(c) for c in json_columns if c in cols]
    out = Counter()
    for row in rows:
        row = list(row)
        for i in idx:
            row[i] = _json_norm(row[i], digits)
        out[tuple(_norm(x, digits) for x in row)] += 1
    return out


def assert_same(df, con, sql: str, json_columns=("metadata",), digits: int = 8, ordered=False):
    """Assert that the Spark frame and the SQL give the same rows (as a multiset)."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(con, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    if ordered:
        a = [tuple(_norm(x, digits) for x in r) for r in srows]
        b = [tuple(_norm(x, digits) for x in r) for r in drows]
        assert a == b, _diff(Counter(a), Counter(b))
        return len(a)
    a = normalised(scols, srows, json_columns, digits)
    b = normalised(dcols, drows, json_columns, digits)
    if a != b:
        only_a, only_b = a - b, b - a
        left = _match_close(list(only_a.elements()), list(only_b.elements()))
        assert not left, _diff(only_a, only_b)
    return sum(a.values())


def _close(x, y, rel: float = 1e-6) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y))
    return x == y


def _match_close(only_a: list, only_b: list) -> list:
    """Pair rows that differ only by float rounding; return what stays unpaired."""
    if len(only_a) != len(only_b):
        return only_a or only_b
    pool = list(only_b)
    for row in only_a:
        for i, other in enumerate(pool):
            if _close(row, other):
                pool.pop(i)
                break
        else:
            return [row]
    return pool


def _diff(a: Counter, b: Counter) -> str:
    only_a = list((a - b).items())[:5]
    only_b = list((b - a).items())[:5]
    return (f"{sum((a - b).values())} rows only in Spark, {sum((b - a).values())} only in SQL\n"
            f"spark: {only_a}\nsql:   {only_b}")
