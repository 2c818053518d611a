"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

TABLES = ["raw_prices", "fetch_responses", "history_rows", "symbol_map", "watchlist", "run_requests"]


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("num", float(f"{v:.10g}"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else ("int", v)
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("date", v)
    if v is None:
        return ("null",)
    return ("str", str(v))


def norm_rows(rows) -> list:
    return sorted((tuple(norm_value(v) for v in r) for r in rows), key=repr)


def duckdb_rows(folder: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _coarse(row):
    return repr(tuple(("num", float(f"{v[1]:.6g}")) if v[0] == "num" else v for v in row))


def _close(x, y) -> bool:
    return all(u == v or (u[0] == v[0] == "num" and math.isclose(u[1], v[1], rel_tol=1e-9, abs_tol=1e-12))
               for u, v in zip(x, y))


def diff(spark_rows, duck_rows, limit: int = 5) -> str | None:
    """None when both sides hold the same rows; floats may differ in the last digits."""
    a = sorted(norm_rows(spark_rows), key=_coarse)
    b = sorted(norm_rows(duck_rows), key=_coarse)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"
