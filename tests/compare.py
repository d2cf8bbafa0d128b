"""Comparing a Spark result with a DuckDB result as multisets of rounded rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from rankfolio.schemas import LANDED

DECIMALS = 6


def duckdb_result(sql: str, landed_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{landed_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, DECIMALS) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def normalise(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def differences(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    a, b = normalise(spark_rows), normalise(duck_rows)
    if a == b:
        return []
    sa, sb = set(a), set(b)
    msgs = [f"spark {len(a)} rows, duckdb {len(b)} rows"]
    msgs += [f"only spark: {r}" for r in list(sa - sb)[:limit]]
    msgs += [f"only duckdb: {r}" for r in list(sb - sa)[:limit]]
    return msgs
