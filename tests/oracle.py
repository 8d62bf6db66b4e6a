"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("purchases", "purchase_feed", "customer_accounts", "store_exports", "design_catalog")


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def canon(v):
    """A hashable, order-free form of a value: arrays sorted, floats to 12 significant digits."""
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.12g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.12g}")
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)) and not hasattr(v, "asDict"):
        items = [canon(x) for x in v]
        return ("array", tuple(sorted(items, key=repr)))
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    return v


def canon_rows(rows) -> list:
    out = []
    for r in rows:
        vals = tuple(r) if hasattr(r, "asDict") else r
        out.append(tuple(canon(x) for x in vals))
    return sorted(out, key=repr)


def diff(spark_rows, duck: list[tuple], limit: int = 5) -> str:
    a, b = canon_rows(spark_rows), canon_rows(duck)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark rows {len(a)}, duckdb rows {len(b)}\nonly spark: {only_a}\nonly duckdb: {only_b}"
