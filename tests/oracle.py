"""Run reference SQL in DuckDB over a folder of tables and compare results with Spark's."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["transactions_1997", "transactions_1998", "return_lines", "customers", "products",
          "stores", "regions", "calendar_days", "receipt_lines", "delivered_files"]


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR, such as 'sf0.001' or 'odd'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row: tuple) -> tuple:
    # Floats are rounded for grouping only; the final check is with a tolerance.
    out = []
    for v in row:
        v = _norm(v)
        if isinstance(v, float):
            out.append(("f", None if math.isnan(v) else float(f"{v:.6g}")))
        else:
            out.append(("v", v))
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    a, b = _norm(a), _norm(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def diff_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> str | None:
    """None if the two row lists are equal as multisets, else a short description."""
    if len(got) != len(want):
        return f"row count {len(got)} != {len(want)}"
    g = sorted(got, key=lambda r: repr(_key(r)))
    w = sorted(want, key=lambda r: repr(_key(r)))
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return f"first difference: {a!r} != {b!r}"
    return None


def ordered_equal(got: list[tuple], want: list[tuple]) -> bool:
    return len(got) == len(want) and all(
        all(_close(x, y, 1e-9) for x, y in zip(a, b)) for a, b in zip(got, want))


__all__ = ["Counter", "data_dir", "diff_rows", "duckdb_rows", "ordered_equal"]
