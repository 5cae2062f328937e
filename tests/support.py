"""Helpers shared by the tests: data folders and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from loanlens.sources.tables import SCHEMAS, table_path


def data_dir(scale: str) -> str:
    """Folder of the tables at one scale (``sf0.01``) or the ``odd`` copy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = table_path(tables_dir, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def normalized(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1.01e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _pair_close(missing: Counter, extra: Counter) -> tuple[Counter, Counter]:
    """Match rows left over after exact comparison when they differ only in
    the last bits of floating values (a rounding boundary at ``places``)."""
    missing, extra = Counter(missing), Counter(extra)
    for row in list(missing.elements()):
        for other in list(extra):
            if extra[other] and _close(row, other):
                missing[row] -= 1
                extra[other] -= 1
                break
    return +missing, +extra


def assert_same_rows(spark_df, tables_dir: str, sql: str, ignore: tuple[str, ...] = (),
                     places: int = 6) -> None:
    """The Spark result and the SQL result hold the same rows (as multisets),
    with the same column names, ignoring the columns in ``ignore``."""
    cols, rows = duckdb_rows(tables_dir, sql)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    got = normalized([tuple(r[i] for i in keep) for r in spark_df.collect()], places)
    want = normalized([tuple(r[i] for i in keep) for r in rows], places)
    missing, extra = want - got, got - want
    missing, extra = _pair_close(missing, extra)
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; "
        f"extra {sum(extra.values())} e.g. {list(extra)[:3]}")
