"""Run reference SQL in DuckDB over a tables folder and compare results with Spark as multisets."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIRS = [
    Path(__file__).resolve().parent.parent / "tintlab" / sub
    for sub in ("plans/sql", "operators/sql", "streaming/sql", "sql")
]


def sql_text(name: str) -> str:
    for d in SQL_DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            return p.read_text()
    raise FileNotFoundError(name)


def sql_names() -> list[str]:
    return sorted(p.stem for d in SQL_DIRS for p in d.glob("*.sql"))


def duck(tables_dir: str, load_time: dt.datetime | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    if load_time is not None:
        con.execute(f"SET VARIABLE load_time = TIMESTAMP '{load_time.isoformat(sep=' ')}'")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(v) for v in r) for r in df.collect()]


def diff(spark_rows: list[tuple], duck_rows: list[tuple], limit: int = 5) -> str:
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark={len(spark_rows)} duck={len(duck_rows)}\nonly spark: {only_a}\nonly duck: {only_b}"


def _alike(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(
        abs(x - y) < 1.5e-6 if isinstance(x, float) and isinstance(y, float) else x == y for x, y in zip(a, b, strict=True)
    )


def same_multiset(spark_rows: list[tuple], duck_rows: list[tuple]) -> bool:
    """Equal rows, repeats counted; numbers that round to neighbouring sixth decimals count as equal."""
    a, b = Counter(spark_rows), Counter(duck_rows)
    left, right = (sorted((x - y).elements(), key=str) for x, y in ((a, b), (b, a)))
    if len(left) != len(right) or len(left) > 100:
        return False
    for row in left:
        match = next((i for i, other in enumerate(right) if _alike(row, other)), None)
        if match is None:
            return False
        right.pop(match)
    return True
