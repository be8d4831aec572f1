"""Comparing a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["casos_raw", "casos_csv", "municipios_snapshots", "municipios_fuente", "municipios_departamentos",
          "entregas_fuente", "objetos_lake"]


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):  # a struct, as DuckDB returns it
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is not None, str(type(x)), x) if not isinstance(x, tuple) else (True, "t", str(x))
                 for x in row)


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, sql: str, tables_dir: str) -> None:
    got = normalized([tuple(r) for r in spark_df.collect()])
    want = normalized(duck_rows(sql, tables_dir))
    assert len(got) == len(want), f"{len(got)} rows vs {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"row differs: {g} != {w}"
