"""Comparing Spark results with reference rows as multisets."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["match_rows", "innings_rows", "delivery_rows", "player_rows", "match_json", "part"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("null",)
        return ("num", round(v, 9))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if pd.isna(v) if not isinstance(v, (str, bytes)) else False:
        return ("null",)
    return ("val", str(v))


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in row) for row in df[columns].itertuples(index=False))


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    got = spark_df.toPandas()
    columns = columns or list(got.columns)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got, columns), rows_of(expected, columns)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
