"""Comparing Spark results with DuckDB statements and with plain Python rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if type(v) is dt.date:
        v = dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, list):
        return tuple(v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_cell(x) for x in r) for r in df[columns].itertuples(index=False)]
    return sorted(out, key=repr)


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), rows_of(pdf, list(pdf.columns))


def duckdb_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    # A zone other than UTC, so a statement cannot depend on the session's zone.
    con.execute("SET TimeZone='America/Chicago'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(folder, name)}'")
    return rows_of(con.execute(sql).df(), columns)


def assert_same_rows(got: list[tuple], expected: list[tuple]) -> None:
    if got != expected:
        g, e = set(map(repr, got)), set(map(repr, expected))
        raise AssertionError(
            f"{len(got)} rows against {len(expected)}; only in Spark: {sorted(g - e)[:3]}; only expected: {sorted(e - g)[:3]}"
        )
