"""Comparison of a Spark result with the same rule stated in SQL and run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import numpy as np
import pandas as pd

from loanbook.schemas import SCHEMAS


def run_sql(book_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{book_dir}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, dt.datetime):
        return v
    return v


def _rows(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_frames_match(spark_df, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Same columns and the same rows as a multiset, floats to a relative tolerance."""
    actual = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    a = sorted(_rows(actual, cols), key=_sort_key)
    e = sorted(_rows(expected, cols), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for c, va, ve in zip(cols, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, (c, ra, re_)
                else:
                    assert np.isclose(float(va), float(ve), rtol=rel, atol=1e-9), (c, ra, re_)
            elif isinstance(va, dt.datetime) and isinstance(ve, dt.date) and not isinstance(ve, dt.datetime):
                assert va.date() == ve, (c, ra, re_)
            elif isinstance(ve, dt.datetime) and isinstance(va, dt.date) and not isinstance(va, dt.datetime):
                assert ve.date() == va, (c, ra, re_)
            else:
                assert va == ve, (c, ra, re_)
