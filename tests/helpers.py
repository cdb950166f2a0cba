"""Comparison helpers for test results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd


def _norm_value(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, dt.date):
        v = pd.Timestamp(v)
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None) if v.tzinfo is not None else v
    if isinstance(v, np.integer):
        return int(v)
    if isinstance(v, np.floating):
        return float(v)
    if isinstance(v, np.bool_):
        return bool(v)
    return v


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def rows_of(pdf: pd.DataFrame, float_digits: int = 6) -> list[tuple]:
    """Rows as sorted tuples, floats rounded, nulls as None."""
    out = []
    for rec in pdf.itertuples(index=False):
        row = []
        for v in rec:
            v = _norm_value(v)
            if isinstance(v, float):
                v = round(v, float_digits)
            row.append(v)
        out.append(tuple(row))
    return sorted(out, key=lambda r: tuple((x is not None, _sort_text(x)) for x in r))


def _sort_text(x) -> str:
    if _is_number(x):
        return f"{float(x):.4f}"
    return str(x)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, float_digits: int = 6) -> None:
    assert list(actual.columns) == list(expected.columns)
    a, b = rows_of(actual, float_digits), rows_of(expected, float_digits)
    assert len(a) == len(b), f"{len(a)} rows, expected {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if (isinstance(u, float) or isinstance(v, float)) and _is_number(u) and _is_number(v):
                assert math.isclose(u, v, rel_tol=1e-6, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)


TABLES = ("train_records", "test_records", "model_records", "incoming_docs", "judgements", "corpus_files", "documents", "labels")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables of ``data_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con
