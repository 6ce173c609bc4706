"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

from palletline.sources.tables import table_path


def _cell(value):
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        value = value.replace(tzinfo=None)
        if value.time() == dt.time(0):
            return value.date().isoformat()
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _cell(value.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(value, (list, tuple)):
        return tuple(_cell(v) for v in value)
    if hasattr(value, "tolist"):
        return tuple(_cell(v) for v in value.tolist())
    return value


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_cell(v) for v in row) for row in pdf[columns].itertuples(index=False)]


def _sort_key(row: tuple):
    key = []
    for v in row:
        if v is None:
            key.append((1, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            key.append((0, round(float(v), 6), ""))
        else:
            key.append((0, 0.0, str(v)))
    return tuple(key)


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9,
                        abs_tol: float = 1e-6) -> None:
    """Rows must match as multisets, numbers within a tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                             list(expected.columns))
    cols = list(actual.columns)
    a = sorted(_rows(actual, cols), key=_sort_key)
    b = sorted(_rows(expected, cols), key=_sort_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            assert _same(x, y, rel, abs_tol), f"column {c}: {x!r} != {y!r}\n{ra}\n{rb}"


def duck_connection(source_dir: str, tables: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in tables:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(source_dir, name)}')")
    return con
