"""Reading the test tables with DuckDB and comparing frames."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = [
    "ratings",
    "movies",
    "links",
    "metadata_api",
    "rating_lines",
    "rating_messages",
    "recommend_requests",
]


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return v.tolist()
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def _as_datetime(v: dt.date) -> dt.datetime:
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return dt.datetime(v.year, v.month, v.day)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return _as_datetime(a) == _as_datetime(b)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert all(_close(x, y, rel) for x, y in zip(ra, re_)), f"row {i}: {ra} != {re_}"


def spark_rows(df) -> pd.DataFrame:
    return df.toPandas()


def compare_with_sql(df, con, sql: str, ordered: bool = False, rel: float = 1e-9):
    expected = con.execute(sql).df()
    actual = spark_rows(df)
    assert_same_rows(actual, expected, ordered=ordered, rel=rel)
