"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime

import duckdb
import pandas as pd

TABLES = ["aisles", "departments", "products", "basket_orders",
          "order_products_prior", "order_products_train", "product_versions"]


def duckdb_frame(sql: str, data_dir: str, views: dict[str, pd.DataFrame] | None = None):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    for name, frame in (views or {}).items():
        con.register(name, frame)
    return con.execute(sql).df()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    frame = frame.copy()
    for c in frame.columns:
        s = frame[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            frame[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if len(s.dropna()) and isinstance(s.dropna().iloc[0], datetime.date):
            frame[c] = pd.to_datetime(frame[c])
        if pd.api.types.is_datetime64_any_dtype(frame[c]):
            frame[c] = frame[c].astype("datetime64[us]")
    return frame


def _is_null(v) -> bool:
    try:
        return v is None or bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _cell_equal(a, b, tol: float) -> bool:
    a_null, b_null = _is_null(a), _is_null(b)
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str, tol: float = 1e-9,
                     views: dict[str, pd.DataFrame] | None = None) -> int:
    """Both results hold the same multiset of rows (columns by name)."""
    got = _normalise(spark_df.toPandas())
    want = _normalise(duckdb_frame(sql, data_dir, views))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)

    def key(frame):
        rows = [tuple(None if _is_null(v) else v for v in r)
                for r in frame.astype(object).itertuples(index=False)]
        return sorted(rows, key=lambda r: tuple((v is None, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in r))

    for g, w in zip(key(got), key(want)):
        for c, a, b in zip(cols, g, w):
            assert _cell_equal(a, b, tol), (c, g, w)
    return len(got)
