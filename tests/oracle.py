"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(tables_dir, "*.parquet"))):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    return _connect(tables_dir).execute(sql).df()


def _norm(v):
    """A pandas cell as a plain value; pandas cannot tell NaN from a missing value."""
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    return v.item() if hasattr(v, "item") else v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf.astype(object).itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((v is None, v != v, str(type(v)), v if v is not None and v == v else 0) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float, Decimal)) and isinstance(b, (int, float, Decimal)):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_matches_sql(df, sql: str, tables_dir: str, key: list[str] | None = None,
                       rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Assert the Spark DataFrame equals the SQL result as a multiset of rows. NaN and NULL differ."""
    want = _connect(tables_dir).execute(sql)
    names = [d[0] for d in want.description]
    _assert_rows_match(df.columns, [tuple(r) for r in df.collect()], names, want.fetchall(), key, rel, abs_)


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, key: list[str] | None = None,
                        rel: float = 1e-9, abs_: float = 1e-9) -> None:
    """Assert two pandas frames hold the same multiset of rows (NaN and None alike)."""
    _assert_rows_match(list(got.columns), _rows(got), list(want.columns), _rows(want), key, rel, abs_)


def _assert_rows_match(columns, g_rows, w_columns, w_rows, key, rel, abs_) -> None:
    assert sorted(columns) == sorted(w_columns), f"columns differ: {columns} vs {w_columns}"
    assert len(g_rows) == len(w_rows), f"row counts differ: spark {len(g_rows)} vs sql {len(w_rows)}"
    places = [w_columns.index(c) for c in columns]
    w_rows = [tuple(r[i] for i in places) for r in w_rows]
    order = [columns.index(k) for k in key] if key else list(range(len(columns)))

    def arrange(rows):
        return sorted(rows, key=lambda r: _sort_key([r[i] for i in order] + list(r)))

    for g, w in zip(arrange(g_rows), arrange(w_rows)):
        for name, a, b in zip(columns, g, w):
            assert _close(a, b, rel, abs_), f"{name}: spark {a!r} vs sql {b!r} in row {g} / {w}"
