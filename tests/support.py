"""Helpers for tests: table folders, DuckDB reference queries, frame comparison."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd

REFERENCE_SQL_DIR = Path(__file__).resolve().parent.parent / "tidemark" / "plans" / "reference_sql"


def data_dir(scale: str) -> str:
    """Folder of the tables at one scale ("sf0.001", "sf0.01", "sf0.1", "odd")."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def reference_sql(name: str) -> str:
    return (REFERENCE_SQL_DIR / f"{name}.sql").read_text()


def duck_query(base_dir: str, sql: str) -> pd.DataFrame:
    """Run SQL in DuckDB with every Parquet table of ``base_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(base_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{base_dir}/{f}')")
    return con.execute(sql).df()


def _norm(v):
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) == 1):
        return tuple(_norm(x) for x in list(v))
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return pd.Timestamp(a).tz_localize(None) == pd.Timestamp(b).tz_localize(None) \
            if pd.Timestamp(a).tzinfo else pd.Timestamp(a) == pd.Timestamp(b).tz_localize(None)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    """Multiset equality of rows, columns by name, floats within ``rel``."""
    columns = list(expected.columns)
    assert sorted(actual.columns) == sorted(columns), (list(actual.columns), columns)
    a = sorted(_rows(actual, columns), key=_sort_key)
    e = sorted(_rows(expected, columns), key=_sort_key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
