"""Run the library's SQL statements in DuckDB and compare results with Spark."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

from grantscope.plans import sql as result_sql
from grantscope.schemas import EXTRACT_NAMES

SIDE_TABLES = ("growth_rates", "year_milestones")


def duck(source_dir: str, name: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in (*EXTRACT_NAMES, *SIDE_TABLES):
        if not os.path.exists(f"{source_dir}/{t}.parquet"):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(result_sql.statement(name)).df()


def _norm(v):
    """A comparable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if hasattr(v, "isoformat"):
        text = v.isoformat()
        return text[:10] if text.endswith("T00:00:00") or len(text) == 10 else text
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(got.columns)
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got[cols].itertuples(index=False, name=None)]
        e = [tuple(_norm(v) for v in r) for r in expected[cols].itertuples(index=False, name=None)]
    else:
        g, e = rows(got, cols), rows(expected, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        assert a == b, f"{a} != {b}"
