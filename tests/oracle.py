"""Compare a Spark job with its reference SQL run on DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("vessel_events", "ports", "alert_log", "delivery_receipts")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def spark_rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def normalise(rows: list[dict], columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in rows]


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def compare(spark_df, source_dir: str, sql: str, ignore: tuple[str, ...] = (),
            ordered: bool = False, float_tol: float = 1e-9) -> None:
    """Assert the Spark result equals the SQL result, as bags (or lists when ordered)."""
    expected_pd = duckdb_frame(source_dir, sql)
    columns = [c for c in spark_df.columns if c not in ignore]
    missing = [c for c in columns if c not in expected_pd.columns]
    assert not missing, f"reference lacks columns {missing}"
    got = normalise(spark_rows(spark_df), columns)
    exp_records = expected_pd[columns].astype(object).where(expected_pd[columns].notna(), None).to_dict("records")
    exp = normalise(exp_records, columns)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got = sorted(got, key=_key)
        exp = sorted(exp, key=_key)
    for i, (g, e) in enumerate(zip(got, exp)):
        for c, gv, ev in zip(columns, g, e):
            if isinstance(gv, float) and isinstance(ev, (float, int)) and ev is not None:
                assert abs(gv - ev) <= float_tol * max(1.0, abs(ev)), f"row {i} column {c}: {gv} != {ev}\n{g}\n{e}"
            else:
                assert gv == ev, f"row {i} column {c}: {gv!r} != {ev!r}\n{g}\n{e}"
