"""Order-insensitive comparison of a Spark result with a reference SQL result."""

import datetime
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, datetime.datetime):
        return pd.Timestamp(v).tz_localize(None) if v.tzinfo is not None else pd.Timestamp(v)
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    return v


def rows_of(pdf: pd.DataFrame):
    cols = list(pdf.columns)
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return cols, out


def assert_same(spark_df, duck_rel, float_tol=1e-6):
    s_cols, s_rows = rows_of(spark_df.toPandas())
    d = duck_rel.df()
    d_cols, d_rows = rows_of(d)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: {len(s_rows)} vs {len(d_rows)}"
    key = lambda r: tuple((x is None, str(x)) for x in r)
    s_sorted = sorted(s_rows, key=key)
    d_sorted = sorted(d_rows, key=key)
    for a, b in zip(s_sorted, d_sorted):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= float_tol * max(1.0, abs(y)), (a, b)
            else:
                assert x == y, (a, b)
