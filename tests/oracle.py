"""Compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.10g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.timestamp()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalised(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    """Collect a (small) result with instants as UTC-aware datetimes."""
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            cols.append(F.unix_micros(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    ts_idx = [i for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, T.TimestampType)]
    out = []
    for r in rows:
        r = list(r)
        for i in ts_idx:
            if r[i] is not None:
                r[i] = r[i] / 1e6
        out.append(tuple(r))
    return out


def duck_rows(con, sql):
    res = con.execute(sql)
    rows = res.fetchall()
    desc = res.description
    out = []
    for r in rows:
        r = list(r)
        for i, v in enumerate(r):
            if isinstance(v, dt.datetime):
                if v.tzinfo is None:
                    v = v.replace(tzinfo=dt.timezone.utc)
                r[i] = v.timestamp()
        out.append(tuple(r))
    return out, [d[0] for d in desc]


def assert_same(df, con, sql, rel=1e-9):
    got = normalised(spark_rows(df))
    want_raw, names = duck_rows(con, sql)
    want = normalised(want_raw)
    assert list(df.columns) == names, (df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, w)
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-12), (g, w)
            else:
                assert a == b, (g, w)
