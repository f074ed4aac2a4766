"""Row comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return canon(v.item())
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return out


def spark_rows(df):
    return [tuple(canon(v) for v in r) for r in df.collect()]


def assert_same_rows(got, want, rel=1e-6):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    got = sorted(got, key=_key)
    want = sorted(want, key=_key)
    for i, (ra, rb) in enumerate(zip(got, want)):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is y, f"row {i}: {ra} vs {rb}"
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), f"row {i}: {ra} vs {rb}"
            else:
                assert x == y, f"row {i}: {ra} vs {rb}"


def assert_matches_sql(df, con, sql):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    assert df.columns == cols
    want = [tuple(canon(v) for v in r) for r in res.fetchall()]
    assert_same_rows(spark_rows(df), want)
