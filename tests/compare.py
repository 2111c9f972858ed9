"""Multiset comparison of Spark results with DuckDB results."""

from collections import Counter
import decimal


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def spark_rows(df):
    return [tuple(_norm(v) for v in row) for row in df.collect()]


def duck_rows(con, sql):
    return [tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_rows(df, con, sql, ordered=False):
    got, want = spark_rows(df), duck_rows(con, sql)
    cols = df.columns
    duck_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    assert cols == duck_cols, f"columns differ: {cols} vs {duck_cols}"
    if ordered:
        assert got == want
    else:
        missing = Counter(want) - Counter(got)
        extra = Counter(got) - Counter(want)
        assert not missing and not extra, (
            f"{len(got)} vs {len(want)} rows; missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}")
    return got
