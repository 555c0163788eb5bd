"""Compare a Spark result with DuckDB running the plain SQL kept beside each query."""

import math
import os

import duckdb

from mentorloom.schema import RAW_TABLES


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except Exception:
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except Exception:
        pass
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def _key(r):
    """A sort key that orders rows holding NULLs."""
    return tuple((x is None, str(type(x)), str(x)) for x in r)


def assert_same_rows(spark_df, con, sql, columns=None):
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    if columns is not None:
        assert list(spark_df.columns) == list(columns)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    gs, ws = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(gs, ws):
        assert g == w, f"row differs:\n spark {g}\n duck  {w}"
