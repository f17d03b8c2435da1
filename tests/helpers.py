"""Comparison of Spark results with DuckDB SQL over the same Parquet tables."""

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if isinstance(v, pd.Timestamp):
        return v.date() if v.hour == v.minute == v.second == v.microsecond == 0 else v.to_pydatetime()
    return v


def rows_of(records, columns, digits=6):
    out = []
    for r in records:
        out.append(tuple(_norm(r[c], digits) for c in columns))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, duck_df, digits=6):
    cols = spark_df.columns
    assert list(duck_df.columns) == cols, (list(duck_df.columns), cols)
    left = rows_of([r.asDict() for r in spark_df.collect()], cols, digits)
    duck_records = [
        {c: (None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else v) for c, v in zip(cols, row)}
        for row in duck_df.itertuples(index=False, name=None)
    ]
    right = rows_of(duck_records, cols, digits)
    assert len(left) == len(right), (len(left), len(right))
    for a, b in zip(left, right):
        assert a == b, (a, b)
