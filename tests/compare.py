"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ["listing_raw", "corp_codes", "daily_quotes", "statement_lines", "dividend_lines",
              "fx_quotes", "external_indicators"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime) and v.time() == datetime.time():
        return v.date()
    return v


def duckdb_rows(data_dir: str, sql: str, columns: list[str]) -> Counter:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in res.fetchall())


def spark_rows(df) -> Counter:
    cols = df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def assert_same(df, data_dir: str, sql: str) -> None:
    got = spark_rows(df)
    want = duckdb_rows(data_dir, sql, df.columns)
    only_spark, only_sql = got - want, want - got
    assert not only_spark and not only_sql, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_sql.values())} only in SQL, e.g. {list(only_sql)[:3]}")
