"""Helpers to compare Spark results with DuckDB results as multisets."""

import datetime
import decimal
import math

import duckdb


def _norm(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=repr)


def duckdb_rows(sql, folder, tables):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in tables:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    res = con.sql(sql)
    return res.columns, rows_of(res.fetchall())


def assert_same(df, sql, folder, tables):
    cols, expected = duckdb_rows(sql, folder, tables)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    got = rows_of([tuple(r) for r in df.collect()])
    assert len(got) == len(expected)
    assert got == expected
