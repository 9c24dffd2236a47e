"""Run DuckDB reference SQL over a folder of tables and compare results with
Spark DataFrames as multisets."""

import datetime as dt
import math
import os

import duckdb
import pandas as pd


def normalise(value):
    if value is None or value is pd.NA or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    if hasattr(value, "item"):
        return value.item()
    return value


def rows(frame: pd.DataFrame) -> list:
    return sorted((tuple(normalise(v) for v in r) for r in frame.itertuples(index=False, name=None)), key=repr)


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    return con.execute(sql).fetchdf()


def spark_rows(df) -> list:
    return rows(pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns))


def assert_same(df, tables_dir: str, sql: str) -> None:
    expected = duck(tables_dir, sql)
    got = spark_rows(df)
    want = rows(expected[df.columns])
    assert len(got) == len(want)
    assert got == want
