"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("case_feed", "feed_fetches", "population_stats", "boundaries", "view_requests")


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables registered as views under their names."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6) + 0.0
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_cell(x) for x in seq)
    if hasattr(v, "item"):
        return _cell(v.item())
    return v


def rows_of(records, columns) -> list[tuple]:
    return sorted((tuple(_cell(r[c]) for c in columns) for r in records), key=repr)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols)


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    recs = [dict(zip(cols, row)) for row in rel.fetchall()]
    return cols, rows_of(recs, cols)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when both sides hold the same rows (any order), else a short description."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(con, sql)
    if s_cols != d_cols:
        return f"columns differ: {s_cols} vs {d_cols}"
    if s_rows == d_rows:
        return None
    s_set, d_set = pd.Series(s_rows).value_counts(), pd.Series(d_rows).value_counts()
    only_s = [r for r in s_set.index if d_set.get(r, 0) < s_set[r]][:limit]
    only_d = [r for r in d_set.index if s_set.get(r, 0) < d_set[r]][:limit]
    return f"{len(s_rows)} vs {len(d_rows)} rows; only spark: {only_s}; only duckdb: {only_d}"
