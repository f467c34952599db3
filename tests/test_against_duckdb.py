"""Every query with a DuckDB statement returns the same rows as that statement.

The Spark plans and the SQL are written independently; agreeing on the small
tables and on the copy with nulls and repeated keys checks both.
"""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from frames import diff, duckdb_over
from regiopanel.plans import duckdb_sql, queries

NAMES = re.findall(r"^def ([a-z_]+)\(spark, tables_dir\)", Path(queries.__file__).read_text(), re.M)
WITH_SQL = [n for n in NAMES if hasattr(duckdb_sql, f"{n.upper()}_SQL")]
# A core set also runs on the copy with nulls, repeats and repeated keys.
CORE = ["indicator_panel", "feed_latest_revision", "scan_population", "quantile_breaks", "classified_snapshot",
        
         "region_catalog", "summary_text",
         "panel_incremental_merge",
        "dashboard_refresh_job"]


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_duckdb_small(spark, data_dir, name):
    tables = f"{data_dir}/sf0.001"
    result = getattr(queries, name)(spark, tables)
    assert diff(result, duckdb_over(tables), getattr(duckdb_sql, f"{name.upper()}_SQL")) is None


@pytest.mark.parametrize("name", CORE)
def test_matches_duckdb_odd(spark, data_dir, name):
    tables = f"{data_dir}/odd"
    result = getattr(queries, name)(spark, tables)
    assert diff(result, duckdb_over(tables), getattr(duckdb_sql, f"{name.upper()}_SQL")) is None


@pytest.mark.parametrize("name", ["quantile_breaks", "classified_snapshot"
                                  ])
def test_breaks_do_not_depend_on_exchange_reuse(spark, data_dir, name):
    tables = f"{data_dir}/sf0.001"
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        result = getattr(queries, name)(spark, tables)
        assert diff(result, duckdb_over(tables), getattr(duckdb_sql, f"{name.upper()}_SQL")) is None
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
