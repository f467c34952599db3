"""Quantile breaks, classes and linear positions on hand-made days of values."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from regiopanel.operators import aggregates

DAY = dt.date(2020, 6, 1)


def _day(spark, values, name="cases_per_100000"):
    rows = [(f"r{i:02d}", DAY, None if v is None else float(v)) for i, v in enumerate(values)]
    panel = spark.createDataFrame(rows, f"region string, date date, {name} double")
    regions = panel.select("region").distinct()
    return panel, regions


def _breaks(spark, values):
    panel, regions = _day(spark, values)
    return aggregates.quantile_breaks(panel, regions, "cases_per_100000").first().breaks


def _full_panel(panel):
    """Widen a (region, date, cases_per_100000) day to all sixteen panel columns, the others null."""
    from pyspark.sql import functions as F

    from regiopanel import catalog

    types = dict(c.split(" ") for c in catalog.PANEL_SCHEMA_DDL.split(", "))
    return panel.select(*[F.col(c) if c in panel.columns else F.lit(None).cast(types[c]).alias(c)
                          for c in catalog.PANEL_COLUMNS])


@pytest.mark.parametrize("values,expected", [
    ([0, 0, 0, 0, 0, 0, 1, 2, 3, 5, 8, 50, 100], [v / 100 for v in [0, 0, 0, 0, 0, 0, 1, 2, 3, 5, 8, 50, 100]]),
    ([5, 5, 5], [0.5, 0.5, 0.5]),
])
def test_tied_and_constant_days_fall_back_to_linear(spark, values, expected):
    from pyspark.sql import functions as F

    from regiopanel.plans import views

    panel, regions = _day(spark, values)
    regions = regions.withColumn("geometry", F.lit(None).cast("binary"))
    rows = views.classified_snapshot(_full_panel(panel), regions, "cases_per_100000", DAY).collect()
    assert {r.method for r in rows} == {"linear"}
    assert {r["class"] for r in rows} == {None}
    got = [r.position for r in sorted(rows, key=lambda r: r.region)]
    assert [round(x, 9) for x in got] == [round(x, 9) for x in expected]


def test_empty_day_has_null_breaks(spark):
    panel, regions = _day(spark, [None, math.inf])
    row = aggregates.quantile_breaks(panel, regions, "cases_per_100000").first()
    assert row.n_values == 0 and row.breaks is None


def test_approximate_breaks_stay_within_the_rank_bound(spark):
    values = [float((i * 7919) % 1000) for i in range(2000)]
    panel, regions = _day(spark, values)
    row = aggregates.quantile_breaks(panel, regions, "cases_per_100000", approx_accuracy=1000).first()
    xs = sorted(values)
    n = len(xs)
    assert row.n_values == n
    for k, b in enumerate(row.breaks):
        r = 1 + (n - 1) * k / 7
        lo = xs[max(1, math.floor(r - 0.01 * n)) - 1]
        hi = xs[min(n, math.ceil(r + 0.01 * n)) - 1]
        assert lo <= b <= hi
    assert row.breaks == sorted(row.breaks)


def _defined_breaks(values):
    """The eight breaks by their definition, on a plain sorted list."""
    xs = sorted(v for v in values if v is not None and math.isfinite(v))
    places = [(len(xs) - 1) * k / 7 for k in range(8)]
    return [xs[math.floor(h)] + (h % 1) * (xs[math.ceil(h)] - xs[math.floor(h)]) for h in places] if xs else None


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-12, abs_tol=1e-9) for x, y in zip(a, b))


@pytest.mark.parametrize("values", [
    [1, 2, 3, 5, 8, 13, 21, 34, 55, 89, 144, 233, 377],
    [0, 10, 20, 30, 40, 50, 60, 70],
    [0, 0, 0, 0, 0, 0, 1, 2, 3, 5, 8, 50, 100],
    [5, 5, 5], [7], [None, math.inf],
])
def test_breaks_follow_their_definition(spark, values):
    panel, regions = _day(spark, values)
    found = aggregates.quantile_breaks(panel, regions, "cases_per_100000").first()
    assert _close(found.breaks, _defined_breaks(values))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 4), st.floats(-1e6, 1e6, allow_nan=False)), min_size=1, max_size=300),
       st.integers(1, 7), st.booleans())
def test_breaks_over_many_days_and_partitions(spark, pairs, parts, reuse):
    rows = [(f"r{i:03d}", DAY + dt.timedelta(days=d), v) for i, (d, v) in enumerate(pairs)]
    values = spark.createDataFrame(rows, "region string, date date, value double").repartition(parts)
    spark.conf.set("spark.sql.exchange.reuse", str(reuse).lower())
    try:
        found = {r.date: r.breaks for r in aggregates.day_statistics(values, ["date"], 7).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    days = {d for _, d, _ in rows}
    assert found.keys() == days and all(_close(found[d], _defined_breaks([v for _, x, v in rows if x == d])) for d in days)


def test_wide_groups_have_exact_breaks(spark):
    """Groups far above the size that is ranked whole: distinct, heavily tied and skewed values."""
    size = 60_000
    made = {"distinct": "id * 7919 % 60000", "tied": "if(id % 3 = 0, 5, id % 11)", "skewed": "exp(id / 2000)",
            "constant": "7", "missing": "if(id % 2 = 0, null, -id)"}
    rows = spark.range(size).selectExpr("stack({}, {}) as (kind, value)".format(
        len(made), ", ".join(f"'{kind}', cast({value} as double)" for kind, value in made.items())))
    values = {kind: [] for kind in made}
    for row in rows.collect():
        values[row.kind].append(row.value)
    found = {r.kind: r for r in aggregates.day_statistics(rows, ["kind"], 7).collect()}
    assert found.keys() == made.keys()
    for kind, row in found.items():
        known = [v for v in values[kind] if v is not None]
        assert (row.n_values, row.lo, row.hi) == (len(known), min(known), max(known))
        assert _close(row.breaks, _defined_breaks(known))
