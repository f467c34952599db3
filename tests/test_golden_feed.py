"""Golden tests on a small dirty feed built here (all rows are made up for the test).

The feed exercises null tokens, separators, signs, an impossible date, rows
out of order, 0/0 and 1/0, a region without population, the national row,
the excluded prefix and a null region.
"""

from __future__ import annotations

import datetime as dt
import io
import math
import struct

import pandas as pd
import pytest

from regiopanel import catalog
from regiopanel.config import PanelConfig
from regiopanel.operators import aggregates, filters, ordering
from regiopanel.plans import panel as panel_plan
from regiopanel.plans import views
from regiopanel.sources.feed import read_feed

CFG = PanelConfig(national_region="Country")

FEED_CSV = """prname,date,numdeaths,numtotal,numrecover,numtested,numtoday,extra
Alpha,20-03-2020,0,5,N/A,50,5,x
Alpha,21-03-2020,1,10,N/A,100,5,x
Alpha,17-04-2020,2,40,10,"1,200",-3,x
Alpha,18-04-2020,4,50,20,1500,10,x
Alpha,31-04-2020,4,60,20,1550,10,x
Alpha,01-05-2020,3,96,60,1400,6,x
Alpha,02-05-2020,5,100,NA,1600,4,x
Beta,18-04-2020,0,0,0,20,0,x
Beta,21-03-2020,0,0,,10,0,x
Beta,01-05-2020,1,0,0,N\\A,0,x
Beta,02-05-2020,,8,9,40*,8,x
Gamma,18-04-2020,1,4,1,12.5,4,x
Country,18-04-2020,5,54,21,1645,14,x
Repatriated travellers,18-04-2020,0,13,0,0,0,x
,17-04-2020,0,1,0,2,1,x
"""

POPULATION = [("2019-10", "Alpha", 199000.0), ("2020-01", "Alpha", 200000.0), ("2020-01", "Beta", 30000.0),
              ("2020-01", "Delta", 20000.0), ("2020-01", "Country", 250000.0)]

EXPECTED_PANEL = """region,population,date,total_cases,cases_per_100000,active_cases,active_cases_per_100000,new_cases,new_cases_per_100000,total_deaths,new_deaths,case_fatality_rate,mortality_per_100000,total_tested,new_tested,tests_per_1000
Alpha,200000,2020-03-21,10,5.0,NA,NA,5,2.5,1,0,10.0,0.5,100,0,0.5
Alpha,200000,2020-04-17,40,20.0,NA,NA,3,1.5,2,1,5.0,1.0,1200,1100,6.0
Alpha,200000,2020-04-18,50,25.0,30,15.0,10,5.0,4,2,8.0,2.0,1500,300,7.5
Alpha,200000,2020-05-01,96,48.0,36,18.0,6,3.0,3,-1,3.12,1.5,1400,-100,7.0
Alpha,200000,2020-05-02,100,50.0,NA,NA,4,2.0,5,2,5.0,2.5,1600,200,8.0
Beta,30000,2020-03-21,0,0.0,NA,NA,0,0.0,0,0,0.0,0.0,10,0,0.33
Beta,30000,2020-04-18,0,0.0,0,0.0,0,0.0,0,0,0.0,0.0,20,10,0.67
Beta,30000,2020-05-01,0,0.0,0,0.0,0,0.0,1,1,inf,3.33,NA,NA,NA
Beta,30000,2020-05-02,8,26.67,-1,-3.33,8,26.67,NA,NA,0.0,NA,40,NA,1.33
Country,250000,2020-04-18,54,21.6,33,13.2,14,5.6,5,0,9.26,2.0,1645,0,6.58
Gamma,NA,2020-04-18,4,NA,3,NA,4,NA,1,0,25.0,NA,125,0,NA
NA,NA,2020-04-17,1,NA,NA,NA,1,NA,0,0,0.0,NA,2,0,NA
"""


def _square(x: float) -> bytes:
    ring = [(x, 0.0), (x + 1, 0.0), (x + 1, 1.0), (x, 1.0), (x, 0.0)]
    return struct.pack("<BII", 1, 3, 1) + struct.pack("<I", len(ring)) + b"".join(struct.pack("<dd", *p) for p in ring)


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    feed_path = folder / "feed.csv"
    feed_path.write_text(FEED_CSV)
    raw = read_feed(spark, str(feed_path), fmt="csv").fillna({"fetch_id": 1})
    fetches = spark.createDataFrame([(1, dt.datetime(2020, 5, 3), "primary", "complete")],
                                    "fetch_id bigint, fetched_at timestamp_ntz, source string, status string")
    stats = spark.createDataFrame(POPULATION, "REF_DATE string, GEO string, VALUE double")
    panel = panel_plan.indicator_panel(raw, fetches, stats, CFG).cache()
    regions = spark.createDataFrame([(n, _square(i)) for i, n in enumerate(["Alpha", "Beta", "Gamma", "Delta"])],
                                    "region string, geometry binary")
    return panel, regions


def _expected_panel() -> pd.DataFrame:
    exp = pd.read_csv(io.StringIO(EXPECTED_PANEL), keep_default_na=False, na_values=["NA"])
    exp.loc[exp["region"].isna(), "region"] = None
    return exp


def _same(a, b) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if b is None or (isinstance(b, float) and math.isnan(b)):
        return False
    if isinstance(a, str) or isinstance(b, str):
        return str(a) == str(b)
    return math.isclose(float(a), float(b), rel_tol=0, abs_tol=1e-9) or float(a) == float(b)


def test_panel_matches_expected_rows(golden):
    panel, _ = golden
    assert tuple(panel.columns) == catalog.PANEL_COLUMNS
    got = {(r["region"], r["date"].isoformat()): r.asDict() for r in panel.collect()}
    exp = _expected_panel()
    assert len(got) == len(exp) == 12
    for _, row in exp.iterrows():
        region = None if pd.isna(row["region"]) else row["region"]
        actual = got[(region, row["date"])]
        for col in catalog.PANEL_COLUMNS[3:] + ("population",):
            want = row[col]
            want = None if pd.isna(want) else (float("inf") if want == "inf" else want)
            assert _same(actual[col], want), (region, row["date"], col, actual[col], want)


def test_bounds_and_date_sets(golden):
    panel, _ = golden
    b = aggregates.date_bounds(panel).first()
    assert (b.first_date, b.last_date) == (dt.date(2020, 3, 21), dt.date(2020, 5, 2))
    complete = filters.complete_rows(panel).select("region", "date").collect()
    assert sorted((r.region, r.date.isoformat()) for r in complete) == [
        ("Alpha", "2020-04-18"), ("Alpha", "2020-05-01"), ("Beta", "2020-04-18"), ("Country", "2020-04-18")]
    c = aggregates.complete_date_bounds(panel).first()
    assert (c.first_complete, c.last_complete) == (dt.date(2020, 4, 18), dt.date(2020, 5, 1))
    since = sorted(r.date for r in aggregates.distinct_dates_since(panel, CFG.linear_active_from).collect())
    assert since == [dt.date(2020, 5, 1), dt.date(2020, 5, 2)]
    window = ordering.trailing_days(panel, CFG).collect()
    assert len(window) == 10 and min(r.date for r in window) >= dt.date(2020, 4, 2)


def test_snapshot_keeps_boundaries_and_drops_the_nation(golden):
    panel, regions = golden
    snap = views.region_snapshot(panel, regions, "total_cases", dt.date(2020, 4, 18))
    assert snap.columns[0] == "total_cases" and snap.columns[-1] == "geometry"
    got = {r.region: r.total_cases for r in snap.collect()}
    assert got == {"Alpha": 50, "Beta": 0, "Gamma": 4, "Delta": None}


@pytest.mark.parametrize("day,name,expected", [
    (dt.date(2020, 5, 2), "active_cases", dt.date(2020, 5, 1)),
    (dt.date(2020, 3, 21), "active_cases", dt.date(2020, 5, 1)),
    (dt.date(2020, 5, 1), "total_tested", dt.date(2020, 5, 1)),
    (dt.date(2020, 4, 1), "total_tested", dt.date(2020, 4, 1)),
])
def test_snapshot_fallback_dates(golden, day, name, expected):
    panel, regions = golden
    rows = views.snapshot_fallback(panel, regions, name, day).collect()
    assert {r.effective_date for r in rows} == {expected}
    assert len(rows) == 4
    if day == dt.date(2020, 4, 1):
        assert all(r[name] is None for r in rows)
    if name == "total_tested" and day == dt.date(2020, 5, 1):
        assert {r.region: r.total_tested for r in rows}["Beta"] is None


def test_total_snapshot(golden):
    panel, _ = golden
    rows = views.total_snapshot(panel, dt.date(2020, 4, 18), CFG).collect()
    assert [(r.region, r.total_cases) for r in rows] == [("Country", 54)]


def test_region_series_and_fallback(golden):
    panel, _ = golden
    s = views.region_series(panel, "Alpha", dt.date(2020, 4, 18), dt.date(2020, 5, 1), "new_tested", CFG)
    assert [r.indicator for r in s.orderBy("date").collect()] == [300, -100]
    narrowed = views.series_fallback(panel, "Alpha", dt.date(2020, 3, 21), dt.date(2020, 5, 1), "active_cases", CFG)
    assert [r.indicator for r in narrowed.orderBy("date").collect()] == [30, 36]
    widened = views.series_fallback(panel, "Alpha", dt.date(2020, 5, 2), dt.date(2020, 5, 2), "active_cases", CFG)
    rows = widened.orderBy("date").collect()
    assert [r.indicator for r in rows] == [30, 36, None]
    assert {r.effective_from for r in rows} == {dt.date(2020, 4, 18)}
    reversed_ = views.series_fallback(panel, "Alpha", dt.date(2020, 3, 21), dt.date(2020, 4, 17), "active_cases",
                                      CFG)
    assert reversed_.count() == 0


def test_classified_snapshot_quantile_and_linear(golden):
    panel, regions = golden
    q = views.classified_snapshot(panel, regions, "total_cases", dt.date(2020, 4, 18), CFG).collect()
    assert {r.region: r["class"] for r in q} == {"Alpha": 7, "Beta": 1, "Gamma": 4, "Delta": None}
    assert {r.method for r in q} == {"quantile"}
    lin = views.classified_snapshot(panel, regions, "new_cases", dt.date(2020, 4, 18), CFG).collect()
    assert {r.region: r.position for r in lin} == {"Alpha": 1.0, "Beta": 0.0, "Gamma": 0.4, "Delta": None}
    assert {r.method for r in lin} == {"linear"}


def test_compare_and_extract(golden):
    panel, _ = golden
    assert views.compare_regions(panel, "cases_per_100000").count() == 12
    with pytest.raises(catalog.UnknownIndicator):
        views.compare_regions(panel, "total_cases")
    ext = views.extract(panel, ["Alpha", "Beta", "Alpha"], dt.date(2020, 5, 1), dt.date(2020, 5, 2), [], CFG)
    assert ext.columns == ["region", "date"] and ext.count() == 4
    assert {r.date for r in ext.collect()} == {"2020-05-01", "2020-05-02"}
    empty = views.extract(panel, [], dt.date(2020, 5, 1), dt.date(2020, 5, 2), None, CFG)
    assert empty.count() == 0 and len(empty.columns) == 15
    with pytest.raises(catalog.UnknownIndicator):
        views.extract(panel, ["Alpha"], None, None, ["Total_Cases"], CFG)


def test_summary_text_formats_values(golden):
    panel, _ = golden
    rows = {(r.region, r.date.isoformat()): r.summary for r in views.summary_text(panel).collect()}
    beta = rows[("Beta", "2020-05-01")]
    assert beta.startswith("Beta Date: 2020-05-01 Total cases: 0 Cases per 100,000: 0 ")
    assert "Case fatality rate: Inf % Mortality per 100,000: 3.33" in beta
    assert beta.endswith("Total tested: NA New tested: NA Tests per 1,000: NA")
    alpha = rows[("Alpha", "2020-05-01")]
    assert "Case fatality rate: 3.12 %" in alpha and "New deaths: -1" in alpha and "Cases per 100,000: 48 " in alpha
    assert rows[(None, "2020-04-17")].startswith("NA Date: 2020-04-17")


def test_captions(golden):
    panel, _ = golden
    c = views.caption_columns(panel, "cases_per_100000", None, "Country", None, None, CFG).first()
    assert c.map_caption == "Cases per 100000 as of 02 May 2020"
    assert c.series_caption == "Country: cases per 100000,\n21 Mar 2020 to 02 May 2020"
    assert c.compare_caption == "Cases Per 100000 by Region"


def test_region_catalog_puts_the_nation_first(golden):
    panel, _ = golden
    rows = ordering.region_catalog(panel, CFG).orderBy("position").collect()
    assert [(r.region, r.position) for r in rows] == [("Country", 1), ("Alpha", 2), ("Beta", 3), ("Gamma", 4)]


def test_indicator_projection_forms(golden):
    panel, _ = golden
    first = filters.indicator_first(panel, "new_tested")
    assert first.columns[0] == "new_tested" and sorted(first.columns) == sorted(catalog.PANEL_COLUMNS)
    listed = filters.keys_and_indicators(panel, ["tests_per_1000", "total_cases", "tests_per_1000"])
    assert listed.columns == ["region", "date", "tests_per_1000", "total_cases"]
    single = filters.indicator_column(panel, "new_tested")
    assert single.columns == ["indicator", "region", "date"] and dict(single.dtypes)["indicator"] == "bigint"
    with pytest.raises(catalog.UnknownIndicator):
        filters.indicator_column(panel, "deaths")


def test_regions_given_as_a_table_become_a_semi_join(golden, spark):
    panel, _ = golden
    names = spark.createDataFrame([("Alpha",), ("Alpha",), (None,), ("Nowhere",)], "name string")
    rows = filters.of_regions(panel, names)
    assert "LeftSemi" in rows._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.date.isoformat() for r in rows.collect()) == [
        "2020-03-21", "2020-04-17", "2020-04-18", "2020-05-01", "2020-05-02"]
    assert filters.of_regions(panel, ["Alpha", "Alpha", None]).count() == 5
    assert filters.of_regions(panel, []).count() == 0


def test_unknown_indicators_are_rejected_before_any_plan(golden):
    panel, regions = golden
    for call in (lambda: views.region_snapshot(panel, regions, "Total_Cases"),
                 lambda: views.classified_snapshot(panel, regions, " new_cases"),
                 lambda: views.region_series(panel, "Alpha", None, None, "deaths", CFG),
                 lambda: aggregates.quantile_breaks(panel, regions, "cases per 100000")):
        with pytest.raises(catalog.UnknownIndicator):
            call()
