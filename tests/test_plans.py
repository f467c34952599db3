"""The physical plans have the shape the design relies on at scale."""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from regiopanel.operators import windows
from regiopanel.plans import jobs
from regiopanel.plans import panel as panel_plan
from regiopanel.sources.tables import InputTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _panel(spark, tables_dir):
    t = InputTables(spark, tables_dir)
    return panel_plan.indicator_panel(t.case_feed(), t.feed_fetches(), t.population_stats())


def test_panel_plan_shuffles_twice_with_one_window_and_no_python(spark, data_dir):
    df = _panel(spark, f"{data_dir}/sf0.001")
    df.explain()  # settle the adaptive plan's initial form
    plan = df._jdf.queryExecution().sparkPlan().toString()
    feed_side = plan.split("BroadcastExchange")[0]
    assert plan.count("Window [") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashAggregate" in plan or "SortAggregate" in plan
    assert feed_side.count("Scan parquet") >= 1
    exec_plan = _plan(df)
    population = exec_plan.count("hashpartitioning(GEO")
    assert exec_plan.count("Exchange hashpartitioning") == 2 + population


def test_filters_and_pruning_reach_the_feed_scan(spark, data_dir):
    df = _panel(spark, f"{data_dir}/sf0.001")
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "case_feed.parquet" in line][0]
    assert "note" not in scan.split("ReadSchema")[-1] and "pruid" not in scan.split("ReadSchema")[-1]


def test_stored_panel_date_filter_prunes_month_partitions(spark, data_dir, tmp_path):
    from regiopanel.operators import filters, ordering

    root = str(tmp_path / "panel")
    jobs.feed_to_panel_job(spark, f"{data_dir}/sf0.001", root)
    stored = jobs.read_panel(spark, root)
    day = stored.agg({"date": "max"}).first()[0]
    plan = _plan(filters.on_date(stored, day))
    assert "PartitionFilters: [isnotnull(month" in plan and day.strftime("%Y-%m") in plan
    assert "PartitionFilters: [isnotnull(month" in _plan(ordering.trailing_days(stored))


def _series(spark, values, shuffle_seed=None, parts=1):
    rows = [("a", dt.date(2020, 4, 1) + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(rows)
    return spark.createDataFrame(rows, "region string, date date, total_tested bigint").repartition(parts)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=10**12), min_size=1, max_size=30), st.integers(0, 99),
       st.integers(1, 5))
def test_deltas_sum_to_last_minus_first_whatever_the_input_order(spark, values, seed, parts):
    df = windows.cumulative_to_delta(_series(spark, values, seed, parts), {"new_tested": "total_tested"})
    rows = sorted(df.collect(), key=lambda r: r.date)
    assert rows[0].new_tested == 0
    assert sum(r.new_tested for r in rows) == values[-1] - values[0]
    assert [r.new_tested for r in rows[1:]] == [b - a for a, b in zip(values, values[1:])]


def test_a_null_spoils_its_delta_and_the_next(spark):
    df = windows.cumulative_to_delta(_series(spark, [5, None, 9, 12]), {"new_tested": "total_tested"})
    assert [r.new_tested for r in sorted(df.collect(), key=lambda r: r.date)] == [0, None, None, 3]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(min_size=1, max_size=6), min_size=1, max_size=60, unique=True), st.integers(1, 9))
def test_region_numbering_is_consecutive_across_partitions(spark, names, parts):
    from regiopanel.config import PanelConfig
    from regiopanel.operators import ordering

    cfg = PanelConfig(national_region=names[0])
    panel = spark.createDataFrame([(n, dt.date(2020, 5, 1)) for n in names] + [(None, dt.date(2020, 5, 1))],
                                  "region string, date date").repartition(parts)
    rows = ordering.region_catalog(panel, cfg).collect()
    got = [r.region for r in sorted(rows, key=lambda r: r.position)]
    rest = sorted(names[1:], key=lambda s: s.encode("utf-8"))
    assert got == [names[0]] + rest
    assert sorted(r.position for r in rows) == list(range(1, len(names) + 1))


def test_exact_breaks_are_counted_without_sorting_all_values(spark):
    from regiopanel.operators import aggregates

    values = spark.range(1000).selectExpr("cast(id % 300 as int) as day", "cast(id as double) as value")
    first = _plan(aggregates.day_statistics(values, ["day"])).rsplit("Range", 1)[0].rsplit("Exchange", 1)[1]
    assert "HashAggregate" in first and "Object" not in first and "Sort" not in first
