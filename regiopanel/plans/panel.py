"""The indicator panel: raw feed and population in, sixteen columns per region and day out.

Plan shape: one pruned scan of the feed, a join to the complete downloads,
an aggregation on (region, date) that picks the latest revision with map-side
combining, one window on region for both deltas, and a join to population.
Filters on region and date sit on the aggregation's keys, so the optimizer
applies them before the first shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel import catalog
from regiopanel.config import DEFAULT, PanelConfig
from regiopanel.functions import rates
from regiopanel.operators import filters, revisions, windows
from regiopanel.sources import feed as feed_src
from regiopanel.sources.population import scan_population

PER_100K = {
    "cases_per_100000": "total_cases",
    "active_cases_per_100000": "active_cases",
    "new_cases_per_100000": "new_cases",
    "mortality_per_100000": "total_deaths",
}


def latest_feed_rows(raw_feed: DataFrame, fetches: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """One cleaned line per (region, date) from complete downloads, latest version first."""
    lines = feed_src.clean_lines(raw_feed, cfg)
    return revisions.latest_revision(feed_src.lines_of_complete_downloads(lines, fetches))


def base_rows(raw_feed: DataFrame, fetches: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Latest rows of ordinary series from the start date on: the rows the panel holds."""
    latest = latest_feed_rows(raw_feed, fetches, cfg)
    return filters.from_start_date(filters.exclude_prefix(latest, cfg), cfg)


def with_deltas(base: DataFrame) -> DataFrame:
    return windows.cumulative_to_delta(base, {"new_tested": "total_tested", "new_deaths": "total_deaths"})


def with_active_cases(df: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Cases minus recoveries, with recoveries masked before their cut-off day."""
    masked = filters.mask_before(df, "total_recovered", cfg.recoveries_from)
    return masked.withColumn("active_cases", F.col("total_cases") - F.col("total_recovered"))


def with_rates(df: DataFrame) -> DataFrame:
    """Fatality ratio and the five per-capita rates (needs population and active_cases)."""
    cols = {
        name: rates.per_capita(F.col(src), F.col("population"), 100000) for name, src in PER_100K.items()
    }
    cols["tests_per_1000"] = rates.per_capita(F.col("total_tested"), F.col("population"), 1000)
    cols["case_fatality_rate"] = rates.case_fatality_rate(F.col("total_deaths"), F.col("total_cases"))
    return df.withColumns(cols)


def derive_panel(base: DataFrame, population: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Panel columns from one row per (region, date) of cleaned counts.

    The population join comes after the window: the window's output is already
    hash-partitioned on region, so a sort-merge join reuses it, and a small
    population table is broadcast instead.
    """
    df = with_active_cases(with_deltas(base), cfg)
    df = df.join(population, "region", "left")
    return filters.panel_columns(with_rates(df))


def indicator_panel(raw_feed: DataFrame, fetches: DataFrame, population_stats: DataFrame,
                    cfg: PanelConfig = DEFAULT) -> DataFrame:
    """The daily indicator panel per region (sixteen columns, one row per region and day)."""
    return derive_panel(base_rows(raw_feed, fetches, cfg), scan_population(population_stats, cfg), cfg)


def with_month(panel: DataFrame) -> DataFrame:
    """The storage partition column: year and month of the date as 'yyyy-MM'."""
    return panel.withColumn("month", F.date_format("date", "yyyy-MM"))


STORED_PANEL_DDL = catalog.PANEL_SCHEMA_DDL + ", month string"
