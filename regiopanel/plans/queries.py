"""Entry points: every query of the service as a function of (spark, tables_dir).

``tables_dir`` holds the input tables as ``<name>.parquet`` (case_feed,
feed_fetches, population_stats, boundaries, view_requests). Each function
builds its plan with the query's default parameters and returns a lazy
DataFrame; jobs that store tables write under the session's shared folder
(``session.job_folder``) and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiopanel.config import DEFAULT
from regiopanel.functions import rates
from regiopanel.operators import aggregates, filters, joins, ordering
from regiopanel.plans import dashboard, jobs, panel as panel_plan, store, views
from regiopanel.session import job_folder
from regiopanel.sources import boundaries as boundary_src
from regiopanel.sources import fallback, snapshots
from regiopanel.sources import feed as feed_src
from regiopanel.sources import population as population_src
from regiopanel.sources.tables import InputTables
from regiopanel.streaming import national


def _t(spark: SparkSession, tables_dir: str) -> InputTables:
    return InputTables(spark, tables_dir)


def _built_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The panel computed from the raw inputs, for the queries that are the build itself."""
    t = _t(spark, tables_dir)
    return panel_plan.indicator_panel(t.case_feed(), t.feed_fetches(), t.population_stats())


def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored panel (with its month partition column) that views read."""
    return store.stored_panel(spark, _t(spark, tables_dir))


def _rows(df: DataFrame) -> DataFrame:
    return filters.panel_columns(df)


def _regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.boundary_regions(_t(spark, tables_dir).boundaries())


def _base(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return panel_plan.base_rows(t.case_feed(), t.feed_fetches())


# Feed stages, each on top of the previous one.

def scan_feed_csv(spark, tables_dir):
    """Every raw feed line as text, with null tokens turned into nulls."""
    return feed_src.scan_feed_text(_t(spark, tables_dir).case_feed())


def project_rename(spark, tables_dir):
    """The seven feed columns the panel uses, under canonical names, plus the download id."""
    return feed_src.project_rename(scan_feed_csv(spark, tables_dir))


def strip_non_digits(spark, tables_dir):
    """The five counters with every character but 0-9 removed."""
    return feed_src.strip_counters(project_rename(spark, tables_dir))


def cast_numeric(spark, tables_dir):
    """The stripped counters parsed as 64-bit integers; empty text becomes null."""
    return feed_src.cast_counters(strip_non_digits(spark, tables_dir))


def abs_numeric(spark, tables_dir):
    """The parsed counters as absolute values."""
    return feed_src.abs_counters(cast_numeric(spark, tables_dir))


def parse_date(spark, tables_dir):
    """Fully cleaned lines: strict day-month-year text parsed into dates."""
    return feed_src.parse_dates(abs_numeric(spark, tables_dir))


def filter_exclude_prefix(spark, tables_dir):
    """Cleaned lines without the excluded special-category series; null regions kept."""
    return filters.exclude_prefix(parse_date(spark, tables_dir))


def filter_start_date(spark, tables_dir):
    """Cleaned lines of ordinary series dated on or after the start date."""
    return filters.from_start_date(filter_exclude_prefix(spark, tables_dir))


def scan_population(spark, tables_dir):
    """One population per region from the configured period of the statistics table."""
    return population_src.scan_population(_t(spark, tables_dir).population_stats())


def feed_latest_revision(spark, tables_dir):
    """One cleaned line per region and day: the latest complete download's version."""
    t = _t(spark, tables_dir)
    rows = panel_plan.latest_feed_rows(t.case_feed(), t.feed_fetches())
    return rows.drop("fetched_at")


# Panel derivation steps.

def join_population(spark, tables_dir):
    """Panel base rows with the region's population attached (null when unmatched)."""
    rows = joins.join_population(_base(spark, tables_dir), scan_population(spark, tables_dir))
    return rows.select("region", "date", "population", "total_deaths", "total_cases", "total_recovered",
                       "total_tested", "new_cases")


def cumulative_to_delta(spark, tables_dir):
    """Row-to-row changes of cumulative tests and deaths per region."""
    rows = panel_plan.with_deltas(_base(spark, tables_dir))
    return rows.select("region", "date", "total_tested", "new_tested", "total_deaths", "new_deaths")


def mask_before_date(spark, tables_dir):
    """Recoveries of the panel base rows, null before their cut-off day."""
    rows = filters.mask_before(_base(spark, tables_dir), "total_recovered", DEFAULT.recoveries_from)
    return rows.select("region", "date", "total_recovered")


def active_cases(spark, tables_dir):
    """Cumulative cases minus masked recoveries per region and day."""
    return panel_plan.with_active_cases(_base(spark, tables_dir)).select("region", "date", "active_cases")


def case_fatality_rate(spark, tables_dir):
    """Deaths as a percentage of cases, 0 for missing inputs, +Infinity without cases."""
    base = _base(spark, tables_dir)
    cfr = rates.case_fatality_rate(F.col("total_deaths"), F.col("total_cases"))
    return base.select("region", "date", cfr.alias("case_fatality_rate"))


def per_capita_rates(spark, tables_dir):
    """The five per-capita rates of the panel base rows."""
    rows = panel_plan.with_active_cases(join_population(spark, tables_dir))
    return panel_plan.with_rates(rows).select(
        "region", "date", "cases_per_100000", "active_cases_per_100000", "new_cases_per_100000",
        "mortality_per_100000", "tests_per_1000")


def round_rates(spark, tables_dir):
    """Cases per 100,000 before and after half-even rounding to two decimals."""
    rows = join_population(spark, tables_dir).where(
        (F.col("population") > 0) & F.col("total_cases").isNotNull())
    raw = F.col("total_cases").cast("double") / F.col("population").cast("double") * F.lit(100000.0)
    return rows.select("region", "date", raw.alias("raw")).withColumn("rounded", rates.round_half_even_2(F.col("raw")))


def cast_counts(spark, tables_dir):
    """Population and the seven counts of the panel as 64-bit integers."""
    return _built_panel(spark, tables_dir).select(
        "region", "date", "population", "total_cases", "active_cases", "new_cases", "total_deaths",
        "new_deaths", "total_tested", "new_tested")


def project_panel(spark, tables_dir):
    """The panel with exactly its sixteen columns in order."""
    return filters.panel_columns(_built_panel(spark, tables_dir))


def indicator_panel(spark, tables_dir):
    """The daily indicator panel built from the raw inputs."""
    return _built_panel(spark, tables_dir)


# Panel filters, projections and aggregates.

def filter_complete_rows(spark, tables_dir):
    """Panel rows with no missing value."""
    return _rows(filters.complete_rows(_panel(spark, tables_dir)))


def filter_date(spark, tables_dir):
    """Panel rows of the last day."""
    p = _panel(spark, tables_dir)
    return _rows(filters.on_date(p, aggregates.last_date(p)))


def filter_region(spark, tables_dir):
    """Panel rows of the national series."""
    return _rows(filters.of_region(_panel(spark, tables_dir), DEFAULT.national_region))


def filter_date_range(spark, tables_dir):
    """Panel rows between the first and last day."""
    p = _panel(spark, tables_dir)
    return _rows(filters.in_date_range(p, p.agg(F.min("date")).scalar(), aggregates.last_date(p)))


def filter_regions_in(spark, tables_dir):
    """Panel rows of the listed regions (by default the national series)."""
    return _rows(filters.of_regions(_panel(spark, tables_dir), [DEFAULT.national_region]))


def project_indicators(spark, tables_dir):
    """Cases per 100,000 as column indicator beside region and date."""
    return filters.indicator_column(_panel(spark, tables_dir), "cases_per_100000")


def date_bounds(spark, tables_dir):
    """First and last panel day."""
    return aggregates.date_bounds(_panel(spark, tables_dir))


def complete_date_bounds(spark, tables_dir):
    """First and last day with at least one complete panel row."""
    return aggregates.complete_date_bounds(_panel(spark, tables_dir))


def distinct_dates_since(spark, tables_dir):
    """Panel days from the day active-case maps become linear."""
    return aggregates.distinct_dates_since(_panel(spark, tables_dir), DEFAULT.linear_active_from)


def any_missing(spark, tables_dir):
    """Per day and indicator, whether some panel row lacks the indicator."""
    return aggregates.any_missing(_panel(spark, tables_dir))


def order_series(spark, tables_dir):
    """The panel ordered by region (null last) and date."""
    return _rows(ordering.order_series(_panel(spark, tables_dir)))


def region_catalog(spark, tables_dir):
    """Selectable regions: the national series first, the others by code point."""
    return ordering.region_catalog(_panel(spark, tables_dir))


def trailing_days(spark, tables_dir):
    """Panel rows of the last day and the thirty days before it."""
    return _rows(ordering.trailing_days(_panel(spark, tables_dir)))


def format_dates(spark, tables_dir):
    """Each panel day in ISO, long and short text."""
    return views.format_dates(_panel(spark, tables_dir))


def caption_columns(spark, tables_dir):
    """Map, series and comparison captions for the default view."""
    return views.caption_columns(_panel(spark, tables_dir))


def summary_text(spark, tables_dir):
    """The plain-text pop-up summary of every panel row."""
    return views.summary_text(_panel(spark, tables_dir))


# Map statistics and classes.

def quantile_breaks(spark, tables_dir):
    """Per day, the eight quantile breaks of mapped cases per 100,000."""
    return aggregates.quantile_breaks(_panel(spark, tables_dir), _regions(spark, tables_dir), "cases_per_100000")


def quantile_breaks_approx(spark, tables_dir):
    """Per day, approximate quantile breaks within a 1/1000 rank error."""
    return aggregates.quantile_breaks(_panel(spark, tables_dir), _regions(spark, tables_dir), "cases_per_100000",
                                      approx_accuracy=1000)


def value_domain(spark, tables_dir):
    """Per day, smallest and largest mapped new-case counts."""
    return aggregates.value_domain(_panel(spark, tables_dir), _regions(spark, tables_dir), "new_cases")


def anti_join_dates(spark, tables_dir):
    """Requested map days outside the days on which active-case maps are linear."""
    p = _panel(spark, tables_dir)
    requested = _t(spark, tables_dir).view_requests().select("on_date")
    return joins.dates_not_in(requested, aggregates.distinct_dates_since(p, DEFAULT.linear_active_from))


def join_boundaries(spark, tables_dir):
    """Every boundary region with its panel row of the last day, and geometry."""
    p = _panel(spark, tables_dir)
    return joins.join_boundaries(filters.on_date(p, aggregates.last_date(p)), _regions(spark, tables_dir))


# Views.

def region_snapshot(spark, tables_dir):
    """The map snapshot of the last day, cases per 100,000 first."""
    return views.region_snapshot(_panel(spark, tables_dir), _regions(spark, tables_dir))


def snapshot_fallback(spark, tables_dir):
    """The map snapshot at its effective day, after the missing-value fallback."""
    return views.snapshot_fallback(_panel(spark, tables_dir), _regions(spark, tables_dir))


def total_snapshot(spark, tables_dir):
    """The national row of the last day."""
    return _rows(views.total_snapshot(_panel(spark, tables_dir)))


def region_series(spark, tables_dir):
    """The national series of cases per 100,000 over the whole span."""
    return views.region_series(_panel(spark, tables_dir))


def series_fallback(spark, tables_dir):
    """The national active-case series with its start moved past gaps."""
    return views.series_fallback(_panel(spark, tables_dir))


def classified_snapshot(spark, tables_dir):
    """The map of the last day with quantile classes or linear positions."""
    return views.classified_snapshot(_panel(spark, tables_dir), _regions(spark, tables_dir))


def map_layer(spark, tables_dir):
    """The full map layer: classes, pop-up text, caption and geometry per boundary."""
    return views.map_layer(_panel(spark, tables_dir), _regions(spark, tables_dir))


def national_marker(spark, tables_dir):
    """The national marker's pop-up text at the map's effective day."""
    return views.national_marker(_panel(spark, tables_dir))


def compare_regions(spark, tables_dir):
    """Cases per 100,000 for every region and day, the nation included."""
    return views.compare_regions(_panel(spark, tables_dir))


def extract(spark, tables_dir):
    """The default download table: national rows of the trailing window, dates as text."""
    return views.extract(_panel(spark, tables_dir))


# Request batches.


# Reports.


# Sources, sinks and stored-table jobs.


def dashboard_refresh_job(spark, tables_dir):
    """The six tables the dashboard opens with, published together, and what each holds."""
    root = job_folder(spark, "dashboard")
    dashboard.refresh_dashboard(spark, tables_dir, root)
    return dashboard.dashboard_summary(dashboard.read_dashboard(spark, root))


def scan_feed_fallback(spark, tables_dir):
    """The refreshed feed snapshot from primary downloads or their mirror copies."""
    t = _t(spark, tables_dir)
    out = fallback.refresh_feed_snapshot(spark, t.case_feed(), t.feed_fetches(), job_folder(spark, "feed"))
    return spark.read.parquet(out["feed"])


def scan_boundaries(spark, tables_dir):
    """One validated boundary per region, stored, with bad rows quarantined."""
    out = boundary_src.store_boundaries(spark, _t(spark, tables_dir).boundaries(), job_folder(spark, "boundaries"))
    return spark.read.parquet(out["boundaries"]).select("region", "geometry", "source_file", "geometries")


def feed_to_panel_job(spark, tables_dir):
    """The stored panel after a full rebuild job, read back."""
    root = job_folder(spark, "panel")
    jobs.feed_to_panel_job(spark, tables_dir, root)
    return jobs.read_panel(spark, root)


FILES_PER_BATCH = 16
MERGE_CUT = "2021-01-01 00:00:00"


def panel_incremental_merge(spark, tables_dir):
    """Build the panel from downloads up to the cut time, then merge everything after it."""
    t = _t(spark, tables_dir)
    root = job_folder(spark, "panel_merge")
    fetches = t.feed_fetches()
    cut = F.lit(MERGE_CUT).cast("timestamp_ntz")
    early = feed_src.by_download(fetches.where(F.col("fetched_at") <= cut).select("fetch_id"))
    late = feed_src.by_download(fetches.where(F.col("fetched_at") > cut).select("fetch_id"))
    feed = t.case_feed()
    jobs.build_panel(spark, feed.join(early, "fetch_id", "left_semi"), fetches, t.population_stats(), root)
    jobs.merge_downloads(spark, feed.join(late, "fetch_id", "left_semi"), fetches, t.population_stats(), root)
    return jobs.read_panel(spark, root)
