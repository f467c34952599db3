"""The dashboard's views as DataFrame plans over a panel.

Parameters derived from the data (the last date, the fallback date, the first
complete date) are scalar subqueries: Spark computes them once inside the same
plan, nothing is collected to the driver, and with a stored panel a date
parameter still prunes partitions. Literal parameters become literal filters
that reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiopanel import catalog
from regiopanel.config import DEFAULT, PanelConfig
from regiopanel.functions import text
from regiopanel.functions.rates import is_finite
from regiopanel.operators import aggregates, classify, filters, joins

def _day(panel: DataFrame, day) -> Column:
    if day is None:
        return aggregates.last_date(panel)
    return day if isinstance(day, Column) else F.lit(day).cast("date")


def _all_present(columns=catalog.PANEL_COLUMNS) -> Column:
    cond = None
    for c in columns:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def snapshot_dates(panel: DataFrame, name: str, day=None) -> DataFrame:
    """One row: requested_date and effective_date for a map of ``name``.

    If some row of the requested day lacks the indicator and some day has a
    complete row, the map moves to the last such day (which may be later).
    Built from a per-day summary, so one pass over the panel feeds both tests.
    """
    catalog.check_indicator(name)
    per_day = panel.groupBy("date").agg(
        F.bool_or(F.col(name).isNull()).alias("any_null"),
        F.bool_or(_all_present()).alias("has_complete"))
    if day is None:
        requested = F.max("date")
        null_on_day = F.max_by("any_null", "date")
    else:
        requested = F.lit(day).cast("date")
        null_on_day = F.max(F.when(F.col("date") == requested, F.col("any_null")))
    last_complete = F.max(F.when(F.col("has_complete"), F.col("date")))
    one = per_day.agg(requested.alias("requested_date"), null_on_day.alias("null_on_day"),
                      last_complete.alias("last_complete"))
    return one.select(
        "requested_date",
        F.when(F.coalesce(F.col("null_on_day"), F.lit(False)) & F.col("last_complete").isNotNull(),
               F.col("last_complete")).otherwise(F.col("requested_date")).alias("effective_date"))


def effective_date(panel: DataFrame, name: str, day=None) -> Column:
    return snapshot_dates(panel, name, day).select("effective_date").scalar()


def region_snapshot(panel: DataFrame, regions: DataFrame, name: str = "cases_per_100000", day=None
                    ) -> DataFrame:
    """One row per boundary region for a day: the indicator first, the panel columns, geometry."""
    catalog.check_indicator(name)
    snap = joins.join_boundaries(filters.on_date(panel, _day(panel, day)), regions)
    return snap.select(name, *[c for c in snap.columns if c != name])


def snapshot_fallback(panel: DataFrame, regions: DataFrame, name: str = "cases_per_100000", day=None
                      ) -> DataFrame:
    """The snapshot at the effective date, with that date on every row."""
    e = effective_date(panel, name, day)
    return region_snapshot(panel, regions, name, e).withColumn("effective_date", e)


def total_snapshot(panel: DataFrame, day=None, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """The national row for a day (one row or none)."""
    return filters.on_date(filters.of_region(panel, cfg.national_region), _day(panel, day))


def _bounds(panel: DataFrame, lo, hi) -> tuple[Column, Column]:
    lo_c = panel.agg(F.min("date")).scalar() if lo is None else F.lit(lo).cast("date")
    hi_c = panel.agg(F.max("date")).scalar() if hi is None else F.lit(hi).cast("date")
    return lo_c, hi_c


def region_series(panel: DataFrame, region: str | None = None, lo=None, hi=None,
                  name: str = "cases_per_100000", cfg: PanelConfig = DEFAULT) -> DataFrame:
    """indicator, region, date of one region over [lo, hi]; defaults: nation, whole span."""
    region = cfg.national_region if region is None else region
    lo_c, hi_c = _bounds(panel, lo, hi)
    rows = filters.in_date_range(filters.of_region(panel, region), lo_c, hi_c)
    return filters.indicator_column(rows, name)


def series_start(panel: DataFrame, region: str, lo: Column, hi: Column, name: str) -> Column:
    """The start of an active-case series, moved to the first complete day when it has gaps.

    The test only concerns indicators named like 'active', so other names
    never pay for it.
    """
    if "active" not in name.lower():
        return lo
    rows = filters.in_date_range(filters.of_region(panel, region), lo, hi)
    has_null = rows.agg(F.coalesce(F.bool_or(F.col(name).isNull()), F.lit(False))).scalar()
    first_complete = filters.complete_rows(panel).agg(F.min("date")).scalar()
    return F.when(has_null & first_complete.isNotNull(), first_complete).otherwise(lo)


def series_fallback(panel: DataFrame, region: str | None = None, lo=None, hi=None,
                    name: str = "active_cases", cfg: PanelConfig = DEFAULT) -> DataFrame:
    """The series with its start moved for gappy active-case indicators, plus effective_from."""
    catalog.check_indicator(name)
    region = cfg.national_region if region is None else region
    lo_c, hi_c = _bounds(panel, lo, hi)
    start = series_start(panel, region, lo_c, hi_c, name)
    rows = filters.in_date_range(filters.of_region(panel, region), start, hi_c)
    return filters.indicator_column(rows, name).withColumn("effective_from", start)


def _classified_rows(panel: DataFrame, regions: DataFrame, name: str, day, cfg: PanelConfig) -> DataFrame:
    """Snapshot rows at the effective date with value, method, class and position."""
    e = effective_date(panel, name, day)
    snap = joins.join_boundaries(filters.on_date(panel, e), regions).withColumns({
        "effective_date": e, "value": F.col(name).cast("double")})
    finite = snap.select("effective_date", F.when(is_finite(F.col("value")), F.col("value")).alias("value"))
    stats = aggregates.day_statistics(finite, ["effective_date"], cfg.quantile_classes)
    linear_days = classify.linear_active_days(panel, cfg).withColumnRenamed("date", "effective_date")
    stats = stats.join(F.broadcast(linear_days), "effective_date", "left").withColumn(
        "method", classify.scale_method(F.lit(name), F.col("effective_date"),
                                        F.coalesce(F.col("linear_day"), F.lit(False)), F.col("breaks")))
    # stats holds one row (the effective date), so it is broadcast.
    rows = snap.join(F.broadcast(stats.drop("linear_day")), "effective_date", "left")
    return classify.classified(rows, cfg.quantile_classes)


CLASSIFIED_COLUMNS = ["region", "effective_date", "value", "method", "class", "position"]


def classified_snapshot(panel: DataFrame, regions: DataFrame, name: str = "cases_per_100000", day=None,
                        cfg: PanelConfig = DEFAULT) -> DataFrame:
    """The map snapshot with a quantile class or a linear position per boundary region."""
    catalog.check_indicator(name)
    return _classified_rows(panel, regions, name, day, cfg).select(*CLASSIFIED_COLUMNS)


def map_layer(panel: DataFrame, regions: DataFrame, name: str = "cases_per_100000", day=None,
              cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Everything a map of one day draws: classes, pop-up text, caption and geometry."""
    catalog.check_indicator(name)
    rows = _classified_rows(panel, regions, name, day, cfg)
    return rows.select(
        *CLASSIFIED_COLUMNS,
        F.when(F.col("date").isNotNull(), text_summary()).alias("summary"),
        map_caption(F.lit(name), F.col("effective_date")).alias("caption"),
        "geometry")


def national_marker(panel: DataFrame, name: str = "cases_per_100000", day=None,
                    cfg: PanelConfig = DEFAULT) -> DataFrame:
    """The map's national marker: the national row's pop-up text at the map's effective date.

    The marker follows the map, so it moves with the map's fallback date; no
    row when the nation has no panel row that day.
    """
    e = effective_date(panel, name, day)
    rows = filters.on_date(filters.of_region(panel, cfg.national_region), e)
    return rows.select("region", F.col("date").alias("effective_date"), text_summary().alias("summary"))


def compare_regions(panel: DataFrame, name: str = "cases_per_100000") -> DataFrame:
    """One comparable indicator for every region and date, the nation included."""
    catalog.check_indicator(name, comparable_only=True)
    return panel.select("region", "date", F.col(name).cast("double").alias("indicator"))


def default_extract_range(panel: DataFrame, cfg: PanelConfig = DEFAULT) -> tuple[Column, Column]:
    last = aggregates.last_date(panel)
    return F.date_sub(last, cfg.trailing_days), last


def extract_rows(rows: DataFrame, indicators: Sequence[str] | None = None) -> DataFrame:
    """Panel rows as a download shows them: region, ISO date text and the listed indicators."""
    names = list(catalog.INDICATOR_NAMES) if indicators is None else catalog.check_indicators(indicators)
    return rows.select("region", text.iso_date(F.col("date")).alias("date"), *names)


def extract(panel: DataFrame, regions: Sequence[str] | DataFrame | None = None, lo=None, hi=None,
            indicators: Sequence[str] | None = None, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """The download table: chosen regions and range, the listed indicators, ISO date text."""
    regions = [cfg.national_region] if regions is None else regions
    if lo is None or hi is None:
        d_lo, d_hi = default_extract_range(panel, cfg)
        lo = d_lo if lo is None else lo
        hi = d_hi if hi is None else hi
    return extract_rows(filters.in_date_range(filters.of_regions(panel, regions), lo, hi), indicators)


def text_summary(cfg: PanelConfig = DEFAULT) -> Column:
    """Plain-text pop-up of a panel row: region, date and the thirteen labelled values."""
    items = [F.coalesce(F.col("region"), F.lit("NA")), F.lit("Date:"),
             F.coalesce(text.iso_date(F.col("date")), F.lit("NA"))]
    for ind in catalog.INDICATORS:
        c = F.col(ind.name)
        items += [F.lit(ind.label), text.count_text(c) if ind.spark_type == "bigint" else text.rate_text(c)]
        if ind.suffix:
            items.append(F.lit(ind.suffix))
    return F.concat_ws(" ", *items)


def summary_text(panel: DataFrame) -> DataFrame:
    return panel.select("region", "date", text_summary().alias("summary"))


def map_caption(name: Column, day: Column) -> Column:
    return F.concat(text.sentence_case(text.spaced_name(name)), F.lit(" as of "), text.long_date(day))


def caption_columns(panel: DataFrame, name: str = "cases_per_100000", day=None, region: str | None = None,
                    lo=None, hi=None, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """One row of the map, series and comparison captions."""
    catalog.check_indicator(name)
    region = cfg.national_region if region is None else region
    bounds = aggregates.date_bounds(panel)
    day_c = F.col("last_date") if day is None else F.lit(day).cast("date")
    lo_c = F.col("first_date") if lo is None else F.lit(lo).cast("date")
    hi_c = F.col("last_date") if hi is None else F.lit(hi).cast("date")
    n = text.spaced_name(F.lit(name))
    return bounds.select(
        map_caption(F.lit(name), day_c).alias("map_caption"),
        F.concat(F.lit(region), F.lit(": "), n, F.lit(",\n"), text.short_date(lo_c), F.lit(" to "),
                 text.short_date(hi_c)).alias("series_caption"),
        F.concat(text.title_case(n), F.lit(" by Region")).alias("compare_caption"))


def format_dates(panel: DataFrame) -> DataFrame:
    d = panel.select("date").distinct()
    return d.select("date", text.iso_date(F.col("date")).alias("iso"),
                    text.long_date(F.col("date")).alias("long"), text.short_date(F.col("date")).alias("short"))
