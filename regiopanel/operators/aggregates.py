"""Aggregates over the panel: date bounds, completeness and per-day value statistics.

Per-day statistics group by date only after each region contributes at most one
value per day, so a day's group is bounded by the number of mapped regions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiopanel import catalog
from regiopanel.functions.rates import is_finite
from regiopanel.operators import filters, quantiles


def date_bounds(panel: DataFrame) -> DataFrame:
    """One row: the first and last panel date (both null for an empty panel)."""
    return panel.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def last_date(panel: DataFrame) -> Column:
    """The last panel date as a scalar subquery, usable in any expression."""
    return panel.agg(F.max("date")).scalar()


def complete_date_bounds(panel: DataFrame) -> DataFrame:
    """One row: first and last date holding at least one row with no null at all."""
    return filters.complete_rows(panel).agg(
        F.min("date").alias("first_complete"), F.max("date").alias("last_complete"))


def distinct_dates_since(panel: DataFrame, day: dt.date) -> DataFrame:
    return panel.where(F.col("date") >= F.lit(day)).select("date").distinct()


def any_missing(panel: DataFrame, names=catalog.INDICATOR_NAMES) -> DataFrame:
    """Per (date, indicator): whether some row of that date lacks the indicator.

    One aggregation over the panel computes all indicators at once; the
    per-date result is then unpivoted to long form.
    """
    wide = panel.groupBy("date").agg(*[F.bool_or(F.col(n).isNull()).alias(n) for n in names])
    return wide.unpivot(["date"], list(names), "indicator", "any_missing")


def boundary_regions(boundaries: DataFrame) -> DataFrame:
    """One row per distinct boundary region, with one of its non-null geometries."""
    return boundaries.groupBy("region").agg(F.min("geometry").alias("geometry"))


def class_probabilities(classes: int) -> list[float]:
    return [k / classes for k in range(classes + 1)]


def mapped_values(panel: DataFrame, regions: DataFrame, value: Column) -> DataFrame:
    """(date, region, value, mapped): every panel row, flagged when its region has a boundary.

    ``value`` is kept only when it is finite and mapped, so aggregates over it
    see exactly the values a map of that day shows.
    """
    flags = regions.select("region", F.lit(True).alias("mapped"))
    rows = panel.select("date", "region", value.cast("double").alias("value")).join(flags, "region", "left")
    return rows.withColumn(
        "value", F.when(F.coalesce(F.col("mapped"), F.lit(False)) & is_finite(F.col("value")), F.col("value")))


def day_statistics(values: DataFrame, keys: list[str], classes: int = 7,
                   approx_accuracy: int | None = None) -> DataFrame:
    """Per group: n_values, quantile breaks, lo and hi of the non-null ``value`` column.

    Exact breaks interpolate linearly between order statistics; only values near
    them are ranked (``quantiles.exact_statistics``), so no group has to fit one
    task. With ``approx_accuracy`` set, one pass of ``percentile_approx`` gives
    breaks whose rank error is at most n / accuracy.
    """
    if approx_accuracy is None:
        return quantiles.exact_statistics(values, keys, classes)
    n = F.count("value")
    breaks = F.percentile_approx(F.col("value"), class_probabilities(classes), approx_accuracy)
    return values.groupBy(*keys).agg(
        n.cast("int").alias("n_values"), F.when(n > 0, breaks.cast("array<double>")).alias("breaks"),
        F.min("value").alias("lo"), F.max("value").alias("hi"))


def quantile_breaks(panel: DataFrame, regions: DataFrame, name: str, classes: int = 7,
                    approx_accuracy: int | None = None) -> DataFrame:
    """Per panel date: n_values and the classes + 1 breaks of one indicator's mapped values."""
    catalog.check_indicator(name)
    stats = day_statistics(mapped_values(panel, regions, F.col(name)), ["date"], classes, approx_accuracy)
    return stats.select("date", "n_values", "breaks")


def value_domain(panel: DataFrame, regions: DataFrame, name: str) -> DataFrame:
    """Per panel date: smallest and largest mapped value of one indicator and their number."""
    catalog.check_indicator(name)
    vals = mapped_values(panel, regions, F.col(name))
    return vals.groupBy("date").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"), F.count("value").cast("int").alias("n_values"))
