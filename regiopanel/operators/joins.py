"""Joins of the panel to its dimensions and to date sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel import catalog


def join_population(rows: DataFrame, population: DataFrame) -> DataFrame:
    """Left join on exact region text; unmatched and null regions get a null population.

    ``population`` has unique region keys (``scan_population``), so each row
    appears once.
    """
    return rows.join(population, "region", "left")


def join_boundaries(day_rows: DataFrame, regions: DataFrame) -> DataFrame:
    """Every boundary region once, with its panel row for the day when there is one.

    A right outer join keeps boundaries without data (null panel columns) and
    drops rows without a boundary, such as the national series. The preserved
    side cannot be broadcast, so the day's rows are the broadcast candidate.
    """
    cols = [c for c in catalog.PANEL_COLUMNS if c != "region"]
    joined = day_rows.join(regions, "region", "right")
    return joined.select("region", *cols, "geometry")


def dates_not_in(dates: DataFrame, date_set: DataFrame) -> DataFrame:
    """Distinct non-null dates of ``dates`` outside ``date_set`` (an anti join)."""
    d = dates.select(F.col(dates.columns[0]).alias("date")).where(F.col("date").isNotNull()).distinct()
    return d.join(date_set.select("date"), "date", "left_anti")
