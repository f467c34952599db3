"""Row filters and projections over the feed and the panel.

Literal predicates here reach the Parquet scan (``PushedFilters``) when the
panel is read from storage, and column picks prune the scan's read schema.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiopanel import catalog
from regiopanel.config import DEFAULT, PanelConfig


def _day(d) -> Column:
    return d if isinstance(d, Column) else F.lit(d).cast("date")


def exclude_prefix(df: DataFrame, cfg: PanelConfig = DEFAULT, column: str = "region") -> DataFrame:
    """Drop rows whose region starts with the excluded prefix; null regions stay."""
    return df.where(~F.coalesce(F.col(column).startswith(cfg.excluded_prefix), F.lit(False)))


def from_start_date(df: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Keep rows dated on or after the start date; null dates drop out."""
    return df.where(F.col("date") >= F.lit(cfg.start_date))


def mask_before(df: DataFrame, column: str, day: dt.date) -> DataFrame:
    """Null ``column`` on rows dated before ``day``, keeping every row."""
    return df.withColumn(column, F.when(F.col("date") >= F.lit(day), F.col(column)))


def complete_rows(panel: DataFrame) -> DataFrame:
    """Panel rows with a value in every column (+Infinity counts as a value)."""
    return panel.dropna(how="any")


def _month(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")


def on_date(panel: DataFrame, day) -> DataFrame:
    """Rows of one day; on a panel stored by month, the month predicate prunes partitions."""
    d = _day(day)
    out = panel.where(F.col("date") == d)
    if "month" in panel.columns:
        out = out.where(F.col("month") == _month(d))
    return out


def of_region(panel: DataFrame, region: str) -> DataFrame:
    return panel.where(F.col("region") == F.lit(region))


def in_date_range(panel: DataFrame, lo, hi) -> DataFrame:
    """Rows with lo <= date <= hi; a reversed range keeps nothing. Prunes months of a stored panel."""
    lo_c, hi_c = _day(lo), _day(hi)
    out = panel.where(F.col("date").between(lo_c, hi_c))
    if "month" in panel.columns:
        out = out.where(F.col("month").between(_month(lo_c), _month(hi_c)))
    return out


def of_regions(panel: DataFrame, regions) -> DataFrame:
    """Rows of the listed regions; a DataFrame of names becomes a semi join.

    Repeated names add nothing and null never matches.
    """
    if isinstance(regions, DataFrame):
        names = regions.select(F.col(regions.columns[0]).alias("region")).where(F.col("region").isNotNull())
        return panel.join(names.distinct(), "region", "left_semi")
    names = [r for r in dict.fromkeys(regions) if r is not None]
    if not names:
        return panel.where(F.lit(False))
    return panel.where(F.col("region").isin(*names))


def indicator_column(panel: DataFrame, name: str, alias: str = "indicator") -> DataFrame:
    """indicator (the named column, checked against the catalog), region, date."""
    catalog.check_indicator(name)
    return panel.select(F.col(name).alias(alias), "region", "date")


def indicator_first(panel: DataFrame, name: str) -> DataFrame:
    """The named indicator first, then the other columns in their order."""
    catalog.check_indicator(name)
    return panel.select(name, *[c for c in panel.columns if c != name])


def keys_and_indicators(panel: DataFrame, names: Iterable[str]) -> DataFrame:
    """region, date and the listed indicators in list order, each once."""
    return panel.select("region", "date", *catalog.check_indicators(names))


def panel_columns(df: DataFrame) -> DataFrame:
    """Exactly the sixteen panel columns in their fixed order."""
    return df.select(*catalog.PANEL_COLUMNS)
