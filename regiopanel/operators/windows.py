"""Per-series analytic functions over the date order of each region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def series_window(key: str = "region", order: str = "date"):
    return Window.partitionBy(key).orderBy(order)


def cumulative_to_delta(df: DataFrame, columns: dict[str, str], key: str = "region",
                        order: str = "date") -> DataFrame:
    """Row-to-row change of running totals within each series.

    ``columns`` maps each output name to its cumulative source column. The
    previous row is the previous row of the series, not the previous calendar
    day. A series' first row gets 0 (null when its own value is null); a null in
    the row or the previous row gives null. All columns share one window, so
    Spark sorts each series once. After one row per (region, day) is chosen, a
    series holds one row per day, so no partition of this window can be hot.
    """
    w = series_window(key, order)
    first = F.row_number().over(w) == 1
    return df.withColumns({
        out: F.when(first, F.col(src) - F.col(src)).otherwise(F.col(src) - F.lag(src).over(w))
        for out, src in columns.items()
    })
