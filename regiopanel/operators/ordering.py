"""Ordered outputs and the default date window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regiopanel.config import DEFAULT, PanelConfig
from regiopanel.operators import aggregates, filters
from regiopanel.sources import snapshots


def order_series(panel: DataFrame) -> DataFrame:
    """Each region's daily series in date order, regions by code point, null region last.

    A global sort: Spark range-partitions on the sort keys, so the work spreads
    over all tasks and the part files concatenate in order.
    """
    return panel.orderBy(F.col("region").asc_nulls_last(), F.col("date").asc())


def number_in_order(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` without funnelling them through one task.

    Rows are range-partitioned on the order, numbered within each partition,
    and shifted by the row count of all earlier partitions. Only the table of
    per-partition counts (one row per partition) is ordered as a whole. The
    partitioned rows are stored first, so both sides see the same partitions.
    """
    pid = "_part"
    ranged = snapshots.stage(df.repartitionByRange(*order).withColumn(pid, F.spark_partition_id()), "numbering")
    numbered = ranged.withColumn("_rn", F.row_number().over(Window.partitionBy(pid).orderBy(*order)))
    sizes = numbered.groupBy(pid).agg(F.max("_rn").alias("_n"))
    before = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(pid, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    out = numbered.join(F.broadcast(offsets), pid)
    return out.withColumn(name, (F.col("_offset") + F.col("_rn")).cast("int")).drop(pid, "_rn", "_offset")


def region_catalog(panel: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Regions users can pick: the national series first, the rest by code point."""
    names = panel.where(F.col("region").isNotNull()).select("region").distinct()
    names = names.withColumn("_later", F.col("region") != F.lit(cfg.national_region))
    return number_in_order(names, [F.col("_later"), F.col("region")]).select("region", "position")


def trailing_days(panel: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Rows of the last panel date and the days before it in the default extract window."""
    last = aggregates.last_date(panel)
    return filters.in_date_range(panel, F.date_sub(last, cfg.trailing_days), last)
