"""Everything the dashboard opens with, refreshed in one step, and extracts for download.

A refresh writes six tables to a folder of its own. One small manifest names the current folder, and
publishing it is the only step that readers notice: until then, and after a run that stopped early,
they find the six tables of the run before.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiopanel.config import DEFAULT, PanelConfig
from regiopanel.operators import aggregates, filters, ordering
from regiopanel.plans import panel as panel_plan
from regiopanel.plans import store, views
from regiopanel.sources import sinks, snapshots
from regiopanel.sources.tables import InputTables

MANIFEST_DDL = "name string, path string"
# The stored tables and what dates their rows; the list of regions has no dates.
DATED_BY = {"indicator_panel": "date", "region_catalog": "cast(null as date)", "map_layer": "effective_date",
            "region_series": "date", "compare_regions": "date", "extract": "to_date(date)"}


def refresh_dashboard(spark: SparkSession, input_dir: str, root: str, cfg: PanelConfig = DEFAULT) -> str:
    """Build the six tables from the inputs under ``input_dir`` and publish them together under ``root``.

    The panel is written first and the other five are read off that copy, so all show the same state
    of the feed. Each run has a folder of its own; earlier ones stay for readers that still use them.
    """
    tables, folder = InputTables(spark, input_dir), f"{root}/runs/{uuid.uuid4().hex}"
    paths = {}

    def write(name: str, rows: DataFrame) -> None:
        paths[name] = snapshots.publish(rows, f"{folder}/{name}")

    write("indicator_panel", panel_plan.indicator_panel(
        tables.case_feed(), tables.feed_fetches(), tables.population_stats(), cfg))
    panel = spark.read.parquet(paths["indicator_panel"])
    write("region_catalog", ordering.region_catalog(panel, cfg))
    write("map_layer", views.map_layer(panel, aggregates.boundary_regions(tables.boundaries()), cfg=cfg))
    write("region_series", views.region_series(panel, cfg=cfg))
    write("compare_regions", views.compare_regions(panel))
    write("extract", views.extract(panel, cfg=cfg))
    return snapshots.publish(spark.createDataFrame(list(paths.items()), MANIFEST_DDL).coalesce(1), root)


def read_dashboard(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six tables of the last complete refresh, by name."""
    current = snapshots.read_latest(spark, root, MANIFEST_DDL).collect()
    return {r["name"]: spark.read.parquet(r["path"]) for r in current}


def dashboard_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per stored table its number of rows and first and last date, empty tables included."""
    return reduce(DataFrame.unionAll, [
        rows.select(F.expr(DATED_BY[name]).alias("day")).agg(
            F.lit(name).alias("name"), F.count("*").alias("row_count"), F.min("day").alias("first_date"),
            F.max("day").alias("last_date"))
        for name, rows in tables.items()])


def write_extract(spark: SparkSession, input_dir: str, path: str, regions: Sequence[str] | None = None,
                  all_regions: bool = False, lo=None, hi=None, indicators: Sequence[str] | None = None,
                  cfg: PanelConfig = DEFAULT) -> str:
    """Write a chosen extract of the panel as a CSV folder with headers and NA for nulls.

    Left out, ``regions`` is the national series, the range the last day and the days before it, and
    ``indicators`` all of them. An unknown indicator is refused before anything is written.
    """
    panel = store.stored_panel(spark, InputTables(spark, input_dir), cfg)
    if all_regions:
        panel = panel.where(F.col("region").isNotNull())
        lo, hi = (views.default_extract_range(panel, cfg)[i] if day is None else day for i, day in enumerate((lo, hi)))
        rows = views.extract_rows(filters.in_date_range(panel, lo, hi), indicators)
    else:
        rows = views.extract(panel, regions, lo, hi, indicators, cfg)
    return sinks.write_csv(rows, path, sort_by=["region", "date"])
