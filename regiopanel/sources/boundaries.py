"""Region boundaries: parallel ingest of boundary files, validation and one boundary per region."""

from __future__ import annotations

import sqlite3

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiopanel.functions.geometry import geometry_problem, gpkg_to_wkb
from regiopanel.sources import snapshots

BOUNDARY_DDL = "region string, pruid string, geometry binary, source_file string"


def _gpkg_rows(batches):
    """Read the feature tables of each GeoPackage file in the batch (runs on executors).

    The file's bytes are opened as an in-memory SQLite database, so nothing is
    written to the executor's disk.
    """
    for pdf in batches:
        out = []
        for path, content in zip(pdf["path"], pdf["content"]):
            name = path.rsplit("/", 1)[-1]
            con = sqlite3.connect(":memory:")
            try:
                con.deserialize(bytes(content))
                layers = con.execute(
                    "SELECT c.table_name, g.column_name FROM gpkg_contents c "
                    "JOIN gpkg_geometry_columns g ON g.table_name = c.table_name "
                    "WHERE c.data_type = 'features'").fetchall()
                for table, geom in layers:
                    cols = [r[1] for r in con.execute(f'PRAGMA table_info("{table}")')]
                    pr = '"pruid"' if "pruid" in cols else "NULL"
                    for region, pruid, blob in con.execute(f'SELECT "region", {pr}, "{geom}" FROM "{table}"'):
                        out.append((region, pruid, gpkg_to_wkb(blob), name))
            finally:
                con.close()
        yield pd.DataFrame(out, columns=["region", "pruid", "geometry", "source_file"])


def read_geopackages(spark: SparkSession, path: str) -> DataFrame:
    """Boundary rows from many GeoPackage files, one file per task.

    A GeoPackage is a SQLite database and cannot be split, so the unit of
    parallelism is the file; each file must fit in a task's memory.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gpkg").load(path)
    return files.select("path", "content").mapInPandas(_gpkg_rows, BOUNDARY_DDL)


def checked_boundaries(boundaries: DataFrame) -> DataFrame:
    """Boundary rows with ``problem``: null for a usable geometry, else the reason."""
    return boundaries.withColumn("problem", geometry_problem(F.col("geometry")))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per region with a valid geometry, quarantined rows with their reason) from checked rows.

    ``geometries`` counts a region's distinct valid geometries; the kept one is
    the smallest by bytes, and ``source_file`` is a file that holds it.
    """
    valid = checked.where(F.col("problem").isNull())
    per_geometry = valid.groupBy("region", "geometry").agg(F.min("source_file").alias("source_file"))
    regions = per_geometry.groupBy("region").agg(
        F.min(F.struct("geometry", "source_file")).alias("_kept"),
        F.count("*").cast("int").alias("geometries"))
    kept = regions.select("region", F.col("_kept.geometry").alias("geometry"),
                          F.col("_kept.source_file").alias("source_file"), "geometries")
    quarantine = checked.where(F.col("problem").isNotNull()).withColumnRenamed("problem", "reason")
    return kept, quarantine


def scan_boundaries(boundaries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate boundary rows and reduce them to one boundary per region, plus the quarantine."""
    return split_checked(checked_boundaries(boundaries))


def store_boundaries(spark: SparkSession, boundaries: DataFrame, root: str) -> dict[str, str]:
    """Validate once, then store the per-region table and the quarantine as snapshots under ``root``.

    The checked rows are written first, so the geometry check runs once for
    both outputs.
    """
    checked_path = snapshots.publish(checked_boundaries(boundaries), f"{root}/checked")
    kept, quarantine = split_checked(spark.read.parquet(checked_path))
    return {
        "boundaries": snapshots.publish(kept, f"{root}/boundaries"),
        "quarantine": snapshots.publish(quarantine, f"{root}/quarantine"),
    }
