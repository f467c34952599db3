"""Tables stored by month whose months can be replaced without readers noticing.

Every write goes to a new folder of its own. A small manifest, itself a versioned snapshot, says
which folder holds each month. Publishing the manifest is the one step that makes a write visible,
so a write that stops half-way changes nothing, and readers never see a month missing or half new.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from regiopanel.sources import snapshots

MANIFEST_DDL = "month string, version string"


def manifest(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder version of each current month; one entry per month of data."""
    if snapshots.latest_version(spark, root) is None:
        return {}
    return {r["month"]: r["version"] for r in snapshots.read_latest(spark, root, MANIFEST_DDL).collect()}


def publish(rows: DataFrame, root: str, sort_by: tuple[str, ...], replaced: list[str] | None = None) -> str:
    """Write ``rows`` (with a ``month``) in place of the months ``replaced``, or of the whole table.

    ``rows`` may read the table: its current files stay as they are.
    """
    spark, version = rows.sparkSession, uuid.uuid4().hex
    folder = f"{root}/data/version={version}"
    (rows.hint("rebalance", "month").sortWithinPartitions("month", *sort_by)
     .write.mode("errorifexists").partitionBy("month").parquet(folder))
    fs, path = snapshots.fs_and_path(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    kept = {} if replaced is None else {m: v for m, v in manifest(spark, root).items() if m not in replaced}
    current = kept | {n.removeprefix("month="): version for n in names if n.startswith("month=")}
    return snapshots.publish(spark.createDataFrame(sorted(current.items()), MANIFEST_DDL).coalesce(1), root)


def read(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The current rows; ``schema`` ends with ``month``, and filters on it skip whole folders."""
    if snapshots.latest_version(spark, root) is None:
        raise FileNotFoundError(f"no complete table under {root}")
    folders = [f"{root}/data/version={v}/month={m}" for m, v in sorted(manifest(spark, root).items())]
    if not folders:
        return spark.createDataFrame([], schema)
    reader = spark.read.option("basePath", f"{root}/data").schema(f"{schema}, version string")
    return reader.parquet(*folders).drop("version")
