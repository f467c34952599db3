"""Whole-table replacement by versioned snapshots.

A table lives under a root folder as a series of complete snapshot folders.
A writer always writes a new folder and never touches the current one; Spark's
committer writes ``_SUCCESS`` only when the whole job has committed. Readers take
the newest folder holding ``_SUCCESS``, so a failed or running write leaves the
previous version readable, and a rerun simply publishes another version.
Paths go through Hadoop's FileSystem, so the same code serves local disks,
HDFS and object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from regiopanel.session import job_folder

PREFIX = "snap-"


def fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def new_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def versions(spark: SparkSession, root: str) -> list[str]:
    """Complete snapshot folders under ``root``, oldest first."""
    fs, jpath = fs_and_path(spark, root)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                found.append(status.getPath().toString())
    return sorted(found, key=lambda p: p.rsplit("/", 1)[-1])


def latest_version(spark: SparkSession, root: str) -> str | None:
    found = versions(spark, root)
    return found[-1] if found else None


def publish(df: DataFrame, root: str, partition_by: tuple[str, ...] = (), fmt: str = "parquet",
            options: dict | None = None, sort_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new snapshot of the table at ``root``; return its folder.

    A partitioned write is rebalanced on its partition columns first, so AQE
    sizes the output files: big partitions are split, small ones merged.
    ``sort_by`` orders rows within each file, which keeps Parquet row-group
    statistics tight for the columns readers filter on.
    """
    path = new_version_path(root)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if partition_by or sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(path)
    fs, jpath = fs_and_path(df.sparkSession, path)
    return fs.makeQualified(jpath).toString()


def stage(df: DataFrame, job: str) -> DataFrame:
    """Store an intermediate result in the shared folder and read it back."""
    return df.sparkSession.read.schema(df.schema).parquet(publish(df, job_folder(df.sparkSession, job)))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (a staging copy), never an input."""
    fs, jpath = fs_and_path(spark, path)
    fs.delete(jpath, True)


def read_latest(spark: SparkSession, root: str, schema: str | None = None, fmt: str = "parquet") -> DataFrame:
    """The current version of the table at ``root``."""
    path = latest_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
