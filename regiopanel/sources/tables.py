"""Access to the service's input tables stored as Parquet under one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from regiopanel.sources.feed import read_feed


@dataclass(frozen=True)
class InputTables:
    """The feed, download log, population, boundaries and request log under ``root``.

    Each table is ``<root>/<name>.parquet``; every accessor returns a lazy scan,
    so column pruning and filters reach the Parquet reader.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def case_feed(self) -> DataFrame:
        return read_feed(self.spark, self.path("case_feed"))

    def feed_fetches(self) -> DataFrame:
        return self.table("feed_fetches")

    def population_stats(self) -> DataFrame:
        return self.table("population_stats")

    def boundaries(self) -> DataFrame:
        return self.table("boundaries")

    def view_requests(self) -> DataFrame:
        return self.table("view_requests")
