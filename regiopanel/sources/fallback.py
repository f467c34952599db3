"""Refreshing the feed snapshot from primary downloads, or their saved mirror copies.

Each regional file comes from its primary download when that download is
complete, else from a complete mirror copy of the same file. National polls
count when complete. The choice is made on the download log (one row per
download) and applied to the feed with a semi join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regiopanel.sources import snapshots
from regiopanel.sources.feed import by_download


def chosen_downloads(fetches: DataFrame) -> DataFrame:
    """fetch_id of every download whose lines make up the refreshed feed."""
    complete = F.col("status") == "complete"
    primaries = fetches.where(F.col("source") == "primary")
    primary_ok = primaries.groupBy("file_name").agg(F.bool_or(complete).alias("primary_ok"))
    from_primary = primaries.where(complete).select("fetch_id")
    mirrors = fetches.where((F.col("source") == "mirror") & complete).join(
        primary_ok.where(~F.col("primary_ok")), "file_name", "inner")
    latest = Window.partitionBy("file_name").orderBy(F.col("fetched_at").desc(), F.col("fetch_id").desc())
    from_mirror = mirrors.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") == 1).select(
        "fetch_id")
    national = fetches.where((F.col("source") == "national") & complete).select("fetch_id")
    return from_primary.unionByName(from_mirror).unionByName(national)


def refreshed_feed(raw_feed: DataFrame, fetches: DataFrame) -> DataFrame:
    """The chosen lines, raw text unchanged, exact repeats kept."""
    return raw_feed.join(by_download(chosen_downloads(fetches)), "fetch_id", "left_semi").select(*raw_feed.columns)


def set_aside_lines(raw_feed: DataFrame, fetches: DataFrame) -> DataFrame:
    """Lines of partial downloads, kept aside for inspection."""
    partial = fetches.where(F.col("status") == "partial").select("fetch_id")
    return raw_feed.join(by_download(partial), "fetch_id", "left_semi").select(*raw_feed.columns)


def refresh_feed_snapshot(spark: SparkSession, raw_feed: DataFrame, fetches: DataFrame, root: str) -> dict:
    """Publish the refreshed feed as a new snapshot under ``root``/feed, partial lines under ``root``/set_aside.

    The previous snapshot stays the current one until the new one has committed.
    """
    return {
        "feed": snapshots.publish(refreshed_feed(raw_feed, fetches), f"{root}/feed"),
        "set_aside": snapshots.publish(set_aside_lines(raw_feed, fetches), f"{root}/set_aside"),
    }


def current_feed(spark: SparkSession, root: str) -> DataFrame:
    """The last complete feed snapshot."""
    return snapshots.read_latest(spark, f"{root}/feed")
