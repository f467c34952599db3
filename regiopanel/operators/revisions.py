"""Choosing one version of each region and day among repeated deliveries.

The feed re-sends days: the national series is re-polled for its trailing two
weeks, late lines arrive for old days, whole lines repeat. The version from the
latest download wins. This is an aggregation, not a window: ``max`` over a
struct whose leading fields are the download time and id picks the winner, and
Spark combines map-side before the shuffle, so repeats and re-sends shrink
before they cross the network. Keying on (region, date) rather than region keeps
a heavy series such as the national one spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS = ("total_deaths", "total_cases", "total_recovered", "total_tested", "new_cases")
# Tie-break order among different lines of the same download, greatest wins.
TIE_ORDER = ("total_cases", "total_tested", "total_deaths", "total_recovered", "new_cases")


def latest_revision(lines: DataFrame) -> DataFrame:
    """One line per (region, date): the latest download's version.

    ``lines`` are cleaned lines with ``fetched_at`` attached. Order: latest
    ``fetched_at``, then greatest ``fetch_id``, then greatest counters in
    ``TIE_ORDER`` with null lowest (struct ordering puts null first). A null
    region is one series; rows with a null date are dropped.
    """
    winner = F.max(F.struct(
        F.col("fetched_at").alias("_fetched_at"),
        F.col("fetch_id").alias("_fetch_id"),
        *TIE_ORDER,
    )).alias("w")
    return (
        lines.where(F.col("date").isNotNull())
        .groupBy("region", "date")
        .agg(winner)
        .select("region", "date", *[F.col(f"w.{c}").alias(c) for c in COUNTS],
                F.col("w._fetch_id").alias("fetch_id"), F.col("w._fetched_at").alias("fetched_at"))
    )
