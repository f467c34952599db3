"""Population for per-capita rates, cut out of a long statistics table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiopanel.config import DEFAULT, PanelConfig


def scan_population(stats: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """One population per region for the configured period.

    A region's population is its single distinct non-null value, truncated to an
    integer; none, or two conflicting values, give null rather than a guess.
    The result has unique, non-null region keys, so a join to it never
    multiplies feed rows.
    """
    return (
        stats.where(F.col("REF_DATE") == cfg.population_period)
        .where(F.col("GEO").isNotNull())
        .groupBy(F.col("GEO").alias("region"))
        .agg(F.count_distinct("VALUE").alias("_values"), F.min("VALUE").alias("_value"))
        .select("region",
                F.when(F.col("_values") == 1, F.col("_value").try_cast("bigint")).alias("population"))
    )
