"""Bounded samples of labelled rows for fitting models on the driver."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_label(rows: DataFrame, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each label, all rows of a rarer one; rows without a label go.

    Rows are chosen by a hash of their ``doc_id``, so the same table gives the same sample.
    """
    counts = [(r[label], r["n"]) for r in rows.where(F.col(label).isNotNull()).groupBy(label).agg(
        F.count("*").alias("n")).collect()]
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = [(F.col(label) == F.lit(value)) & (draw < most / n) for value, n in counts]
    return rows.where(reduce(lambda a, b: a | b, chosen, F.lit(False)))
