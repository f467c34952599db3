"""Reading the raw case feed and cleaning it stage by stage.

Each stage is a DataFrame -> DataFrame function so callers can stop at any
point (reports need raw text, the panel needs all stages). Chained, the stages
collapse into one projection over the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regiopanel.config import DEFAULT, PanelConfig
from regiopanel.functions import cleaning

RAW_FEED_COLUMNS = (
    "prname", "pruid", "date", "numdeaths", "numtotal", "numrecover",
    "numtested", "numtoday", "fetch_id", "note",
)


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet", multiline: bool = False) -> DataFrame:
    """Read feed lines with every cell as text, picked by column name.

    ``fmt`` is 'parquet' or 'csv' (with a header; ``multiline`` for quoted line
    breaks, which makes each CSV file a single split). Columns the source lacks
    come back null, so a feed without download ids still reads.
    """
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("escape", '"')
               .option("multiLine", multiline).option("inferSchema", False).csv(path))
    else:
        raw = spark.read.parquet(path)
    present = set(raw.columns)
    cols = []
    for name in RAW_FEED_COLUMNS:
        kind = "bigint" if name == "fetch_id" else "string"
        cols.append((F.col(name) if name in present else F.lit(None)).cast(kind).alias(name))
    return raw.select(*cols)


def scan_feed_text(raw: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Turn null tokens into nulls in the region, code, date and counter cells."""
    cols = [cleaning.null_token(F.col(c), cfg).alias(c) if c in cfg.raw_text_columns else F.col(c)
            for c in raw.columns]
    return raw.select(*cols)


def project_rename(feed: DataFrame, cfg: PanelConfig = DEFAULT, carry: tuple[str, ...] = ()) -> DataFrame:
    """Keep the seven columns the panel needs under canonical names, plus the download id.

    ``carry`` names further columns to pass through unchanged (reports keep the
    raw region text this way).
    """
    return feed.select(*[F.col(old).alias(new) for new, old in cfg.feed_columns], "fetch_id", *carry)


def strip_counters(df: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    return df.withColumns({c: cleaning.strip_non_digits(F.col(c)) for c in cfg.counter_columns})


def cast_counters(df: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    return df.withColumns({c: cleaning.digits_to_count(F.col(c)) for c in cfg.counter_columns})


def abs_counters(df: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    return df.withColumns({c: cleaning.abs_count(F.col(c)) for c in cfg.counter_columns})


def parse_dates(df: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    return df.withColumn("date", cleaning.parse_day_month_year(F.col("date"), cfg))


def clean_lines(raw: DataFrame, cfg: PanelConfig = DEFAULT, carry: tuple[str, ...] = ()) -> DataFrame:
    """All cleaning stages: typed lines (region, date, five counts, fetch_id, carried columns)."""
    df = project_rename(scan_feed_text(raw, cfg), cfg, carry)
    for stage in (strip_counters, cast_counters, abs_counters, parse_dates):
        df = stage(df, cfg)
    return df


def by_download(downloads: DataFrame) -> DataFrame:
    """``downloads`` as the right side of a join of feed lines on ``fetch_id``.

    The fetch log grows with the feed, so it is dealt out, not broadcast. Each task hashes its few
    downloads and lets the lines pass, which spares sorting the feed. Later steps get the lines in
    even parts, however large the files that they came in.
    """
    return downloads.hint("shuffle_hash")


def complete_downloads(fetches: DataFrame) -> DataFrame:
    """Ids and times of downloads that delivered a whole file."""
    return fetches.where(F.col("status") == "complete").select("fetch_id", "fetched_at")


def lines_of_complete_downloads(lines: DataFrame, fetches: DataFrame) -> DataFrame:
    """Cleaned lines of complete downloads, each with its download time.

    The fetch log holds one row per download, so it is far smaller than the
    feed; the planner broadcasts it when its size allows and shuffles otherwise.
    """
    return lines.join(complete_downloads(fetches), "fetch_id", "inner")
