"""Column expressions that clean raw feed text.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen on the executors and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regiopanel.config import DEFAULT, PanelConfig


def null_token(c: Column, cfg: PanelConfig = DEFAULT) -> Column:
    """Null when the cell, trimmed of blanks, is a null token; else the cell unchanged."""
    return F.when(~F.trim(c).isin(*cfg.null_tokens), c)


def strip_non_digits(c: Column) -> Column:
    """Remove every character but the ASCII digits 0-9; null stays null."""
    return F.regexp_replace(c, "[^0-9]", "")


def digits_to_count(c: Column) -> Column:
    """Parse a digit string as a 64-bit integer; empty text or overflow gives null."""
    return c.try_cast("bigint")


def abs_count(c: Column) -> Column:
    """Absolute value of a count, for the feed's (rare) negative entries."""
    return F.abs(c)


def parse_day_month_year(c: Column, cfg: PanelConfig = DEFAULT) -> Column:
    """Parse strict day-month-year text into a date.

    The text must be exactly d-M-yyyy (one or two digit day and month, four digit
    year, nothing around it) and name a real calendar day; anything else is null.
    """
    return F.when(c.rlike(cfg.date_regex), F.try_to_date(c, cfg.date_pattern))


def has_digit_and_other(c: Column) -> Column:
    """Whether a raw counter cell mixes digits with other characters."""
    return c.rlike("[0-9]") & c.rlike("[^0-9]")
