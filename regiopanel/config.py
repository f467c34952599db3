"""Constants of the indicator service, gathered in one frozen configuration.

Every operator takes a ``PanelConfig`` so that a deployment for another feed
(other column names, cut-off dates or national series name) changes values
here rather than code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class PanelConfig:
    # Feed column -> canonical name, in the order the cleaned feed keeps them.
    feed_columns: tuple[tuple[str, str], ...] = (
        ("region", "prname"),
        ("date", "date"),
        ("total_deaths", "numdeaths"),
        ("total_cases", "numtotal"),
        ("total_recovered", "numrecover"),
        ("total_tested", "numtested"),
        ("new_cases", "numtoday"),
    )
    # Raw feed columns, all read as text, plus the download id and remark.
    raw_text_columns: tuple[str, ...] = (
        "prname", "pruid", "date", "numdeaths", "numtotal",
        "numrecover", "numtested", "numtoday",
    )
    # Cell texts (after trimming blanks) that mean "no value".
    null_tokens: tuple[str, ...] = ("", "NA", "N/A")
    # Special-category series left out of the panel (case-sensitive prefix).
    excluded_prefix: str = "Repatriated"
    # Day-month-year layout of the feed's date text.
    date_pattern: str = "d-M-yyyy"
    date_regex: str = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
    # Rows before this day are too incomplete to show.
    start_date: dt.date = dt.date(2020, 3, 21)
    # Recoveries before this day are too incomplete and are masked.
    recoveries_from: dt.date = dt.date(2020, 4, 18)
    # From this day on, active-case maps use the linear scale.
    linear_active_from: dt.date = dt.date(2020, 5, 1)
    # Period of the population table used for per-capita rates.
    population_period: str = "2020-01"
    # Name of the national series, which arrives as its own feed row.
    national_region: str = "National"
    # Number of quantile classes on the map.
    quantile_classes: int = 7
    # Length of the default extract window: the last day and 30 before it.
    trailing_days: int = 30

    @property
    def counter_columns(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.feed_columns[2:])


DEFAULT = PanelConfig()
