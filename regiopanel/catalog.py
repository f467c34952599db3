"""The indicator catalog: names, types, labels and map scale of each panel column.

Queries pick indicators by name at run time; every name is checked here before
a plan is built, so an unknown name fails fast instead of deep in Spark.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Indicator:
    name: str
    spark_type: str  # "bigint" or "double"
    label: str  # label used in the pop-up summary
    comparable: bool  # meaningful across regions of different size
    scale: str  # "quantile", "linear" or "active" (linear from a cut-off day)
    suffix: str = ""  # text printed after the value in the summary


# The thirteen indicators in panel order, with the summary labels shown on the map.
INDICATORS: tuple[Indicator, ...] = (
    Indicator("total_cases", "bigint", "Total cases:", False, "quantile"),
    Indicator("cases_per_100000", "double", "Cases per 100,000:", True, "quantile"),
    Indicator("active_cases", "bigint", "Active cases:", False, "active"),
    Indicator("active_cases_per_100000", "double", "Active cases per 100,000:", True, "active"),
    Indicator("new_cases", "bigint", "New cases:", False, "linear"),
    Indicator("new_cases_per_100000", "double", "New cases per 100,000:", True, "linear"),
    Indicator("total_deaths", "bigint", "Total deaths:", False, "linear"),
    Indicator("new_deaths", "bigint", "New deaths:", False, "linear"),
    Indicator("case_fatality_rate", "double", "Case fatality rate:", True, "linear", "%"),
    Indicator("mortality_per_100000", "double", "Mortality per 100,000:", True, "linear"),
    Indicator("total_tested", "bigint", "Total tested:", False, "quantile"),
    Indicator("new_tested", "bigint", "New tested:", False, "linear"),
    Indicator("tests_per_1000", "double", "Tests per 1,000:", True, "quantile"),
)

BY_NAME: dict[str, Indicator] = {ind.name: ind for ind in INDICATORS}
INDICATOR_NAMES: tuple[str, ...] = tuple(ind.name for ind in INDICATORS)
COMPARABLE_NAMES: tuple[str, ...] = tuple(ind.name for ind in INDICATORS if ind.comparable)

# The sixteen panel columns in their fixed order.
PANEL_COLUMNS: tuple[str, ...] = (
    "region", "population", "date",
    "total_cases", "cases_per_100000",
    "active_cases", "active_cases_per_100000",
    "new_cases", "new_cases_per_100000",
    "total_deaths", "new_deaths",
    "case_fatality_rate", "mortality_per_100000",
    "total_tested", "new_tested", "tests_per_1000",
)

PANEL_SCHEMA_DDL = (
    "region string, population bigint, date date, total_cases bigint, "
    "cases_per_100000 double, active_cases bigint, active_cases_per_100000 double, "
    "new_cases bigint, new_cases_per_100000 double, total_deaths bigint, "
    "new_deaths bigint, case_fatality_rate double, mortality_per_100000 double, "
    "total_tested bigint, new_tested bigint, tests_per_1000 double"
)


class UnknownIndicator(ValueError):
    """An indicator name that is not one of the thirteen panel indicators."""


def check_indicator(name: str, comparable_only: bool = False) -> Indicator:
    """Return the catalog entry for ``name`` or raise before any plan is built."""
    ind = BY_NAME.get(name)
    if ind is None:
        raise UnknownIndicator(f"unknown indicator {name!r}; expected one of {INDICATOR_NAMES}")
    if comparable_only and not ind.comparable:
        raise UnknownIndicator(
            f"indicator {name!r} is not comparable across regions; expected one of {COMPARABLE_NAMES}")
    return ind


def check_indicators(names) -> list[str]:
    """Check a list of names, keeping the first occurrence of each in list order."""
    seen: list[str] = []
    for name in names:
        check_indicator(name)
        if name not in seen:
            seen.append(name)
    return seen


def value_of(name_col: Column, names=INDICATOR_NAMES) -> Column:
    """The double value of the indicator whose name is held in ``name_col``.

    Used where the indicator varies per row (request batches, long tables), so
    a single plan answers requests for different indicators at once.
    """
    expr = None
    for name in names:
        branch = F.col(name).cast("double")
        expr = F.when(name_col == name, branch) if expr is None else expr.when(name_col == name, branch)
    return expr


def is_null_of(name_col: Column, names=INDICATOR_NAMES) -> Column:
    """Whether the indicator named by ``name_col`` is null on the row."""
    expr = None
    for name in names:
        branch = F.col(name).isNull()
        expr = F.when(name_col == name, branch) if expr is None else expr.when(name_col == name, branch)
    return expr
