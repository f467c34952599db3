"""Column expressions for the derived indicators: rounding, rates and ratios.

Spark runs with ANSI mode, where ``/`` raises on a zero divisor, so every
division goes through ``try_divide`` or an explicit branch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def round_half_even_2(x: Column) -> Column:
    """Round to two decimals, exact halves to the even digit (3.125 -> 3.12).

    ``rint`` rounds the scaled double to the nearest integer with ties to even;
    dividing by 100 gives the double nearest to that many hundredths.
    """
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def per_capita(count: Column, population: Column, per: int) -> Column:
    """``count / population * per``, rounded; null for a null count or a null or zero population."""
    return round_half_even_2(F.try_divide(count.cast("double"), population.cast("double")) * F.lit(float(per)))


def case_fatality_rate(deaths: Column, cases: Column) -> Column:
    """Deaths as a percentage of cases, rounded.

    0 when either input is null or both are 0; +Infinity for deaths without cases.
    Never null and never NaN.
    """
    return (
        F.when(deaths.isNull() | cases.isNull(), F.lit(0.0))
        .when(cases == 0, F.when(deaths > 0, F.lit(INF)).otherwise(F.lit(0.0)))
        .otherwise(round_half_even_2(deaths.cast("double") / cases.cast("double") * F.lit(100.0)))
    )


def is_finite(x: Column) -> Column:
    """True for a finite double; false for null, NaN and the infinities."""
    return F.coalesce(F.abs(x) < F.lit(INF), F.lit(False))
