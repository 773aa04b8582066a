"""Ratio and percentage expressions. Division by zero returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    return F.try_divide(numerator, denominator)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    return F.try_divide(_to_column(numerator) * 100.0, denominator)


def rounded_ratio(
    numerator: Column | str, denominator: Column | str, digits: int, factor: int = 1
) -> Column:
    """Compute ``factor * numerator / denominator`` for integer inputs, rounding half away from zero.

    Uses integer division so that ties are not affected by floating-point representation.
    """
    scale = 10**digits
    dividend = _to_column(numerator).cast("decimal(30,0)") * (2 * factor * scale)
    divisor = F.nullifzero(denominator).cast("decimal(30,0)")
    adjusted_dividend = F.when(dividend < 0, dividend - divisor).otherwise(
        dividend + divisor
    )
    return F.call_function("div", adjusted_dividend, divisor * 2) / scale


def rounded_percent(
    numerator: Column | str, denominator: Column | str, digits: int
) -> Column:
    return rounded_ratio(numerator, denominator, digits, factor=100)


def sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))
