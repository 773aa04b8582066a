"""Additive measures over groups of order lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

LINE_TOTALS = {
    "items": "count(*)",
    "flag_sum": "sum(reordered)",
    "flag_count": "count(reordered)",
    "reorders": "count_if(reordered = 1)",
}
# Row-level quality checks, each mapped to the predicate that identifies a violation.
LINE_CHECKS = {
    "add_to_cart_order_positive": "add_to_cart_order <= 0",
    # Parquet statistics allow data skipping for range predicates, but not for NOT IN.
    "reordered_binary": "reordered < 0 OR reordered > 1",
}


def line_totals() -> list[Column]:
    """Return aggregates for the line count, the sum and count of ``reordered``, and the number of reorders."""
    return [F.expr(f"{aggregate} AS {name}") for name, aggregate in LINE_TOTALS.items()]


def weighted_totals(weight: str) -> list[Column]:
    """Return :func:`line_totals` with each line weighted by ``weight``, which must be positive."""
    terms = {
        "items": "1",
        "flag_sum": "reordered",
        "flag_count": "isnotnull(reordered)",
        "reorders": "reordered <=> 1",
    }
    return [
        F.expr(f"sum(bigint({terms[name]}) * {weight}) AS {name}")
        for name in LINE_TOTALS
    ]


def line_violations() -> list[Column]:
    """Return aggregates that count the lines failing each of the ``LINE_CHECKS``."""
    return [
        F.count_if(F.expr(condition)).alias(check)
        for check, condition in LINE_CHECKS.items()
    ]


def weighted_violations(weight: str) -> list[Column]:
    """Return :func:`line_violations` with each line weighted by ``weight``."""
    return [
        F.expr(f"sum(if({condition}, {weight}, 0)) AS {check}")
        for check, condition in LINE_CHECKS.items()
    ]


def rollup_totals() -> list[Column]:
    """Return aggregates that roll :func:`line_totals` up to a coarser grain."""
    return [F.expr(f"sum({name}) AS {name}") for name in LINE_TOTALS]
