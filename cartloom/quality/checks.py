"""The nine data quality checks that gate report publishing, and the keys that violate them."""

from collections.abc import Collection, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.labels import check_status
from cartloom.functions.ratios import sum_or_zero
from cartloom.model.star import Model, StoredModel
from cartloom.model.totals import LINE_CHECKS
from cartloom.operators.joins import union_by_name
from cartloom.operators.sizes import broadcast_if_small
from cartloom.operators.skew import mask_partitioning

UNIQUE_ORDERS_CHECK = "orders_grain_unique"
ORPHAN_ORDERS_CHECK = "fact_lines_no_orphan_orders"
ORPHAN_PRODUCTS_CHECK = "fact_lines_no_orphan_products"

# Row-level checks, grouped by table. Each is a SQL predicate that matches violating rows. A null hour,
# weekday, position or flag is not a violation.
ORDER_CHECKS = {
    "order_hour_range": "order_hour_of_day < 0 OR order_hour_of_day > 23",
    "order_dow_range": "order_dow < 0 OR order_dow > 6",
}
FACT_CHECKS = {
    ORPHAN_ORDERS_CHECK: "user_id IS NULL",
    ORPHAN_PRODUCTS_CHECK: "product_name IS NULL",
    **LINE_CHECKS,
}
PRODUCT_CHECKS = {
    "products_no_orphan_aisle": "has_aisle IS NULL",
    "products_no_orphan_dept": "has_department IS NULL",
}
CHECK_NAMES = (UNIQUE_ORDERS_CHECK, *ORDER_CHECKS, *FACT_CHECKS, *PRODUCT_CHECKS)


class QualityError(Exception):
    """Raised to stop publishing; ``failures`` maps each failed check to its violation count."""

    def __init__(self, failures: Mapping[str, int]):
        self.failures = dict(failures)
        details = ", ".join(
            f"{check} ({count})" for check, count in sorted(self.failures.items())
        )
        super().__init__(f"Quality checks failed: {details}")


def violation_counts(model: Model, names: Collection[str] = CHECK_NAMES) -> DataFrame:
    """Return ``check_name`` and ``violations`` for the named checks, in one pass over each relevant table."""
    order_sums = [
        sum_or_zero(check).alias(check)
        for check in (UNIQUE_ORDERS_CHECK, *ORDER_CHECKS)
    ]
    totals = [
        _count_order_violations(model).groupBy(*model.scope).agg(*order_sums),
        _count_fact_violations(model),
        flag_product_references(model)
        .groupBy(*model.scope)
        .agg(*violation_count_aggs(PRODUCT_CHECKS)),
    ]
    return union_by_name(
        _unpivot_checks(wide_df.select(*model.keys(*selected_checks)), model.scope)
        for wide_df in totals
        if (selected_checks := [check for check in wide_df.columns if check in names])
    )


def gate_report(model: Model) -> DataFrame:
    """Return every check with its status, plus ``gate_passed``, which is true only if all checks pass."""
    violations = F.col("violations")
    gate_passed = F.max(violations).over(Window.partitionBy(*model.scope)) == 0
    return violation_counts(model).withColumns(
        {"statut": check_status(violations), "gate_passed": gate_passed}
    )


def enforce_quality_gate(model: Model) -> None:
    """Run all checks, and raise :class:`QualityError` if any of them fails."""
    failures = (
        violation_counts(model)
        .where("violations > 0")
        .groupBy("check_name")
        .sum("violations")
        .collect()
    )
    if failures:
        raise QualityError(dict(map(tuple, failures)))


def violation_keys(model: Model) -> DataFrame:
    """Return the order and product keys that fail each check, with their violation counts."""
    order_key = model.keys("order_id")
    product_key = model.keys("product_id")
    line_key = model.keys("order_id", "product_id")
    bad_lines = model.fact.where(any_of(FACT_CHECKS.values())).withColumn(
        "order_id", mask_partitioning("order_id")
    )
    bad_products = flag_product_references(model).where(any_of(PRODUCT_CHECKS.values()))
    counts_by_key = [
        _unpivot_checks(
            bad_lines.groupBy(*line_key).agg(*violation_count_aggs(FACT_CHECKS)),
            line_key,
        ),
        _unpivot_checks(_count_order_violations(model), order_key),
        _unpivot_checks(
            bad_products.groupBy(*product_key).agg(
                *violation_count_aggs(PRODUCT_CHECKS)
            ),
            product_key,
        ),
    ]
    violations = union_by_name(counts_by_key, fill_missing=True).where("violations > 0")
    return violations.select(
        *model.keys("check_name", "order_id", "product_id", "violations")
    )


def violation_count_aggs(checks: Mapping[str, str]) -> list[Column]:
    """Build aggregate expressions that count the rows failing each check."""
    return [
        F.count_if(F.expr(condition)).alias(check)
        for check, condition in checks.items()
    ]


def flag_product_references(model: Model) -> DataFrame:
    """Add ``has_aisle`` and ``has_department`` to staged products: true if the parent row exists, else null."""
    products = model.staging.products
    for parent, table in (
        ("aisle", model.staging.aisles),
        ("department", model.staging.departments),
    ):
        join_key = model.keys(f"{parent}_id")
        parent_keys = (
            table.select(*join_key).distinct().withColumn(f"has_{parent}", F.lit(True))
        )
        products = products.join(
            broadcast_if_small(parent_keys, table), join_key, "left"
        )
    return products


def _count_order_violations(model: Model) -> DataFrame:
    # Only one row per order_id is allowed. Every row with a null order_id is a violation.
    excess_rows = F.count("*") - F.col("order_id").isNotNull().cast("int")
    by_order = model.staging.orders.groupBy(*model.keys("order_id"))
    return by_order.agg(
        excess_rows.alias(UNIQUE_ORDERS_CHECK), *violation_count_aggs(ORDER_CHECKS)
    )


def _count_fact_violations(model: Model) -> DataFrame:
    """Count violations from summaries, else the stored fact table, else staged lines aggregated before the join."""
    if model.is_summarised:
        return _count_violations_from_summaries(model)
    if isinstance(model, StoredModel):
        # Predicate pushdown skips row groups without violations, but would drop a clean folder's zero counts.
        lines = (
            model.fact
            if model.scope
            else model.fact.where(any_of(FACT_CHECKS.values()))
        )
        return lines.groupBy(*model.scope).agg(*violation_count_aggs(FACT_CHECKS))
    pre_join_checks = {
        check: condition
        for check, condition in FACT_CHECKS.items()
        if check != ORPHAN_ORDERS_CHECK
    }
    lines = model.listed_lines("product_name").groupBy(*model.keys("order_id"))
    orders = model.orders.join(
        lines.agg(F.count("*").alias("items"), *violation_count_aggs(pre_join_checks))
    )
    orders = orders.withColumn(
        ORPHAN_ORDERS_CHECK,
        F.when(F.expr(FACT_CHECKS[ORPHAN_ORDERS_CHECK]), F.col("items")),
    )
    return orders.groupBy(*model.scope).agg(
        *(sum_or_zero(check).alias(check) for check in FACT_CHECKS)
    )


def _count_violations_from_summaries(model: Model) -> DataFrame:
    """Count every line of an orphan order or product as a violation; read other counts from the product summary."""

    def count_violating_items(check: str) -> Column:
        return F.when(F.expr(FACT_CHECKS[check]), F.col("items")).alias(check)

    counts = [
        model.baskets.select(*model.scope, count_violating_items(ORPHAN_ORDERS_CHECK)),
        model.product_summary.select(
            *model.scope, count_violating_items(ORPHAN_PRODUCTS_CHECK), *LINE_CHECKS
        ),
    ]
    sums = [sum_or_zero(check).alias(check) for check in FACT_CHECKS]
    return union_by_name(counts, fill_missing=True).groupBy(*model.scope).agg(*sums)


def _unpivot_checks(wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return wide_df.unpivot(list(keys), None, "check_name", "violations")


def any_of(conditions: Iterable[str]) -> str:
    return " OR ".join(f"({condition})" for condition in conditions)
