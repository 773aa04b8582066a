"""Single-dataset audits for issues the checks miss: dropped lines, inconsistent order histories, wrong flags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.labels import first_match
from cartloom.functions.ratios import percent, sum_or_zero
from cartloom.model.star import Model, in_bounded_tasks
from cartloom.operators.joins import union_by_name
from cartloom.quality.checks import flag_product_references
from cartloom.sources.schemas import DATASETS, Dataset, Field


def dataset_summary(model: Model) -> DataFrame:
    """Count the orders, users, products, order lines, departments and aisles."""
    staging, row_count = model.staging, F.count("*")
    counts = [
        staging.orders.agg(
            row_count.alias("orders"), F.count_distinct("user_id").alias("users")
        ),
        model.baskets.agg(sum_or_zero("items").alias("order_lines")),
        staging.products.agg(row_count.alias("products")),
        staging.departments.agg(row_count.alias("departments")),
        staging.aisles.agg(row_count.alias("aisles")),
    ]
    return union_by_name(wide_df.unpivot([], None, "entity", "n") for wide_df in counts)


def constraint_report(model: Model) -> DataFrame:
    """Count the rows that violate NOT NULL or maximum length constraints, per staging column."""

    def build_field_stats(field: Field):
        null_count = F.count_if(F.isnull(field.name))
        too_long_count = (
            F.count_if(F.length(field.name) > field.max_length)
            if field.max_length
            else F.lit(0)
        )
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count("*").alias("row_count"),
            null_count.alias("null_rows"),
            too_long_count.cast("bigint").alias("too_long_rows"),
            (too_long_count if field.optional else too_long_count + null_count)
            .cast("bigint")
            .alias("violations"),
        )

    def build_table_report(dataset: Dataset) -> DataFrame:
        stats = model.staging[dataset].agg(
            F.array(*map(build_field_stats, dataset.fields)).alias("columns")
        )
        return stats.select(
            F.lit(dataset.table).alias("table_name"), F.inline("columns")
        )

    return union_by_name(map(build_table_report, DATASETS))


def grain_duplicates(model: Model) -> DataFrame:
    """Find duplicate fact rows per order, product and line table, showing whether the line or order is duplicated."""
    grain = ["order_id", "product_id", "eval_set"]
    lines = model.listed_lines()
    candidate_orders = model.few_orders_with_repeats()
    if candidate_orders is not None:
        # Nearly every line is unique, so filter out those that cannot be duplicates before the shuffle.
        lines = lines.join(candidate_orders, "order_id", "left_semi")
    return (
        lines.groupBy(*grain)
        .agg(F.count("*").alias("line_rows"))
        .join(
            (
                _count_rows_per_order(model)
                if candidate_orders is None
                else candidate_orders
            ),
            "order_id",
        )
        .withColumn("fact_rows", F.col("line_rows") * F.col("order_rows"))
        .where("fact_rows > 1")
    )


def lost_lines(model: Model) -> DataFrame:
    """Reconcile staged lines with the fact table: kept, fanned out by a duplicate order, or dropped by each join."""
    product_status = first_match(
        [
            (F.isnull("has_aisle"), "unknown_aisle"),
            (F.isnull("has_department"), "unknown_department"),
        ],
        "kept",
    )
    products = flag_product_references(model).select(
        "product_id", product_status.alias("fate")
    )
    statuses = ["unknown_product", "unknown_aisle", "unknown_department", "kept"]
    # Pre-aggregate to one row per order and line table, with a column per status, before joining to orders.
    per_order = (
        model.lines.join(model.lookup(products), "product_id", "left")
        .fillna({"fate": "unknown_product"})
        .groupBy("order_id", "eval_set")
        .agg(
            *(F.count_if(F.col("fate") == status).alias(status) for status in statuses)
        )
        .join(_count_rows_per_order(model), "order_id", "left")
        .unpivot(["order_id", "eval_set", "order_rows"], statuses, "fate", "lines")
        .where("lines > 0")
    )
    order_rows = F.col("order_rows")
    is_kept = F.col("fate") == "kept"
    outcome = first_match(
        [
            (order_rows.isNull(), "unknown_order"),
            (is_kept & (order_rows > 1), "multiplied"),
        ],
        F.col("fate"),
    )
    return per_order.groupBy("eval_set", outcome.alias("outcome")).agg(
        F.sum("lines").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        sum_or_zero(F.when(is_kept, F.col("lines") * order_rows)).alias("fact_rows"),
    )


def order_sequence(model: Model) -> DataFrame:
    """Find customers with missing or duplicate order numbers, or day gaps inconsistent with those numbers."""
    orders = model.staging.orders.where("user_id IS NOT NULL")
    order_number = F.col("order_number")
    gap_days = F.col("days_since_prior_order")
    sequence_stats = (
        orders.groupBy("user_id", "order_number")
        .agg((F.min("order_id") != F.max("order_id")).alias("shared"))
        .groupBy("user_id")
        .agg(
            F.min(order_number).alias("first_number"),
            F.max(order_number).alias("last_number"),
            (
                F.max(order_number).cast("bigint")
                - F.min(order_number)
                + 1
                - F.count("*")
            ).alias("missing_numbers"),
            F.count_if("shared").alias("shared_numbers"),
        )
    )
    gap_errors = (
        orders.where(
            ((order_number == 1) & gap_days.isNotNull())
            | ((order_number > 1) & gap_days.isNull())
        )
        .groupBy("user_id")
        .agg(
            F.count_distinct(F.when(order_number == 1, F.col("order_id"))).alias(
                "first_with_gap"
            ),
            F.count_distinct(F.when(order_number > 1, F.col("order_id"))).alias(
                "later_without_gap"
            ),
        )
    )
    error_cols = [
        "missing_numbers",
        "shared_numbers",
        "first_with_gap",
        "later_without_gap",
    ]
    return (
        sequence_stats.join(gap_errors, "user_id", "left")
        .fillna(0, error_cols)
        .where(F.greatest(*error_cols) > 0)
    )


@in_bounded_tasks
def reorder_flags(model: Model) -> DataFrame:
    """Measure how often the reorder flag agrees with the customer's purchase history, per department.

    Only the rows in a customer's first order of a product have no prior purchase, so ``min_by`` can select
    that order's counts. This avoids sorting or self-joining the history.
    """
    flag = F.col("reordered")
    per_user_product = (
        model.sales.where("user_id IS NOT NULL")
        .groupBy("user_id", "product_id", "order_number")
        .agg(
            F.count_if(flag == 1).alias("flagged"),
            F.count_if(flag == 0).alias("unflagged"),
        )
        .groupBy("user_id", "product_id")
        .agg(
            F.sum(F.col("flagged") + F.col("unflagged")).alias("checked_items"),
            F.min_by("flagged", "order_number").alias("flagged_without_history"),
            (F.sum("unflagged") - F.min_by("unflagged", "order_number")).alias(
                "unflagged_with_history"
            ),
        )
    )
    count_cols = ["checked_items", "flagged_without_history", "unflagged_with_history"]
    checked_items, false_positives, false_negatives = map(F.col, count_cols)
    return (
        per_user_product.join(model.lookup(model.products), "product_id")
        .groupBy("department")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .where(checked_items > 0)
        .withColumn(
            "agreement_pct",
            percent(checked_items - false_positives - false_negatives, checked_items),
        )
    )


def _count_rows_per_order(model: Model) -> DataFrame:
    return model.staging.orders.groupBy("order_id").agg(
        F.count("*").alias("order_rows")
    )
