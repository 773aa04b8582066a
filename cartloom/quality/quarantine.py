"""Quarantine staged rows that fail data quality checks or violate the fact table's grain.

Each row in the products, orders and both order line tables is assigned the first matching outcome:

* ``invalid``: a value is missing or out of range;
* ``orphan``: a product has no matching aisle or department, or an order line has no valid order or product;
* ``conflict``: the remaining rows with the same key are not all identical, so none can be trusted;
* ``repeat``: the row is a duplicate of a kept row;
* ``kept``: the row is valid and stays in staging.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.labels import first_match
from cartloom.model.star import Model
from cartloom.operators.counting import WrittenRows
from cartloom.quality.checks import (
    LINE_CHECKS,
    ORDER_CHECKS,
    PRODUCT_CHECKS,
    any_of,
    flag_product_references,
)
from cartloom.session import run_concurrently
from cartloom.sources.schemas import (
    AISLES,
    DEPARTMENTS,
    LINE_DATASETS,
    ORDERS,
    PRODUCTS,
    Dataset,
)
from cartloom.sources.staging import Staging
from cartloom.storage.scratch import scratch_scope
from cartloom.storage.tables import write_table

# Approximate maximum length of the arrays used to explode a row back into its duplicates.
COPIES_PER_BLOCK = 65_536


@scratch_scope()
def set_aside(
    model: Model,
    staging_dir: str,
    quarantine_dir: str,
    counter: WrittenRows | None = None,
) -> tuple[Staging, Mapping[Dataset, DataFrame]]:
    """Overwrite staging tables with valid rows, and quarantine tables with rejected rows and their ``outcome``.

    If provided, ``counter`` records the valid row count for each dataset that has a quarantine table.
    """
    valid_dfs, quarantined_dfs = {}, {}

    def split_and_write(
        dataset: Dataset,
        rows: DataFrame,
        invalid_checks: list[str],
        orphan_checks: list[str],
        key: Sequence[str],
    ) -> None:
        failure_reason = first_match(
            [
                (F.expr(any_of(invalid_checks)), "invalid"),
                (F.expr(any_of(["false", *orphan_checks])), "orphan"),
            ]
        )
        classified_df = model.compute(
            _classify_rows(
                rows.select(*dataset.columns, failure_reason.alias("fault")), key
            ),
            "judged",
        )
        valid_df = classified_df.where("outcome = 'kept'").select(*dataset.columns)
        valid_df = counter.watch(dataset.table, valid_df) if counter else valid_df
        valid_dfs[dataset] = write_table(valid_df, staging_dir, dataset.table)
        quarantined_df = _get_quarantined_rows(classified_df).select(
            *dataset.columns, "outcome"
        )
        quarantined_dfs[dataset] = write_table(
            quarantined_df, quarantine_dir, dataset.table
        )

    def process_parent_table(dataset: Dataset) -> None:
        if dataset == PRODUCTS:
            orphan_checks = [*PRODUCT_CHECKS.values()]
            split_and_write(
                dataset,
                flag_product_references(model),
                ["product_name IS NULL"],
                orphan_checks,
                dataset.columns,
            )
        elif dataset == ORDERS:
            invalid_checks = [
                "order_id IS NULL",
                "user_id IS NULL",
                *ORDER_CHECKS.values(),
            ]
            split_and_write(
                dataset, model.staging.orders, invalid_checks, [], ["order_id"]
            )
        else:
            valid_dfs[dataset] = write_table(
                model.staging[dataset], staging_dir, dataset.table
            )

    def process_line_table(dataset: Dataset) -> None:
        orders_df = valid_dfs[ORDERS].selectExpr("order_id", "true AS has_order")
        products_df = model.lookup(
            valid_dfs[PRODUCTS]
            .selectExpr("product_id", "true AS has_product")
            .distinct()
        )
        lines_df = (
            model.staging[dataset]
            .join(orders_df, "order_id", "left")
            .join(products_df, "product_id", "left")
        )
        orphan_checks = ["has_order IS NULL", "has_product IS NULL"]
        split_and_write(
            dataset,
            lines_df,
            [*LINE_CHECKS.values()],
            orphan_checks,
            ["order_id", "product_id"],
        )

    with model.bounded_tasks():
        run_concurrently(
            model.spark, process_parent_table, [ORDERS, PRODUCTS, AISLES, DEPARTMENTS]
        )
        run_concurrently(model.spark, process_line_table, LINE_DATASETS.values())
    return Staging.of(valid_dfs), quarantined_dfs


def _classify_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each distinct row with its count (``copies``) and the ``outcome`` of its first occurrence.

    Rows are deduplicated before checking for key conflicts, so heavily duplicated rows do not cause skew.
    Order lines retain the partitioning from the join with orders.
    """
    # Cast doubles to strings before grouping, which would otherwise normalize -0.0 to 0.0.
    double_cols = [name for name, dtype in rows.dtypes if dtype == "double"]
    distinct_df = (
        rows.withColumns({name: F.col(name).cast("string") for name in double_cols})
        .groupBy(*rows.columns)
        .agg(F.count("*").alias("copies"))
        .withColumns({name: F.col(name).cast("double") for name in double_cols})
    )
    non_key_cols = [name for name in rows.columns if name not in key]
    key_window = Window.partitionBy(*key, "fault").orderBy(*non_key_cols)
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = distinct_df.withColumns(
        {
            "nth": F.row_number().over(key_window),
            "variant": F.dense_rank().over(key_window),
        }
    )
    dedup_outcome = first_match(
        [
            (F.max("variant").over(unbounded_window) > 1, "conflict"),
            (F.col("nth") > 1, "repeat"),
        ],
        "kept",
    )
    return ranked_df.withColumn("outcome", F.coalesce("fault", dedup_outcome)).drop(
        "fault", "nth", "variant"
    )


def _get_quarantined_rows(classified_df: DataFrame) -> DataFrame:
    """Return every occurrence of each classified row with its outcome, excluding the first of each kept row."""
    is_kept = F.col("outcome") == "kept"
    outcome = first_match([(is_kept, "repeat")], F.col("outcome"))
    return (
        # Filter on stored columns so predicate pushdown can skip row groups with only valid, unique rows.
        classified_df.where(~is_kept | (F.col("copies") > 1))
        .withColumns(
            {"copies": F.col("copies") - is_kept.cast("int"), "outcome": outcome}
        )
        .withColumn(
            "start", F.expr(f"explode(sequence(1L, copies, {COPIES_PER_BLOCK}L))")
        )
        .withColumn(
            "copy",
            F.expr(
                f"explode(sequence(start, least(start + {COPIES_PER_BLOCK - 1}, copies)))"
            ),
        )
    )
