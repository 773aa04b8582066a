"""Acceptance tests: invariants that a valid model and its reports must satisfy, reported as a DataFrame."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.ratios import sum_or_zero
from cartloom.model.star import Model
from cartloom.operators.joins import with_totals
from cartloom.quality import audits, checks
from cartloom.reports import (
    assortment,
    cross_selling,
    kpis,
    reorder,
    retention,
    segments,
)
from cartloom.session import run_concurrently
from cartloom.storage.tables import create_local_relation

# Column name substrings that indicate personal data (PII).
PERSONAL_DATA_MARKERS = (
    "email",
    "phone",
    "first_name",
    "last_name",
    "address",
    "birth",
)


def find_pii_columns(*tables: DataFrame) -> list[str]:
    names = (name for table in tables for name in table.columns)
    return [
        name
        for name in names
        if any(marker in name.lower() for marker in PERSONAL_DATA_MARKERS)
    ]


def acceptance_tests(model: Model) -> DataFrame:
    """Run all twelve tests on one dataset and return ``test_name`` and ``passed``. A null result is a failure."""
    model.keep_summaries()
    with model.bounded_tasks():
        result_rows = run_concurrently(
            model.spark, lambda df: df.first().asDict(), _build_data_tests(model)
        )
    results = [
        (name, bool(passed))
        for row in result_rows.values()
        for name, passed in row.items()
    ]
    results.append(
        (
            "no_personal_columns",
            not find_pii_columns(model.customer_dimension, model.fact),
        )
    )
    return create_local_relation(
        model.spark, results, "test_name string, passed boolean"
    )


def _build_data_tests(model: Model) -> list[DataFrame]:
    """Build single-row DataFrames with one boolean column per test."""
    no_violations = F.col("violations") == 0

    def check_passes(check: str) -> Column:
        return _all_rows_satisfy(no_violations | (F.col("check_name") != check))

    fact_rows = model.baskets.agg(sum_or_zero("items").alias("fact_rows"))
    items_sold = kpis.by_department(model).agg(sum_or_zero("items_sold").alias("sold"))
    identified_count = model.customers.agg(F.count("user_id").alias("identified"))
    segmented_count = segments.segment_summary(model).agg(
        sum_or_zero("nb_clients").alias("segmented")
    )
    previous_users = F.lag("nb_users").over(Window.orderBy("commande_n"))
    return [
        checks.violation_counts(model).agg(
            _all_rows_satisfy(no_violations).alias("checks_pass"),
            check_passes("fact_lines_no_orphan_products").alias("product_names"),
            check_passes("reordered_binary").alias("reorder_binary"),
        ),
        audits.grain_duplicates(model).agg((F.count("*") == 0).alias("fact_grain")),
        kpis.overview(model).selectExpr(
            "total_users > 0 AND avg_basket_size BETWEEN 1 AND 100"
            " AND global_reorder_rate_pct BETWEEN 0 AND 100 AS kpi_sanity"
        ),
        with_totals(items_sold, fact_rows).selectExpr(
            "abs(sold - fact_rows) * 100 <= fact_rows AS department_total"
        ),
        reorder.by_department(model).agg(
            _all_rows_satisfy(F.col("reorder_rate_pct").between(0, 100)).alias(
                "reorder_range"
            )
        ),
        with_totals(segmented_count, identified_count).selectExpr(
            "segmented = identified AS segment_cover"
        ),
        assortment.long_tail(model).agg(
            (F.round(F.abs(sum_or_zero("pct_orders") - 100), 1) <= 0.5).alias(
                "long_tail_total"
            )
        ),
        cross_selling.top_pairs(model).agg(
            _all_rows_satisfy(F.col("dept_a") != F.col("dept_b")).alias("pairs_differ")
        ),
        retention.curve(model)
        .withColumn("previous", F.coalesce(previous_users, "nb_users"))
        .agg(
            _all_rows_satisfy(F.col("nb_users") <= F.col("previous")).alias(
                "retention_falls"
            )
        ),
    ]


def _all_rows_satisfy(condition: Column) -> Column:
    """Return whether ``condition`` is true (not false or null) for every row. True for empty input."""
    return F.count_if(condition) == F.count("*")
