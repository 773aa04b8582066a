"""Six customer segments based on quartiles of frequency, loyalty and order interval.

This is RFM (recency, frequency, monetary) scoring for data without dates or prices: the reorder rate is a proxy
for monetary value, and the mean order interval for recency. A score of 1 is the best quartile.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.labels import first_match
from cartloom.model.star import Model
from cartloom.operators.ranking import Hint, descending_then, with_ntiles
from cartloom.reports.kpis import share_pct
from cartloom.reports.reorder import customer_profile_aggs


class SegmentLabels(NamedTuple):
    champions: str
    loyal: str
    frequent: str
    occasional: str
    at_risk: str
    regular: str


# Segment label variants for customer lists, summaries and dashboards.
LIST_LABELS = SegmentLabels(
    "Champions",
    "Clients fidèles",
    "Acheteurs fréquents peu engagés",
    "Gros paniers occasionnels",
    "Clients à risque",
    "Clients réguliers",
)
SUMMARY_LABELS = SegmentLabels(
    "Champions",
    "Clients fideles",
    "Acheteurs frequents peu engages",
    "Gros paniers occasionnels",
    "Clients a risque",
    "Clients reguliers",
)
DASHBOARD_LABELS = SUMMARY_LABELS._replace(frequent="Acheteurs frequents")


def with_segments(
    customers: DataFrame,
    labels: SegmentLabels,
    partition_by: Sequence[str],
    join_hint: Hint,
) -> DataFrame:
    """Add the RFM scores and segment to materialized dim_customer rows, breaking ties by ``user_id``."""
    score_sort_keys = {
        "f_score": -F.col("total_orders"),
        "m_score": -F.col("reorder_rate"),
        # Round so that equal mean intervals tie despite floating-point error in sums of fractional days.
        "r_score": F.rint(F.col("avg_days_between_orders") * 1e11),
    }
    frequency, loyalty, interval = map(F.col, score_sort_keys)
    segment = first_match(
        [
            ((frequency == 1) & (loyalty == 1), labels.champions),
            (F.greatest(frequency, loyalty, interval) <= 2, labels.loyal),
            ((frequency == 1) & (loyalty >= 3), labels.frequent),
            ((frequency >= 3) & (loyalty == 1), labels.occasional),
            ((frequency >= 3) & (interval >= 3), labels.at_risk),
        ],
        default=labels.regular,
    )
    return with_ntiles(
        customers, 4, score_sort_keys, "user_id", partition_by, join_hint
    ).withColumn("segment", segment)


def segmented_customers(model: Model, labels: SegmentLabels = LIST_LABELS) -> DataFrame:
    """Return dim_customer with scores and segments added."""
    # Each dataset has only nine quartile boundaries, and the number of datasets is bounded by the catalog row count.
    join_hint = model.lookup if model.scope else F.broadcast
    return with_segments(
        model.keep("customer_totals").customers, labels, model.scope, join_hint
    )


def customer_segments(model: Model, labels: SegmentLabels = LIST_LABELS) -> DataFrame:
    """Return each customer's purchase metrics, scores and segment."""
    metric_cols = [
        "total_orders",
        "avg_basket_size",
        "reorder_rate",
        "avg_days_between_orders",
    ]
    score_cols = ["f_score", "m_score", "r_score"]
    return segmented_customers(model, labels).select(
        *model.keys("user_id", *metric_cols, *score_cols, "segment")
    )


def segment_summary(model: Model, labels: SegmentLabels = SUMMARY_LABELS) -> DataFrame:
    """Return the size and average customer metrics of each segment."""
    profiles = (
        segmented_customers(model, labels)
        .groupBy(*model.keys("segment"))
        .agg(
            F.count("*").alias("nb_clients"),
            F.round(F.avg("total_orders"), 1).alias("avg_orders"),
            *customer_profile_aggs(),
            F.round(F.avg("distinct_departments"), 1).alias("avg_departments"),
        )
    )
    leading_cols = model.keys("segment", "nb_clients")
    share_col = share_pct(model, "nb_clients", 1).alias("pct_clients")
    summary = profiles.select(
        *leading_cols, share_col, *profiles.columns[len(leading_cols) :]
    )
    return summary.orderBy(*model.scope, *descending_then("nb_clients", "segment"))


def customer_rollup(model: Model) -> DataFrame:
    """Return the number of customers with purchases and their mean reorder rate, weighting customers equally."""
    return model.customers.groupBy(*model.scope).agg(
        F.count("*").alias("nb_customers"),
        F.avg("reorder_rate").alias("avg_reorder_rate"),
    )
