"""Predict the days until a customer's next order, to schedule reminders and detect churn.

A customer's mean gap between orders is weighted by sample size. A regression on each customer's latest historical
gap learns how to shrink that mean toward the population. Gaps are not capped, so long absences are forecast too.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.ratios import ratio, sum_or_zero
from cartloom.learning.history import (
    feature_vector,
    is_held_out,
    get_orders_with_customer,
    linear_score,
)
from cartloom.operators.joins import with_totals
from cartloom.sources.staging import Staging
from cartloom.storage.scratch import materialize

GAP_COLUMN = "days_since_prior_order"


def predict(staging: Staging) -> DataFrame:
    """Return ``history_orders`` and ``predicted_days`` for every customer with a held-out order."""
    orders = get_orders_with_customer(staging)
    history = orders.where(~is_held_out())
    gap = F.col("gap")
    gap_stats = materialize(
        history.groupBy("user_id", "order_id")
        .agg(
            F.max("order_number").alias("number"),
            _clip_at_zero(F.max(GAP_COLUMN)).alias("gap"),
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("history_orders"),
            F.count(gap).alias("gaps"),
            sum_or_zero(gap).alias("gap_sum"),
            F.max(F.when(gap.isNotNull(), F.struct("number", gap)))["gap"].alias(
                "last_gap"
            ),
        ),
        "rhythms",
    )
    examples = gap_stats.where("gaps > 0")
    min_label, max_label = examples.agg(F.min("last_gap"), F.max("last_gap")).first()
    if min_label == max_label:
        forecast = F.lit(min_label or 0.0)
    else:
        training_features = _build_features(
            F.col("gap_sum") - F.col("last_gap"), F.col("gaps") - 1
        )
        estimator = LinearRegression(
            solver="normal", regParam=1e-3, labelCol="last_gap"
        )
        fitted_model = estimator.fit(
            examples.select("last_gap", feature_vector(training_features))
        )
        forecast = _clip_at_zero(
            linear_score(fitted_model, _build_features(F.col("gap_sum"), F.col("gaps")))
        )
    held_out_customers = orders.where(is_held_out()).select("user_id").distinct()
    customer_stats = held_out_customers.join(gap_stats, "user_id", "left").fillna(0)
    return customer_stats.select(
        "user_id", "history_orders", forecast.alias("predicted_days")
    )


def evaluate(predictions: DataFrame, staging: Staging) -> DataFrame:
    """Compute the mean absolute error on held-out orders for the model and a median-gap baseline."""
    orders = get_orders_with_customer(staging).where(F.isnotnull(GAP_COLUMN))
    median_gap = orders.where(~is_held_out()).agg(
        F.percentile_approx(GAP_COLUMN, 0.5).alias("median")
    )
    return with_totals(
        orders.where(is_held_out()).join(predictions, "user_id"), median_gap
    ).agg(
        F.count("*").alias("held_out_rows"),
        F.avg(F.abs(F.col(GAP_COLUMN) - F.col("predicted_days"))).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(F.col(GAP_COLUMN) - F.col("median"))).alias(
            "baseline_absolute_error"
        ),
    )


def _build_features(gap_sum: Column, gap_count: Column) -> list[Column]:
    weight = gap_count / (gap_count + 0.5)
    mean_gap = F.zeroifnull(ratio(gap_sum, gap_count))
    return [weight, weight * mean_gap]


def _clip_at_zero(days: Column) -> Column:
    return F.when(days < 0, 0.0).otherwise(days)
