"""Predict the probability that each previously purchased product is in the customer's next order.

Labels come from the order history: a logistic regression is trained to predict each customer's latest prior
order from the preceding ones, and is then applied to the full history.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.ratios import ratio, sum_or_zero
from cartloom.learning.history import (
    feature_vector,
    get_held_out_purchases,
    is_held_out,
    get_orders_with_customer,
    linear_score,
)
from cartloom.operators.skew import KeyedTable
from cartloom.sources.schemas import PRIOR_LINES
from cartloom.sources.staging import Staging
from cartloom.storage.scratch import materialize

ROC_BINS = 1000


def predict(staging: Staging) -> DataFrame:
    """Return ``past_orders`` and ``probability`` per purchased product for every customer with a held-out order."""
    user_product_stats = materialize(_aggregate_user_product_stats(staging), "habits")
    examples = materialize(_build_training_examples(user_product_stats), "examples")
    features = _build_features()
    if examples.isEmpty():
        log_odds = features[0]
    else:
        estimator = LogisticRegression(
            maxIter=25, tol=1e-4, regParam=1e-4, weightCol="count"
        )
        log_odds = linear_score(
            estimator.fit(examples.select("label", "count", feature_vector(features))),
            features,
        )
    probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
    return user_product_stats.where("returns").select(
        "user_id", "product_id", "past_orders", probability
    )


def evaluate(predictions: DataFrame, staging: Staging) -> DataFrame:
    """Compute MSE and ROC AUC on held-out purchases, along with the MSE of a mean-label baseline."""
    ground_truth = get_held_out_purchases(staging)
    is_positive = F.col("bought").isNotNull()
    bins = (
        predictions.join(
            ground_truth.select("user_id").distinct(), "user_id", "left_semi"
        )
        .join(ground_truth, ["user_id", "product_id"], "left")
        .groupBy(F.floor(F.col("probability") * ROC_BINS).alias("bin"))
        .agg(
            F.count_if(is_positive).alias("positives"),
            F.count_if(~is_positive).alias("negatives"),
            F.sum((F.col("probability") - is_positive.cast("int")) ** 2).alias(
                "squared_error"
            ),
        )
        .withColumn(
            "outranked",
            F.sum("negatives").over(Window.orderBy("bin")) - F.col("negatives") / 2,
        )
    )
    positives = sum_or_zero("positives")
    negatives = sum_or_zero("negatives")
    positive_rate = ratio(positives, positives + negatives)
    return bins.agg(
        (positives + negatives).alias("held_out_rows"),
        ratio(F.sum("squared_error"), positives + negatives).alias(
            "mean_squared_error"
        ),
        (positive_rate * (1 - positive_rate)).alias("baseline_squared_error"),
        ratio(
            F.sum(F.col("positives") * F.col("outranked")), positives * 1.0 * negatives
        ).alias("roc_area"),
    )


def _build_features() -> list[Column]:
    """Build features for purchase frequency (overall and since first purchase), purchase count and recency."""
    purchase_count = F.col("past_orders")
    span = F.col("span")

    def smoothed_log_odds(successes: Column, trials: Column) -> Column:
        return F.log(
            (successes + 0.5) / (F.greatest(trials, successes) - successes + 1.5)
        )

    staleness = F.least(F.col("age_sum") / purchase_count / span, F.lit(1.0))
    return [
        smoothed_log_odds(purchase_count, F.col("visits")),
        smoothed_log_odds(purchase_count - 1, span - 1),
        F.log(purchase_count),
        staleness,
    ]


def _build_training_examples(user_product_stats: DataFrame) -> DataFrame:
    """Roll the stats back one order and use that order as the label. Identical examples are grouped and counted."""
    lagged_stats = user_product_stats.selectExpr(
        "double(in_last_order) AS label",
        "visits - 1 AS visits",
        "past_orders - int(in_last_order) AS past_orders",
        "span - 1 AS span",
        "age_sum - past_orders + int(in_last_order) AS age_sum",
    )
    return lagged_stats.where("span > 0").groupBy(*lagged_stats.columns).count()


def _aggregate_user_product_stats(staging: Staging) -> DataFrame:
    """Aggregate purchases per customer and product. Age is measured in orders before the latest prior order.

    Customer-level stats are joined last to limit skew: by then even a shared account has only one row per product.
    """
    lines = staging[PRIOR_LINES].select("order_id", "product_id").dropna()
    orders = get_orders_with_customer(staging)
    order_number = F.max("order_number").cast("bigint").alias("number")
    deduplicated_orders = orders.groupBy("order_id", "user_id").agg(order_number)
    baskets = lines.groupBy("order_id").agg(
        F.collect_set("product_id").alias("products")
    )
    visits = materialize(
        KeyedTable(deduplicated_orders, ["order_id"]).join(baskets), "visits"
    )
    held_out_customers = (
        orders.where(is_held_out())
        .select("user_id", F.lit(True).alias("returns"))
        .distinct()
    )
    customer_stats = visits.groupBy("user_id").agg(
        F.count("*").alias("visits"), F.max("number").alias("last_visit")
    )
    return (
        visits.withColumn("product_id", F.explode("products"))
        .groupBy("user_id", "product_id")
        .agg(
            F.count("*").alias("past_orders"),
            F.min("number").alias("first_bought"),
            F.max("number").alias("last_bought"),
            F.sum(F.col("number").cast("double")).alias("number_sum"),
        )
        .join(customer_stats.join(held_out_customers, "user_id", "left"), "user_id")
        .selectExpr(
            "user_id",
            "product_id",
            "returns",
            "visits",
            "past_orders",
            "last_bought = last_visit AS in_last_order",
            "last_visit - first_bought + 1 AS span",
            "double(last_visit) * past_orders - number_sum AS age_sum",
        )
    )
