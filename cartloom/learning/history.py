"""Training and held-out splits of the order history, and MLlib helpers."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.sources.schemas import PRIOR_LINES, TRAIN_LINES, Dataset
from cartloom.sources.staging import Staging

# The eval_set values that mark a customer's latest order.
HELD_OUT_SETS = ("train", "test")


def get_orders_with_customer(staging: Staging) -> DataFrame:
    """Return orders with a non-null ``user_id``."""
    return staging.orders.where("user_id IS NOT NULL")


def is_held_out() -> Column:
    return F.coalesce(F.col("eval_set").isin(*HELD_OUT_SETS), F.lit(False))


def get_prior_purchases(staging: Staging) -> DataFrame:
    """Return ``user_id`` and ``product_id`` for every prior order line."""
    return _get_purchases(staging, PRIOR_LINES)


def get_held_out_purchases(staging: Staging) -> DataFrame:
    """Return distinct (``user_id``, ``product_id``) pairs from the train order lines, flagged as ``bought``."""
    return (
        _get_purchases(staging, TRAIN_LINES)
        .distinct()
        .withColumn("bought", F.lit(True))
    )


def feature_vector(features: Sequence[Column | str]) -> Column:
    return array_to_vector(F.array(*features).cast("array<double>")).alias("features")


def linear_score(fitted_model, features: Sequence[Column]) -> Column:
    """Convert a fitted linear model to a column expression that scores rows without building feature vectors."""
    terms = (
        float(weight) * feature
        for weight, feature in zip(fitted_model.coefficients, features, strict=True)
    )
    return sum(terms, F.lit(float(fitted_model.intercept)))


def _get_purchases(staging: Staging, lines_dataset: Dataset) -> DataFrame:
    joined = (
        staging[lines_dataset]
        .where("product_id IS NOT NULL")
        .join(get_orders_with_customer(staging), "order_id")
    )
    return joined.select("user_id", "product_id")
