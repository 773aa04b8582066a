"""Entry points for the machine learning models.

Each prediction job writes its results and a ``<name>_quality`` table of held-out evaluation metrics to
``out_dir``, which defaults to shared scratch space. The metrics are also logged.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartloom.learning import clusters, next_order, recommendations, reorders
from cartloom.model.star import Model
from cartloom.operators.sizes import bounded_tasks
from cartloom.sources.staging import Staging
from cartloom.storage.scratch import new_scratch_path, scratch_scope
from cartloom.storage.tables import write_table

log = logging.getLogger(__name__)


@scratch_scope()
def predict_reorders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each previously purchased product is in the customer's next order."""
    staging = Staging.read(spark, data_dir)
    return _write_and_evaluate(
        reorders.predict(staging), reorders.evaluate, staging, out_dir, "reorders"
    )


@scratch_scope()
def recommend_new_products(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recommend to each customer ten products that they have never purchased."""
    staging = Staging.read(spark, data_dir)
    with bounded_tasks(staging.lines):
        predictions = recommendations.recommend(staging)
        return _write_and_evaluate(
            predictions, recommendations.evaluate, staging, out_dir, "recommendations"
        )


@scratch_scope()
def predict_days_to_next_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the number of days until each customer's next order."""
    staging = Staging.read(spark, data_dir)
    return _write_and_evaluate(
        next_order.predict(staging),
        next_order.evaluate,
        staging,
        out_dir,
        "next_orders",
    )


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to six clusters by order count, reorder rate and order interval."""
    return clusters.cluster_customers(Model.read(spark, data_dir))


def _write_and_evaluate(
    predictions: DataFrame,
    evaluate: Callable[[DataFrame, Staging], DataFrame],
    staging: Staging,
    out_dir: str | None,
    table_name: str,
) -> DataFrame:
    target_dir = out_dir or new_scratch_path(predictions.sparkSession, table_name)
    saved_predictions = write_table(predictions, target_dir, table_name)
    metrics = write_table(
        evaluate(saved_predictions, staging), target_dir, f"{table_name}_quality"
    )
    log.info("Held-out quality of %s: %s", table_name, metrics.first().asDict())
    return saved_predictions
