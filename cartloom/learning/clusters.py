"""K-means customer clustering on the same three features as the rule-based segments."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.learning.history import feature_vector
from cartloom.model.star import Model


def cluster_customers(model: Model, groups: int = 6, seed: int = 11) -> DataFrame:
    """Return each customer's ``cluster`` and z-scores for order count, reorder rate and order interval.

    Order count is log-transformed so that outliers such as shared accounts do not dominate the feature.
    """
    customers = model.keep("customer_totals").customers
    features = {
        "z_frequency": F.log("total_orders"),
        "z_loyalty": F.col("reorder_rate"),
        "z_interval": F.col("avg_days_between_orders"),
    }
    feature_stats = customers.agg(
        *(
            F.struct(
                F.avg(feature), F.stddev_pop(feature), F.min(feature) < F.max(feature)
            ).alias(name)
            for name, feature in features.items()
        )
    ).first()
    z_scores = [
        (F.zeroifnull((feature - mean) / stddev) if has_variance else F.lit(0.0)).alias(
            name
        )
        for (name, feature), (mean, stddev, has_variance) in zip(
            features.items(), feature_stats, strict=True
        )
    ]
    standardized = customers.select("user_id", *z_scores)
    if not any(has_variance for _, _, has_variance in feature_stats):
        return standardized.withColumn("cluster", F.lit(0))
    vectors = standardized.select("*", feature_vector(list(features)))
    # The default block solver fails when there are fewer distinct feature vectors than clusters.
    estimator = KMeans(
        k=groups, seed=seed, maxIter=50, tol=0.01, solver="row", predictionCol="cluster"
    )
    return estimator.fit(vectors).transform(vectors).drop("features")
