"""Cluster-based recommendations of products that a customer has never purchased.

Customers who shop in the same aisles tend to like the same products. K-means clusters customers by purchase
history, products are ranked by buyer count within each cluster, and each customer is recommended the
top-ranked products in their cluster that they have not purchased. The cost is linear in the history size:
there are no pairwise customer comparisons, and no customer is scored against the full catalog.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartloom.learning.history import get_held_out_purchases, get_prior_purchases
from cartloom.operators.joins import union_by_name
from cartloom.operators.ranking import descending_then, top_n_with_rank
from cartloom.operators.sizes import broadcast_if_small
from cartloom.sources.staging import Staging
from cartloom.storage.scratch import materialize
from cartloom.storage.tables import create_local_relation

AISLE_FEATURES = 1024
ITERATIONS = 8
NO_AISLE = -1
GLOBAL_GROUP_ID = -1


def recommend(
    staging: Staging, top_k: int = 10, num_clusters: int = 32, seed: int = 5
) -> DataFrame:
    """Return the ``top_k`` products for each customer among those purchased only by other customers.

    The ``score`` is the share of the customer's cluster that bought the product, smoothed with one pseudo-member
    representing the global average. The smoothing also ranks products with no buyers in the cluster.
    """
    histories = _build_purchase_histories(staging)
    if histories.isEmpty():
        return create_local_relation(
            histories.sparkSession,
            [],
            "user_id bigint, rk int, product_id bigint, score double",
        )
    vectors = HashingTF(
        inputCol="aisles", outputCol="features", numFeatures=AISLE_FEATURES
    ).transform(histories)
    estimator = KMeans(
        k=num_clusters,
        seed=seed,
        maxIter=ITERATIONS,
        distanceMeasure="cosine",
        solver="row",
    )
    fitted_model = estimator.setPredictionCol("taste").fit(vectors)
    customers = materialize(
        fitted_model.transform(vectors).select("user_id", "taste", "products"), "tastes"
    )
    purchases = customers.select(
        "user_id", "taste", F.explode("products").alias("product_id")
    )
    rankings = _rank_products(purchases)

    # In the worst case a customer's purchases fill the top ranks, so take that many candidates plus top_k.
    # Add the global ranking as a fallback only when the cluster's ranking is shorter than that.
    ranking_sizes = dict(rankings.groupBy("ranking").count().collect())
    num_candidates = F.size("products") + top_k
    ranking_size_array = F.lit(
        [ranking_sizes.get(cluster_id, 0) for cluster_id in range(num_clusters)]
    )
    ranking_ids = F.array_compact(
        F.array(
            "taste",
            F.when(
                F.get(ranking_size_array, "taste") < num_candidates, GLOBAL_GROUP_ID
            ),
        )
    )
    candidates = (
        customers.withColumn("ranking", F.explode(ranking_ids))
        .select(
            "user_id",
            "taste",
            "ranking",
            F.explode(F.sequence(F.lit(1), num_candidates.cast("bigint"))).alias(
                "place"
            ),
        )
        .join(broadcast_if_small(rankings, rankings), ["ranking", "place"])
    )
    unpurchased = (
        union_by_name([candidates, purchases], fill_missing=True)
        .groupBy("user_id", "taste", "product_id")
        .agg(
            *(F.max(column).alias(column) for column in ("buyers", "all_buyers")),
            F.expr("any(place IS NULL) AS owns")
        )
        .where("NOT owns")
    )
    cluster_sizes = fitted_model.summary.clusterSizes
    score = (F.col("buyers") + F.col("all_buyers") / sum(cluster_sizes)) / (
        F.get(F.lit(cluster_sizes), "taste") + 1
    )
    top_products = top_n_with_rank(
        unpurchased.withColumn("score", score),
        top_k,
        descending_then("score", "product_id"),
        ["user_id"],
    )
    return top_products.select("user_id", "rk", "product_id", "score")


def evaluate(recommendations: DataFrame, staging: Staging) -> DataFrame:
    """Count recommendations and hits for customers who have held-out purchases."""
    ground_truth = get_held_out_purchases(staging)
    return (
        recommendations.join(
            ground_truth.select("user_id").distinct(), "user_id", "left_semi"
        )
        .join(ground_truth, ["user_id", "product_id"], "left")
        .agg(F.count("*").alias("held_out_rows"), F.count("bought").alias("hits"))
    )


def _build_purchase_histories(staging: Staging) -> DataFrame:
    """Collect each customer's distinct ``products`` and their aisles into arrays bounded by the catalog size."""
    aisle = F.coalesce("aisle_id", F.lit(NO_AISLE)).alias("aisle")
    catalog = broadcast_if_small(
        staging.products.select("product_id", aisle), staging.products
    )
    purchases = get_prior_purchases(staging).distinct().join(catalog, "product_id")
    agg_exprs = [
        F.collect_list("product_id").alias("products"),
        F.collect_list("aisle").alias("aisles"),
    ]
    return materialize(purchases.groupBy("user_id").agg(*agg_exprs), "histories")


def _rank_products(purchases: DataFrame) -> DataFrame:
    """Compute each product's rank (``place``) in the global ``ranking`` and in each cluster where it has buyers.

    Products with equal buyer counts form a tier. The window over a whole ranking sorts only tiers, not products.
    """
    buyer_counts = (
        purchases.groupBy(F.col("taste").alias("ranking"), "product_id")
        .agg(F.count("*").alias("buyers"))
        .withColumn(
            "all_buyers", F.sum("buyers").over(Window.partitionBy("product_id"))
        )
    )
    buyer_counts = materialize(buyer_counts, "appeal")
    entries = buyer_counts.union(
        buyer_counts.withColumns(
            {"ranking": F.lit(GLOBAL_GROUP_ID), "buyers": F.lit(0)}
        ).distinct()
    )
    tier_keys = ["ranking", "buyers", "all_buyers"]
    running_count = F.sum("count").over(
        Window.partitionBy("ranking").orderBy(F.desc("buyers"), F.desc("all_buyers"))
    )
    tier_offsets = (
        entries.groupBy(*tier_keys)
        .count()
        .select(*tier_keys, (running_count - F.col("count")).alias("ahead"))
    )
    rank = F.col("ahead") + F.row_number().over(
        Window.partitionBy(*tier_keys).orderBy("product_id")
    )
    return materialize(
        entries.join(tier_offsets, tier_keys).withColumn("place", rank).drop("ahead"),
        "rankings",
    )
