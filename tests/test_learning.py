"""Test the ML models for customer coverage, held-out performance against simple baselines, and data leakage."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartloom import Staging
from cartloom.learning import next_order, queries, recommendations, reorders
from cartloom.learning.history import is_held_out
from cartloom.sources.schemas import ORDERS, PRIOR_LINES, PRODUCTS
from tests.support.comparing import assert_same_rows, run_reference_query, run_sql
from tests.support.shops import write_shop

PURCHASE_KEYS = ["user_id", "product_id"]
FEATURE_COLUMNS = ["z_frequency", "z_loyalty", "z_interval"]

parametrize_edge_case_data = pytest.mark.parametrize(
    "data_dir", ["messy_dir", "tiny_dir", "empty_dir"], indirect=True
)


@pytest.fixture
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read_orders(data_dir: str) -> pd.DataFrame:
    sql = "SELECT *, eval_set IN ('train', 'test') AS held_out FROM stg_orders WHERE user_id IS NOT NULL"
    return run_sql(data_dir, sql).to_pandas()


def purchases_of(
    data_dir: str, eval_set: str, product_filter: str = "IS NOT NULL"
) -> pd.DataFrame:
    sql = f"""
        SELECT DISTINCT user_id, product_id, order_id
        FROM stg_order_products_{eval_set} JOIN stg_orders USING (order_id)
        WHERE user_id IS NOT NULL AND product_id {product_filter}
    """
    return run_sql(data_dir, sql).to_pandas()


def products_by_user(data_dir: str, eval_set: str) -> dict[int, set[int]]:
    purchases = purchases_of(
        data_dir, eval_set, "IN (SELECT product_id FROM stg_products)"
    )
    return {
        user: set(products)
        for user, products in purchases.groupby("user_id").product_id
    }


def without_train_lines(spark, data_dir: str) -> Staging:
    """Return staging tables without the held-out order lines, so any access to them fails."""
    staging = Staging.read(spark, data_dir)
    return Staging.of(
        {dataset: staging[dataset] for dataset in (ORDERS, PRIOR_LINES, PRODUCTS)}
    )


def read_quality_metrics(out_dir: Path) -> pd.Series:
    return pd.read_parquet(next(out_dir.glob("*_quality.parquet"))).iloc[0]


def roc_area(scores: pd.Series, is_positive: pd.Series) -> float:
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


@parametrize_edge_case_data
def test_reorder_predictions_cover_all_prior_products_of_returning_customers(
    spark, data_dir
):
    predictions = reorders.predict(without_train_lines(spark, data_dir)).collect()
    history = purchases_of(data_dir, "prior")
    returning_history = history[
        history.user_id.isin(read_orders(data_dir).query("held_out").user_id)
    ]
    expected = (
        returning_history.groupby(PURCHASE_KEYS).size().reset_index().values.tolist()
    )
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(0 <= row.probability <= 1 for row in predictions)


def test_reorder_model_beats_mean_baseline_and_matches_frequency_baseline(
    spark, sample_dir, tmp_path
):
    predictions = (
        queries.predict_reorders(spark, sample_dir, str(tmp_path)).toArrow().to_pandas()
    )
    actuals = purchases_of(sample_dir, "train").drop_duplicates(PURCHASE_KEYS)
    scored = predictions[predictions.user_id.isin(actuals.user_id)].merge(
        actuals, how="left", on=PURCHASE_KEYS
    )
    labels = scored.order_id.notna()
    order_counts = (
        purchases_of(sample_dir, "prior").groupby("user_id").order_id.nunique()
    )
    mse = ((scored.probability - labels) ** 2).mean()
    auc = roc_area(scored.probability, labels)

    assert mse <= 0.9 * labels.var(ddof=0)
    assert (
        auc
        >= roc_area(scored.past_orders / scored.user_id.map(order_counts), labels)
        - 0.01
    )
    assert read_quality_metrics(tmp_path).mean_squared_error == pytest.approx(mse)
    assert read_quality_metrics(tmp_path).roc_area == pytest.approx(auc, abs=0.005)


@parametrize_edge_case_data
def test_recommends_up_to_ten_new_products_per_customer(spark, data_dir):
    history = products_by_user(data_dir, "prior")
    sold_products = set().union(*history.values())
    all_recs = (
        recommendations.recommend(without_train_lines(spark, data_dir))
        .toArrow()
        .to_pandas()
    )
    recs_by_user = dict(list(all_recs.sort_values("rk").groupby("user_id")))

    assert recs_by_user.keys() == {
        user for user, products in history.items() if products != sold_products
    }
    for user, recs in recs_by_user.items():
        assert list(recs.rk) == list(
            range(1, min(10, len(sold_products - history[user])) + 1)
        )
        assert (
            recs.product_id.is_unique
            and set(recs.product_id) <= sold_products - history[user]
        )
        assert np.isfinite(recs.score).all() and recs.score.is_monotonic_decreasing


def test_recommendations_beat_popularity_baseline(spark, data_root, tmp_path):
    large_dir = str(data_root / "sf0.1")
    history = products_by_user(large_dir, "prior")
    held_out = products_by_user(large_dir, "train")
    recs = (
        queries.recommend_new_products(spark, large_dir, str(tmp_path))
        .select(*PURCHASE_KEYS)
        .toArrow()
    )
    hits = sum(
        row["product_id"] in held_out.get(row["user_id"], ())
        for row in recs.to_pylist()
    )

    buyer_counts = pd.Series(
        [product for products in history.values() for product in products]
    ).value_counts()
    best_sellers = (
        buyer_counts.sort_index()
        .sort_values(ascending=False, kind="stable")
        .index.tolist()
    )
    baseline_hits = 0
    for user in history.keys() & held_out.keys():
        candidates = [
            product
            for product in best_sellers[: len(history[user]) + 10]
            if product not in history[user]
        ]
        baseline_hits += len(held_out[user].intersection(candidates[:10]))

    assert hits > 1.1 * baseline_hits
    assert read_quality_metrics(tmp_path).hits == hits


@parametrize_edge_case_data
def test_forecasts_cover_all_customers_with_held_out_orders(spark, data_dir):
    predictions = next_order.predict(Staging.read(spark, data_dir)).collect()
    orders = read_orders(data_dir)
    prior_order_counts = (
        orders.query("not held_out").groupby("user_id").order_id.nunique().to_dict()
    )
    expected = [
        (user, prior_order_counts.get(user, 0))
        for user in set(orders.query("held_out").user_id)
    ]
    assert_same_rows([row[:2] for row in predictions], expected)
    assert all(0 <= row.predicted_days < np.inf for row in predictions)


def test_forecasts_beat_median_baseline_without_target_leakage(
    spark, sample_dir, tmp_path
):
    predictions_df = queries.predict_days_to_next_order(
        spark, sample_dir, str(tmp_path)
    )
    orders = read_orders(sample_dir).rename(columns={next_order.GAP_COLUMN: "gap"})
    scored = orders.query("held_out").merge(predictions_df.toPandas(), on="user_id")
    mae = (scored.gap - scored.predicted_days).abs().mean()
    assert (
        mae
        <= 0.9 * (scored.gap - orders.query("not held_out").gap.median()).abs().mean()
    )
    assert read_quality_metrics(tmp_path).mean_absolute_error == pytest.approx(mae)

    staging = Staging.read(spark, sample_dir)
    altered_df = staging.orders.withColumn(
        next_order.GAP_COLUMN,
        F.when(is_held_out(), 99.0).otherwise(F.col(next_order.GAP_COLUMN)),
    )
    assert_same_rows(
        next_order.predict(staging.replacing({ORDERS: altered_df})), predictions_df
    )


def test_forecast_handles_customer_with_long_order_intervals(spark, tmp_path):
    interval_by_user = {user: 3.0 + user % 20 for user in range(300)} | {999: 200.0}
    orders = [
        (
            10 * user + order_number,
            user,
            "prior" if order_number < 6 else "test",
            order_number,
            0,
            9,
            days,
        )
        for user, days in interval_by_user.items()
        for order_number in range(2, 7)
    ]
    predictions_df = next_order.predict(
        Staging.read(spark, write_shop(tmp_path, {ORDERS: orders}))
    )
    assert predictions_df.where(
        "user_id = 999"
    ).first().predicted_days == pytest.approx(200, rel=0.1)


def test_reorder_probability_is_independent_of_held_out_order_count(spark, messy_dir):
    staging = without_train_lines(spark, messy_dir)
    extra_orders_df = staging.orders.where(is_held_out()).withColumn(
        "order_id", F.col("order_id") + 10**6
    )
    doubled = staging.replacing({ORDERS: staging.orders.union(extra_orders_df)})
    expected, actual = (
        reorders.predict(source).agg(F.avg("probability")).first()[0]
        for source in (staging, doubled)
    )
    assert actual == pytest.approx(expected, rel=1e-3)


@parametrize_edge_case_data
def test_clustering_standardises_features_for_every_customer(spark, data_dir):
    features = ["ln(total_orders)", "reorder_rate", "avg_days_between_orders"]
    z_scores = [
        f"coalesce(({x} - avg({x}) OVER ()) / nullif(stddev_pop({x}) OVER (), 0), 0)"
        for x in features
    ]
    clustered = queries.cluster_customers(spark, data_dir).collect()
    expected = run_reference_query(
        "customer_measures",
        data_dir,
        f"SELECT user_id, {', '.join(z_scores)} FROM result",
    )
    assert_same_rows([row[:4] for row in clustered], expected)
    assert all(row.cluster in range(6) for row in clustered)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_clusters_converge_with_lower_inertia_than_segments(spark, data_root, size):
    clustered = queries.cluster_customers(spark, str(data_root / size)).toPandas()
    customers = clustered.merge(
        run_reference_query("customer_segments", data_root / size).to_pandas(),
        on="user_id",
    )

    def compute_inertia(group_col: str) -> float:
        return (
            (
                (
                    customers[FEATURE_COLUMNS]
                    - customers.groupby(group_col)[FEATURE_COLUMNS].transform("mean")
                )
                ** 2
            )
            .sum()
            .sum()
        )

    centroids = customers.groupby("cluster")[FEATURE_COLUMNS].mean()
    distances = (
        (customers[FEATURE_COLUMNS].to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=1) == customers.cluster).mean() >= 0.95
    assert compute_inertia("cluster") <= 0.9 * compute_inertia("segment")
