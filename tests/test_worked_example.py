"""Check the standard reports on a three-order dataset against hand-computed results, including row order."""

import pytest

from cartloom import Model
from cartloom.plans.analyses import run_analysis
from cartloom.sources.schemas import ORDERS, PRIOR_LINES, TRAIN_LINES
from tests.support.comparing import assert_same_rows

SALT = 'Salt, "fine"'

REPORTS = [
    ("kpi_global", {}, [(2, 3, 6, 2.0, 16.7, 7.0)]),
    (
        "kpi_by_department",
        {},
        [
            ("produce", 3, 3, 50.0, 33.3, 1, 3.0),
            ("dairy eggs", 2, 2, 33.33, 0.0, 1, 2.0),
            ("pantry", 1, 1, 16.67, 0.0, 1, 1.0),
        ],
    ),
    (
        "kpi_top_products",
        {"limit": 2},
        [
            ("Banana", "produce", "fresh fruits", 3, 3, 33.3, 2),
            ("Milk", "dairy eggs", "milk", 2, 2, 0.0, 1),
        ],
    ),
    (
        "kpi_by_dow",
        {},
        [
            (0, "Dimanche", 1, 2, 2.0),
            (3, "Mercredi", 1, 3, 3.0),
            (6, "Samedi", 1, 1, 1.0),
        ],
    ),
    (
        "kpi_by_hour",
        {},
        [
            (9, "Matin", 1, 2, 2.0),
            (14, "Apres-midi", 1, 3, 3.0),
            (23, "Nuit", 1, 1, 1.0),
        ],
    ),
    ("kpi_basket_distribution", {}, [(1, 1, 33.33), (2, 1, 33.33), (3, 1, 33.33)]),
    (
        "reorder_by_department",
        {},
        [
            ("produce", 3, 33.3, 33.3),
            ("dairy eggs", 2, 0.0, None),
            ("pantry", 1, 0.0, None),
        ],
    ),
    (
        "reorder_top_products",
        {"min_items": 2},
        [
            ("Banana", "produce", "fresh fruits", 3, 1, 33.3, 2),
            ("Milk", "dairy eggs", "milk", 2, 0, 0.0, 1),
        ],
    ),
    ("reorder_interval_distribution", {}, [("4-7 jours", 1, 100.0)]),
    (
        "reorder_new_vs_loyal_customers",
        {},
        [("1 commande", 1, 1.0, 0.0, None), ("2-5 commandes", 1, 2.6, 20.0, 7.0)],
    ),
    (
        "assortment_product_performance",
        {"min_orders": 1},
        [
            ("Banana", "produce", "fresh fruits", 2, 3, 3, 33.3, 100.0, 1.5),
            ("Milk", "dairy eggs", "milk", 1, 2, 2, 0.0, 50.0, 2.0),
            (SALT, "pantry", "spices", 1, 1, 1, 0.0, 50.0, 1.0),
        ],
    ),
    (
        "assortment_long_tail",
        {},
        [("Top 30-50% produits", 1, 3, 50.0), ("Longue traîne (50%+)", 2, 3, 50.0)],
    ),
    (
        "assortment_cross_selling",
        {"min_orders": 1},
        [
            ("dairy eggs", "produce", 2, 66.67),
            ("dairy eggs", "pantry", 1, 33.33),
            ("pantry", "produce", 1, 33.33),
        ],
    ),
    (
        "cross_selling_pair_share",
        {"min_orders": 1, "limit": 2},
        [("dairy eggs", "produce", 2, 50.0), ("dairy eggs", "pantry", 1, 25.0)],
    ),
    ("customer_cohort_retention", {}, [(0, 2, 100.0), (1, 1, 50.0)]),
]


@pytest.fixture(scope="module")
def tiny(spark, tiny_dir):
    return Model.read(spark, tiny_dir).keep_summaries()


@pytest.mark.parametrize(
    ("name", "parameters", "expected"), REPORTS, ids=[report[0] for report in REPORTS]
)
def test_report_matches_expected_rows(tiny, name, parameters, expected):
    assert [
        tuple(row) for row in run_analysis(tiny, name, **parameters).collect()
    ] == expected


def test_customer_averages_are_weighted_by_line_count(tiny):
    assert_same_rows(
        tiny.customer_dimension,
        [(1, 2, 5, 2.6, 2, 7.0, 0.2, 3), (2, 1, 1, 1.0, 1, None, 0.0, 1)],
    )


def test_fewer_than_four_customers_are_assigned_to_first_quartiles(tiny):
    scored_df = run_analysis(tiny, "customer_segments").select(
        "user_id", "f_score", "m_score", "r_score", "segment"
    )
    assert_same_rows(
        scored_df, [(1, 1, 1, 1, "Champions"), (2, 2, 2, 2, "Clients fidèles")]
    )


def test_equal_fractional_order_intervals_tie_regardless_of_basket_size(model_of):
    user_ids = range(1, 13)
    orders = [(user_id, user_id, "prior", 2, 0, 9, 0.1) for user_id in user_ids]
    lines = [
        (user_id, 10, position + 1, 0)
        for user_id in user_ids
        for position in range(user_id)
    ]
    scored_df = run_analysis(
        model_of({ORDERS: orders, PRIOR_LINES: lines, TRAIN_LINES: []}),
        "customer_segments",
    )
    assert_same_rows(
        scored_df.select("user_id", "r_score"),
        [(user_id, (user_id + 2) // 3) for user_id in user_ids],
    )


def test_unknown_analysis_error_lists_valid_names(tiny):
    with pytest.raises(KeyError, match="kpi_global"):
        run_analysis(tiny, "kpi_galactic")
