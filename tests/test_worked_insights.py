"""Test the advanced analyses and audits on small datasets against hand-calculated results."""

from datetime import datetime

import pytest

from cartloom.plans.analyses import run_analysis
from cartloom.quality import queries
from cartloom.sources.schemas import ORDERS, PRIOR_LINES, PRODUCTS, TRAIN_LINES
from tests.support import shops
from tests.support.comparing import assert_same_rows
from tests.support.shops import TINY_SHOP

BANANA, MILK, SALT, APPLE = 10, 11, 12, 13


def make_shop(
    baskets_by_user: dict[int, list[list[int]]],
    gap_days: tuple = (None, 3.0, 4.0, 10.0, 1.0),
) -> shops.Shop:
    """Build a shop dataset from each customer's sequence of baskets. Apples are in the same aisle as bananas."""
    orders = [
        (user, number, basket)
        for user in baskets_by_user
        for number, basket in enumerate(baskets_by_user[user], 1)
    ]
    return {
        ORDERS: [
            (10 * user + number, user, "prior", number, 0, 9, gap_days[number - 1])
            for user, number, _ in orders
        ],
        PRIOR_LINES: [
            (10 * user + number, item, 1, 0)
            for user, number, basket in orders
            for item in basket
        ],
        TRAIN_LINES: [],
        PRODUCTS: [*TINY_SHOP[PRODUCTS], (APPLE, "Apple", 1, 1)],
    }


PURCHASE_HISTORY_SHOP = make_shop(
    {
        1: [[BANANA, MILK], [BANANA], [], [BANANA, MILK], [BANANA]],
        2: [[BANANA], [APPLE, MILK], [BANANA], [APPLE]],
        3: [[BANANA, MILK], [APPLE]],
    }
)
NULL_TIME_ORDERS = {
    ORDERS: [
        (1, 1, "prior", 1, None, 9, None),
        (2, 1, "train", 2, 3, 9, 7.0),
        (3, 2, "prior", 1, 3, None, None),
    ]
}
ORPHANS_AND_DUPLICATES = {
    ORDERS: [*TINY_SHOP[ORDERS], TINY_SHOP[ORDERS][2]],
    PRODUCTS: [
        *TINY_SHOP[PRODUCTS],
        (20, "No aisle", 99, 99),
        (21, "No department", 1, None),
    ],
    TRAIN_LINES: [
        (9, None, 1, 0),
        (2, None, 1, 0),
        (1, 99, 1, 0),
        (2, 20, 1, 0),
        (2, 21, 1, 0),
    ],
}
INCONSISTENT_ORDER_SEQUENCES = {
    ORDERS: [
        *[(1, 1, "prior", 1, 0, 9, 2.0)] * 2,
        (2, 1, "prior", 4, 0, 9, None),
        (3, 1, "prior", 4, 0, 9, 1.0),
        (4, 2, "prior", 7, 0, 9, 1.0),
    ]
}
INVALID_REORDER_FLAGS = {
    PRIOR_LINES: [(1, BANANA, 1, 1), (1, MILK, 2, 2), (3, BANANA, 1, 0)]
}
REORDER_RATE_29_PCT = {
    PRIOR_LINES: [(3, BANANA, 1, int(i < 29)) for i in range(100)],
    TRAIN_LINES: [],
}
OVERTAKING = {
    ORDERS: [
        *TINY_SHOP[ORDERS][::2],
        (2, 2, "train", 2, 3, 14, 7.0),
        (4, 3, "train", 1, 0, 9, None),
    ],
    TRAIN_LINES: [(2, BANANA, 1, 1), (4, SALT, 1, 0)],
}

CASES = [
    ("orders_per_hour", NULL_TIME_ORDERS, {}, [(9, 2), (None, 1)]),
    ("orders_per_weekday", NULL_TIME_ORDERS, {}, [(3, "Mer", 2), (None, "Sam", 1)]),
    ("reorder_by_cart_position", {}, {}, [(1, 3, 100 / 3), (2, 2, 0.0), (3, 1, 0.0)]),
    (
        "bi_customer_scatter",
        {},
        {},
        [("Champions", 2, 20, 1), ("Clients fidèles", 1, 0, 1)],
    ),
    (
        "bi_customer_scatter",
        REORDER_RATE_29_PCT,
        {"band_pct": 1},
        [("Champions", 1, 29, 1)],
    ),
    # Order 3 is duplicated, so its single line is counted four times.
    (
        "dim_customer",
        ORPHANS_AND_DUPLICATES,
        {},
        [(1, 1, 2, 2.0, 1, None, 0.0, 2), (2, 1, 4, 4.0, 1, None, 0.0, 1)],
    ),
    # Customer 3 first bought apples in their last order, so has had no chance to repurchase them.
    (
        "product_trial_conversion",
        PURCHASE_HISTORY_SHOP,
        {"min_triers": 1},
        [
            (BANANA, "Banana", "produce", 3, 2, 200 / 3),
            (MILK, "Milk", "dairy eggs", 3, 1, 100 / 3),
            (APPLE, "Apple", "produce", 1, 1, 100.0),
        ],
    ),
    (
        "first_basket_retention",
        PURCHASE_HISTORY_SHOP,
        {},
        [("produce", 3, 1, 100 / 3, 1.0), ("dairy eggs", 2, 1, 50.0, 1.5)],
    ),
    # All ten non-empty baskets contain fruit, and four also contain milk.
    (
        "aisle_association_rules",
        PURCHASE_HISTORY_SHOP,
        {},
        [("2", 1, 4, 0.4, 1.0, 1.0)],
    ),
    # Bananas are repurchased after 3, 14, 1 and 7 days. The order without lines still adds to the elapsed days.
    (
        "product_repurchase_cycle",
        PURCHASE_HISTORY_SHOP,
        {},
        [
            (BANANA, 2, 4, 6.25, 5.0),
            (MILK, 1, 1, 17.0, 17.0),
            (APPLE, 1, 1, 14.0, 14.0),
        ],
    ),
    (
        "product_substitutes",
        PURCHASE_HISTORY_SHOP,
        {},
        [(BANANA, APPLE, 1, 2, 3), (APPLE, BANANA, 1, 1, 1)],
    ),
    (
        "lost_lines_audit",
        ORPHANS_AND_DUPLICATES,
        {},
        [
            ("prior", "kept", 2, 1, 2),
            ("prior", "multiplied", 1, 1, 2),
            ("train", "unknown_order", 1, 1, 0),
            ("train", "unknown_product", 2, 2, 0),
            ("train", "unknown_aisle", 1, 1, 0),
            ("train", "unknown_department", 1, 1, 0),
        ],
    ),
    ("order_sequence_audit", INCONSISTENT_ORDER_SEQUENCES, {}, [(1, 1, 4, 2, 1, 1, 1)]),
    (
        "reorder_flag_audit",
        INVALID_REORDER_FLAGS,
        {},
        [
            ("produce", 3, 1, 0, 200 / 3),
            ("dairy eggs", 1, 0, 1, 0.0),
            ("pantry", 1, 0, 0, 100.0),
        ],
    ),
    # With their latest order, customer 2 overtakes customer 1 in all three scores. Customer 3 is new.
    (
        "segment_migration",
        OVERTAKING,
        {},
        [
            ("Champions", "Clients fidèles", 1, 100.0),
            ("Clients fidèles", "Champions", 1, 100.0),
            (None, "Clients à risque", 1, 100.0),
        ],
    ),
]


@pytest.mark.parametrize(
    ("name", "changes", "parameters", "expected"),
    CASES,
    ids=[case[0] for case in CASES],
)
def test_analysis(model_of, name, changes, parameters, expected):
    assert_same_rows(run_analysis(model_of(changes), name, **parameters), expected)


def test_cube_totals_use_distinct_counts_instead_of_sums(model_of):
    cube = {
        row[:3]: row[3:]
        for row in run_analysis(model_of({}), "bi_measures_cube").collect()
    }
    assert cube[None, None, None] == (3, 2, 3, 6, 2.0, 1 / 6)
    assert cube["produce", None, None] == (3, 2, 1, 3, 1.0, 1 / 3)
    assert (
        cube[None, "Mercredi", None]
        == cube[None, None, "Apres-midi"]
        == (1, 1, 3, 3, 3.0, 1 / 3)
    )
    assert cube["dairy eggs", "Dimanche", "Matin"] == (1, 1, 1, 1, 1.0, None)
    # Each of the three orders has a distinct day and time slot, and there are six (order, department) pairs.
    assert len(cube) == 1 + 3 + 3 * 3 + 3 * 6


def test_resent_files_audit_flags_only_later_duplicates_in_same_folder(spark, tmp_path):
    lines = shops.csv_lines(ORDERS, TINY_SHOP[ORDERS])
    deliveries = [
        ("a", 2, lines),
        ("a", 1, lines),
        ("a", 3, lines[:-1]),
        ("b", 4, lines),
    ]
    deliveries += [("a", 5, lines[:1]), ("a", 6, lines[:1])]
    landed_lines = [
        line
        for part, (folder, day, content) in enumerate(deliveries)
        for line in shops.make_landed_file(
            folder, ORDERS, part, datetime(2025, 3, day), content
        )
    ]
    audit_df = queries.resent_files_audit(
        spark, shops.write_shop(tmp_path, {}, landed_lines)
    )
    assert_same_rows(
        audit_df,
        [("a", "orders", "a/orders-0.csv", datetime(2025, 3, 2), "a/orders-1.csv", 3)],
    )


def test_export_drift_audit_reports_uniform_drop_missing_department_and_empty_export(
    spark, tmp_path
):
    basket = [(1, BANANA, 1, 1), (1, MILK, 2, 0)]
    exports = {
        "2025-03-01": basket * 2,
        "2025-03-02": basket,
        "2025-03-03": basket[:1],
        "2025-03-04": [],
    }
    landed_lines = [
        line
        for folder, lines in exports.items()
        for line in shops.make_landed_folder(
            folder, TINY_SHOP | {PRIOR_LINES: lines, TRAIN_LINES: []}
        )
    ]
    audit_df = queries.export_drift_audit(
        spark, shops.write_shop(tmp_path, {}, landed_lines)
    )
    expected = [
        ("2025-03-01", "produce", 2, None, None),
        ("2025-03-01", "dairy eggs", 2, None, None),
        ("2025-03-02", "produce", 1, -1, 0.0),
        ("2025-03-02", "dairy eggs", 1, -1, 0.0),
        ("2025-03-03", "produce", 1, 0, 50.0),
        ("2025-03-03", "dairy eggs", 0, -1, -50.0),
        ("2025-03-04", "produce", 0, -1, -100.0),
        ("2025-03-04", "dairy eggs", 0, 0, 0.0),
    ]
    assert_same_rows(
        audit_df.select(
            "folder", "department", "items", "items_change", "share_change"
        ),
        expected,
    )
