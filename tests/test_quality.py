import pytest
from pyspark.sql import functions as F

from cartloom.plans.analyses import run_analysis
from cartloom.quality import acceptance, checks
from cartloom.sources.schemas import ORDERS, PRIOR_LINES, PRODUCTS, TRAIN_LINES
from tests.support.comparing import assert_same_rows
from tests.support.shops import TINY_SHOP, make_clean_shop


def tiny_shop_with(**extra_rows: list[tuple]):
    datasets = {
        "orders": ORDERS,
        "prior": PRIOR_LINES,
        "train": TRAIN_LINES,
        "products": PRODUCTS,
    }
    return {
        datasets[name]: [*TINY_SHOP[datasets[name]], *records]
        for name, records in extra_rows.items()
    }


VIOLATION_CASES = {
    "orders_grain_unique": (tiny_shop_with(orders=[TINY_SHOP[ORDERS][2]]), 3, None),
    "order_hour_range": (
        tiny_shop_with(orders=[(4, 2, "test", 2, 0, 24, 1.0)]),
        4,
        None,
    ),
    "order_dow_range": (tiny_shop_with(orders=[(4, 2, "test", 2, 7, 0, 1.0)]), 4, None),
    "fact_lines_no_orphan_orders": (
        tiny_shop_with(
            orders=[(4, None, "prior", 1, 0, 0, None)], prior=[(4, 10, 1, 0)]
        ),
        4,
        10,
    ),
    "fact_lines_no_orphan_products": (
        tiny_shop_with(products=[(13, None, 1, 1)], train=[(2, 13, 4, 0)]),
        2,
        13,
    ),
    "add_to_cart_order_positive": (tiny_shop_with(prior=[(3, 11, 0, 0)]), 3, 11),
    "reordered_binary": (tiny_shop_with(prior=[(3, 11, 2, 2)]), 3, 11),
    "products_no_orphan_aisle": (
        tiny_shop_with(products=[(13, "Lost", 9, 1)]),
        None,
        13,
    ),
    "products_no_orphan_dept": (
        tiny_shop_with(products=[(13, "Lost", 1, None)]),
        None,
        13,
    ),
}


@pytest.mark.parametrize("check", VIOLATION_CASES)
def test_violation_fails_only_its_check_and_reports_keys(model_of, check):
    overrides, order_id, product_id = VIOLATION_CASES[check]
    model = model_of(overrides)
    with pytest.raises(checks.QualityError, match=check) as exc_info:
        checks.enforce_quality_gate(model)
    assert exc_info.value.failures == {check: 1}
    assert_same_rows(run_analysis(model, check), [(check, 1)])
    assert_same_rows(checks.violation_keys(model), [(check, order_id, product_id, 1)])


def test_quality_gate_allows_nulls_and_lines_excluded_from_fact(model_of):
    overrides = tiny_shop_with(
        orders=[(4, 2, "prior", 2, None, None, None)],
        prior=[(4, 13, None, None), (99, 10, -1, 5), (4, 99, -1, 5)],
        products=[(13, "", 1, 1), (14, None, 1, 1)],
    )
    report = checks.gate_report(model_of(overrides)).drop("check_name")
    assert_same_rows(report, [(0, "OK", True)] * 9)


def test_valid_model_passes_all_acceptance_tests(model_of):
    assert [
        row.passed
        for row in acceptance.acceptance_tests(model_of(make_clean_shop(5))).collect()
    ] == [True] * 12


def test_pii_column_fails_only_pii_acceptance_test(model_of):
    model = model_of({})
    model.fact = model.fact.withColumn("Contact_EMail", F.lit(None).cast("string"))
    assert_same_rows(
        acceptance.acceptance_tests(model).where("NOT passed"),
        [("no_personal_columns", False)],
    )
