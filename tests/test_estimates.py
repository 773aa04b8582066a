"""Test that sketch-based estimates stay within their stated error bounds."""

from collections import defaultdict

import pytest

from cartloom.insights import queries
from tests.support.comparing import run_reference_query, rows

pytestmark = pytest.mark.parametrize(
    "data_dir", ["sample_dir", "messy_dir", "empty_dir"], indirect=True
)


@pytest.fixture
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_near_percentile(
    estimate: float, values: list[float], percentile: int
) -> None:
    rank = percentile / 100 * len(values)
    tolerance = 0.001 * len(values) + 1
    assert sum(value < estimate - 1e-9 for value in values) <= rank + tolerance
    assert sum(value <= estimate + 1e-9 for value in values) >= rank - tolerance


def test_buyer_reach(spark, data_dir):
    levels = {
        "product": "product_id",
        "aisle": "aisle_id",
        "department": "department_id",
        "all": "NULL",
    }
    counts_sql = " UNION ALL ".join(
        f"SELECT '{level}', {group_key}, count(*), count(DISTINCT user_id), count(DISTINCT order_id)"
        " FROM result GROUP BY 1, 2"
        for level, group_key in levels.items()
    )
    exact = {
        row[:2]: row[2:]
        for row in rows(run_reference_query("fact_order_lines", data_dir, counts_sql))
    }
    estimated = {
        row[:2]: row[2:] for row in rows(queries.approx_buyer_reach(spark, data_dir))
    }

    assert estimated.keys() == exact.keys()
    for key, (item_count, *distinct_counts) in exact.items():
        assert estimated[key][0] == item_count
        assert list(estimated[key][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_customer_quartiles(spark, data_dir):
    customers = run_reference_query("customer_measures", data_dir)
    quartiles = queries.approx_customer_quartiles(spark, data_dir).collect()
    assert (
        len({(row.metric, row.percentile) for row in quartiles}) == len(quartiles) == 9
    )
    for metric, percentile, count, estimate in quartiles:
        values = customers[metric].drop_null().to_pylist()
        assert count == len(values) and (estimate is None) == (not values)
        assert_near_percentile(estimate, values, percentile)


def test_basket_quantiles(spark, data_dir):
    basket_sizes = defaultdict(list)
    baskets_sql = (
        "SELECT order_dow, time_slot, order_id, count(*) FROM result GROUP BY ALL"
    )
    for weekday, slot, _, size in rows(
        run_reference_query("timed_fact", data_dir, baskets_sql)
    ):
        basket_sizes[weekday, slot].append(size)
    quantiles = queries.approx_basket_quantiles(spark, data_dir).collect()
    assert (
        len({row[:3] for row in quantiles}) == len(quantiles) == 3 * len(basket_sizes)
    )
    for weekday, slot, percentile, count, size in quantiles:
        assert (
            count == len(basket_sizes[weekday, slot])
            and size in basket_sizes[weekday, slot]
        )
        assert_near_percentile(size, basket_sizes[weekday, slot], percentile)
