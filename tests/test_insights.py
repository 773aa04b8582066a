"""Test analyses with parameters other than the defaults used in their reference SQL."""

import pytest

from cartloom import Model
from cartloom.insights import cycles
from cartloom.insights.dashboard import Filters, measures
from tests.support.comparing import (
    assert_same_rows,
    assert_same_table,
    run_reference_query,
)

ENGAGED_USERS_FILTER = "user_id IN (SELECT user_id FROM result GROUP BY ALL HAVING count(DISTINCT order_id) BETWEEN 2 AND 4)"

SLICES = [
    ([], Filters(), "true"),
    (
        ["day_name", "time_slot"],
        Filters(time_slots=["Matin", "Soir"]),
        "time_slot IN ('Matin', 'Soir')",
    ),
    (["order_hour_of_day"], Filters(time_slots=["Nuit"]), "time_slot = 'Nuit'"),
    (["product_name"], Filters(departments=["épicerie"]), "department = 'épicerie'"),
    (["department"], Filters(total_orders=(2, 4)), ENGAGED_USERS_FILTER),
    (["department"], Filters(departments=[], time_slots=[]), "false"),
]


@pytest.fixture(scope="module")
def messy(spark, messy_dir):
    return Model.read(spark, messy_dir).keep_summaries()


@pytest.mark.parametrize(("group_by", "filters", "condition"), SLICES)
def test_measures_apply_grouping_and_filters(
    messy, messy_dir, group_by, filters, condition
):
    measure_exprs = {
        "nb_commandes": "count(DISTINCT order_id)",
        "nb_articles": "count(*)",
        "nb_clients_actifs": "count(DISTINCT user_id)",
        "nb_produits_actifs": "count(DISTINCT product_id)",
        "part_commandes": "count(DISTINCT order_id) / (SELECT count(DISTINCT order_id) FROM result)",
        "nb_produits_par_rayon": "max((SELECT count(DISTINCT product_id) FROM result))",
    }
    sql = f"SELECT {', '.join([*group_by, *measure_exprs.values()])} FROM result WHERE {condition} GROUP BY ALL"
    actual_df = measures(messy, group_by, filters).select(*group_by, *measure_exprs)
    assert_same_rows(actual_df, run_reference_query("timed_fact", messy_dir, sql))


@pytest.mark.parametrize("block_length", [1, 3])
def test_repurchase_cycles_are_independent_of_block_length(
    messy, messy_dir, block_length
):
    assert_same_table(
        cycles.repurchase_cycle(messy, block_length),
        run_reference_query("product_repurchase_cycle", messy_dir),
    )
