"""Tests for jobs that maintain a warehouse across runs: stored results, the database, daily increments and repairs."""

from datetime import date, datetime

import pytest

from cartloom import StoredModel
from cartloom.model.growing import IncrementalModel
from cartloom.plans import answers, queries
from cartloom.plans.analyses import run_analysis
from cartloom.sources.schemas import (
    CATALOG_DATASETS,
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
    TRAIN_LINES,
)
from tests.support import shops
from tests.support.comparing import assert_same_rows, run_reference_query, rows
from tests.support.shops import TINY_SHOP, write_shop


def make_daily_file(
    day: int, dataset, part: int, records, extra_lines=()
) -> list[tuple]:
    lines = [*shops.csv_lines(dataset, records), *extra_lines]
    return shops.make_landed_file(
        "week", dataset, part, datetime(2025, 3, day, 8), lines
    )


def test_daily_increments_match_hand_computed_results(spark, tmp_path, monkeypatch):
    data_dir = str(tmp_path / "data")
    out_dir = str(tmp_path / "out")
    catalog = TINY_SHOP | {PRODUCTS: TINY_SHOP[PRODUCTS][:1]}
    landed = [
        line
        for dataset in CATALOG_DATASETS
        for line in make_daily_file(1, dataset, 0, catalog[dataset])
    ]
    # Includes one synthetic corrupt record.
    landed += make_daily_file(1, PRIOR_LINES, 0, TINY_SHOP[PRIOR_LINES], ["not,a,line"])
    landed += make_daily_file(2, ORDERS, 0, TINY_SHOP[ORDERS][:1]) + make_daily_file(
        2, TRAIN_LINES, 0, []
    )
    write_shop(tmp_path / "data", {}, landed, part=0)
    first_day = ("week", date(2025, 3, 1), 1, 0, 3, 1, 3, 0)
    assert_same_rows(
        queries.warehouse_daily_increment(
            spark, data_dir, out_dir, until=date(2025, 3, 1)
        ),
        [first_day],
    )

    # The lines are redelivered, the remaining orders arrive with a duplicate of order 1, and milk is added to the catalog.
    landed = make_daily_file(4, PRIOR_LINES, 1, TINY_SHOP[PRIOR_LINES], ["not,a,line"])
    landed += make_daily_file(4, ORDERS, 1, TINY_SHOP[ORDERS]) + make_daily_file(
        4, PRODUCTS, 1, TINY_SHOP[PRODUCTS][1:]
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("cartloom.model.growing._waiting", lambda *_: 1 / 0)
        queries.warehouse_daily_increment(spark, data_dir, out_dir)
    write_shop(tmp_path / "data", {}, landed, part=1)
    expected = [
        first_day,
        ("week", date(2025, 3, 2), 2, 0, 1, 0, 1, 2),
        ("week", date(2025, 3, 4), 1, 1, 3, 0, 0, 5),
    ]
    assert_same_rows(
        queries.warehouse_daily_increment(spark, data_dir, out_dir), expected
    )
    assert_same_rows(
        run_reference_query("warehouse_daily_increment", data_dir), expected
    )

    monkeypatch.delattr(IncrementalModel, "add")
    assert_same_rows(
        queries.warehouse_daily_increment(spark, data_dir, out_dir), expected
    )
    assert run_analysis(
        StoredModel.open(spark, out_dir, "week", staging_dir=out_dir), "kpi_global"
    ).first()[:3] == (2, 2, 5)
