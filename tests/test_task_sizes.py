"""Jobs over the order lines scale their task count with input size and avoid unnecessary shuffles."""

import re
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from cartloom import Model
from cartloom.model import star
from cartloom.model.bucketing import save_bucketed
from cartloom.operators import sizes, skew
from cartloom.plans.analyses import run_analysis
from cartloom.quality import quarantine
from cartloom.registry import QUERIES
from cartloom.session import temporary_defaults
from cartloom.sources.schemas import ORDERS, PRIOR_LINES
from cartloom.storage.scratch import materialize
from tests.support.comparing import (
    assert_same_rows,
    assert_same_table,
    run_reference_query,
)
from tests.support.shops import make_clean_shop, write_shop

PARTITIONS = 23


@pytest.fixture
def session(spark, monkeypatch):
    """Return a session in which even the tiny shop is too large to broadcast or to fit the configured shuffle partitions."""
    monkeypatch.setattr(sizes, "STORED_BYTES_PER_PARTITION", 1)
    monkeypatch.setattr(sizes, "MAX_PARTITIONS", PARTITIONS)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


class Write(NamedTuple):
    reads_lines: bool
    shuffles: list[tuple[str, int]]


def reads_lines(df: DataFrame) -> bool:
    return any("stg_order_products" in path for path in df.inputFiles())


def get_shuffles(df: DataFrame) -> list[tuple[str, int]]:
    """Return the keys and partition count of each shuffle required by a join, aggregation or window."""
    plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    exchanges = re.findall(
        r"Exchange hashpartitioning\((.*), (\d+)\), ENSURE_REQUIREMENTS", plan
    )
    return [
        (re.sub(r"#\d+L?", "", keys), int(num_partitions))
        for keys, num_partitions in exchanges
    ]


@pytest.fixture
def writes(monkeypatch) -> list[Write]:
    """Record every Parquet and CSV write during a test, with details of its plan at write time."""
    recorded_writes = []

    def wrap_write(original_write):
        def record_write(writer, path, **options):
            recorded_writes.append(
                Write(reads_lines(writer._df), get_shuffles(writer._df))
            )
            original_write(writer, path, **options)

        return record_write

    for file_format in ("parquet", "csv"):
        monkeypatch.setattr(
            DataFrameWriter,
            file_format,
            wrap_write(getattr(DataFrameWriter, file_format)),
        )
    return recorded_writes


def test_temporary_defaults_apply_until_last_overlapping_context_exits(session):
    first, second = (
        temporary_defaults(session, {sizes.INITIAL_PARTITIONS_KEY: "9"})
        for _ in range(2)
    )
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert session.conf.get(sizes.INITIAL_PARTITIONS_KEY, None) == "9"
    assert session.conf.get(sizes.INITIAL_PARTITIONS_KEY, None) is None


def test_bounded_tasks_preserves_explicit_initial_partition_count(session):
    session.conf.set(sizes.INITIAL_PARTITIONS_KEY, "5")
    with sizes.bounded_tasks(session.range(1000)):
        assert session.conf.get(sizes.INITIAL_PARTITIONS_KEY) == "5"
    assert session.conf.get(sizes.INITIAL_PARTITIONS_KEY) == "5"


@pytest.mark.parametrize("name", ["kpi_by_department", "kpi_by_aisle"])
def test_large_partition_size_settings_do_not_reduce_task_count(
    session, monkeypatch, tmp_path, name
):
    monkeypatch.setattr(sizes, "TASK_SIZES", dict.fromkeys(sizes.TASK_SIZES, "1k"))
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    shop_dir = write_shop(tmp_path, make_clean_shop(1))
    task_counts = []

    def count_tasks_and_materialize(df: DataFrame, purpose: str) -> DataFrame:
        model = Model.read(session, shop_dir)
        task_counts.append(
            [step_df.rdd.getNumPartitions() for step_df in (model.lines, model.sales)]
        )
        return materialize(df, purpose)

    monkeypatch.setattr(skew, "materialize", count_tasks_and_materialize)
    QUERIES[name](session, shop_dir)
    session.conf.set("spark.sql.files.maxPartitionBytes", "128m")
    session.conf.set("spark.sql.files.openCostInBytes", "4m")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    assert_same_table(
        QUERIES[name](session, shop_dir), run_reference_query(name, shop_dir)
    )
    untuned, tuned = task_counts
    assert tuned == untuned and min(tuned) > 2


@pytest.mark.parametrize(
    ("chosen", "used"),
    [
        ("1g", "32m"),
        ("256MB", "32m"),
        ("33554433", "32m"),
        ("900k", "900k"),
        ("-1", "-1"),
    ],
)
def test_bounded_tasks_caps_task_sizes_until_last_context_exits(session, chosen, used):
    key = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
    session.conf.set(key, chosen)
    original_conf = session.conf.getAll
    first, second = (sizes.bounded_tasks(session.range(1000)) for _ in range(2))
    first.__enter__()
    with pytest.raises(InterruptedError), second:
        first.__exit__(None, None, None)
        assert session.conf.get(key) == used
        raise InterruptedError
    assert session.conf.getAll == original_conf


def test_summaries_shuffle_lines_by_order_only_once(session, writes, tiny_dir):
    model = Model.read(session, tiny_dir).keep_summaries()
    assert (
        sum(
            write.reads_lines and "order_id" in dict(write.shuffles) for write in writes
        )
        == 1
    )
    assert not get_shuffles(model.basket_sets(model.product_sets)) and not get_shuffles(
        model.baskets
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1_000_000])
def test_summarised_product_sales_count_line_once_per_matching_order_row(
    spark, messy_dir, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(star, "MAX_BROADCAST_ROWS", broadcast_rows)
    expected = Model.read(spark, messy_dir).product_sales.toArrow()
    assert_same_table(
        Model.read(spark, messy_dir).keep_summaries().product_sales, expected
    )


def test_line_validation_reuses_partitioning_from_order_join(
    session, writes, tiny_dir, tmp_path
):
    quarantine.set_aside(
        Model.read(session, tiny_dir), str(tmp_path / "kept"), str(tmp_path / "aside")
    )
    assert not [
        keys
        for write in writes
        for keys, _ in write.shuffles
        if "order_id" in keys and "product_id" in keys
    ]


def test_all_duplicates_are_quarantined_unchanged(model_of, tmp_path, monkeypatch):
    monkeypatch.setattr(quarantine, "COPIES_PER_BLOCK", 3)
    orders = [
        (1, 1, "prior", 1, 0, 9, -0.0),
        *((2, None, "prior", 1, 0, 9, interval) for interval in (-0.0, 0.0, 0.1 + 0.2)),
    ]
    lines = [(1, 10, 1, 0)] * 8 + [(1, 11, 2, 0)] * 3 + [(1, 11, 2, None)]
    model = model_of({ORDERS: orders, PRIOR_LINES: lines})
    valid, quarantined = quarantine.set_aside(
        model, str(tmp_path / "kept"), str(tmp_path / "aside")
    )
    assert_same_rows(valid[PRIOR_LINES], lines[:1])
    assert_same_rows(
        quarantined[PRIOR_LINES],
        [(*line, "repeat" if line[1] == 10 else "conflict") for line in lines[1:]],
    )
    intervals = [
        row.days_since_prior_order
        for df in (valid[ORDERS], quarantined[ORDERS])
        for row in df.collect()
    ]
    assert sorted(map(repr, intervals)) == sorted(repr(order[-1]) for order in orders)


def test_bi_exports_scan_lines_twice_in_total(session, writes, tiny_dir):
    QUERIES["export_bi_files"](session, tiny_dir)
    assert sum(write.reads_lines for write in writes) == 2


def test_product_metrics_shuffle_stored_fact_by_basket_not_by_line(
    session, writes, tiny_dir, tmp_path
):
    run_analysis(
        Model.read(session, tiny_dir).store(str(tmp_path)),
        "assortment_product_performance",
    )
    assert not [
        keys
        for write in writes
        for keys, _ in write.shuffles
        if "order_id" in keys and "first_id" in keys
    ]


def test_materializing_from_bucketed_tables_avoids_shuffle_by_order(
    session, writes, tiny_dir, tmp_path
):
    session.sql(f"CREATE DATABASE sized LOCATION '{tmp_path}'")
    run_analysis(
        save_bucketed(Model.read(session, tiny_dir).staging, "sized", buckets=8),
        "kpi_by_department",
    )
    assert writes and not [
        keys
        for write in writes
        for keys, _ in write.shuffles
        if keys.startswith("order_id")
    ]
