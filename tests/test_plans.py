"""Test the physical plans Spark produces when automatic broadcast joins are disabled."""

import contextlib
import io
import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame, SparkSession

from cartloom import Model, Staging
from cartloom.learning.recommendations import recommend
from cartloom.model.bucketing import save_bucketed
from cartloom.operators import graph, sizes, skew
from cartloom.plans.analyses import run_analysis
from cartloom.plans.exports import EXPORTS
from cartloom.registry import QUERIES
from cartloom.sources.landing import read_landing
from cartloom.sources.loading import parse_tolerant
from cartloom.sources.schemas import ORDERS, PRIOR_LINES
from cartloom.storage.scratch import materialize
from tests.support.comparing import assert_same_table, run_reference_query
from tests.support.shops import make_clean_shop, write_shop

# Reports that must aggregate order lines per order before any shuffle.
PER_ORDER_QUERIES = [
    "aisle_affinity",
    "approx_basket_quantiles",
    "assortment_cross_selling",
    "assortment_long_tail",
    "bi_co_purchase_matrix",
    "dataset_summary",
    "dim_customer",
    "first_basket_retention",
    "kpi_basket_distribution",
    "kpi_by_hour",
    "kpi_global",
    "lost_lines_audit",
    "quality_gate",
]
# Reports that must shuffle order lines to join them to orders, keeping name columns out of that shuffle.
PER_LINE_QUERIES = [
    "assortment_product_performance",
    "bi_measures_cube",
    "bi_top_products_by_slot",
    "fact_order_lines",
    "kpi_by_aisle",
    "kpi_by_department",
    "kpi_top_products",
    "reorder_by_department",
    "reorder_flag_audit",
]


def get_plan_lines(df: DataFrame) -> list[str]:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().splitlines()


def get_main_pass(session: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Return the executed DataFrame for a query's materialized order line pass, or its result if there is none."""
    captured_dfs = []

    def capture_and_materialize(df: DataFrame, purpose: str) -> DataFrame:
        df.toArrow()
        captured_dfs.append(df)
        return materialize(df, purpose)

    with mock.patch.object(skew, "materialize", capture_and_materialize):
        result_df = QUERIES[name](session, data_dir)
    return captured_dfs[0] if captured_dfs else result_df


def paths_to_first_shuffle(plan: list[str]) -> list[list[str]]:
    """Return the plan steps from each order line scan up to its first shuffle."""

    def get_depth(step: str) -> int:
        return len(step) - len(step.lstrip(" :+-"))

    paths = []
    for index, step in enumerate(plan):
        if "FileScan" in step and "stg_order_products" in step:
            path = [step]
            for parent in reversed(plan[:index]):
                if (
                    get_depth(parent) < get_depth(path[-1])
                    and "Exchange" not in path[-1]
                ):
                    path.append(parent)
            paths.append(path)
    assert paths
    return paths


@pytest.fixture(scope="module")
def plan(shuffling_spark, sample_dir):
    shuffling_spark.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def get_initial_plan(name: str) -> list[str]:
        steps = get_plan_lines(get_main_pass(shuffling_spark, name, sample_dir))
        return steps[
            max(
                (
                    index
                    for index, step in enumerate(steps)
                    if "== Initial Plan ==" in step
                ),
                default=0,
            ) :
        ]

    return get_initial_plan


def assert_built_in_equi_joins(steps: list[str]) -> None:
    assert not re.search("CartesianProduct|NestedLoop|Python", "\n".join(steps))


@pytest.mark.parametrize("name", PER_ORDER_QUERIES)
def test_order_lines_are_aggregated_before_shuffle(plan, name):
    steps = plan(name)
    assert_built_in_equi_joins(steps)
    for *_, shuffle_input, shuffle in paths_to_first_shuffle(steps):
        assert "Aggregate" in shuffle_input and "hashpartitioning(order_id" in shuffle


@pytest.mark.parametrize("name", PER_LINE_QUERIES)
def test_order_lines_are_shuffled_by_order_id_without_name_columns(plan, name):
    steps = plan(name)
    assert_built_in_equi_joins(steps)
    for path in paths_to_first_shuffle(steps):
        assert "hashpartitioning(order_id" in path[-1]
        assert not re.search(r"\b(product_name|aisle|department)#", "".join(path))


@pytest.mark.parametrize(
    "name", ["kpi_by_department", "kpi_by_aisle", "assortment_product_performance"]
)
def test_line_tables_are_scanned_once_without_expand_before_shuffle(plan, name):
    paths = paths_to_first_shuffle(plan(name))
    assert len(paths) == 2 and not any(
        "Expand" in step for path in paths for step in path
    )


@pytest.mark.parametrize(
    "name", ["assortment_product_performance", "bi_top_products_by_slot"]
)
def test_plan_shuffles_by_order_id_only_for_join_and_has_no_expand(plan, name):
    plan_text = "".join(plan(name))
    assert (
        "Expand" not in plan_text
        and len(re.findall(r"hashpartitioning\([^)]*order_id", plan_text)) == 2
    )


def test_exports_do_not_scan_order_lines_after_summaries_are_materialized(
    shuffling_spark, sample_dir
):
    model = Model.read(shuffling_spark, sample_dir).keep_summaries()
    for name in EXPORTS:
        assert not any(
            "stg_order_products" in path
            for path in run_analysis(model, name).inputFiles()
        )


def test_recommendations_do_not_shuffle_by_taste_group_alone(
    shuffling_spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 0)
    plan_text = "".join(
        get_plan_lines(recommend(Staging.read(shuffling_spark, messy_dir)))
    )
    assert not re.search(
        r"hashpartitioning\((taste|ranking)#\d+, \d+\)|Subquery|Broadcast", plan_text
    )


def test_scans_prune_unused_columns(plan):
    for scan, *_ in paths_to_first_shuffle(plan("assortment_cross_selling")):
        assert scan.endswith("ReadSchema: struct<order_id:bigint,product_id:bigint>")


def test_parsing_one_dataset_pushes_down_filter_and_avoids_shuffle(plan):
    plan_text = "\n".join(plan("load_orders"))
    assert "EqualTo(dataset,orders)" in plan_text and "Exchange" not in plan_text


def test_dashboard_filters_are_pushed_down(plan):
    pushed_filters = "".join(
        re.findall(r"PushedFilters: .*", "\n".join(plan("bi_measures_filtered")))
    )
    assert (
        "In(department, [creamery,greengrocery])" in pushed_filters
        and "(order_hour_of_day,11)" in pushed_filters
    )


def test_parsing_catalog_does_not_scan_landed_orders(spark, sample_dir):
    steps = get_plan_lines(parse_tolerant(read_landing(spark, sample_dir)).products)
    assert sum("FileScan" in step for step in steps) == 1


SKEWED_ROWS = {
    "lines": {
        PRIOR_LINES: [
            (1, position % 300, position, position % 3) for position in range(5000)
        ]
    },
    "copies": {ORDERS: [(1, 1, "prior", 1, 0, 9, None)] * 20_000},
}


@pytest.fixture
def skew_spark(spark):
    """Return a session without the library's settings and with AQE skew thresholds lowered for small test data."""
    session = spark.newSession()
    conf_overrides = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.advisoryPartitionSizeInBytes": "100",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
    }
    for key, value in conf_overrides.items():
        session.conf.set(f"spark.sql.{key}", value)
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "false"
    return session


@pytest.mark.parametrize(
    ("hot", "name"),
    [
        *(
            ("lines", name)
            for name in (
                "fact_order_lines",
                "bi_top_products_by_slot",
                "quality_violation_keys",
            )
        ),
        *(
            ("lines", name)
            for name in ("assortment_product_performance", "kpi_by_department")
        ),
        *(
            ("copies", name)
            for name in (
                "fact_order_lines",
                "dim_customer",
                "kpi_by_hour",
                "quality_gate",
            )
        ),
    ],
)
def test_hot_order_key_triggers_skew_join(skew_spark, tmp_path, hot, name):
    for part in range(5):
        write_shop(
            tmp_path,
            SKEWED_ROWS[hot] if part else make_clean_shop(1, customers=10),
            part=part,
        )
    result_df = get_main_pass(skew_spark, name, str(tmp_path))
    result_df.collect()
    assert "skew=true" in "".join(get_plan_lines(result_df))


def test_giant_component_triggers_skew_join(skew_spark):
    # AQE splits a skewed partition by map task, so the labels must span several files, as they do at scale.
    skew_spark.conf.set("spark.sql.files.maxRecordsPerFile", "2000")
    edges_df = skew_spark.range(1, 20_000).selectExpr(
        "id AS item_a", "if(id < 100, -id, 0) AS item_b"
    )
    components_df = graph.connected_components(edges_df)
    assert max(row.component_size for row in components_df.collect()) == 19_901
    assert "skew=true" in "".join(get_plan_lines(components_df))


def test_bucketed_tables_avoid_shuffle_by_order_id(
    shuffling_spark, messy_dir, tmp_path
):
    shuffling_spark.sql(f"CREATE DATABASE bucketed LOCATION '{tmp_path}'")
    model = save_bucketed(
        Staging.read(shuffling_spark, messy_dir), "bucketed", buckets=8
    )
    for name in ("fact_order_lines", "dim_customer", "kpi_by_department"):
        result_df = run_analysis(model, name)
        assert "hashpartitioning(order_id" not in "".join(get_plan_lines(result_df))
        assert_same_table(result_df, run_reference_query(name, messy_dir))
