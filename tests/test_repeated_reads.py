"""Multi-output jobs share scans of the order lines and still handle edge-case rows as specified."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from cartloom import Model, StoredModel
from cartloom.functions import sets
from cartloom.model import star
from cartloom.plans import answers, queries
from cartloom.plans.analyses import run_analysis
from cartloom.quality import acceptance, audits, checks, quarantine
from cartloom.registry import QUERIES
from cartloom.reports.products import compute_product_metrics
from cartloom.session import run_concurrently
from cartloom.sources.schemas import (
    AISLES,
    DEPARTMENTS,
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
    TRAIN_LINES,
)
from tests.support.comparing import (
    assert_same_rows,
    assert_same_table,
    run_reference_query,
    run_sql,
)
from tests.support.shops import TINY_SHOP, write_shop


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory) -> str:
    """Write a synthetic shop with duplicate ids in every table, duplicate names and nulls."""
    order_ids = range(100, 160)
    extra_rows = {
        DEPARTMENTS: [(3, "larder"), (4, None)],
        AISLES: [(2, "cream"), (4, None)],
        PRODUCTS: [
            (10, "Banana", 1, 1),
            (10, "Plantain", 1, 1),
            (13, "Banana", 1, 1),
            (14, None, 4, 4),
        ],
        ORDERS: [
            TINY_SHOP[ORDERS][0],
            (3, None, "prior", 2, None, 24, 3.0),
            (None, 2, "prior", 3, 1, 1, 1.0),
            *((order, order % 7, "prior", order, 1, 9, 2.0) for order in order_ids),
        ],
        PRIOR_LINES: [
            *(
                (order, product, 1, order % 2)
                for order in order_ids
                for product in (10, 11, 13, 14)
                if order % product
            ),
            *[
                (1, 13, 0, 2),
                (3, 14, None, None),
                (99, 10, 0, 2),
                (None, 10, 0, 2),
                (101, None, 0, 2),
            ]
            * 2,
            (102, 13, 5, 1),
        ],
        TRAIN_LINES: [(103, 13, 1, 1)],
    }
    shop = {
        dataset: [*records, *extra_rows[dataset]]
        for dataset, records in TINY_SHOP.items()
    }
    return write_shop(tmp_path_factory.mktemp("tangled"), shop)


@pytest.fixture
def session(spark):
    """Return a session whose query plans show untruncated scan paths."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def count_scans(df: DataFrame, table: str) -> int:
    plan = df.select("*")._jdf.queryExecution().executedPlan().toString()
    return sum(
        "FileScan" in line and f"/{table}.parquet" in line for line in plan.splitlines()
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame and sum the output rows of its scans. Disables AQE, which would hide the scan nodes."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    df = df.select("*")
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(index).metrics().apply("numOutputRows").value()
        for index in range(scans.size())
    )


@pytest.fixture
def written(monkeypatch) -> dict[str, DataFrame]:
    """Capture every DataFrame written to Parquet during a test, keyed by output path."""
    dfs_by_path = {}
    original_write = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        dfs_by_path[path] = writer._df
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return dfs_by_path


def test_stored_results_match_standalone_queries_with_duplicate_ids_and_names(
    spark, tangled_dir, tmp_path
):
    queries.analyse_stored_model(spark, tangled_dir, str(tmp_path))
    standalone = run_concurrently(
        spark,
        lambda name: QUERIES[name](spark, tangled_dir).toArrow(),
        answers.STANDARD_ANALYSES,
    )
    for name, expected in standalone.items():
        assert_same_table(run_sql(tmp_path / "answers", f"FROM {name}"), expected)


def test_stored_model_summaries_match_reference_with_large_catalog(
    shuffling_spark, tangled_dir, tmp_path, monkeypatch
):
    Model.read(shuffling_spark, tangled_dir).store(str(tmp_path))
    monkeypatch.setattr(star, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(sets, "MAX_BIT_MEMBERS", 2)
    model = StoredModel.open(shuffling_spark, str(tmp_path)).keep_summaries()
    parameters = dict.fromkeys(
        [
            "kpi_by_department",
            "kpi_by_aisle",
            "assortment_long_tail",
            "kpi_top_products",
        ],
        {},
    )
    parameters["reorder_top_products"] = {"figures": compute_product_metrics(model)}

    def assert_matches_reference(name: str) -> None:
        assert_same_table(
            run_analysis(model, name, **parameters[name]),
            run_reference_query(name, tangled_dir),
        )

    run_concurrently(shuffling_spark, assert_matches_reference, parameters)


def test_quarantine_write_scans_no_rows_for_valid_table(session, tmp_path, monkeypatch):
    scanned_row_counts = {}
    original_write = quarantine.write_table

    def measure_and_write(df: DataFrame, folder: str, table: str) -> DataFrame:
        if "outcome" in df.columns:
            scanned_row_counts[table] = count_scanned_rows(df)
        return original_write(df, folder, table)

    monkeypatch.setattr(quarantine, "write_table", measure_and_write)
    lines = [*TINY_SHOP[PRIOR_LINES], TINY_SHOP[PRIOR_LINES][0], (None, 10, 1, 0)]
    model = Model.read(
        session, write_shop(tmp_path / "data", TINY_SHOP | {PRIOR_LINES: lines})
    )
    valid, quarantined = quarantine.set_aside(
        model, str(tmp_path / "kept"), str(tmp_path / "aside")
    )
    assert_same_rows(valid[PRIOR_LINES], TINY_SHOP[PRIOR_LINES])
    assert_same_rows(
        quarantined[PRIOR_LINES], [(*lines[0], "repeat"), (*lines[-1], "orphan")]
    )
    assert [table for table, count in scanned_row_counts.items() if count] == [
        PRIOR_LINES.table
    ]


def test_checks_skip_stored_fact_row_groups_without_violations(
    session, tiny_dir, tmp_path
):
    counts = checks.violation_counts(
        Model.read(session, tiny_dir).store(str(tmp_path)), checks.FACT_CHECKS
    )
    assert_same_rows(counts, [(check, 0) for check in checks.FACT_CHECKS])
    assert count_scanned_rows(counts) == 0


def test_checks_detect_violations_in_stored_fact_with_nulls(
    spark, tangled_dir, tmp_path
):
    model = Model.read(spark, tangled_dir)
    expected = checks.violation_counts(model, checks.FACT_CHECKS).collect()
    assert all(row.violations for row in expected)
    assert_same_rows(
        checks.violation_counts(model.store(str(tmp_path)), checks.FACT_CHECKS),
        expected,
    )


@pytest.mark.parametrize("tables", ["tangled_dir", "messy_dir", "empty_dir"])
def test_summaries_avoid_scan_in_checks_and_join_in_grain_audit(
    request, session, monkeypatch, tables
):
    baseline, summarised = (
        Model.read(session, request.getfixturevalue(tables)) for _ in range(2)
    )
    summarised.keep_summaries()
    violations = checks.violation_counts(summarised)
    duplicates = audits.grain_duplicates(summarised)
    assert_same_table(violations, checks.violation_counts(baseline).toArrow())
    assert_same_table(duplicates, audits.grain_duplicates(baseline).toArrow())
    assert (
        count_scans(violations, PRIOR_LINES.table)
        == count_scans(duplicates, ORDERS.table)
        == 0
    )

    monkeypatch.setattr(star, "MAX_BROADCAST_ROWS", -1)
    assert summarised.few_orders_with_repeats() is None
    assert_same_table(audits.grain_duplicates(summarised), duplicates.toArrow())


def test_acceptance_allows_product_in_both_line_tables_and_invalid_orphan_lines(
    model_of,
):
    model = model_of(
        {
            TRAIN_LINES: [
                *TINY_SHOP[TRAIN_LINES],
                (1, 10, 1, None),
                *[(99, 10, 0, 2), (1, None, 0, 2)] * 2,
            ]
        }
    )
    assert all(row.passed for row in acceptance.acceptance_tests(model).collect())
