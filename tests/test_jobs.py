"""Test the output files and rerun behaviour of the end-to-end jobs."""

import csv
from pathlib import Path

import pytest
from cartloom.plans import queries
from cartloom.plans.exports import EXPORTS
from cartloom.plans.report import SECTIONS
from cartloom.reports.charts import CHARTS
from cartloom.sources.schemas import LINE_DATASETS, ORDERS, TRAIN_LINES
from tests.support.comparing import assert_same_table, run_reference_query, rows
from tests.support.shops import (
    TINY_SHOP,
    make_messy_landing,
    make_messy_shop,
    write_shop,
    get_file_mtimes,
)

CLEAN = "2025-03-02"
REPEATED_IDS = "2025-03-09"
HEADERS_ONLY = "2025-04-06"


def read_csv_table(folder: Path) -> tuple[list[str], list[list[str]]]:
    """Return the common header and the records of a table's CSV files, read in file name order."""
    headers, records = set(), []
    for path in sorted(folder.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *file_records = csv.reader(csv_file)
        headers.add(tuple(header))
        records += file_records
    (header,) = headers
    return list(header), records


def list_table_names(folder: Path) -> set[str]:
    return {
        path.name.removesuffix(".parquet") for path in folder.iterdir() if path.is_dir()
    }


@pytest.fixture(scope="module")
def built(spark, messy_dir, tmp_path_factory):
    out_dir = tmp_path_factory.mktemp("build")
    return out_dir, queries.build_from_csv(spark, messy_dir, str(out_dir))


def test_build_reports_expected_status_per_folder(built, messy_dir):
    _, outcomes_df = built
    assert_same_table(
        outcomes_df.drop("rows_exported"),
        run_reference_query("build_outcomes", messy_dir),
    )
    assert {row.status for row in outcomes_df.collect()} == {
        "built",
        "gate_failed",
        "load_failed",
        "missing_input",
    }


def test_only_built_folders_are_published(built):
    out_dir, outcomes_df = built
    expected_partitions = {
        f"folder={folder}" for folder in (CLEAN, REPEATED_IDS, HEADERS_ONLY)
    }
    assert list_table_names(out_dir / "exports") == set(EXPORTS) and list_table_names(
        out_dir / "charts"
    ) == set(CHARTS)
    assert all(
        list_table_names(out_dir / "exports" / name) == expected_partitions
        for name in EXPORTS
    )
    assert all(
        list_table_names(out_dir / "charts" / name) <= expected_partitions
        for name in CHARTS
    )
    assert outcomes_df.where("status != 'built' AND rows_exported != 0").isEmpty()


def test_exported_reports_preserve_sort_order(built):
    _, records = read_csv_table(
        built[0] / "exports" / "kpi_by_aisle" / f"folder={CLEAN}"
    )
    items_sold = [int(record[3]) for record in records]
    assert items_sold == sorted(items_sold, reverse=True)


def test_rerun_overwrites_exports_and_chart_data(spark, tiny_dir, tmp_path):
    for stale_dir in (
        "exports/dim_customer",
        "exports/fact_order_lines",
        "charts/hours",
    ):
        (tmp_path / stale_dir).mkdir(parents=True)
        (tmp_path / stale_dir / "earlier.csv").write_text("left,over\n1,2\n")

    manifest = queries.export_bi_files(
        spark, tiny_dir, str(tmp_path / "exports")
    ).collect()
    queries.export_fact_csv(spark, tiny_dir, str(tmp_path / "exports"))
    queries.build_chart_data(spark, tiny_dir, str(tmp_path / "charts"))

    for name, row_count, header in manifest:
        columns, records = read_csv_table(tmp_path / "exports" / name)
        assert (",".join(columns), len(records)) == (header, row_count)
    assert len(read_csv_table(tmp_path / "exports" / "fact_order_lines")[1]) == 6
    assert list_table_names(tmp_path / "charts") == set(CHARTS)
    assert [
        record[1] for record in read_csv_table(tmp_path / "charts" / "hours")[1]
    ] == ["9", "14", "23"]


def test_report_writes_every_section_despite_failed_checks(spark, messy_dir, tmp_path):
    assert (
        queries.analysis_report(spark, messy_dir, str(tmp_path)).first().checks_passed
        < 9
    )
    assert list_table_names(tmp_path) == {"data_summary", *SECTIONS}
    for name in (name for name, parameters in SECTIONS.items() if not parameters):
        assert_same_table(
            spark.read.parquet(str(tmp_path / f"{name}.parquet")),
            run_reference_query(name, messy_dir),
        )
    assert (
        spark.read.parquet(str(tmp_path / "assortment_cross_selling.parquet")).count()
        == 10
    )


def test_customer_merge_matches_full_refresh_when_baskets_span_files(
    spark, messy_dir, tmp_path
):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    shop = make_messy_shop()
    for part in range(2):
        lines = {dataset: shop[dataset][part::2] for dataset in LINE_DATASETS.values()}
        write_shop(data_dir, lines if part else shop | lines, part=part)
        merged_df = queries.merge_train_into_customers(
            spark, str(data_dir), str(out_dir)
        )
    assert_same_table(
        merged_df, run_reference_query("merge_train_into_customers", messy_dir)
    )
    assert list_table_names(out_dir / "customers" / "snapshots") == {"batch=0"}

    mtimes_before = get_file_mtimes(out_dir)
    queries.merge_train_into_customers(spark, str(data_dir), str(out_dir))
    assert get_file_mtimes(out_dir) == mtimes_before


def test_customers_are_rebuilt_only_when_changes_affect_merged_lines(spark, tmp_path):
    new_customer = {
        ORDERS: [(4, 3, "train", 1, 0, 9, None)],
        TRAIN_LINES: [(4, 10, 1, 0), (5, 11, 1, 0)],
    }
    late_order = {ORDERS: [(5, 2, "train", 2, 0, 9, 3.0)]}
    rewritten = {TRAIN_LINES: [(4, 12, 1, 1)]}
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    for batch, part, num_snapshots in [
        (TINY_SHOP, 0, 1),
        (new_customer, 1, 1),
        (late_order, 2, 2),
        (rewritten, 1, 3),
    ]:
        merged_df = queries.merge_train_into_customers(
            spark, write_shop(data_dir, batch, part=part), str(out_dir)
        )
        assert_same_table(
            merged_df, run_reference_query("merge_train_into_customers", data_dir)
        )
        assert (
            len(list_table_names(out_dir / "customers" / "snapshots")) == num_snapshots
        )


def test_catalog_merge_handles_late_and_out_of_order_files_idempotently(
    spark, messy_dir, tmp_path
):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"

    def assign_batch(line: tuple) -> int:
        """Assign batches so an older folder arrives after newer ones and each folder's second file arrives last."""
        return 2 if line[0].endswith("-1.csv") else 1 if line[2] == CLEAN else 0

    for part in range(3):
        write_shop(
            data_dir,
            {},
            [line for line in make_messy_landing() if assign_batch(line) == part],
            part,
        )
        merged_df = queries.merge_catalog_exports(spark, str(data_dir), str(out_dir))
        assert_same_table(
            merged_df, run_reference_query("merge_catalog_exports", data_dir)
        )
    mtimes_before = get_file_mtimes(out_dir)
    rerun_df = queries.merge_catalog_exports(spark, str(data_dir), str(out_dir))
    assert_same_table(rerun_df, run_reference_query("merge_catalog_exports", messy_dir))
    assert get_file_mtimes(out_dir) == mtimes_before
