"""Build pipeline: strict load, star schema and quality gate, then chart data and exports if the gate passes.

Export folders are built independently but share the same Spark jobs, with ``folder`` in every key.
Only a few status rows per folder are collected to the driver, to decide which folders proceed.
Each run overwrites the ``staging``, ``model``, ``charts`` and ``exports`` tables in its output folder, so no
stale exports or charts remain from earlier runs.
"""

import logging
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from cartloom.model.star import Model, StoredModel
from cartloom.operators.counting import row_counts
from cartloom.plans.exports import EXPORTS, write_chart_data, write_exports
from cartloom.quality.checks import violation_counts
from cartloom.reports.charts import CHARTS
from cartloom.session import run_concurrently
from cartloom.sources.landing import land_csv_folders
from cartloom.sources.loading import describe_fault, load_strict
from cartloom.sources.staging import BY_FOLDER
from cartloom.storage import files
from cartloom.storage.scratch import scratch_scope
from cartloom.storage.tables import add_csv_headers, truncate_csv, create_local_relation

log = logging.getLogger(__name__)

OUTCOME_DDL = (
    "folder string, status string, exit_code int, failed_checks int,"
    " fact_rows bigint, customer_rows bigint, rows_exported bigint"
)


class BuildOutcome(NamedTuple):
    folder: str
    status: str
    exit_code: int = 1
    failed_checks: int | None = None
    fact_rows: int | None = None
    customer_rows: int | None = None
    rows_exported: int = 0


def build(
    spark: SparkSession, input_dir: str, out_dir: str, no_export: bool = False
) -> int:
    """Build from the CSV files of one export folder and return the exit code: 0 on success, 1 on failure."""
    try:
        lines = land_csv_folders(spark, [input_dir])
    except FileNotFoundError as exc:
        log.error("%s", exc)
        if _was_published(spark, out_dir, files.base_name(input_dir)):
            _truncate_published_tables(spark, files.join(out_dir, "exports"), EXPORTS)
            _truncate_published_tables(spark, files.join(out_dir, "charts"), CHARTS)
        return 1
    return max(
        (
            outcome.exit_code
            for outcome in build_folders(lines, out_dir, no_export).collect()
        ),
        default=1,
    )


@scratch_scope()
def build_folders(lines: DataFrame, out_dir: str, no_export: bool = False) -> DataFrame:
    """Build every export folder in the landed ``lines`` and return one :class:`BuildOutcome` row per folder."""
    load_result = load_strict(lines, files.join(out_dir, "staging"))
    load_errors = _collect_load_errors(load_result.report)
    loaded_folders = [folder for folder, error in load_errors.items() if error is None]

    model = Model(load_result.staging.only_folders(loaded_folders)).store(
        files.join(out_dir, "model")
    )
    failed_checks = _count_failed_checks(model)
    table_counts = _sizes(model.tables)
    passed_folders = [folder for folder in loaded_folders if not failed_checks[folder]]
    export_counts = _publish(
        model.only_folders(passed_folders), passed_folders, out_dir, no_export
    )

    def get_outcome(folder: str) -> BuildOutcome:
        if load_errors[folder]:
            return BuildOutcome(folder, load_errors[folder])
        status, exit_code = (
            ("gate_failed", 1) if failed_checks[folder] else ("built", 0)
        )
        counts = (
            table_counts[folder, "fact_order_lines"],
            table_counts[folder, "dim_customer"],
            export_counts[folder],
        )
        return BuildOutcome(folder, status, exit_code, failed_checks[folder], *counts)

    return create_local_relation(
        model.spark,
        [get_outcome(folder) for folder in sorted(load_errors)],
        OUTCOME_DDL,
    )


def _collect_load_errors(report: DataFrame) -> dict[str, str | None]:
    """Log every load error and map each folder to its failure status, or None if it loaded successfully."""
    statuses_by_folder = defaultdict(set)
    for row in report.select(
        "folder", "dataset", "status", "bad_file", "bad_line_no"
    ).collect():
        statuses_by_folder[row.folder].add(row.status)
        if row.status != "loaded":
            log.error("%s", describe_fault(row))
    return {
        folder: (
            "missing_input"
            if "missing" in statuses
            else "load_failed" if "failed" in statuses else None
        )
        for folder, statuses in statuses_by_folder.items()
    }


def _count_failed_checks(model: StoredModel) -> Counter:
    failures = violation_counts(model).where("violations > 0").collect()
    for row in sorted(failures):
        log.error("%s: check %s failed with %d violations", *row)
    return Counter(row.folder for row in failures)


def _sizes(tables: Mapping[str, DataFrame]) -> Counter:
    """Return row counts keyed by folder and table name."""
    return Counter(
        {
            (row.folder, row.table_name): row.row_count
            for row in row_counts(tables, BY_FOLDER).collect()
        }
    )


def _publish(
    model: StoredModel, folders: list[str], out_dir: str, no_export: bool
) -> Counter:
    """Write exports and chart data for ``folders`` only, and return the exported row count per folder."""
    charts_dir = files.join(out_dir, "charts")
    exports_dir = files.join(out_dir, "exports")
    if no_export or not folders:
        _truncate_published_tables(model.spark, exports_dir, EXPORTS)
    if not folders:
        _truncate_published_tables(model.spark, charts_dir, CHARTS)
        return Counter()
    exports = {} if no_export else write_exports(model, exports_dir)
    write_chart_data(model, charts_dir, reports=exports)
    export_counts = _sizes(exports) if exports else Counter()
    for name, export in exports.items():
        if empty_folders := [
            (folder,) for folder in folders if not export_counts[folder, name]
        ]:
            partitions = create_local_relation(
                model.spark, empty_folders, "folder string"
            )
            add_csv_headers(
                partitions, files.join(exports_dir, name), export.drop("folder").columns
            )
    return Counter(
        {
            folder: sum(export_counts[folder, name] for name in exports)
            for folder in folders
        }
    )


def _was_published(spark: SparkSession, out_dir: str, folder: str) -> bool:
    partitions = files.find(spark, out_dir, "{charts,exports}/*/folder=*")
    return f"folder={folder}" in {
        unquote(files.base_name(partition)) for partition in partitions
    }


def _truncate_published_tables(
    spark: SparkSession, base_dir: str, table_names: Collection[str]
) -> None:
    """Truncate any of the given CSV tables that an earlier run published."""
    published_tables = [
        name for name in table_names if files.find(spark, base_dir, f"{name}/folder=*")
    ]
    run_concurrently(
        spark,
        lambda name: truncate_csv(spark, files.join(base_dir, name)),
        published_tables,
    )
