"""Load landed lines into staging tables, processing any number of export folders in one pass."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cartloom.functions.labels import first_match
from cartloom.operators.joins import union_by_name
from cartloom.operators.sizes import broadcast_if_small
from cartloom.session import run_concurrently
from cartloom.sources.landing import land_csv_folders
from cartloom.sources.records import (
    STRICT,
    TOLERANT,
    ValidationRules,
    is_record,
    parse_valid_records,
)
from cartloom.sources.schemas import DATASETS, Dataset
from cartloom.sources.staging import BY_FOLDER, Staging
from cartloom.storage.scratch import new_scratch_path
from cartloom.storage.tables import write_table

_KEYS = ["folder", "dataset"]


class LoadError(Exception):
    """Raised when a dataset in an export is missing or contains a malformed record."""


@dataclass(frozen=True)
class Load:
    """Result of a load: staging tables partitioned by folder, and a report with one row per folder and dataset."""

    staging: Staging
    report: DataFrame


def load_strict(lines: DataFrame, out_dir: str) -> Load:
    """Load each dataset in each folder only if all of its records are valid.

    Records are validated before anything is written, so a failed dataset is never partially loaded. The report
    gives the file and line number of its first malformed record.
    """
    malformed_line_no = F.when(
        is_record() & ~STRICT.accepts(DATASETS), F.col("line_no")
    )
    error_location = F.when(
        F.col("bad_line_no").isNotNull(), F.struct("bad_file", "bad_line_no")
    )
    dataset_stats = (
        lines.groupBy(*_KEYS, F.col("file_path").alias("bad_file"))
        .agg(F.min(malformed_line_no).alias("bad_line_no"))
        .groupBy(*_KEYS)
        .agg(F.count("*").alias("files"), F.min(error_location).alias("first_bad"))
    )
    status = first_match(
        [
            (F.col("files").isNull(), "missing"),
            (F.col("first_bad").isNotNull(), "failed"),
        ],
        "loaded",
    )
    load_status = _fill_missing_datasets(dataset_stats).select(
        *_KEYS, status.alias("status"), "first_bad.*"
    )
    load_status = write_table(load_status, out_dir, "load_status")

    def get_validated_lines(dataset: Dataset) -> DataFrame:
        valid_folders = load_status.where(
            (F.col("dataset") == dataset.name) & (F.col("status") == "loaded")
        )
        return lines.join(
            broadcast_if_small(valid_folders.select("folder"), load_status),
            "folder",
            "left_semi",
        )

    staging = _write_staging(lines, get_validated_lines, STRICT, out_dir)
    report = load_status.join(_count_staged_rows(staging), _KEYS, "left").fillna(
        0, ["rows_loaded", "null_fields"]
    )
    columns = [
        *_KEYS,
        "status",
        "rows_loaded",
        "null_fields",
        "bad_file",
        "bad_line_no",
    ]
    return Load(staging, report.select(*columns))


def load_tolerant(lines: DataFrame, out_dir: str) -> Load:
    """Load records whose required fields are all present and within bounds, and count the rejected records."""
    staging = _write_staging(lines, lambda _: lines, TOLERANT, out_dir)
    dataset_stats = lines.groupBy(*_KEYS).agg(
        F.count_distinct("file_path").alias("files"),
        F.count_if(is_record()).alias("records"),
    )
    report = (
        _fill_missing_datasets(dataset_stats)
        .join(_count_staged_rows(staging).drop("null_fields"), _KEYS, "left")
        .fillna(0)
        .withColumn("rows_rejected", F.col("records") - F.col("rows_loaded"))
    )
    return Load(staging, report)


def stage_folder(spark: SparkSession, input_dir: str, strict: bool = True) -> Staging:
    """Load the CSV files in one export folder into scratch tables.

    In strict mode, raise :class:`LoadError` if any dataset is missing or malformed.
    """
    lines = land_csv_folders(spark, [input_dir])
    out_dir = new_scratch_path(spark, "staging")
    result = (load_strict if strict else load_tolerant)(lines, out_dir)
    if strict and (failures := result.report.where("status != 'loaded'").collect()):
        raise LoadError("; ".join(sorted(map(describe_fault, failures))))
    return Staging(lambda dataset: result.staging[dataset].drop("folder"))


def describe_fault(outcome: Row) -> str:
    """Format an error message for a missing or failed dataset from its row in a strict load report."""
    if outcome.status == "missing":
        return f"{outcome.folder}: missing input, no {outcome.dataset} file"
    return f"{outcome.folder}: malformed record in {outcome.bad_file}, line {outcome.bad_line_no}"


def parse_tolerant(lines: DataFrame) -> Staging:
    """Parse lines with the tolerant rules without writing staging tables, for queries that read the data only once."""
    return Staging(
        lambda dataset: parse_valid_records(lines, [dataset], TOLERANT, keep=BY_FOLDER),
        BY_FOLDER,
    )


def _write_staging(
    lines: DataFrame,
    get_lines: Callable[[Dataset], DataFrame],
    rules: ValidationRules,
    out_dir: str,
) -> Staging:
    def write_dataset(dataset: Dataset) -> DataFrame:
        records = parse_valid_records(
            get_lines(dataset), [dataset], rules, keep=BY_FOLDER
        )
        return write_table(records, out_dir, dataset.table, partition_by=BY_FOLDER)

    return Staging.of(
        run_concurrently(lines.sparkSession, write_dataset, DATASETS), BY_FOLDER
    )


def _count_staged_rows(staging: Staging) -> DataFrame:
    row_null_counts = union_by_name(
        staging[dataset].select(
            "folder",
            F.lit(dataset.name).alias("dataset"),
            sum(F.isnull(column).cast("int") for column in dataset.columns).alias(
                "nulls"
            ),
        )
        for dataset in DATASETS
    )
    return row_null_counts.groupBy(*_KEYS).agg(
        F.count("*").alias("rows_loaded"), F.sum("nulls").alias("null_fields")
    )


def _fill_missing_datasets(dataset_stats: DataFrame) -> DataFrame:
    """Ensure every folder has a row for each of the six datasets, with null statistics for missing datasets."""
    stats_struct = F.struct(
        *(column for column in dataset_stats.columns if column not in _KEYS)
    )
    return (
        dataset_stats.groupBy("folder")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("dataset", stats_struct))).alias(
                "seen"
            )
        )
        .withColumn("dataset", F.explode(F.lit([dataset.name for dataset in DATASETS])))
        .select(*_KEYS, F.try_element_at("seen", "dataset").alias("figures"))
        .select(*_KEYS, "figures.*")
    )
