"""Ingestion entry points. Functions that write default to a new shared scratch directory if ``out_dir`` is unset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.functions.labels import first_match
from cartloom.operators.joins import union_by_name
from cartloom.sources.landing import (
    CATALOG_LANDING_TABLE,
    ORDER_LANDING_TABLE,
    read_landing,
)
from cartloom.sources.loading import load_strict, load_tolerant
from cartloom.sources.records import TOLERANT, get_rejected_records, parse_valid_records
from cartloom.sources.schemas import CATALOG_DATASETS, DATASETS, LINE_DATASETS, ORDERS
from cartloom.storage.scratch import new_scratch_path
from cartloom.storage.tables import write_table

_LINEAGE_COLUMNS = ("file_path", "line_no", "folder")


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid records of all landed order files into typed columns, with lineage columns."""
    return parse_valid_records(
        read_landing(spark, data_dir, ORDER_LANDING_TABLE),
        [ORDERS],
        TOLERANT,
        _LINEAGE_COLUMNS,
    )


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid records of all landed order line files, tagged 'prior' or 'train' by source dataset."""
    landing_df = read_landing(spark, data_dir, ORDER_LANDING_TABLE)
    valid_df = parse_valid_records(
        landing_df,
        list(LINE_DATASETS.values()),
        TOLERANT,
        [*_LINEAGE_COLUMNS, "dataset"],
    )
    eval_set = first_match(
        (F.col("dataset") == dataset.name, tag)
        for tag, dataset in LINE_DATASETS.items()
    )
    return valid_df.withColumn("eval_set", eval_set).drop("dataset")


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of valid product, aisle and department records, preserving their names verbatim."""
    landing_df = read_landing(spark, data_dir, CATALOG_LANDING_TABLE)
    entity_dfs = (
        parse_valid_records(
            landing_df, [dataset], TOLERANT, [*_LINEAGE_COLUMNS, "dataset"]
        ).withColumnsRenamed(
            {dataset.columns[0]: "entity_id", dataset.columns[1]: "name"}
        )
        for dataset in CATALOG_DATASETS
    )
    return union_by_name(entity_dfs, fill_missing=True)


def load_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write records rejected by the tolerant load to a quarantine table, with the raw line and rejection reason."""
    rejected_df = get_rejected_records(read_landing(spark, data_dir), DATASETS)
    return write_table(
        rejected_df, out_dir or new_scratch_path(spark, "rejects"), "quarantine"
    )


def load_staging_strict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage every dataset that has no malformed records, and report which were loaded, failed or missing."""
    return load_strict(
        read_landing(spark, data_dir), out_dir or new_scratch_path(spark, "staging")
    ).report


def load_staging_tolerant(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stage every valid record, and report loaded and rejected counts per dataset."""
    return load_tolerant(
        read_landing(spark, data_dir), out_dir or new_scratch_path(spark, "staging")
    ).report
