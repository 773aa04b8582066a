"""Entry points for the end-to-end jobs. Each writes to ``out_dir``, which defaults to a new shared scratch folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.model.star import Model
from cartloom.operators.joins import union_by_name
from cartloom.plans import answers, exports
from cartloom.plans.build import build_folders
from cartloom.plans.increments import DailyWarehouse
from cartloom.plans.merges import CustomerTable, ProductTable
from cartloom.plans.refresh import refresh_folders
from cartloom.plans.report import write_report
from cartloom.quality.checks import enforce_quality_gate
from cartloom.quality.quarantine import set_aside
from cartloom.sources.landing import CATALOG_LANDING_TABLE, read_landing
from cartloom.sources.staging import Staging
from cartloom.storage import files
from cartloom.storage.scratch import new_scratch_path, scratch_scope
from cartloom.storage.tables import create_local_relation


def build_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    no_export: bool = False,
) -> DataFrame:
    """Run the quality-gated build on every landed export folder, and return each folder's outcome."""
    return build_folders(
        read_landing(spark, data_dir),
        out_dir or new_scratch_path(spark, "build"),
        no_export,
    )


def warehouse_refresh_from_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Refresh the warehouse from every landed export folder, and report table sizes and violations."""
    return refresh_folders(
        read_landing(spark, data_dir),
        out_dir or new_scratch_path(spark, "warehouse"),
        database,
    )


@scratch_scope()
def export_bi_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export three dimensions and ten aggregates as CSV, and return the manifest."""
    exported_tables = exports.write_exports(
        Model.read(spark, data_dir), out_dir or new_scratch_path(spark, "exports")
    )
    return exports.build_manifest(exported_tables)


def export_fact_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the full fact table as CSV for drill-downs, and return per-product control totals of the written files."""
    model = Model.read(spark, data_dir)
    exported_fact = exports.write_fact_export(
        model, out_dir or new_scratch_path(spark, "exports")
    )
    return model.compute(
        exports.compute_product_control_totals(exported_fact), "export-figures"
    )


@scratch_scope()
def build_chart_data(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the data for the report charts, and return their main series."""
    chart_tables = exports.write_chart_data(
        Model.read(spark, data_dir), out_dir or new_scratch_path(spark, "charts")
    )
    return exports.combine_chart_series(chart_tables)


def analyse_stored_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the model once, write its 18 standard analyses and quality checks, and return their control totals.

    Later runs with the same output folder reuse the stored model, and rebuild it only if an input file has changed.
    """
    out_dir = out_dir or new_scratch_path(spark, "answers")
    answers.store_model_if_changed(spark, data_dir, files.join(out_dir, "model"))
    return answers.write_answers(
        spark, files.join(out_dir, "model"), files.join(out_dir, "answers")
    )


def warehouse_daily_increment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    until: date | None = None,
) -> DataFrame:
    """Load new files into the staging and fact tables, skip duplicate files, and return metrics per landing date."""
    warehouse = DailyWarehouse(
        spark, data_dir, out_dir or new_scratch_path(spark, "daily-warehouse")
    )
    warehouse.catch_up(until)
    return warehouse.days()


@scratch_scope()
def analysis_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each section of the business analysis report, and return its key metrics."""
    return write_report(
        Model.read(spark, data_dir), out_dir or new_scratch_path(spark, "report")
    )


def merge_train_into_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the customer table from the prior lines, upsert customers with train lines, and return the full table."""
    customers = CustomerTable(spark, out_dir or new_scratch_path(spark, "customers"))
    customers.catch_up(data_dir)
    return customers.read()


def merge_catalog_exports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert every landed catalog snapshot into the stored product table, and return that table."""
    products = ProductTable(spark, out_dir or new_scratch_path(spark, "catalog"))
    products.merge(read_landing(spark, data_dir, CATALOG_LANDING_TABLE))
    return products.read()
