"""Entry points that check the staging tables in ``data_dir`` and the model built from them."""

from pyspark.sql import DataFrame, SparkSession

from cartloom.model.star import Model
from cartloom.quality import acceptance, audits, checks, deliveries
from cartloom.sources.landing import read_landing
from cartloom.sources.loading import parse_tolerant


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of the nine quality checks and whether reports may be published."""
    return checks.gate_report(Model.read(spark, data_dir))


def quality_violation_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order and product keys that fail each check."""
    return checks.violation_keys(Model.read(spark, data_dir))


def model_acceptance_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test twelve invariants of the model and its reports, including the absence of PII columns."""
    return acceptance.acceptance_tests(Model.read(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders, users, products, order lines, departments and aisles."""
    return audits.dataset_summary(Model.read(spark, data_dir))


def staging_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate NOT NULL or maximum length constraints, per staging column."""
    return audits.constraint_report(Model.read(spark, data_dir))


def fact_grain_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate fact rows per order, product and line table, and show their cause."""
    return audits.grain_duplicates(Model.read(spark, data_dir))


def lost_lines_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged lines that the fact table keeps, duplicates or drops, by reason."""
    return audits.lost_lines(Model.read(spark, data_dir))


def order_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose order numbers or day gaps are inconsistent."""
    return audits.order_sequence(Model.read(spark, data_dir))


def reorder_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the reorder flag agrees with purchase histories, per department."""
    return audits.reorder_flags(Model.read(spark, data_dir))


def resent_files_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that duplicate an earlier file under a new name and would be loaded twice."""
    return deliveries.find_duplicate_files(read_landing(spark, data_dir))


def export_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each department's items, share and reorder rate between consecutive exports."""
    lines = read_landing(spark, data_dir)
    return deliveries.compute_department_drift(
        Model(parse_tolerant(lines)).keep("products"), lines.select("folder")
    )
