"""Run all standard analyses and quality checks against a single stored model."""

from pyspark.sql import DataFrame, SparkSession

from cartloom.model.star import TABLES, Model, StoredModel
from cartloom.operators.counting import control_figures
from cartloom.plans.analyses import run_analysis
from cartloom.reports.products import compute_product_metrics
from cartloom.sources.schemas import DATASETS
from cartloom.storage import files
from cartloom.storage.intake import FileLedger, list_files
from cartloom.storage.scratch import scratch_scope
from cartloom.storage.tables import write_table

# Maps each analysis to the column that is summed for its control total.
STANDARD_ANALYSES = {
    "assortment_product_performance": "unique_buyers",
    "customer_segments": "total_orders",
    "customer_segment_summary": "nb_clients",
    "customer_cohort_retention": "nb_users",
    "kpi_global": "total_users",
    "kpi_by_department": "orders",
    "kpi_by_aisle": "orders",
    "kpi_top_products": "unique_buyers",
    "kpi_by_dow": "orders",
    "kpi_by_hour": "orders",
    "kpi_basket_distribution": "nb_orders",
    "reorder_by_department": "items",
    "reorder_top_products": "unique_buyers",
    "reorder_new_vs_loyal_customers": "nb_users",
    "reorder_interval_distribution": "nb_orders",
    "assortment_long_tail": "total_orders",
    "assortment_by_department_depth": "nb_products",
    "assortment_cross_selling": "co_orders",
    "quality_gate": "violations",
}
# These analyses reuse the same per-product order and buyer counts.
PRODUCT_ANALYSES = (
    "assortment_product_performance",
    "kpi_top_products",
    "reorder_top_products",
)


def store_model_if_changed(spark: SparkSession, data_dir: str, model_dir: str) -> None:
    """Build and store the model of ``data_dir``, unless both folders are unchanged since the last complete build."""
    input_files = list_files(spark, data_dir, [dataset.table for dataset in DATASETS])
    ledger = FileLedger(spark, files.join(model_dir, "built-from"))
    last_build_files = ledger.latest()
    if not last_build_files or last_build_files != input_files | list_files(
        spark, model_dir, list(TABLES)
    ):
        Model.read(spark, data_dir).store(model_dir)
        ledger.record(
            input_files | list_files(spark, model_dir, list(TABLES)),
            ledger.next_batch(),
        )


@scratch_scope()
def write_answers(spark: SparkSession, model_dir: str, out_dir: str) -> DataFrame:
    """Overwrite one table per analysis, reading only ``model_dir``, and return the written tables' control totals."""
    model = StoredModel.open(spark, model_dir).keep_summaries()
    product_metrics = compute_product_metrics(model)

    def write_analysis(name: str) -> DataFrame:
        analysis_kwargs = (
            {"figures": product_metrics} if name in PRODUCT_ANALYSES else {}
        )
        return write_table(run_analysis(model, name, **analysis_kwargs), out_dir, name)

    with model.bounded_tasks():
        return control_figures(spark, "analysis", STANDARD_ANALYSES, write_analysis)
