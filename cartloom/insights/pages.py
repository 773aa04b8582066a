"""Dashboard visuals derived from the fact table, recomputed for a given slicer selection."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartloom.functions.ratios import ratio
from cartloom.insights.dashboard import Filters, filter_fact, repurchase_rate
from cartloom.model.star import Model
from cartloom.model.totals import line_totals, rollup_totals
from cartloom.operators.joins import union_by_name
from cartloom.operators.pairs import count_pairs
from cartloom.operators.ranking import descending_then, top_n
from cartloom.reports.products import PRODUCT_NAME_COLUMNS
from cartloom.session import run_concurrently
from cartloom.storage.scratch import materialize, scratch_scope
from cartloom.storage.tables import write_table

LABEL_COLUMNS = ("label_1", "label_2", "label_3")


def build_visuals(model: Model, filters: Filters = Filters()) -> dict[str, DataFrame]:
    """Build one DataFrame per visual, with up to three label columns followed by a value column.

    All visuals derive from a single aggregation of the filtered fact table, by order and by product and day.
    """
    department_sets = model.department_sets
    order_cols = ["order_id", "user_id", "order_hour_of_day"]
    product_cols = list(PRODUCT_NAME_COLUMNS)
    filtered_fact = filter_fact(model, filters).select("*", *department_sets.encode())
    grouped = filtered_fact.groupingSets(
        [[*order_cols, "day_name"], [*product_cols, "day_name"]],
        *order_cols,
        *product_cols,
        "day_name"
    )
    summary = materialize(
        grouped.agg(*line_totals(), *department_sets.collect()), "sliced"
    )
    baskets = summary.where("order_id IS NOT NULL")
    sales = summary.where("order_id IS NULL")
    order_count = F.count_distinct("order_id").alias("nb_commandes")
    item_count = F.sum("items").alias("nb_articles")
    reorder_rate = repurchase_rate().alias("taux_reachat")

    def compute_reorder_rates(*group_cols: str) -> DataFrame:
        return (
            sales.groupBy(*group_cols)
            .agg(*rollup_totals())
            .select(*group_cols, reorder_rate)
        )

    cards = (
        baskets.agg(
            order_count,
            F.count_distinct("user_id").alias("nb_clients_actifs"),
            *rollup_totals()
        )
        .where("nb_commandes > 0")
        .select(
            "nb_commandes",
            "nb_clients_actifs",
            ratio("items", "nb_commandes").alias("taille_panier"),
            reorder_rate,
        )
    )
    set_counts = (
        department_sets.merge(baskets, ["order_id"])
        .groupBy(*department_sets.columns)
        .agg(F.count("*").alias("baskets"))
    )
    pair_counts = count_pairs(
        set_counts.withColumn("members", department_sets.members())
    ).where("item_a < item_b")
    return {
        "cards": cards.unpivot([], None, "measure", "value"),
        "hours": baskets.groupBy("order_hour_of_day").agg(order_count),
        "days": baskets.groupBy("day_name").agg(order_count),
        "volume": sales.groupBy("department").agg(item_count),
        "top_products": top_n(
            sales.groupBy(*product_cols).agg(item_count),
            20,
            descending_then("nb_articles", *product_cols),
        ),
        "reorder": compute_reorder_rates("department"),
        "reorder_by_day": compute_reorder_rates("department", "day_name"),
        "co_purchase": pair_counts.toDF("dept_a", "dept_b", "co_orders"),
    }


@scratch_scope()
def write_visuals(model: Model, filters: Filters, out_dir: str) -> dict[str, DataFrame]:
    """Overwrite one table per visual and return the tables read back from storage."""
    visuals = build_visuals(model, filters)
    return run_concurrently(
        model.spark,
        lambda visual: write_table(visuals[visual], out_dir, visual),
        visuals,
    )


def union_visuals(visuals: Mapping[str, DataFrame]) -> DataFrame:
    """Union all visuals in long format: ``visual``, three string label columns and ``value``."""

    def to_long_format(visual: str, df: DataFrame) -> DataFrame:
        *label_cols, value_col = map(F.col, df.columns)
        padded_labels = (
            label.cast("string").alias(name)
            for name, label in zip(
                LABEL_COLUMNS, [*label_cols, F.lit(None), F.lit(None)]
            )
        )
        return df.select(
            F.lit(visual).alias("visual"),
            *padded_labels,
            value_col.cast("double").alias("value")
        )

    return union_by_name(to_long_format(visual, df) for visual, df in visuals.items())
