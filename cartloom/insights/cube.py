"""Dashboard KPIs for every slice of department, day and time slot, with exact distinct counts.

A plain cube with three distinct counts would expand each order line into 32 rows. Instead, each order, customer
and product gets a bitmask of the 28 (day, slot) cells in which it occurs, and is counted once in every slice
whose cells overlap that mask.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartloom.functions.labels import DAY_NAMES, TIME_SLOTS, day_name, time_slot
from cartloom.functions.ratios import ratio, sum_or_zero
from cartloom.insights.dashboard import repurchase_rate
from cartloom.model.star import Model, in_bounded_tasks
from cartloom.model.totals import LINE_TOTALS, line_totals, rollup_totals
from cartloom.operators.joins import union_by_name

_CELLS = list(product(DAY_NAMES, TIME_SLOTS))
_CHOICES = list(product([None, *DAY_NAMES], [None, *TIME_SLOTS]))
_DISTINCT_COUNTS = ("nb_commandes", "nb_clients_actifs", "nb_produits_actifs")


@in_bounded_tasks
def measures_cube(model: Model) -> DataFrame:
    """Compute measures for each slice with sales. A null department, day or time slot marks a rollup."""
    days, slots = (F.lit(list(labels)) for labels in zip(*_CHOICES, strict=True))
    masks = F.lit([_cell_bitmask(day, slot) for day, slot in _CHOICES])
    return (
        union_by_name(
            [*_aggregate_order_metrics(model), _aggregate_product_metrics(model)],
            fill_missing=True,
        )
        .select("*", F.posexplode(masks).alias("choice", "mask"))
        .where("cells & mask != 0")
        .groupBy("department", "choice")
        .agg(
            *(sum_or_zero(metric).alias(metric) for metric in _DISTINCT_COUNTS),
            *rollup_totals(),
        )
        .select(
            "department",
            F.get(days, "choice").alias("day_name"),
            F.get(slots, "choice").alias("time_slot"),
            *_DISTINCT_COUNTS,
            F.col("items").alias("nb_articles"),
            ratio("items", "nb_commandes").alias("taille_panier"),
            repurchase_rate().alias("taux_reachat"),
        )
    )


def _aggregate_order_metrics(model: Model) -> list[DataFrame]:
    """Count orders and customers by ``department`` and ``cells`` bitmask."""
    encoding = model.department_sets
    baskets = model.basket_sets(encoding)
    merged_mask = F.bit_or("cells").alias("cells")
    order_cells = (
        model.staging.orders.withColumn("cells", _cell())
        .groupBy("order_id")
        .agg(merged_mask)
    )
    order_depts = encoding.explode(baskets.join(order_cells, "order_id"), and_null=True)
    user_orders = (
        model.orders.join(baskets)
        .where("user_id IS NOT NULL")
        .withColumn("cells", _cell())
    )
    user_depts = encoding.explode(user_orders, and_null=True)
    return [
        order_depts.groupBy("department", "cells").agg(
            F.count("*").alias("nb_commandes")
        ),
        user_depts.groupBy("user_id", "department")
        .agg(merged_mask, F.lit(1).alias("nb_clients_actifs"))
        .drop("user_id"),
    ]


def _aggregate_product_metrics(model: Model) -> DataFrame:
    """Aggregate line totals per ``department`` and cell, and build the cell bitmask of each sold product."""
    is_cell_total = F.col("product_id").isNull()
    return (
        model.fact.withColumn("cell", _cell())
        .groupingSets(
            [["department", "product_id"], ["department", "cell"]],
            "department",
            "product_id",
            "cell",
        )
        .agg(F.bit_or("cell").alias("cells"), *line_totals())
        .select(
            F.explode(F.array("department", F.lit(None))).alias("department"),
            "cells",
            F.when(~is_cell_total, 1).alias("nb_produits_actifs"),
            *(
                F.when(is_cell_total, F.col(metric)).alias(metric)
                for metric in LINE_TOTALS
            ),
        )
    )


def _cell() -> Column:
    """Return the single-bit mask for an order's (day, slot) cell."""
    day_index = day_name(range(len(DAY_NAMES)))
    slot_index = time_slot(range(len(TIME_SLOTS)))
    return F.call_function(
        "shiftleft", F.lit(1), day_index * len(TIME_SLOTS) + slot_index
    )


def _cell_bitmask(day: str | None, slot: str | None) -> int:
    return sum(
        1 << bit
        for bit, cell in enumerate(_CELLS)
        if day in (None, cell[0]) and slot in (None, cell[1])
    )
