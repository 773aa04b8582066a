"""Registry of all model analyses, keyed by the name that users, exports and reports refer to."""

from collections.abc import Callable
from functools import partial
from operator import attrgetter

from pyspark.sql import DataFrame

from cartloom.insights import (
    affinity,
    campaigns,
    cube,
    cycles,
    dashboard,
    demand,
    estimates,
    loyalty,
    substitutes,
)
from cartloom.learning import clusters
from cartloom.model.star import TABLES, Model
from cartloom.quality import acceptance, audits, checks
from cartloom.reports import (
    assortment,
    charts,
    cross_selling,
    kpis,
    reorder,
    retention,
    segments,
)

Analysis = Callable[..., DataFrame]

# These analyses support multiple export folders in a single run.
BASE_ANALYSES: dict[str, Analysis] = {
    **{table: attrgetter(attribute) for table, attribute in TABLES.items()},
    "quality_gate": checks.gate_report,
    "quality_violation_keys": checks.violation_keys,
    "kpi_global": kpis.overview,
    "kpi_by_department": kpis.by_department,
    "kpi_by_aisle": kpis.by_aisle,
    "kpi_top_products": kpis.top_products,
    "kpi_by_dow": kpis.by_weekday,
    "kpi_by_hour": kpis.by_hour,
    "kpi_basket_distribution": kpis.basket_distribution,
    "reorder_by_department": reorder.by_department,
    "reorder_top_products": reorder.top_products,
    "reorder_must_have_products": reorder.must_have_products,
    "reorder_new_vs_loyal_customers": reorder.new_vs_loyal_customers,
    "reorder_interval_distribution": reorder.interval_distribution,
    "assortment_product_performance": assortment.product_performance,
    "assortment_long_tail": assortment.long_tail,
    "assortment_pareto_curve": assortment.pareto_curve,
    "assortment_by_department_depth": assortment.department_depth,
    "assortment_cross_selling": cross_selling.top_pairs,
    "cross_selling_pair_share": cross_selling.pair_shares,
    "customer_segments": segments.customer_segments,
    "customer_segment_summary": segments.segment_summary,
    "customer_rollup": segments.customer_rollup,
    "customer_cohort_retention": retention.curve,
    "retention_by_cohort": retention.curve_by_cohort,
    "chart_department_loyalty": charts.department_loyalty,
}

ANALYSES: dict[str, Analysis] = {
    **BASE_ANALYSES,
    **{
        check: partial(checks.violation_counts, names=[check])
        for check in checks.CHECK_NAMES
    },
    "dataset_summary": audits.dataset_summary,
    "staging_constraint_report": audits.constraint_report,
    "fact_grain_duplicates": audits.grain_duplicates,
    "lost_lines_audit": audits.lost_lines,
    "order_sequence_audit": audits.order_sequence,
    "reorder_flag_audit": audits.reorder_flags,
    "model_acceptance_tests": acceptance.acceptance_tests,
    "orders_per_hour": demand.orders_per_hour,
    "orders_per_weekday": demand.orders_per_weekday,
    "kpi_week_peaks": demand.week_peaks,
    "reorder_by_order_number": demand.by_order_number,
    "assortment_delisting_candidates": demand.delisting_candidates,
    "product_repurchase_cycle": cycles.repurchase_cycle,
    "reorder_by_cart_position": loyalty.by_cart_position,
    "product_trial_conversion": loyalty.trial_conversion,
    "first_basket_retention": loyalty.first_basket_retention,
    "segment_department_mix": campaigns.segment_department_mix,
    "segment_migration": campaigns.segment_migration,
    "reactivation_targets": campaigns.reactivation_targets,
    "bi_measures": dashboard.measures,
    "bi_measures_cube": cube.measures_cube,
    "bi_top_products_by_slot": dashboard.top_products_by_slot,
    "bi_department_day_matrix": dashboard.department_day_matrix,
    "bi_co_purchase_matrix": dashboard.co_purchase_matrix,
    "bi_customer_scatter": dashboard.customer_scatter,
    "aisle_affinity": affinity.aisle_affinity,
    "frequent_aisle_sets": affinity.frequent_aisle_sets,
    "aisle_association_rules": affinity.aisle_rules,
    "bought_together_products": affinity.bought_together,
    "approx_frequent_pairs": affinity.frequent_product_pairs,
    "product_substitutes": substitutes.product_substitutes,
    "product_bundles": affinity.product_bundles,
    "product_centrality": affinity.product_centrality,
    "approx_buyer_reach": estimates.buyer_reach,
    "approx_customer_quartiles": estimates.customer_quartiles,
    "approx_basket_quantiles": estimates.basket_quantiles,
    "cluster_customers": clusters.cluster_customers,
}


def run_analysis(model: Model, name: str, **parameters) -> DataFrame:
    """Run an analysis by name; ``parameters`` override its limits and thresholds."""
    if name not in ANALYSES:
        raise KeyError(
            f"Unknown analysis {name!r}. Choose from: {', '.join(sorted(ANALYSES))}"
        )
    if model.scope and name not in BASE_ANALYSES:
        raise ValueError(f"{name} works on one export folder at a time.")
    return ANALYSES[name](model, **parameters)
