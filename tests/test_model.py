import pytest

from cartloom import Model
from cartloom.functions import sets
from cartloom.model import queries, star
from cartloom.model.clustering import write_clustered_fact
from cartloom.plans.analyses import run_analysis
from cartloom.session import run_concurrently
from tests.support.comparing import assert_same_table, run_reference_query


def assert_matches_reference(model: Model, names: list[str], data_dir: str) -> None:
    for name, result in run_concurrently(
        model.spark, lambda name: run_analysis(model, name).toArrow(), names
    ).items():
        assert_same_table(result, run_reference_query(name, data_dir))


def test_fallback_plans_for_large_inputs_match_reference(
    shuffling_spark, messy_dir, monkeypatch
):
    monkeypatch.setattr(star, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(sets, "MAX_BIT_MEMBERS", 3)
    names = [
        "dim_customer",
        "kpi_by_department",
        "kpi_by_aisle",
        "kpi_top_products",
        "aisle_affinity",
    ]
    assert_matches_reference(
        Model.read(shuffling_spark, messy_dir), [*names, "bi_measures_cube"], messy_dir
    )


@pytest.mark.parametrize("weekday", ["= 3", "IS NULL"])
def test_clustered_fact_supports_partition_pruning(spark, clustered, capsys, weekday):
    partition_df = clustered.where(f"department_id = 15 AND order_dow {weekday}")
    partition_df.explain("formatted")
    assert (
        "order_dow"
        in capsys.readouterr().out.split("PartitionFilters")[1].splitlines()[0]
    )
    assert (
        partition_df.selectExpr("input_file_name()").distinct().count()
        == 1
        < len(clustered.inputFiles())
    )


def test_clustered_fact_matches_reference(clustered, messy_dir):
    assert_same_table(clustered, run_reference_query("fact_order_lines", messy_dir))


@pytest.fixture(scope="module")
def clustered(spark, tiny_dir, messy_dir, tmp_path_factory):
    """Return the messy dataset's clustered fact table, written by overwriting an existing table."""
    out_dir = str(tmp_path_factory.mktemp("clustered"))
    write_clustered_fact(Model.read(spark, tiny_dir), out_dir)
    return write_clustered_fact(Model.read(spark, messy_dir), out_dir)
