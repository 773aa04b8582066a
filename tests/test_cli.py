from pathlib import Path

import pytest

from cartloom import registry
from cartloom.cli import main
from cartloom.sources.schemas import DATASETS, ORDERS, PRIOR_LINES
from tests.support.comparing import (
    assert_same_rows,
    assert_same_table,
    run_reference_query,
    run_sql,
)
from tests.support.shops import EMPTY_SHOP, TINY_SHOP, write_csv_folder, write_shop

pytestmark = pytest.mark.usefixtures("spark")

BAD_FLAG = TINY_SHOP | {PRIOR_LINES: [(1, 10, 1, 2)]}


def cartloom(*args) -> int:
    return main([str(arg) for arg in args])


def test_build_publishes_exports_and_removes_them_when_rerun_fails_quality_gate(
    tmp_path, caplog
):
    raw_dir = write_csv_folder(tmp_path / "week", TINY_SHOP)
    out_dir = tmp_path / "out"
    assert cartloom("build", "--raw-dir", raw_dir, "--out", out_dir) == 0
    assert len(list(out_dir.glob("exports/*/folder=week"))) == 13
    assert cartloom("check", "--data", out_dir / "staging") == 0

    write_csv_folder(tmp_path / "week", BAD_FLAG)
    assert cartloom("build", "--raw-dir", raw_dir, "--out", out_dir) == 1
    assert "week: check reordered_binary failed with 1 violations" in caplog.text
    assert not list(out_dir.glob("exports/*/folder=*")) and not list(
        out_dir.glob("charts/*/folder=*")
    )
    assert cartloom("check", "--data", out_dir / "staging") == 1


@pytest.mark.parametrize("delivered", [BAD_FLAG, {}], ids=["failed gate", "no files"])
def test_failed_rerun_with_no_export_flag_removes_stale_outputs(tmp_path, delivered):
    for table in ("exports/dim_time", "charts/hours"):
        (tmp_path / "out" / table / "folder=week").mkdir(parents=True)
        (tmp_path / "out" / table / "folder=week" / "earlier.csv").write_text(
            "left,over\n1,2\n"
        )
    raw_dir = write_csv_folder(tmp_path / "week", delivered)
    assert (
        cartloom(
            "build", "--raw-dir", raw_dir, "--out", tmp_path / "out", "--no-export"
        )
        == 1
    )
    assert not list((tmp_path / "out").rglob("*.csv"))


def test_build_without_exports_still_writes_chart_data(tmp_path):
    raw_dir = write_csv_folder(tmp_path / "week", TINY_SHOP)
    out_dir = tmp_path / "out"
    assert cartloom("build", "--raw-dir", raw_dir, "--out", out_dir, "--no-export") == 0
    assert (
        list(out_dir.glob("charts/retention/folder=week/*.csv"))
        and not (out_dir / "exports").exists()
    )


def test_build_logs_folder_with_missing_input(tmp_path, caplog):
    assert (
        cartloom("build", "--raw-dir", tmp_path / "absent", "--out", tmp_path / "out")
        == 1
    )
    assert "absent: missing input" in caplog.text
    raw_dir = write_csv_folder(
        tmp_path / "partial",
        {name: TINY_SHOP[name] for name in DATASETS if name != ORDERS},
    )
    assert cartloom("build", "--raw-dir", raw_dir, "--out", tmp_path / "out") == 1
    assert "partial: missing input, no orders file" in caplog.text


def test_streamed_tables_can_be_checked_and_analysed(tiny_dir, tmp_path):
    assert (
        cartloom(
            "land",
            "--raw-dir",
            write_csv_folder(tmp_path / "week", TINY_SHOP),
            "--out",
            tmp_path / "in",
        )
        == 0
    )
    streams = [
        ("stream_landed_to_reports", tmp_path / "in", None),
        ("stream_fact_append", tiny_dir, tiny_dir),
    ]
    for stream, data_dir, staging_dir in streams:
        assert (
            cartloom("run", stream, "--data", data_dir, "--out", tmp_path / stream) == 0
        )
        table_args = [
            "--model",
            tmp_path / stream,
            "--data",
            staging_dir or tmp_path / stream,
        ]
        assert cartloom("check", *table_args) == 0
        for name in ("kpi_global", "dim_customer"):
            assert cartloom("analyse", name, *table_args, "--out", tmp_path) == 0
            assert_same_table(
                run_sql(tmp_path, f"FROM {name}"), run_reference_query(name, tiny_dir)
            )


def test_dashboard_applies_filter_and_grouping_options(tiny_dir, tmp_path):
    command = ["dashboard", "--data", tiny_dir, "--out", tmp_path]
    assert (
        cartloom(*command, "--department", "produce", "dairy eggs", "--orders", 2, 9)
        == 0
    )
    assert_same_rows(
        run_sql(tmp_path, "FROM volume"), [("produce", 2), ("dairy eggs", 2)]
    )
    assert_same_rows(
        run_sql(tmp_path, "FROM co_purchase"), [("dairy eggs", "produce", 2)]
    )
    expected_cards = {
        "nb_commandes": 2.0,
        "nb_clients_actifs": 1.0,
        "taille_panier": 2.0,
        "taux_reachat": 0.25,
    }
    assert_same_rows(run_sql(tmp_path, "FROM cards"), expected_cards.items())

    assert (
        cartloom(*command, "--time-slot", "Matin", "Nuit", "--measures-by", "day_name")
        == 0
    )
    measures = run_sql(tmp_path, "SELECT day_name, nb_articles FROM bi_measures")
    assert_same_rows(measures, [("Dimanche", 2), ("Samedi", 1)])


def test_land_rerun_ingests_only_new_files(spark, tmp_path):
    for datasets in ({ORDERS: TINY_SHOP[ORDERS]}, TINY_SHOP):
        assert (
            cartloom(
                "land",
                "--raw-dir",
                write_csv_folder(tmp_path / "week", datasets),
                "--out",
                tmp_path,
            )
            == 0
        )
    assert registry.QUERIES["load_orders"](spark, str(tmp_path)).count() == 3
    assert registry.QUERIES["load_catalog"](spark, str(tmp_path)).count() == 9


def test_run_logs_missing_table(tmp_path, caplog):
    assert cartloom("run", "dim_time", "--data", tmp_path) == 1
    assert "stg_orders.parquet: missing input" in caplog.text


def test_list_prints_every_query_with_description(capsys):
    assert cartloom("list") == 0
    entries = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in entries] == list(registry.QUERIES)


def test_readme_lists_every_query():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in registry.QUERIES if f"* `{name}`" not in readme] == []
