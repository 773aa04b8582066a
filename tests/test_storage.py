import csv
from pathlib import Path
from types import SimpleNamespace

import pytest

from cartloom.session import run_concurrently
from cartloom.storage.batches import AppendTable, UpsertTable
from cartloom.storage.scratch import materialize, scratch_scope, get_scratch_root
from cartloom.storage.tables import create_local_relation, write_csv
from tests.support.comparing import assert_same_rows
from tests.support.shops import EDGE_CASE_NAMES

DDL = "key int, value bigint"


def test_edge_case_strings_round_trip_through_spark_and_python_csv_readers(
    spark, tmp_path
):
    rows = [(name, index, name) for index, name in enumerate(EDGE_CASE_NAMES)]
    assert_same_rows(
        write_csv(
            create_local_relation(spark, rows, "first string, n int, last string"),
            str(tmp_path),
        ),
        rows,
    )

    records = []
    for path in tmp_path.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *body = csv.reader(csv_file)
        assert header == ["first", "n", "last"]
        records += body
    assert_same_rows(
        records, [(name or "", str(index), name or "") for name, index, _ in rows]
    )


def test_empty_csv_table_includes_header(spark, tmp_path):
    write_csv(
        create_local_relation(spark, [], DDL).groupBy("key").count(), str(tmp_path)
    )
    assert [path.read_text() for path in tmp_path.glob("*.csv")] == ["key,count\n"]


def test_append_is_idempotent_and_uncommitted_batches_are_ignored(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), DDL)
    for batch_id, row in [(0, (1, 10)), (0, (1, 99)), (1, (2, 20))]:
        table.append(create_local_relation(spark, [row], DDL), batch_id)
    assert_same_rows(table.read(), [(1, 10), (2, 20)])

    (tmp_path / "batch=1" / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [(1, 10)])
    table.append(create_local_relation(spark, [(2, 20)], DDL), 1)
    assert_same_rows(table.read(), [(1, 10), (2, 20)])


def test_upsert_keeps_latest_value_per_key_across_snapshots_and_replays(
    spark, tmp_path
):
    table = UpsertTable(spark, str(tmp_path), DDL, ["key"], max_changes=2)
    expected = {}
    for batch_id, keys in enumerate([(1, 2, None), (2, 3), (None, 3), (1, 4), (4,)]):
        expected_before = dict(expected)
        expected |= dict.fromkeys(keys, batch_id)
        table.upsert(
            create_local_relation(spark, [(key, batch_id) for key in keys], DDL),
            batch_id,
        )
        table.upsert(create_local_relation(spark, [(1, -1)], DDL), batch_id)
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(table.read(before=batch_id), expected_before.items())
    assert sorted(path.name for path in (tmp_path / "snapshots").iterdir()) == [
        "batch=0",
        "batch=3",
    ]


def test_upsert_rejects_out_of_order_batch(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), DDL, ["key"])
    table.upsert(create_local_relation(spark, [(1, 1)], DDL), 5)
    with pytest.raises(ValueError, match="older"):
        table.upsert(create_local_relation(spark, [(1, 2)], DDL), 4)


def test_increments_are_applied_exactly_once(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), DDL, ["key"])
    for batch_id in (0, 1, 1):
        table.add(
            create_local_relation(spark, [(1, 2), (1, 3), (batch_id + 5, 1)], DDL),
            batch_id,
        )
    assert_same_rows(table.read(), [(1, 10), (5, 1), (6, 1)])


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    root = Path(get_scratch_root(spark).removeprefix("file:")).as_uri()
    assert all(
        path.startswith(root)
        for path in materialize(spark.range(3), "test").inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def make_scratch_file(_) -> Path:
        return Path(
            materialize(spark.range(3), "test").inputFiles()[0].removeprefix("file://")
        )

    unscoped_path = make_scratch_file(0)
    with scratch_scope():
        scoped_paths = [
            make_scratch_file(0),
            *run_concurrently(spark, make_scratch_file, range(2)).values(),
        ]
        assert all(path.exists() for path in scoped_paths)
    assert unscoped_path.exists() and not any(path.exists() for path in scoped_paths)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
