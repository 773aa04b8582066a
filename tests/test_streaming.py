"""Every streaming job converges to its reference result, regardless of input batching and restarts."""

import random
from pathlib import Path

import pytest

from cartloom.sources.landing import land_csv_folders
from cartloom.sources.loading import load_tolerant
from cartloom.sources.schemas import (
    CATALOG_DATASETS,
    ORDER_DATASETS,
    ORDERS,
    PRIOR_LINES,
    TRAIN_LINES,
)
from cartloom.sources.staging import Staging
from cartloom.streaming.baskets import CrossSelling, DepartmentKpis
from cartloom.streaming.ingest import (
    FactAppender,
    LandedFileLoader,
    LandedWarehouse,
    LateOrderMatcher,
)
from cartloom.streaming.live import CustomerUpserts, QualityMonitor
from tests.support import shops
from tests.support.comparing import (
    assert_same_rows,
    assert_same_table,
    run_reference_query,
    rows,
)

LINES = (PRIOR_LINES, TRAIN_LINES)
PARTS = 3

# (job class, reference query, staging tables read as streams). All other staging tables are static inputs.
STREAMS = [
    (LandedFileLoader, "stream_load_landed_files", ()),
    (LateOrderMatcher, "stream_match_late_orders", ()),
    (LandedWarehouse, "stream_landed_to_reports", ()),
    (FactAppender, "stream_fact_append", LINES),
    (DepartmentKpis, "stream_department_kpis", LINES),
    (CrossSelling, "stream_cross_selling", LINES),
    (CustomerUpserts, "stream_customer_upsert", (ORDERS,)),
    (QualityMonitor, "stream_quality_monitor", ORDER_DATASETS),
]


def write_input_part(data_dir: Path, part: int, streamed_datasets: tuple) -> None:
    """Write a random third of the streamed rows, so that baskets and files are split and arrive out of order."""
    landed = shops.make_messy_landing()
    random.Random(0).shuffle(landed)
    tables = {
        dataset: records[part::PARTS] if dataset in streamed_datasets else records
        for dataset, records in shops.make_messy_shop().items()
        if dataset in streamed_datasets or part == 0
    }
    catalog_names = {dataset.name for dataset in CATALOG_DATASETS}
    part_lines = [
        line
        for index, line in enumerate(landed)
        if part == (0 if line[3] in catalog_names else index % PARTS)
    ]
    shops.write_shop(data_dir, tables, part_lines, part)


def delete_last_commit(out_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after a batch's output was written."""
    last_commit = max(
        (out_dir / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "definition", "followed"), STREAMS, ids=[stream[1] for stream in STREAMS]
)
def test_restart_after_crash_does_not_lose_or_duplicate_rows(
    spark, messy_dir, tmp_path, job, definition, followed
):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    write_input_part(data_dir, 0, followed)
    write_input_part(data_dir, 1, followed)
    job(spark, str(data_dir), str(out_dir), files_per_batch=1).catch_up()
    delete_last_commit(out_dir)
    write_input_part(data_dir, 2, followed)
    assert_same_table(
        job(spark, str(data_dir), str(out_dir)).catch_up(),
        run_reference_query(definition, messy_dir),
    )


def test_recovers_from_crash_between_state_and_totals_writes(
    spark, messy_dir, tmp_path
):
    data_dir = tmp_path / "data"
    out_dir = tmp_path / "out"
    for part in range(PARTS):
        write_input_part(data_dir, part, LINES)
    CrossSelling(spark, str(data_dir), str(out_dir), files_per_batch=2).catch_up()
    delete_last_commit(out_dir)
    (out_dir / "totals" / "changes" / "batch=1" / "_SUCCESS").unlink()
    assert_same_table(
        CrossSelling(spark, str(data_dir), str(out_dir)).catch_up(),
        run_reference_query("stream_cross_selling", messy_dir),
    )


def test_batch_without_valid_lines_leaves_result_unchanged(spark, tmp_path):
    data_dir = shops.write_shop(tmp_path / "data", shops.TINY_SHOP, part=0)
    job = DepartmentKpis(spark, data_dir, str(tmp_path / "out"))
    initial_rows = job.catch_up().collect()
    shops.write_shop(
        tmp_path / "data", {PRIOR_LINES: [(99, 10, 1, 0), (1, None, 1, 0)]}, part=1
    )
    assert_same_rows(job.catch_up(), initial_rows)


def test_small_batch_with_very_late_line_prunes_state_reads(spark, tmp_path):
    session = spark.newSession()
    data_dir = tmp_path / "data"
    session.conf.set("spark.sql.files.maxRecordsPerFile", "100")
    orders = [(order_id, order_id, "prior", 1, 0, 9, None) for order_id in range(2000)]
    random.Random(0).shuffle(orders)
    shops.write_shop(
        data_dir, shops.TINY_SHOP | {ORDERS: orders, TRAIN_LINES: []}, part=0
    )
    for part in range(4):
        shops.write_shop(
            data_dir,
            {PRIOR_LINES: [(500 * part + index, 10, 1, 0) for index in range(500)]},
            part=part,
        )
    job = CrossSelling(session, str(data_dir), str(tmp_path / "out"), files_per_batch=1)
    job.catch_up()

    batch_stats = []
    original_increments = job.increments

    def spy_increments(changes, state):
        batch_stats.append(
            (changes.count(), len(state.rows.inputFiles()), state.rows.count())
        )
        return original_increments(changes, state)

    job.increments = spy_increments
    shops.write_shop(
        data_dir,
        {PRIOR_LINES: [(order_id, 11, 2, 0) for order_id in (3, 1998, 1999)]},
        part=4,
    )
    assert_same_rows(job.catch_up(), [("dairy eggs", "produce", 3)])
    assert batch_stats == [(3, 2, 3)]


def test_loader_stages_valid_records_and_quarantines_rejects(
    spark, messy_dir, tmp_path
):
    session = spark.newSession()
    # Some landing timestamps fall in this time zone's daylight saving gap.
    session.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    loader = LandedFileLoader(session, messy_dir, str(tmp_path))
    assert_same_table(
        loader.catch_up(), run_reference_query("stream_load_landed_files", messy_dir)
    )

    orders = run_reference_query(
        "load_orders", messy_dir, "SELECT * EXCLUDE (file_path, line_no) FROM result"
    )
    assert_same_table(loader.staged(ORDERS).read(), orders)
    folder_orders = [row[1:] for row in rows(orders) if row[0] == "2025-03-09"]
    assert_same_rows(
        Staging.read(session, str(tmp_path), "2025-03-09").orders, folder_orders
    )
    with pytest.raises(ValueError, match="several export folders"):
        Staging.read(session, str(tmp_path))[ORDERS]
    rejects = run_reference_query(
        "load_rejects", messy_dir, "FROM result WHERE starts_with(dataset, 'order')"
    )
    assert_same_table(loader.quarantine.read(), rejects)


@pytest.mark.parametrize(
    ("job", "expected_rows"),
    [(FactAppender, 6), (CrossSelling, 3), (CustomerUpserts, 2)],
)
def test_stream_reads_tables_written_by_batch_load(spark, tmp_path, job, expected_rows):
    landed_df = land_csv_folders(
        spark, [shops.write_csv_folder(tmp_path / "week", shops.TINY_SHOP)]
    )
    load_tolerant(landed_df, str(tmp_path / "staging"))
    assert (
        job(spark, str(tmp_path / "staging"), str(tmp_path / "out")).catch_up().count()
        == expected_rows
    )


def test_running_stream_processes_new_files_and_preserves_session_conf(spark, tmp_path):
    data_dir = tmp_path / "data"
    original_conf = spark.conf.getAll
    shops.write_shop(data_dir, {ORDERS: [(8, 1, "train", 4, 0, 9, 2.0)]}, part=0)
    job = CustomerUpserts(spark, str(data_dir), str(tmp_path / "out"))
    query = job.follow(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_same_rows(job.result(), [(1, 1, 4, 4, 8, 2.0, "Existant")])
        shops.write_shop(
            data_dir,
            {ORDERS: [(9, 1, "prior", 1, 0, 9, None), (8, 1, "train", 4, 0, 9, 2.0)]},
            part=1,
        )
        query.processAllAvailable()
        assert_same_rows(job.result(), [(1, 2, 1, 4, 8, 2.0, "Nouveau")])
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf
