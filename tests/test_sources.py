import gzip
import os
import random
from datetime import datetime

import pytest

from cartloom import Model, Staging
from cartloom.sources import queries
from cartloom.sources.landing import LANDED_DDL, land_csv_folders
from cartloom.sources.loading import LoadError, load_strict, load_tolerant
from cartloom.sources.schemas import (
    AISLES,
    DATASETS,
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
    TRAIN_LINES,
)
from cartloom.storage.tables import create_local_relation
from tests.support import shops
from tests.support.comparing import (
    assert_same_rows,
    assert_same_table,
    run_reference_query,
)
from tests.support.shops import TINY_SHOP

NOON = datetime(2025, 3, 3, 12)


def test_plain_and_gzip_files_load_into_same_typed_tables(spark, tmp_path):
    folder = tmp_path / "week [1] +é"
    shops.write_csv_folder(
        folder,
        {dataset: TINY_SHOP[dataset] for dataset in DATASETS if dataset != ORDERS},
    )
    for part, order in enumerate(TINY_SHOP[ORDERS]):
        text = "\r\n".join(shops.csv_lines(ORDERS, [order]))
        (folder / f"orders-{part}.csv.gz").write_bytes(gzip.compress(text.encode()))
    (folder / "notes.csv").write_text("not,a,dataset")

    for load in (load_strict, load_tolerant):
        load(land_csv_folders(spark, [str(folder)]), str(tmp_path / "out"))
        staging = Staging.read(spark, str(tmp_path / "out"), folder.name)
        for dataset in DATASETS:
            assert_same_rows(staging[dataset], TINY_SHOP[dataset])


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    lines = [
        "" if line_no % 50 == 0 else f"line {line_no}" for line_no in range(1, 2002)
    ]
    (tmp_path / "orders.csv").write_text("\n".join(lines))
    os.utime(tmp_path / "orders.csv", (0, 3600))
    landed_df = land_csv_folders(session, [str(tmp_path)]).select(
        "line_no", "line", "landed_at"
    )
    assert_same_rows(
        landed_df,
        [
            (line_no, line, datetime(1970, 1, 1, 1))
            for line_no, line in enumerate(lines, 1)
        ],
    )


def test_missing_input_error_includes_folder_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        land_csv_folders(spark, [str(tmp_path / "nowhere")])


def test_rejects_duplicate_folder_names(spark):
    with pytest.raises(ValueError, match="different names"):
        land_csv_folders(spark, ["north/week", "south/week/"])


def test_malformed_record_fails_only_its_dataset_and_leaves_no_rows(spark, tmp_path):
    valid_lines = shops.make_landed_folder(
        "2025-03-03", TINY_SHOP
    ) + shops.make_landed_folder("2025-03-10", TINY_SHOP)
    load_strict(create_local_relation(spark, valid_lines, LANDED_DDL), str(tmp_path))
    # Synthetic corrupt file.
    corrupt_lines = shops.make_landed_file(
        "2025-03-10", PRIOR_LINES, 7, NOON, ["header", "1,10,3,0", "1,ten,4,0", "1,2"]
    )
    result = load_strict(
        create_local_relation(spark, valid_lines + corrupt_lines, LANDED_DDL),
        str(tmp_path),
    )

    expected_failure = (
        "2025-03-10",
        PRIOR_LINES.name,
        "failed",
        0,
        0,
        corrupt_lines[0][0],
        3,
    )
    assert_same_rows(result.report.where("status != 'loaded'"), [expected_failure])
    assert_same_rows(
        result.staging[PRIOR_LINES],
        [("2025-03-03", *line) for line in TINY_SHOP[PRIOR_LINES]],
    )
    assert result.staging[TRAIN_LINES].count() == 6
    with pytest.raises(ValueError, match="several export folders"):
        Staging.read(spark, str(tmp_path)).orders


def test_from_csv_raises_on_malformed_record_only_when_strict(spark, tmp_path):
    # Includes one synthetic corrupt line.
    folder = shops.write_csv_folder(
        tmp_path / "week", TINY_SHOP | {TRAIN_LINES: [(2, 10, 1, 1), (2, "milk", 2, 0)]}
    )
    with pytest.raises(LoadError, match="week/order_products__train.csv, line 3"):
        Model.from_csv(spark, folder)
    assert Model.from_csv(spark, folder, strict=False).fact.count() == 4


def test_reject_reason_is_first_violated_rule(spark, tmp_path):
    # Synthetic corrupt records.
    expected_reasons = {
        '1,"open,2,3': "bad_quoting",
        '1,in"side,x': "bad_quoting",
        "1,short,x": "field_count",
        "product_id,product_name,aisle_id,department_id": "bad_number",
        "1,,2, 3": "bad_number",
        '1,"NULL",2,3': "null_value",
        f"1,{'x' * 501},,3": "null_value",
        f"1,{'x' * 501},2,3": "too_long",
    }
    landed = shops.make_landed_file(
        "2025-03-03",
        PRODUCTS,
        0,
        NOON,
        ["header", *expected_reasons, "", '"5"," a ""b"", c\\",-6,07'],
    )
    data_dir = shops.write_shop(tmp_path, {}, landed)

    queries.load_rejects(spark, data_dir, str(tmp_path / "out"))
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine.parquet"))
    assert_same_rows(quarantine_df.select("line", "reason"), expected_reasons.items())
    loaded_df = queries.load_catalog(spark, data_dir).select(
        "entity_id", "name", "aisle_id", "department_id"
    )
    assert_same_rows(loaded_df, [(5, ' a "b", c\\', -6, 7)])


@pytest.fixture(scope="module")
def scrambled_dir(tmp_path_factory):
    """Write synthetic records with a random mix of valid and corrupt fields."""
    rng = random.Random(4)
    tokens = [
        "",
        '""',
        '"',
        "NULL",
        '"NULL"',
        "null",
        "-",
        "-0",
        "1.5",
        '"2"',
        "9" * 10,
        " ",
        "a",
        '"a,b"',
        "\\",
        "\n",
    ]

    def make_field() -> str:
        return (
            "".join(rng.choices(tokens, k=rng.randint(1, 2)))
            if rng.random() < 0.3
            else "3"
        )

    def make_line(num_fields: int) -> str:
        return ",".join(
            make_field() for _ in range(num_fields + rng.choice([-1, 0, 0, 0, 0, 1]))
        )

    landed = []
    for dataset in (ORDERS, PRIOR_LINES, PRODUCTS, AISLES):
        landed += shops.make_landed_file(
            "2025-03-03",
            dataset,
            0,
            NOON,
            [make_line(len(dataset.fields)) for _ in range(2500)],
        )
    return shops.write_shop(tmp_path_factory.mktemp("scrambled"), {}, landed)


@pytest.mark.parametrize(
    "name", ["load_orders", "load_order_lines", "load_catalog", "load_rejects"]
)
def test_parsing_fuzzed_records_matches_reference(spark, scrambled_dir, name):
    assert_same_table(
        getattr(queries, name)(spark, scrambled_dir),
        run_reference_query(name, scrambled_dir),
    )
