"""Small test datasets for a fictional grocery store. All names, IDs and corrupt records are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from cartloom.sources.schemas import (
    AISLES,
    DATASETS,
    DEPARTMENTS,
    ORDER_DATASETS,
    ORDERS,
    PRIOR_LINES,
    PRODUCTS,
    TRAIN_LINES,
    Dataset,
)

Shop = Mapping[Dataset, Sequence[tuple]]

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}
LANDED_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "line_no": pa.int32(),
        "folder": pa.string(),
        "dataset": pa.string(),
        "landed_at": pa.timestamp("us"),
        "line": pa.string(),
    }
)

EMPTY_SHOP: Shop = dict.fromkeys(DATASETS, ())

# Only three orders, so the expected output of every report can be computed by hand.
TINY_SHOP: Shop = {
    ORDERS: [
        (1, 1, "prior", 1, 0, 9, None),
        (2, 1, "train", 2, 3, 14, 7.0),
        (3, 2, "prior", 1, 6, 23, None),
    ],
    PRIOR_LINES: [(1, 10, 1, 0), (1, 11, 2, 0), (3, 10, 1, 0)],
    TRAIN_LINES: [(2, 10, 1, 1), (2, 11, 2, 0), (2, 12, 3, 0)],
    PRODUCTS: [(10, "Banana", 1, 1), (11, "Milk", 2, 2), (12, 'Salt, "fine"', 3, 3)],
    AISLES: [(1, "fresh fruits"), (2, "milk"), (3, "spices")],
    DEPARTMENTS: [(1, "produce"), (2, "dairy eggs"), (3, "pantry")],
}

EDGE_CASE_NAMES = (
    None,
    None,
    "",
    " ",
    "NULL",
    "Twin",
    "Twin",
    "Twin",
    "twin",
    " Twin ",
    "Crème",
    "Crème",
    'Say "cheese", please',
    '"',
    '""',
    "ends in \\",
    'slash \\" quote',
    "two\nlines",
    "return\r\nkey",
    "lone\rreturn",
    "#1 seller",
    "\U0001f955 carrot",
    "～ wave",
    "x" * 501,
)

CORRUPT_RECORDS = (
    "",
    " ",
    ",",
    ",,,",
    "NULL",
    '"',
    '1,"2,3,4',
    '1,2"x,3,4',
    '"1"2,3,4,5',
    "1,2,3",
    "1,2,3,4,5",
    "1,two,3,0",
    "1, 2,3,0",
    "+1,2,3,0",
    "1,2,3.0,0",
    "1,2,1234567890,0",
    "1234567890123456789,2,3,0",
    "1,٢,3,0",
    "1,NULL,3,0",
    '1,"NULL",3,0',
    '1,"",3,0',
    "1,2,3,0\r",
    "1,2,prior,1,0,9,1e3",
    "1,2,prior,1,0,9,.5",
    "1,2,far too long,1,0,9,",
    "1,2,NULL,1,0,9,",
    "1,2,prior,1,0,9,NULL",
    '"1","2","pr,""or","1","0","9","-2.5"',
    "7," + "y" * 100,
    "7," + "y" * 101,
    '7,"' + '""' * 100 + '"',
    "8," + "\U0001f955" * 500 + ",1,1",
    "8," + "z" * 501 + ",1,1",
    "junk," * 5000,
)


def make_clean_shop(seed: int, customers: int = 60) -> Shop:
    """Generate a shop with repeat-purchase patterns and no data quality violations."""
    rng = random.Random(seed)
    departments = ["greengrocery", "creamery", *(f"section {i}" for i in range(12))]
    shop = {
        DEPARTMENTS: list(enumerate(departments, 1)),
        AISLES: [(i, f"aisle {i}") for i in range(1, 71)],
        PRODUCTS: [(i, f"item {i}", i % 70 + 1, i % 14 + 1) for i in range(1, 301)],
        ORDERS: [],
        PRIOR_LINES: [],
        TRAIN_LINES: [],
    }
    for user_id in range(1, customers + 1):
        favourites = [int(rng.paretovariate(0.5)) % 300 + 1 for _ in range(8)]
        n_orders, base_gap_days, purchased = (
            rng.randint(1, 14),
            rng.randint(2, 28),
            set(),
        )
        for i in range(1, n_orders + 1):
            order_id = len(shop[ORDERS]) + 1
            eval_set = (
                "prior" if i < n_orders else rng.choice(["train", "train", "test"])
            )
            gap_days = None if i == 1 else base_gap_days + rng.randint(-4, 8) / 2
            shop[ORDERS].append(
                (
                    order_id,
                    user_id,
                    eval_set,
                    i,
                    rng.randrange(7),
                    rng.randrange(24),
                    gap_days,
                )
            )
            basket = dict.fromkeys(
                [*rng.sample(favourites, rng.randint(1, 5)), rng.randint(1, 280)]
            )
            lines = [
                (order_id, item, position, int(item in purchased))
                for position, item in enumerate(basket, 1)
            ]
            purchased.update(basket)
            if eval_set != "test":
                shop[PRIOR_LINES if eval_set == "prior" else TRAIN_LINES] += lines
    return shop


def make_messy_shop(seed: int = 7) -> Shop:
    """Generate a shop with nulls, duplicates, orphan records, extreme values and edge-case names.

    The data is skewed by one hot key each for customers, orders and products.
    """
    rng = random.Random(seed)
    shop = {
        dataset: list(records)
        for dataset, records in make_clean_shop(seed, customers=230).items()
    }

    def inject_faults(dataset: Dataset, faults: Mapping[str, Sequence]) -> list[tuple]:
        def maybe_corrupt(column: str, original):
            return (
                rng.choice(faults[column])
                if column in faults and rng.random() < 0.04
                else original
            )

        return [
            tuple(map(maybe_corrupt, dataset.columns, record))
            for record in shop[dataset]
        ]

    shop[DEPARTMENTS] += [
        (15, "creamery"),
        (16, "Creamery"),
        (-17, "épicerie"),
        (18, "unsold"),
        (19, ""),
    ]
    shop[AISLES] += [
        (71, "aisle 3"),
        (-72, "aisle 3 "),
        (73, "a" * 101),
        (74, "unused"),
    ]
    shop[PRODUCTS] = inject_faults(
        PRODUCTS,
        {"aisle_id": [None, 999, 71, -72, 73], "department_id": [None, 999, 15, 16]},
    )
    edge_case_products = [
        (-i, name, 71, -17 if i % 9 else 19) for i, name in enumerate(EDGE_CASE_NAMES)
    ]
    shop[PRODUCTS] += [
        *edge_case_products,
        (2**62, "Carrier bag", -72, 15),
        (301, "Twin", 3, -17),
    ]

    for i in range(1, 801):
        order_id = 10_000 + i
        shop[ORDERS].append((order_id, 0, "prior", i * 17, i % 7, i % 24, i % 5 / 2))
        shop[PRIOR_LINES] += [
            (order_id, 2**62, 1, 1),
            (order_id, rng.choice(edge_case_products)[0], 2, i % 2),
        ]
    shop[PRIOR_LINES] += [
        (order_id, 2**62, 9, 0) for order_id in range(1, 1500) if order_id % 5
    ]
    shop[PRIOR_LINES] += [(order_id, 301, 8, 1) for order_id in range(1, 1500, 3)]
    shop[PRIOR_LINES] += [
        (5, position % 290 + 1, position, 0) for position in range(1, 3001)
    ]
    shop[PRIOR_LINES] += [
        (order_id, item, 1, 1)
        for order_id in range(20, 26)
        for item in range(order_id, 290, 2)
    ]
    shop[TRAIN_LINES] += [(order_id, 3, 1, 1) for order_id in range(1, 60)]

    order_faults = {
        "user_id": [None, -4, 3],
        "eval_set": ["Train", "prior ", "prehistoric"],
        "order_number": [-(2**31), 0, 1, 2, 4096, 2**31 - 1],
        "order_dow": [None, -1, 7],
        "order_hour_of_day": [None, -1, 24],
        "days_since_prior_order": [None, -1.0, -0.0, 3.5, 365.0],
    }
    line_faults = {
        "order_id": [-1, 99_999],
        "product_id": [None, 999],
        "add_to_cart_order": [None, 0, -1],
    }
    line_faults["reordered"] = [None, 2, -1]
    shop[ORDERS] = inject_faults(ORDERS, order_faults) + rng.sample(
        inject_faults(ORDERS, order_faults), 150
    )
    for dataset in (PRIOR_LINES, TRAIN_LINES):
        shop[dataset] = inject_faults(dataset, line_faults) + rng.sample(
            shop[dataset], 40
        )
    for dataset in ORDER_DATASETS:
        rng.shuffle(shop[dataset])
    return shop


def csv_lines(dataset: Dataset, records: Iterable[tuple]) -> list[str]:
    """Return a CSV header followed by one line per record."""

    def format_field(value) -> str:
        text = "" if value is None else str(value).replace("\n", " ")
        return (
            '"' + text.replace('"', '""') + '"' if '"' in text or "," in text else text
        )

    return [
        ",".join(map(format_field, record)) for record in [dataset.columns, *records]
    ]


def make_landed_file(
    folder: str, dataset: Dataset, part: int, landed_at: datetime, lines: Iterable[str]
) -> list[tuple]:
    path = f"{folder}/{dataset.name}-{part}.csv"
    return [
        (path, line_no, folder, dataset.name, landed_at, line)
        for line_no, line in enumerate(lines, 1)
    ]


def make_landed_folder(
    folder: str, shop: Shop, extra_lines: Sequence[str] = ()
) -> list[tuple]:
    """Return a shop as raw landing rows, with three files per dataset arriving at multiples of 12 hours apart."""
    rng = random.Random(folder)
    landed = []
    for dataset, records in shop.items():
        for part in range(3):
            landed_at = datetime.fromisoformat(folder) + timedelta(
                hours=2.5 + 12 * rng.randrange(5)
            )
            lines = [*csv_lines(dataset, records[part::3]), *extra_lines[part::3]]
            landed += make_landed_file(folder, dataset, part, landed_at, lines)
    return landed


def make_messy_landing() -> list[tuple]:
    """Return landing rows for export folders that together cover every load and build outcome."""
    clean_shop = make_clean_shop(2)
    with_duplicate_ids = {
        PRODUCTS: [
            *clean_shop[PRODUCTS],
            (2, "item 2", 3, 3),
            (3, "renamed", 5, 6),
            (None, "no id", 1, 1),
        ],
        AISLES: [*clean_shop[AISLES], (3, "second name"), (4, None), (None, "no id")],
        DEPARTMENTS: [*clean_shop[DEPARTMENTS], (3, None)],
    }
    with_invalid_rows = {
        ORDERS: [
            *clean_shop[ORDERS],
            (1, None, "prior", 1, 7, 24, None),
            (None, 1, "prior", 1, 0, 0, None),
        ],
        PRODUCTS: [*clean_shop[PRODUCTS][:200], (201, "moved", None, 99)],
    }
    resent_lines = csv_lines(TRAIN_LINES, clean_shop[TRAIN_LINES][::3])
    return [
        *make_landed_folder("2025-03-02", make_clean_shop(1)),
        *make_landed_folder("2025-03-09", clean_shop | with_duplicate_ids),
        *make_landed_folder(
            "2025-03-16",
            {dataset: records[:900] for dataset, records in make_messy_shop().items()},
        ),
        *make_landed_folder("2025-03-23", make_clean_shop(3), CORRUPT_RECORDS),
        *make_landed_folder(
            "2025-03-30",
            {dataset: TINY_SHOP[dataset] for dataset in DATASETS[1:]},
            ["oops"],
        ),
        *make_landed_folder("2025-04-06", EMPTY_SHOP),
        *make_landed_folder("2025-04-13", clean_shop | with_invalid_rows),
        *make_landed_file(
            "2025-03-09", TRAIN_LINES, 9, datetime(2025, 3, 14), resent_lines
        ),
    ]


def write_csv_folder(folder: Path, shop: Shop) -> str:
    """Write one CSV file per dataset, matching the source export layout."""
    folder.mkdir(parents=True, exist_ok=True)
    for dataset, records in shop.items():
        (folder / f"{dataset.name}.csv").write_text(
            "\n".join(csv_lines(dataset, records)) + "\n", encoding="utf-8"
        )
    return str(folder)


def write_rows(path: Path, schema: pa.Schema, records: Iterable[tuple]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), path)


def write_shop(
    folder: Path, shop: Shop, landed: Sequence[tuple] = (), part: int | None = None
) -> str:
    """Write all eight input tables as single Parquet files, or add a part file to each if ``part`` is given."""
    order_datasets = [dataset.name for dataset in ORDER_DATASETS]
    tables = {
        "raw_order_csv": (
            LANDED_SCHEMA,
            [line for line in landed if line[3] in order_datasets],
        ),
        "raw_catalog_csv": (
            LANDED_SCHEMA,
            [line for line in landed if line[3] not in order_datasets],
        ),
    }
    for dataset, records in shop.items():
        schema = pa.schema(
            {field.name: ARROW_TYPES[field.type] for field in dataset.fields}
        )
        tables[dataset.table] = (schema, records)
    for table, (schema, records) in tables.items():
        path = folder / f"{table}.parquet"
        write_rows(
            path if part is None else path / f"part-{part}.parquet", schema, records
        )
    return str(folder)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }
