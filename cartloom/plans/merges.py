"""Dimension tables maintained by incremental upserts instead of full rebuilds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartloom.functions.labels import first_match
from cartloom.model.customers import ADDITIVE_SUMS, customer_columns, customer_sums
from cartloom.model.star import Model
from cartloom.operators.joins import join_null_safe, with_totals
from cartloom.sources.records import TOLERANT, parse_valid_records
from cartloom.sources.schemas import (
    CATALOG_DATASETS,
    DATASETS,
    LINE_DATASETS,
    ORDERS,
    PRODUCTS,
)
from cartloom.sources.staging import Staging
from cartloom.storage import files
from cartloom.storage.batches import AppendTable, UpsertTable
from cartloom.storage.intake import FileLedger, InputFile, list_files, read_files
from cartloom.storage.scratch import materialize, scratch_scope


class CustomerTable:
    """Customer metrics, updated incrementally from batches of order lines.

    Stores per-customer sums and per-order line counts, so a batch never rereads earlier lines,
    even when an order spans multiple batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        sums_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in ADDITIVE_SUMS.items()
        )
        ddl = f"user_id bigint, {sums_ddl}, max_order_number int, departments array<bigint>, eval_sets array<string>"
        self._spark = spark
        self._customers = UpsertTable(
            spark, files.join(path, "customers"), ddl, ["user_id"]
        )
        self._baskets = AppendTable(
            spark, files.join(path, "baskets"), "order_id bigint, items bigint"
        )
        self._ledger = FileLedger(spark, files.join(path, "files"))

    def catch_up(self, data_dir: str) -> None:
        """Merge the unprocessed order line files in ``data_dir``, prior first and then train.

        The result always matches a full rebuild. The table is therefore rebuilt whenever a change affects
        lines that are already merged: a file was rewritten or deleted, the catalog has new files, or a new
        row arrived for one of their orders.
        """
        staging = Staging.read(self._spark, data_dir)
        current_files = list_files(
            self._spark, data_dir, [dataset.table for dataset in DATASETS]
        )
        processed_files, merged_batches = self._ledger.as_of(self._customers.batches())
        if merged_batches and (
            processed_files - current_files
            or self._concerns_merged_lines(
                current_files - processed_files, merged_batches
            )
        ):
            processed_files, merged_batches = set(), []
        line_tables = {dataset.table for dataset in LINE_DATASETS.values()}
        for eval_set, dataset in LINE_DATASETS.items():
            new_files = {
                file
                for file in current_files - processed_files
                if file.table == dataset.table
            }
            if merged_batches and not new_files:
                continue
            processed_files |= new_files | {
                file for file in current_files if file.table not in line_tables
            }
            batch_id = self._ledger.next_batch()
            lines = read_files(self._spark, new_files, dataset.table, dataset.ddl)
            self._ledger.record(
                processed_files, batch_id, since=min([*merged_batches, batch_id])
            )
            self._merge(
                Model(staging, {"lines": lines}), eval_set, batch_id, merged_batches
            )
            merged_batches.append(batch_id)

    def read(self) -> DataFrame:
        """Return the customer metrics, with ``change`` showing how the train lines affected each customer."""
        has_prior, has_train = (
            F.array_contains("eval_sets", eval_set) for eval_set in LINE_DATASETS
        )
        change_type = first_match(
            [(~has_prior, "inserted"), (has_train, "updated")], default="unchanged"
        )
        customers = self._customers.read().withColumn(
            "distinct_departments", F.size("departments").cast("bigint")
        )
        return customers.select(*customer_columns(), change_type.alias("change"))

    def _concerns_merged_lines(
        self, new_files: set[InputFile], merged_batches: list[int]
    ) -> bool:
        if {file.table for file in new_files} & {
            dataset.table for dataset in CATALOG_DATASETS
        }:
            return True
        orders = read_files(self._spark, new_files, ORDERS.table, ORDERS.ddl)
        return (
            not self._baskets.read_batches(merged_batches)
            .join(orders, "order_id", "left_semi")
            .isEmpty()
        )

    @scratch_scope()
    def _merge(
        self, model: Model, eval_set: str, batch_id: int, merged_batches: list[int]
    ) -> None:
        """Merge the model's lines on top of ``merged_batches``, or overwrite the table if that list is empty."""
        departments = model.department_id_sets
        order_totals = materialize(model.order_totals(departments), "order-totals")
        self._baskets.append(order_totals.select("order_id", "items"), batch_id)
        previous_item_counts = (
            self._baskets.read_batches(merged_batches)
            .join(order_totals, "order_id", "left_semi")
            .groupBy("order_id")
            .agg(F.sum("items").alias("earlier_items"))
        )
        order_totals = order_totals.join(
            previous_item_counts, "order_id", "left"
        ).fillna(0, ["earlier_items"])
        deltas = customer_sums(order_totals, model.orders, departments)

        existing = self._customers.read(before=batch_id if merged_batches else 0)
        old = F.col("old")
        joined = join_null_safe(
            deltas,
            existing.select("user_id", F.struct("*").alias("old")),
            ["user_id"],
            "left",
        )
        updates = joined.select(
            "user_id",
            *(
                (F.zeroifnull(name) + F.zeroifnull(old[name])).alias(name)
                for name in ADDITIVE_SUMS
            ),
            F.greatest("max_order_number", old["max_order_number"]).alias(
                "max_order_number"
            ),
            F.array_union(
                departments.members(), F.coalesce(old["departments"], F.array())
            ).alias("departments"),
            F.array_union(
                F.lit([eval_set]), F.coalesce(old["eval_sets"], F.array())
            ).alias("eval_sets"),
        )
        (self._customers.upsert if merged_batches else self._customers.replace)(
            updates, batch_id
        )


class ProductTable:
    """The latest version of every product ever exported, including delisted products.

    Also stores one deduplicated record per product and snapshot, which makes merges idempotent and independent
    of file arrival order. Only products whose records have changed are recomputed.
    """

    _VALUES = PRODUCTS.columns[1:]
    _LISTING = ["product_id", "folder"]

    def __init__(self, spark: SparkSession, path: str):
        ddl = f"{PRODUCTS.ddl}, first_folder string, last_folder string, changes int"
        self._products = UpsertTable(
            spark, files.join(path, "products"), ddl, ["product_id"]
        )
        ddl = f"{PRODUCTS.ddl}, folder string, file_path string, line_no int"
        self._listings = UpsertTable(
            spark, files.join(path, "listings"), ddl, self._LISTING
        )

    @scratch_scope()
    def merge(self, lines: DataFrame) -> None:
        """Upsert the product records from the landed ``lines``. Snapshots are applied in name order."""
        existing = self._listings.read()
        incoming = parse_valid_records(
            lines, [PRODUCTS], TOLERANT, ["folder", "file_path", "line_no"]
        )
        candidates = incoming.withColumn("arrived", F.lit(True)).unionByName(
            existing.withColumn("arrived", F.lit(False))
        )
        record = F.struct(*self._VALUES, "file_path", "line_no")
        changed = materialize(
            candidates.groupBy(*self._LISTING)
            .agg(
                F.max_by(record, F.struct("file_path", "line_no", "arrived")).alias(
                    "winner"
                ),
                F.max(F.when(~F.col("arrived"), record)).alias("holder"),
            )
            .where("NOT winner <=> holder")
            .select(*self._LISTING, "winner.*"),
            "listings",
        )
        if changed.isEmpty():
            return
        unchanged = existing.join(changed, "product_id", "left_semi").join(
            changed, self._LISTING, "left_anti"
        )
        batch_id = max(self._products.batches(), default=-1) + 1
        # Write the listings last, so a retry after a failure between the two upserts detects the same changes.
        self._products.upsert(self._latest(changed.unionByName(unchanged)), batch_id)
        self._listings.upsert(changed, batch_id)

    def read(self) -> DataFrame:
        """Return all products, with ``is_listed`` flagging those in the latest snapshot."""
        products = self._products.read()
        latest_folder = products.agg(F.max("last_folder").alias("newest"))
        return (
            with_totals(products, latest_folder)
            .withColumn("is_listed", F.expr("last_folder = newest"))
            .drop("newest")
        )

    def _latest(self, listings: DataFrame) -> DataFrame:
        attributes = F.struct(*self._VALUES)
        has_changed = attributes != F.lag(attributes).over(
            Window.partitionBy("product_id").orderBy("folder")
        )
        return (
            listings.withColumn("differs", has_changed)
            .groupBy("product_id")
            .agg(
                F.max_by(attributes, "folder").alias("latest"),
                F.min("folder").alias("first_folder"),
                F.max("folder").alias("last_folder"),
                F.count_if("differs").cast("int").alias("changes"),
            )
            .select("product_id", "latest.*", "first_folder", "last_folder", "changes")
        )
