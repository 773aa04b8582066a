"""Incremental loads of the staging and fact tables from batches of landed lines, for any number of export folders.

Each batch appends the join delta to the fact table: new lines joined to all orders, earlier lines joined to new
orders, and earlier sales joined to newly added products. Reads of earlier batches are pruned to the current
batch's folders and order ID ranges. Loads are idempotent: rerunning a batch completes it without duplicating rows.

The output can be queried directly: ``StoredModel.open(spark, out_dir, folder, staging_dir=out_dir)``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.model.star import FACT_COLUMNS, Model, StoredModel
from cartloom.operators.joins import union_by_name
from cartloom.operators.ranges import covering_ranges, within
from cartloom.session import run_concurrently
from cartloom.sources.loading import parse_tolerant
from cartloom.sources.records import TOLERANT, parse_valid_records
from cartloom.sources.schemas import CATALOG_DATASETS, ORDER_DATASETS, Dataset
from cartloom.sources.staging import BY_FOLDER, Staging
from cartloom.storage.batches import AppendTable
from cartloom.storage.tables import (
    get_schema_ddl,
    create_local_relation,
    table_path,
    write_table,
)

_ORDER_KEYS = ["folder", "order_id"]
_DAY_KEYS = ["folder", "landed_date"]
PROGRESS_METRICS = ("rows_loaded", "lines_waiting", "fact_rows")


class IncrementalModel:
    """A model loaded in batches. Staged rows keep their ``landed_date``; fact rows use the later of line and order."""

    def __init__(self, spark: SparkSession, out_dir: str, catalog_lines: DataFrame):
        """Stage the catalog, which may have new rows since the last run, and open the tables in ``out_dir``."""
        self._spark, self._out_dir = spark, out_dir
        parsed = parse_tolerant(catalog_lines)
        self._catalog = run_concurrently(
            spark,
            lambda dataset: write_table(
                parsed[dataset], out_dir, dataset.table, BY_FOLDER
            ),
            CATALOG_DATASETS,
        )
        self._staged = {
            dataset: self._table(dataset.table, dataset.ddl)
            for dataset in ORDER_DATASETS
        }
        empty_model = Model(
            Staging(lambda dataset: create_local_relation(spark, [], dataset.ddl))
        )
        self._fact = self._table("fact_order_lines", get_schema_ddl(empty_model.fact))
        self._progress = self._table(
            "progress", ", ".join(f"{name} bigint" for name in PROGRESS_METRICS)
        )
        product_ddl = f"folder string, {get_schema_ddl(empty_model.products)}"
        self._products = AppendTable(
            spark, table_path(out_dir, "dim_product"), product_ddl, BY_FOLDER
        )

    def batches(self) -> list[int]:
        """Return the IDs of the batches committed to all tables."""
        return self._progress.batches()

    def model(self) -> StoredModel:
        tables = {
            "fact_order_lines": self._fact.read().drop("landed_date"),
            "dim_product": self._products.read(),
        }
        return StoredModel(self._staging(self.batches()), tables)

    def progress(self) -> DataFrame:
        """Return the ``PROGRESS_METRICS`` deltas, with any number of rows per ``folder`` and ``landed_date``."""
        return self._progress.read()

    def new_products(self, before: int | None = None) -> DataFrame:
        """Return the catalog's dim_product rows that no batch has loaded yet."""
        return Model(Staging.of(self._catalog, BY_FOLDER)).products.exceptAll(
            self._products.read(before)
        )

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Stage the valid records of landed order ``lines`` that have a ``landed_date``, and append new fact rows."""
        incoming = {
            table: parse_valid_records(
                lines, [dataset], TOLERANT, _DAY_KEYS
            ).sortWithinPartitions(*_ORDER_KEYS)
            for dataset, table in self._staged.items()
        }
        incoming[self._products] = self.new_products(before=batch_id)
        added_products = run_concurrently(
            self._spark, lambda table: table.append(incoming[table], batch_id), incoming
        )[self._products]

        current = self._staging([batch_id])
        history = self._staging(self._progress.batches(before=batch_id))
        batch_keys = union_by_name(
            current[dataset].select(*_DAY_KEYS, "order_id")
            for dataset in ORDER_DATASETS
        )
        pruning_filter = _partition_filter(batch_keys) & within(
            "order_id", covering_ranges(batch_keys, "order_id")
        )
        earlier_lines = history.lines.where(pruning_filter)
        earlier_orders = history.orders.where(pruning_filter)
        orders = current.orders.unionByName(earlier_orders)

        new_sales = _join_lines_to_orders(current.lines, orders).unionByName(
            _join_lines_to_orders(earlier_lines, current.orders)
        )
        backfill_sales = _join_lines_to_orders(history.lines, history.orders).where(
            _partition_filter(added_products)
        )
        catalog = Model(history, {"products": self._products.read(before=batch_id + 1)})
        join_inputs = [(new_sales, catalog.products), (backfill_sales, added_products)]
        fact_delta = union_by_name(
            sales.join(catalog.lookup(products), ["folder", "product_id"])
            for sales, products in join_inputs
        )
        fact_delta = self._fact.append(
            fact_delta.select(*_DAY_KEYS, *FACT_COLUMNS), batch_id
        )

        metric_deltas = [
            batch_keys.withColumn("rows_loaded", F.lit(1)),
            fact_delta.select(*_DAY_KEYS, F.lit(1).alias("fact_rows")),
            _waiting(current.lines.unionByName(earlier_lines), orders),
            _waiting(earlier_lines, earlier_orders).withColumn(
                "lines_waiting", -F.col("lines_waiting")
            ),
        ]
        sum_exprs = [F.sum(metric).alias(metric) for metric in PROGRESS_METRICS]
        self._progress.append(
            union_by_name(metric_deltas, fill_missing=True)
            .groupBy(*_DAY_KEYS)
            .agg(*sum_exprs),
            batch_id,
        )

    def _table(self, name: str, ddl: str) -> AppendTable:
        path = table_path(self._out_dir, name)
        return AppendTable(
            self._spark, path, f"folder string, {ddl}, landed_date date", BY_FOLDER
        )

    def _staging(self, batch_ids: Sequence[int]) -> Staging:
        def open_table(dataset: Dataset) -> DataFrame:
            return self._staged[dataset].read_batches(batch_ids).drop("batch")

        return Staging(open_table, BY_FOLDER).replacing(self._catalog)


def _partition_filter(df: DataFrame) -> Column:
    return F.col("folder").isin(
        [row.folder for row in df.select("folder").distinct().collect()]
    )


def _join_lines_to_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    joined = lines.join(
        orders.drop("eval_set").withColumnRenamed("landed_date", "order_date"),
        _ORDER_KEYS,
    )
    return joined.withColumn("landed_date", F.greatest("landed_date", "order_date"))


def _waiting(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the ``lines_waiting`` deltas. A line is pending from when it lands until its first order row lands."""
    orders_first_seen = orders.groupBy(*_ORDER_KEYS).agg(
        F.min("landed_date").alias("known_since")
    )
    line_counts = (
        lines.groupBy(*_ORDER_KEYS, "landed_date")
        .count()
        .join(orders_first_seen, _ORDER_KEYS, "left")
    )
    deltas_expr = "stack(2, landed_date, count, known_since, -count) AS (landed_date, lines_waiting)"
    return (
        line_counts.where("known_since IS NULL OR known_since > landed_date")
        .selectExpr("folder", deltas_expr)
        .dropna()
    )
