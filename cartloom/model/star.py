"""The star schema, derived from staging on demand or read from its stored tables.

The fact is every order line inner-joined to its order and its product. Nothing is deduplicated: a line
whose order was delivered twice counts twice, and the quality checks say so.

Few reports need the wide fact. A model therefore also offers it summed per order and per product, and
computes those summaries with ids and numbers only: names come from the catalogue after the shuffles.
"""

from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from functools import cached_property, partial, wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.functions.labels import day_name, time_slot
from cartloom.functions.sets import ArraySets, BitSets, SetEncoding, set_encoding
from cartloom.model.customers import REJOINED_PREFIX, customer_columns, customer_sums
from cartloom.model.totals import (
    LINE_CHECKS,
    LINE_TOTALS,
    line_totals,
    line_violations,
    rollup_totals,
    weighted_totals,
    weighted_violations,
)
from cartloom.operators.counting import WrittenRows
from cartloom.operators.joins import join_null_safe
from cartloom.operators.sizes import (
    MAX_BROADCAST_BYTES,
    MAX_BROADCAST_ROWS,
    bounded_tasks,
    estimate_size_bytes,
)
from cartloom.operators.skew import KeyedTable, materialize_with_skew_join
from cartloom.session import run_concurrently, temporary_defaults
from cartloom.sources import schemas
from cartloom.sources.loading import stage_folder
from cartloom.sources.staging import Staging, read_data_set
from cartloom.storage import files
from cartloom.storage.scratch import materialize
from cartloom.storage.tables import get_schema_ddl, create_local_relation, write_table

ORDER_ATTRIBUTES = (
    "user_id",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
)
PRODUCT_ATTRIBUTES = (
    "product_name",
    "aisle",
    "department",
    "aisle_id",
    "department_id",
)
CATEGORY_COLUMNS = ("department", "aisle")
FACT_COLUMNS = (
    *schemas.PRIOR_LINES.columns,
    "eval_set",
    *ORDER_ATTRIBUTES,
    *PRODUCT_ATTRIBUTES,
)

# The stored tables, and the attribute of a model that holds each.
TABLES = {
    "fact_order_lines": "fact",
    "dim_customer": "customer_dimension",
    "dim_product": "products",
    "dim_time": "times",
}
# What is stored beside them, so that the folder can answer every report by itself.
CUSTOMER_TOTALS = "customer_totals"
INPUTS_FOLDER = "inputs"
PERSISTED_INPUTS = (schemas.ORDERS, *schemas.CATALOG_DATASETS)
# Once the product names outgrow parquet's dictionary, by default 1 MB, the fact spells them out line by line.
PARQUET_COMPRESSION_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.dictionary.page.size": str(4 << 20),
}


class Model:
    """The fact, its dimensions and its summaries, as lazy DataFrames over staging tables.

    ``computed`` supplies frames by name, such as ``products`` or ``lines``, that are not to be derived.
    """

    def __init__(
        self, staging: Staging, computed: Mapping[str, DataFrame] | None = None
    ):
        self.staging = staging
        self.scope = staging.scope
        self._computed: dict[str, DataFrame] = {}
        self._adopt(computed or {})

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, folder: str | None = None
    ) -> "Model":
        """The model of the staging tables in ``data_dir``; see :meth:`Staging.read`."""
        return Model(Staging.read(spark, data_dir, folder))

    @classmethod
    def from_csv(
        cls, spark: SparkSession, input_dir: str, strict: bool = True
    ) -> "Model":
        """The model of the CSV files in one export folder; see :func:`stage_folder`."""
        return Model(stage_folder(spark, input_dir, strict)).keep("products")

    @property
    def spark(self) -> SparkSession:
        return self.staging.orders.sparkSession

    @cached_property
    def products(self) -> DataFrame:
        """dim_product: the products whose aisle and department exist, with those names."""
        return (
            self.staging.products.join(self.staging.aisles, self.keys("aisle_id"))
            .join(self.staging.departments, self.keys("department_id"))
            .select(*self.keys("product_id"), *PRODUCT_ATTRIBUTES)
        )

    @cached_property
    def times(self) -> DataFrame:
        """dim_time: every weekday and hour at which an order was placed, with their labels."""
        moments = self.staging.orders.select(
            *self.keys("order_dow", "order_hour_of_day")
        ).distinct()
        return moments.withColumns({"day_name": day_name(), "time_slot": time_slot()})

    @cached_property
    def customer_totals(self) -> DataFrame:
        """The sums of each user with a fact row; orders without a user count as one customer."""
        departments = self.department_id_sets
        totals = self.order_totals(departments).withColumn("earlier_items", F.lit(0))
        sums = customer_sums(totals, self.orders, departments, self.scope)
        return sums.withColumn("distinct_departments", departments.size()).drop(
            *departments.columns
        )

    @property
    def customers(self) -> DataFrame:
        """Each customer's measures over their fact rows, and the two sums behind their reorder rate."""
        return self.customer_totals.select(
            *self.scope, *customer_columns(), "flag_sum", "flag_count"
        )

    @property
    def customer_dimension(self) -> DataFrame:
        """dim_customer: the same measures as they are published, which differ where an order has several rows."""
        return self.customer_totals.select(
            *self.scope, *customer_columns(REJOINED_PREFIX)
        )

    @cached_property
    def fact(self) -> DataFrame:
        """fact_order_lines: every line with the attributes of its order and its product."""
        return self._with_names(self.sales)

    @cached_property
    def lines(self) -> DataFrame:
        """All staged lines."""
        return self.staging.lines

    @cached_property
    def orders(self) -> KeyedTable:
        """The staged orders, for joins with figures per order."""
        return KeyedTable(self.staging.orders.drop("eval_set"), self.keys("order_id"))

    @cached_property
    def sales(self) -> DataFrame:
        """Lines with their orders. This is the one large shuffle, so it carries no names."""
        return self.lines.join(self.orders.rows, self.keys("order_id"))

    @cached_property
    def baskets(self) -> DataFrame:
        """The fact per order: its attributes and line totals. An order delivered twice has two rows."""
        return self.orders.join(self.order_totals())

    @cached_property
    def product_sales(self) -> DataFrame:
        """The fact per product: each sold product's attributes and line totals."""
        totals = self.sales.groupBy(*self.keys("product_id")).agg(*line_totals())
        return totals.join(self.lookup(self.products), self.keys("product_id"))

    @cached_property
    def product_summary(self) -> DataFrame:
        """The product sales, with the number of fact rows that fail each of the ``LINE_CHECKS``."""
        return self._weighted_product_sales()

    @cached_property
    def order_summary(self) -> DataFrame:
        """The order totals with every set that a standing report needs, and the ``order_rows`` staged for each."""
        order = self.keys("order_id")
        totals = self.order_totals(
            self.department_id_sets,
            self.department_sets,
            self.shelf_sets,
            self.product_sets,
        )
        staged = self.orders.rows.groupBy(*order).agg(F.count("*").alias("order_rows"))
        return totals.join(staged, order, "left").fillna(0, ["order_rows"])

    @cached_property
    def department_sets(self) -> SetEncoding:
        """The best way to hold sets of department names."""
        return set_encoding(self.staging.departments, "department")

    @cached_property
    def department_id_sets(self) -> SetEncoding:
        return set_encoding(self.staging.departments, "department_id")

    @cached_property
    def shelf_sets(self) -> SetEncoding:
        """A shelf is the names of a department and an aisle."""
        return set_encoding(
            self.products.select(*CATEGORY_COLUMNS).distinct(),
            "shelf",
            F.struct(*CATEGORY_COLUMNS),
        )

    @cached_property
    def product_sets(self) -> SetEncoding:
        return ArraySets("product_id")

    @property
    def is_summarised(self) -> bool:
        """Whether :meth:`keep_summaries` has stored the order summary, so that the lines need not be read again."""
        return "order_summary" in self._computed

    def keys(self, *columns: str) -> list[str]:
        """These columns as a join or grouping key, which never reaches across export folders."""
        return [*self.scope, *columns]

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Mark a frame no larger than the catalogue for broadcast, if the catalogue is measured to be small.

        A larger one is shuffled, and adaptive execution splits the partitions of best sellers.
        """
        return F.broadcast(rows) if self._catalog_is_small else rows

    def bounded_tasks(self) -> AbstractContextManager[None]:
        """A block for actions on this model, whose tasks need no more memory as the lines grow."""
        return bounded_tasks(self.lines)

    def compute(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Run a pass over this model now, in :meth:`bounded_tasks`, and go on from its stored result."""
        with self.bounded_tasks():
            return materialize_with_skew_join(rows, purpose)

    def listed_lines(self, *product_columns: Column | str) -> DataFrame:
        """The lines whose product is in dim_product, with the given columns of that dimension."""
        catalog = self.products.select(*self.keys("product_id"), *product_columns)
        return self.lines.join(self.lookup(catalog), self.keys("product_id"))

    def fact_of(self, products: DataFrame, by_order: bool = False) -> DataFrame:
        """The fact of some rows of dim_product, with any columns added to them. No other line is shuffled.

        ``by_order`` asks for a join that leaves the lines partitioned by order, for a caller that groups by it.
        """
        lines = self.lines.join(self.lookup(products), self.keys("product_id"))
        return lines.join(
            self.orders.rows.hint("merge") if by_order else self.orders.rows,
            self.keys("order_id"),
        )

    def fact_with(self, *product_columns: Column) -> DataFrame:
        """The fact with more columns, which are computed once per product rather than once per line."""
        return self.sales.join(
            self.lookup(self.products.select("*", *product_columns)),
            self.keys("product_id"),
        )

    def purchases_of(self, products: DataFrame) -> DataFrame:
        """The orders that hold these rows of dim_product, at least once each: enough for distinct counts."""
        if not self.is_summarised:
            return self.fact_of(products)
        held = self.product_sets.explode(self.order_totals(self.product_sets))
        return self.orders.join(
            held.join(self.lookup(products), self.keys("product_id"))
        )

    def department_sales(self) -> DataFrame:
        """The line totals of each selling department."""
        totals = self.product_sales.groupBy(*self.keys("department")).agg(
            *rollup_totals()
        )
        return (
            totals
            if "product_sales" in self._computed
            else self.compute(totals, "department-sales")
        )

    def lines_per_product(self) -> DataFrame:
        """Each product's ``count`` of lines, which no count of its orders exceeds. No line is shuffled for it."""
        return self.lines.groupBy(*self.keys("product_id")).count()

    def only_products(self, products: DataFrame) -> "Model":
        """The model of the lines of some stored rows of dim_product."""
        return Model(self.staging, {"lines": self.lines, "products": products})

    def order_totals(self, *sets: SetEncoding) -> DataFrame:
        """Per order id of the listed lines, known or not: their totals, and these sets of product attributes.

        Lines are summed before they meet their orders. That shrinks the shuffle by the basket size, and an
        order with a third of all lines leaves each task as one row.
        """
        order = self.keys("order_id")
        columns = [
            *order,
            *LINE_TOTALS,
            *(column for encoding in sets for column in encoding.columns),
        ]
        if self._summary_has(columns):
            return self.order_summary.select(*columns)
        lines = self.listed_lines(
            *(column for encoding in sets for column in encoding.encode())
        )
        collected = (column for encoding in sets for column in encoding.collect())
        return lines.groupBy(*order).agg(*line_totals(), *collected)

    def basket_sets(self, sets: SetEncoding) -> DataFrame:
        """One row per order of the fact, with the set of a product attribute over its lines."""
        columns = self.keys("order_id", *sets.columns)
        if self._summary_has(columns):
            return self.order_summary.where("order_rows > 0").select(*columns)
        return self.orders.known(self.order_totals(sets).select(*columns))

    def few_orders_with_repeats(self) -> DataFrame | None:
        """The orders that have a product in the fact more than once, with their ``order_rows``, marked for broadcast.

        None if no order summary tells which they are, or if they are too many to broadcast.
        """
        if not self._summary_has(self.product_sets.columns):
            return None
        repeating = self.order_summary.where(
            F.col("items") * F.col("order_rows") > self.product_sets.size()
        )
        orders = materialize(
            repeating.select(*self.keys("order_id"), "order_rows"),
            "orders-with-repeats",
        )
        return F.broadcast(orders) if orders.count() <= MAX_BROADCAST_ROWS else None

    def fact_to_write(self) -> DataFrame:
        """The fact by a shuffle join, which shares the costly encoding of its wide rows among all tasks."""
        return self._with_names(
            self.lines.join(self.orders.rows.hint("merge"), self.keys("order_id"))
        )

    def keep(self, *frames: str) -> "Model":
        """Compute the named frames now and once, for work that reads them several times."""
        pending = {
            name: getattr(self, name) for name in frames if name not in self._computed
        }
        with (
            self.bounded_tasks()
            if pending.keys() - {"products", "times"}
            else nullcontext()
        ):
            self._adopt(
                run_concurrently(
                    self.spark, lambda name: materialize(pending[name], name), pending
                )
            )
        return self

    def keep_summaries(self) -> "Model":
        """Prepare for many reports: two passes over the lines give all that the standing ones need."""
        self.keep("order_summary")
        self.keep("product_summary", "baskets", CUSTOMER_TOTALS)
        if "product_sales" not in self._computed:
            self._adopt({"product_sales": self.product_summary.drop(*LINE_CHECKS)})
        return self

    def store(self, out_dir: str, counter: WrittenRows | None = None) -> "StoredModel":
        """Replace the four tables, and beside them the customers' sums, the orders and the catalogue.

        Returns the model that reads them. Catalog tables and views over that folder show the new rows.
        A ``counter`` gets the sizes of the four tables.
        """

        def write(rows: DataFrame, table: str, *subfolder: str) -> DataFrame:
            rows = counter.watch(table, rows) if counter and table in TABLES else rows
            return write_table(rows, files.join(out_dir, *subfolder), table, self.scope)

        # The others join the stored dimension, whose size is a fact even if catalogue ids repeat.
        products = write(self.products, "dim_product")
        source = Model(self.staging, self._computed | {"products": products})

        def write_customers() -> DataFrame:
            source.customer_totals = write(source.customer_totals, CUSTOMER_TOTALS)
            return write(source.customer_dimension, "dim_customer")

        writers = {
            "fact_order_lines": lambda: write(
                source.fact_to_write(), "fact_order_lines"
            ),
            "dim_customer": write_customers,
            "dim_time": lambda: write(source.times, "dim_time"),
            **{
                dataset: partial(
                    write, self.staging[dataset], dataset.table, INPUTS_FOLDER
                )
                for dataset in PERSISTED_INPUTS
            },
        }
        with self.bounded_tasks(), temporary_defaults(
            self.spark, PARQUET_COMPRESSION_CONF
        ):
            written = run_concurrently(
                self.spark, lambda table: writers[table](), writers
            ) | {"dim_product": products}
        staging = self.staging.replacing(
            {dataset: written[dataset] for dataset in PERSISTED_INPUTS}
        )
        return StoredModel(
            staging, {table: written[table] for table in TABLES}, source.customer_totals
        )

    @cached_property
    def _catalog_is_small(self) -> bool:
        if "products" in self._computed:
            # Repeated ids multiply the dimension with rows that compress to next to nothing.
            return (
                estimate_size_bytes(self.products) <= MAX_BROADCAST_BYTES
                and self.products.count() <= MAX_BROADCAST_ROWS
            )
        return (
            estimate_size_bytes(
                *(self.staging[dataset] for dataset in schemas.CATALOG_DATASETS)
            )
            <= MAX_BROADCAST_BYTES
        )

    def _summary_has(self, columns: Sequence[str]) -> bool:
        return self.is_summarised and set(columns) <= set(self.order_summary.columns)

    def _weighted_product_sales(self) -> DataFrame:
        """A line counts once per row of its order, so only the unknown and the repeated orders need be joined.

        No line is shuffled while those are measured to be few.
        """
        order = self.keys("order_id")
        product = self.keys("product_id")
        odd = materialize(
            self.order_summary.where("order_rows != 1").select(*order, "order_rows"),
            "odd-orders",
        )
        lines = self.lines.join(
            F.broadcast(odd) if odd.count() <= MAX_BROADCAST_ROWS else odd,
            order,
            "left",
        )
        sold = lines.fillna(1, ["order_rows"]).where("order_rows > 0")
        # A line without an order id never reaches the fact, so it fails no check.
        violations = weighted_violations("if(order_id IS NULL, 0, order_rows)")
        totals = sold.groupBy(*product).agg(*weighted_totals("order_rows"), *violations)
        return totals.join(self.lookup(self.products), product)

    def _with_names(self, sales: DataFrame) -> DataFrame:
        return sales.join(self.lookup(self.products), self.keys("product_id")).select(
            *self.keys(*FACT_COLUMNS)
        )

    def _adopt(self, frames: Mapping[str, DataFrame]) -> None:
        for name, frame in frames.items():
            setattr(self, name, frame)
        self._computed.update(frames)


class StoredModel(Model):
    """A model whose reports answer from a stored fact, and so never join lines to orders again.

    ``tables`` holds the fact and any of the dimensions. What is not stored is derived from staging.
    """

    def __init__(
        self,
        staging: Staging,
        tables: Mapping[str, DataFrame],
        customer_totals: DataFrame | None = None,
    ):
        frames = {
            TABLES[table]: rows
            for table, rows in tables.items()
            if table != "dim_customer"
        }
        super().__init__(
            staging,
            (
                frames
                if customer_totals is None
                else frames | {CUSTOMER_TOTALS: customer_totals}
            ),
        )
        self.tables = dict(tables)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        model_dir: str,
        folder: str | None = None,
        staging_dir: str | None = None,
    ) -> "StoredModel":
        """Read what :meth:`Model.store` or a stream wrote to ``model_dir``, or one export ``folder`` of it.

        The orders and the catalogue are taken from there too, unless a ``staging_dir`` is given. The audits of
        the staged lines need one.
        """
        staging = Staging.read(
            spark, staging_dir or files.join(model_dir, INPUTS_FOLDER), folder
        )
        layouts = Model(
            Staging(lambda dataset: create_local_relation(spark, [], dataset.ddl))
        )
        stored = {
            table: read_data_set(
                spark, model_dir, table, get_schema_ddl(getattr(layouts, frame)), folder
            )
            for table, frame in (TABLES | {CUSTOMER_TOTALS: CUSTOMER_TOTALS}).items()
            if frame == "fact" or files.find(spark, model_dir, f"{table}.parquet")
        }
        customer_totals = stored.pop(CUSTOMER_TOTALS, None)
        return cls(staging, stored, customer_totals)

    @cached_property
    def baskets(self) -> DataFrame:
        return self.fact.groupBy(*self.keys("order_id", *ORDER_ATTRIBUTES)).agg(
            *line_totals()
        )

    @cached_property
    def product_sales(self) -> DataFrame:
        return self.fact.groupBy(*self.keys("product_id", *PRODUCT_ATTRIBUTES)).agg(
            *line_totals()
        )

    @cached_property
    def product_summary(self) -> DataFrame:
        return self.fact.groupBy(*self.keys("product_id", *PRODUCT_ATTRIBUTES)).agg(
            *line_totals(), *line_violations()
        )

    @cached_property
    def basket_summary(self) -> DataFrame:
        """The baskets with their sets of departments and shelves."""
        lines = self._with_shelves(self.fact_with(*self.department_sets.encode()))
        sets = [*self.department_sets.collect(), *self.shelf_sets.collect()]
        return lines.groupBy(*self.keys("order_id", *ORDER_ATTRIBUTES)).agg(
            *line_totals(), *sets
        )

    @cached_property
    def basket_products(self) -> DataFrame:
        """Each order's set of products. Collecting those sorts the lines, so it is done on the two ids alone."""
        return self._sets_of_fact(self.product_sets)

    @property
    def is_summarised(self) -> bool:
        return "basket_summary" in self._computed

    def bounded_tasks(self) -> AbstractContextManager[None]:
        return bounded_tasks(self.fact)

    def fact_of(self, products: DataFrame, by_order: bool = False) -> DataFrame:
        # The attributes settle which lines belong to a product whose id is listed more than once. Lines
        # are matched by id first, so that only those of the wanted products are compared.
        attributes = F.struct(*PRODUCT_ATTRIBUTES)
        others = [
            column for column in products.columns if column not in PRODUCT_ATTRIBUTES
        ]
        wanted = products.groupBy(*others).agg(
            F.collect_set(attributes).alias("listings")
        )
        lines = self.fact.join(self.lookup(wanted), self.keys("product_id"))
        return lines.where(F.array_contains("listings", attributes)).drop("listings")

    def fact_with(self, *product_columns: Column) -> DataFrame:
        return self.fact.select("*", *product_columns)

    def purchases_of(self, products: DataFrame) -> DataFrame:
        return self.fact_of(products)

    def basket_sets(self, sets: SetEncoding) -> DataFrame:
        if sets is self.product_sets:
            return self.basket_products
        if self.is_summarised and sets in (self.department_sets, self.shelf_sets):
            # An order whose rows disagree has a basket for each.
            return sets.merge(self.basket_summary, self.keys("order_id"))
        return self._sets_of_fact(sets)

    def lines_per_product(self) -> DataFrame:
        return self.fact.groupBy(*self.keys("product_id")).count()

    def only_products(self, products: DataFrame) -> "Model":
        return StoredModel(
            self.staging,
            {"fact_order_lines": self.fact_of(products), "dim_product": products},
        )

    def keep_summaries(self) -> "Model":
        """Prepare for many reports: three scans of the fact give the standing ones all but each product's buyers."""
        self.keep(
            "basket_summary", "basket_products", "product_summary", CUSTOMER_TOTALS
        )
        baskets = self.basket_summary.select(
            *self.keys("order_id", *ORDER_ATTRIBUTES, *LINE_TOTALS)
        )
        self._adopt(
            {
                "baskets": baskets,
                "product_sales": self.product_summary.drop(*LINE_CHECKS),
            }
        )
        return self

    def only_folders(self, folders: Sequence[str]) -> "StoredModel":
        is_chosen = F.col("folder").isin(list(folders))
        tables = {name: table.where(is_chosen) for name, table in self.tables.items()}
        return StoredModel(
            self.staging.only_folders(folders),
            tables,
            self.customer_totals.where(is_chosen),
        )

    def _summary_has(self, columns: Sequence[str]) -> bool:
        # Order totals include the lines of unknown orders, which the fact lacks.
        return False

    def _sets_of_fact(self, sets: SetEncoding) -> DataFrame:
        members = self.fact.select(*self.keys("order_id"), *sets.encode())
        return members.groupBy(*self.keys("order_id")).agg(*sets.collect())

    def _with_shelves(self, lines: DataFrame) -> DataFrame:
        """Add each line's encoded shelf. Shelves that fit in bits are few, and each one's bit is searched for once."""
        if not isinstance(self.shelf_sets, BitSets):
            return lines.select("*", *self.shelf_sets.encode())
        shelves = (
            self.products.select(*CATEGORY_COLUMNS)
            .distinct()
            .select("*", *self.shelf_sets.encode())
        )
        return join_null_safe(lines, F.broadcast(shelves), CATEGORY_COLUMNS, "left")


def in_bounded_tasks(analysis: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an analysis of a model run when it is called, in :meth:`Model.bounded_tasks`. Its rows have no order."""

    @wraps(analysis)
    def run(model: Model, *arguments, **parameters) -> DataFrame:
        with model.bounded_tasks():
            return model.compute(
                analysis(model, *arguments, **parameters), analysis.__name__
            )

    return run
