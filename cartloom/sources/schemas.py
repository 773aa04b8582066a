"""Schemas of the six datasets in an export, including field types and constraints."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    name: str
    type: str
    max_length: int | None = None
    optional: bool = False


@dataclass(frozen=True)
class Dataset:
    name: str
    fields: tuple[Field, ...]

    @property
    def table(self) -> str:
        """The name of the dataset's staging table."""
        return "stg_" + self.name.replace("__", "_")

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


_LINE_FIELDS = (
    Field("order_id", "bigint"),
    Field("product_id", "bigint"),
    Field("add_to_cart_order", "int"),
    Field("reordered", "int"),
)

ORDERS = Dataset(
    "orders",
    (
        Field("order_id", "bigint"),
        Field("user_id", "bigint"),
        Field("eval_set", "string", max_length=10),
        Field("order_number", "int"),
        Field("order_dow", "int"),
        Field("order_hour_of_day", "int"),
        Field("days_since_prior_order", "double", optional=True),
    ),
)
PRIOR_LINES = Dataset("order_products__prior", _LINE_FIELDS)
TRAIN_LINES = Dataset("order_products__train", _LINE_FIELDS)
PRODUCTS = Dataset(
    "products",
    (
        Field("product_id", "bigint"),
        Field("product_name", "string", max_length=500),
        Field("aisle_id", "bigint"),
        Field("department_id", "bigint"),
    ),
)
AISLES = Dataset(
    "aisles", (Field("aisle_id", "bigint"), Field("aisle", "string", max_length=100))
)
DEPARTMENTS = Dataset(
    "departments",
    (Field("department_id", "bigint"), Field("department", "string", max_length=100)),
)

ORDER_DATASETS = (ORDERS, PRIOR_LINES, TRAIN_LINES)
CATALOG_DATASETS = (PRODUCTS, AISLES, DEPARTMENTS)
DATASETS = (*ORDER_DATASETS, *CATALOG_DATASETS)

# Order line datasets, keyed by the eval_set value assigned to their rows.
LINE_DATASETS = {"prior": PRIOR_LINES, "train": TRAIN_LINES}
