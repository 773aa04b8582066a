"""The staging layer: six typed tables with no data quality checks applied."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartloom.operators.joins import union_by_name
from cartloom.sources import schemas
from cartloom.sources.schemas import Dataset
from cartloom.storage import files
from cartloom.storage.batches import AppendTable
from cartloom.storage.tables import table_path

BY_FOLDER = ("folder",)


class Staging:
    """The staging tables of one data set, or of several export folders side by side.

    ``scope`` names the columns that tell independent data sets apart. It is empty for a single data set
    and ``("folder",)`` for several; ids only match within a scope. Tables are opened on first use, so a
    job needs only those that it reads.
    """

    def __init__(
        self, open_table: Callable[[Dataset], DataFrame], scope: Sequence[str] = ()
    ):
        self.scope = tuple(scope)
        self._open_table = open_table
        self._opened: dict[Dataset, DataFrame] = {}

    @classmethod
    def of(
        cls, tables: Mapping[Dataset, DataFrame], scope: Sequence[str] = ()
    ) -> "Staging":
        return cls(tables.__getitem__, scope)

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, folder: str | None = None
    ) -> "Staging":
        """Read ``stg_*.parquet`` from ``data_dir``. If a load put several export folders there, name one."""
        return cls(
            lambda dataset: read_data_set(
                spark, data_dir, dataset.table, dataset.ddl, folder
            )
        )

    def __getitem__(self, dataset: Dataset) -> DataFrame:
        if dataset not in self._opened:
            self._opened[dataset] = self._open_table(dataset)
        return self._opened[dataset]

    def replacing(self, overrides: Mapping[Dataset, DataFrame]) -> "Staging":
        return Staging(
            lambda dataset: (
                overrides[dataset] if dataset in overrides else self[dataset]
            ),
            self.scope,
        )

    def only_lines(self, eval_set: str) -> "Staging":
        """Return a copy with order lines restricted to ``eval_set`` ('prior' or 'train')."""
        excluded_datasets = [
            dataset
            for name, dataset in schemas.LINE_DATASETS.items()
            if name != eval_set
        ]
        return self.replacing(
            {dataset: self[dataset].limit(0) for dataset in excluded_datasets}
        )

    def only_folders(self, folders: Sequence[str]) -> "Staging":
        return Staging(
            lambda dataset: self[dataset].where(F.col("folder").isin(list(folders))),
            self.scope,
        )

    @property
    def orders(self) -> DataFrame:
        return self[schemas.ORDERS]

    @property
    def lines(self) -> DataFrame:
        """The union of both order line tables, with each row tagged by its source table's ``eval_set``."""
        return union_by_name(
            self[dataset].withColumn("eval_set", F.lit(eval_set))
            for eval_set, dataset in schemas.LINE_DATASETS.items()
        )

    @property
    def products(self) -> DataFrame:
        return self[schemas.PRODUCTS]

    @property
    def aisles(self) -> DataFrame:
        return self[schemas.AISLES]

    @property
    def departments(self) -> DataFrame:
        return self[schemas.DEPARTMENTS]


def read_data_set(
    spark: SparkSession, data_dir: str, table: str, ddl: str, folder: str | None = None
) -> DataFrame:
    """Read one export's rows from a table. For streaming output, only committed batches are read."""
    path = table_path(data_dir, table)
    ddl = ddl if folder is None else f"{ddl}, folder string"
    df = spark.read.schema(ddl).parquet(path)
    if folder is None:
        df = require_single_data_set(df, path)
    if "batch" in df.columns:
        df = AppendTable(spark, path, ddl).read()
    return df if folder is None else df.where(F.col("folder") == folder).drop("folder")


def require_single_data_set(df: DataFrame, path: str) -> DataFrame:
    """Drop the ``folder`` partition column. Raise if there are multiple folders, as their IDs would collide."""
    if "folder" not in df.columns:
        return df
    partitions = files.find(df.sparkSession, path, "{folder=*,batch=*/folder=*}")
    if len(set(map(files.base_name, partitions))) > 1:
        raise ValueError(
            f"{path} holds several export folders, which must be read one at a time."
        )
    return df.drop("folder")
