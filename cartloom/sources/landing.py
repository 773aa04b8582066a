"""Landing layer: raw CSV files stored as one row per text line, the input to every load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartloom.operators.joins import union_by_name
from cartloom.sources.schemas import CATALOG_DATASETS, DATASETS, ORDER_DATASETS
from cartloom.storage import files
from cartloom.storage.scratch import materialize
from cartloom.storage.tables import table_path

LANDED_DDL = "file_path string, line_no int, folder string, dataset string, landed_at timestamp_ntz, line string"
ORDER_LANDING_TABLE = "raw_order_csv"
CATALOG_LANDING_TABLE = "raw_catalog_csv"
LANDING_TABLES = {
    ORDER_LANDING_TABLE: ORDER_DATASETS,
    CATALOG_LANDING_TABLE: CATALOG_DATASETS,
}

_DATASET_NAMES = [dataset.name for dataset in DATASETS]


def read_landing(spark: SparkSession, data_dir: str, *tables: str) -> DataFrame:
    """Read raw lines from the given Parquet landing tables, or from both tables by default."""

    def read_landing_table(table: str) -> DataFrame:
        # An explicit dataset filter lets Spark prune this table from queries on other datasets.
        dataset_filter = " OR ".join(
            f"dataset = '{dataset.name}'" for dataset in LANDING_TABLES[table]
        )
        return (
            spark.read.schema(LANDED_DDL)
            .parquet(table_path(data_dir, table))
            .where(dataset_filter)
        )

    return union_by_name(map(read_landing_table, tables or LANDING_TABLES))


def land_csv_folders(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read the plain or gzip CSV files in export folders, such as ``orders.csv`` or ``orders-07.csv.gz``.

    Large uncompressed files are read in parallel. Line numbers are derived from per-split line counts, so numbering
    does not force a file through a single task. The text is materialized so gzip files are decompressed only once.
    """
    folder_names = [files.base_name(folder) for folder in folders]
    if len(set(folder_names)) < len(folder_names):
        raise ValueError(
            f"Export folders must have different names: {', '.join(map(str, folders))}"
        )
    pattern = "{" + ",".join(_DATASET_NAMES) + "}{,-*}.csv{,.gz}"
    for folder in folders:
        if not files.find(spark, folder, pattern):
            raise FileNotFoundError(
                f"{folder}: missing input, no CSV file of any dataset"
            )

    raw_lines = spark.read.text(
        [files.escape_glob(folder) for folder in folders], pathGlobFilter=pattern
    ).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_modification_time").alias("modified"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    raw_lines = materialize(raw_lines, "landed-text")
    preceding_splits = (
        Window.partitionBy("uri")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    file_path = F.url_decode(
        F.replace(F.substring_index("uri", "/", -2), F.lit("+"), F.lit("%2B"))
    )
    split_metadata = (
        raw_lines.groupBy("uri", "split", "modified")
        .agg(F.min("row").alias("first_row"), F.count("*").alias("lines"))
        .select(
            "uri",
            "split",
            (
                F.zeroifnull(F.sum("lines").over(preceding_splits))
                + 1
                - F.col("first_row")
            ).alias("shift"),
            file_path.alias("file_path"),
            F.substring_index(file_path, "/", 1).alias("folder"),
            F.regexp_extract(file_path, f"/({'|'.join(_DATASET_NAMES)})", 1).alias(
                "dataset"
            ),
            F.convert_timezone(None, F.lit("UTC"), F.col("modified")).alias(
                "landed_at"
            ),
        )
    )
    line_no = (F.col("row") + F.col("shift")).cast("int").alias("line_no")
    lines_with_metadata = raw_lines.join(
        materialize(split_metadata, "landed-splits"), ["uri", "split"]
    )
    return lines_with_metadata.select(
        "file_path", line_no, "folder", "dataset", "landed_at", "line"
    )


def append_landing(lines: DataFrame, data_dir: str) -> None:
    """Append lines to the two landing tables read by batch and streaming jobs, skipping files already ingested."""
    spark = lines.sparkSession
    for table, datasets in LANDING_TABLES.items():
        path = table_path(data_dir, table)
        new_lines = lines.where(
            F.col("dataset").isin([dataset.name for dataset in datasets])
        )
        if files.find(spark, path, "*.parquet"):
            ingested_files = materialize(
                read_landing(spark, data_dir, table).select("file_path").distinct(),
                "landed-files",
            )
            new_lines = new_lines.join(ingested_files, "file_path", "left_anti")
        new_lines.write.parquet(path, mode="append")
