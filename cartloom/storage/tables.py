"""Readers and writers for tables that are fully overwritten. Writers return the table read back from storage."""

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartloom.storage import files
from cartloom.storage.catalog import refresh_tables_at

# RFC 4180 as expected by spreadsheet and BI tools: quotes are escaped by doubling and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def table_path(folder: str, name: str) -> str:
    return files.join(folder, f"{name}.parquet")


def get_schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    _create_overwrite_writer(rows, partition_by).parquet(table_path(folder, name))
    refresh_tables_at(rows.sparkSession, table_path(folder, name))
    return read_table(rows.sparkSession, folder, name, rows.schema)


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table with an explicit schema, which preserves partition column types and works without data files."""
    return (
        spark.read.schema(schema)
        .parquet(table_path(folder, name))
        .select(*schema.names)
    )


def write_csv(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write CSV files with headers, encoding nulls as empty fields and empty strings as ``""``."""
    _create_overwrite_writer(rows, partition_by).options(**CSV_DIALECT).csv(
        path, nullValue="", emptyValue='""'
    )
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    # Unquoted empty fields are always null. A nullValue that never occurs in the data keeps "" as an empty string.
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, multiLine=True, nullValue=uuid.uuid4().hex
    )
    return reader.csv(path).select(*schema.names)


def truncate_csv(spark: SparkSession, path: str) -> None:
    """Overwrite a CSV table with an empty one that has no data files."""
    _create_overwrite_writer(
        create_local_relation(spark, [], "part string, value string"), ["part"]
    ).csv(path)


def add_csv_headers(partitions_df: DataFrame, path: str, header: Sequence[str]) -> None:
    """Append a header-only file to each of the given partitions of a CSV table."""
    header_columns = [F.lit(name).alias(name) for name in header]
    partitions_df.select("*", *header_columns).write.partitionBy(
        *partitions_df.columns
    ).csv(path, mode="append")


def create_local_relation(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which needs no Python worker and has a known size."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _create_overwrite_writer(rows: DataFrame, partition_by: Sequence[str]):
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.partitionBy(*partition_by) if partition_by else writer
