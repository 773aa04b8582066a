"""Register Parquet directories as external tables in the session catalog."""

from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cartloom.storage import files

# Sessions cache the file listings of tables they read. Track each session's tables and locations to refresh them.
_REGISTERED: WeakKeyDictionary[SparkSession, dict[str, str]] = WeakKeyDictionary()


def quoted(*names: str) -> str:
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def register_table(
    spark: SparkSession, name: str, path: str, schema: StructType
) -> None:
    """Create or replace the external table ``name``. Dropping an external table leaves its data files intact."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} exists and is not an external table, so it is not replaced."
            )
        spark.sql(f"DROP TABLE {name}")
    location = files.qualify_path(spark, path)
    spark.catalog.createTable(name, location, "parquet", schema)
    _REGISTERED.setdefault(spark, {})[name] = location


def refresh_tables_at(spark: SparkSession, path: str) -> None:
    """Refresh the tables at ``path`` after an overwrite, in this session and in those that registered them."""
    location = files.qualify_path(spark, path)
    for session, tables in _REGISTERED.copy().items():
        for name in [
            name
            for name, table_location in tables.copy().items()
            if table_location == location
        ]:
            if (
                session.sparkContext is spark.sparkContext
                and spark.catalog.tableExists(name)
            ):
                for target_session in {session, spark}:
                    target_session.catalog.refreshTable(name)
