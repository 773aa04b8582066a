"""Audits across landed files and export folders, for issues that row-level checks cannot detect."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartloom.functions.ratios import percent
from cartloom.model.star import Model
from cartloom.model.totals import LINE_TOTALS, rollup_totals
from cartloom.sources.records import is_record


def landed_files(lines: DataFrame) -> DataFrame:
    """Return each landed file with its landing time, number of ``records`` and content ``fingerprint``.

    The fingerprint XORs SHA-256 hashes of each record and its line number, so a large file can be split
    across tasks and only one row per file is shuffled.
    """
    # Take two chunks of 15 hex digits, so that each fits in a bigint.
    hash_parts = [
        F.bit_xor(F.conv(F.substring("digest", start, 15), 16, 10).cast("bigint"))
        for start in (1, 16)
    ]
    return (
        lines.withColumn(
            "digest",
            F.when(is_record(), F.sha2(F.concat_ws(":", "line_no", "line"), 256)),
        )
        .groupBy("folder", "dataset", "file_path")
        .agg(
            F.min("landed_at").alias("landed_at"),
            F.count("digest").alias("records"),
            F.array(*hash_parts).alias("fingerprint"),
        )
    )


def with_original_file(files_df: DataFrame, *precedence: str) -> DataFrame:
    """Add ``original_file``: the first file with the same records, by ``precedence``, landing time and path."""
    content_window = Window.partitionBy("folder", "dataset", "records", "fingerprint")
    first_path = F.first("file_path").over(
        content_window.orderBy(*precedence, "landed_at", "file_path")
    )
    return files_df.withColumn(
        "original_file",
        F.when(F.col("records") > 0, first_path).otherwise(F.col("file_path")),
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files whose records and line numbers match an earlier file in the same folder and dataset.

    A load without deduplication counts these records twice.
    """
    duplicates = with_original_file(landed_files(lines)).where(
        "file_path != original_file"
    )
    return duplicates.select(
        "folder", "dataset", "file_path", "landed_at", "original_file", "records"
    )


def compute_department_drift(model: Model, folders: DataFrame) -> DataFrame:
    """Compute items, item share and reorder rate per department and export folder, with folder-to-folder changes.

    Each of the landed ``folders`` has a row for every department with sales in any folder, zero-filled where it
    sold nothing. A sudden change suggests a truncated export or a reorganised catalogue; a uniform truncation
    only shows in ``items_change``. ``model`` must be a multi-folder model.
    """
    dept_window = Window.partitionBy("department").orderBy("folder")
    metrics = {
        "items": F.zeroifnull("items"),
        "share_pct": F.zeroifnull(
            percent("items", F.sum("items").over(Window.partitionBy("folder")))
        ),
        "reorder_rate_pct": percent("flag_sum", "flag_count"),
    }
    changes = {
        f"{name.removesuffix('_pct')}_change": F.col(name)
        - F.lag(name).over(dept_window)
        for name in metrics
    }
    sales_by_folder = F.map_from_entries(
        F.collect_list(F.struct("folder", F.struct(*LINE_TOTALS)))
    )
    return (
        model.product_sales.groupBy("folder", "department")
        .agg(*rollup_totals())
        .groupBy("department")
        .agg(sales_by_folder.alias("sales"))
        .withColumn("folders", folders.agg(F.collect_set("folder")).scalar())
        .withColumn("folder", F.explode("folders"))
        .withColumn("sales", F.try_element_at("sales", "folder"))
        .select("folder", "department", "sales.*")
        .withColumns(metrics)
        .withColumns({"previous_folder": F.lag("folder").over(dept_window), **changes})
        .select("folder", "department", *metrics, "previous_folder", *changes)
    )
