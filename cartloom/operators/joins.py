"""Join and union helpers for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name; ``fill_missing`` fills missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=fill_missing), dfs
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null join keys match each other."""
    aliases = {key: f"right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def with_totals(
    df: DataFrame, totals: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``totals``, which has one row per group, or a single row if ``group_columns`` is empty."""
    if group_columns:
        return df.join(totals, list(group_columns))
    totals_struct = totals.select(F.struct(*totals.columns)).scalar()
    return df.withColumn("totals", totals_struct).select(*df.columns, "totals.*")
