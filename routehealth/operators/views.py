"""Helpers for interactive queries: grouped counts and view previews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VIEW_ROW_LIMIT = 1000


def count_by(df: DataFrame, key: str, count_column: str = "count") -> DataFrame:
    """Count rows grouped by ``key``. Nulls form their own group."""
    return df.groupBy(key).agg(F.count("*").alias(count_column))


def count_below(df: DataFrame, key: str, bound: float = 30) -> DataFrame:
    """Count rows with ``key`` below ``bound``, grouped and sorted by ``floor(key)``."""
    value = F.col(key)
    filtered_df = df.filter((value < bound) & (value > float("-inf")))
    return count_by(filtered_df.select(F.floor(value).alias(key)), key).orderBy(key)


def count_matching(df: DataFrame, key: str, column: str, value: object) -> DataFrame:
    """Count rows where ``column`` equals ``value``, grouped and sorted by ``key``."""
    return count_by(df.filter(F.col(column) == F.lit(value)), key).orderBy(key)


def select_view(
    spark: SparkSession, view: str, order_by: Sequence[str], limit: int = VIEW_ROW_LIMIT
) -> DataFrame:
    """Return the first rows of a view. ``order_by`` is required to make the limit deterministic."""
    return spark.table(view).orderBy(*order_by).limit(limit)
