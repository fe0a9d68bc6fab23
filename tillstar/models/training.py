"""Data preparation helpers for reproducible model training."""

from pyspark.sql import DataFrame


def repartition_deterministically(
    df: DataFrame, partitions: int, *keys: str
) -> DataFrame:
    """Repartition and sort by ``keys`` only, because seeded MLlib fits still depend on partitioning and row order."""
    return df.repartition(partitions, *keys).sortWithinPartitions(*keys)


def get_holdout_year(df: DataFrame, date_col: str) -> int:
    """Return the year to hold out for testing: the latest year in ``date_col``, or 0 if ``df`` is empty."""
    return df.selectExpr(f"coalesce(year(max({date_col})), 0)").first()[0]
