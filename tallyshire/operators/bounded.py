"""Collect small results needed to build a query plan, such as codes and column names."""

from pyspark.sql import DataFrame, Row


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising ValueError instead of truncating if they exceed ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows:,} {description}")
    return rows
