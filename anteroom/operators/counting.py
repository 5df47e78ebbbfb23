"""Helpers for zero-filled counts, which report empty groups as 0 instead of omitting them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode, lit


def count_as(name: str) -> Column:
    """Return a row count aggregate aliased as ``name``."""
    return count("*").alias(name)


def with_counts(
    df: DataFrame, counts: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left join ``counts`` to ``df`` on ``join_keys``, filling missing counts with 0."""
    fill_values = {name: 0 for name in counts.columns if name not in join_keys}
    return df.join(counts, list(join_keys), "left").fillna(fill_values)


def cross_join_values(
    df: DataFrame, col_name: str, values: Sequence, data_type: str = "string"
) -> DataFrame:
    """Cross join ``df`` with a short list of literal values to generate report buckets."""
    return df.withColumn(
        col_name, explode(lit(list(values)).cast(f"array<{data_type}>"))
    )
