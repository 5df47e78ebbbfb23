"""Ranking, pagination and running aggregates that never put a whole table or group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from anteroom.operators.joins import lookup
from anteroom.sources.scratch import materialize

Order = Sequence[Column | str]

# Pages that end within this many rows use a top-N query instead of a full sort.
LEADING_ROWS = 10_000


def top_n(
    df: DataFrame, limit: int, order_by: Order, per: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``limit`` rows overall or in each ``per`` group, with a 1-based ``rank``.

    For limits up to 1,000, Spark keeps only that many rows per group in each task before the
    shuffle, regardless of group size.
    """
    if not per:
        df = df.orderBy(*order_by).limit(limit)
    rank = row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= limit)


def page(
    df: DataFrame, order_by: Order, offset: int = 0, limit: int | None = None
) -> DataFrame:
    """Skip ``offset`` rows and return up to ``limit`` rows, with their 1-based ``position``."""
    if limit is not None and offset + limit <= LEADING_ROWS:
        numbered = top_n(df, offset + limit, order_by)
        position = col("rank").cast("long")
    else:
        numbered = _with_prefix_aggregate(df, order_by, F.sum, lit(1))
        position = zeroifnull("_earlier_ranges") + zeroifnull("_this_range") + 1
    is_in_page = (
        position > offset
        if limit is None
        else position.between(offset + 1, offset + limit)
    )
    return numbered.where(is_in_page).select(*df.columns, position.alias("position"))


def with_rank(df: DataFrame, per: Sequence[str], order_by: Order) -> DataFrame:
    """Add a 1-based ``rank`` within each ``per`` group. Scales to groups of any size."""
    numbered = page(df, [*per, *order_by]).withColumn("_group", struct(*per))
    group_starts = materialize(
        numbered.groupBy("_group").agg(F.min("position").alias("_start"))
    )
    ranked = lookup(numbered, group_starts, "_group", spread_by="position")
    return ranked.select(
        *df.columns, (col("position") - col("_start") + 1).alias("rank")
    )


def with_preceding_max(
    df: DataFrame, order_by: Order, value_col: str, output_col: str
) -> DataFrame:
    """Add the maximum of ``value_col`` over all preceding rows, or null for the first row."""
    preceding_max = greatest("_earlier_ranges", "_this_range").alias(output_col)
    return _with_prefix_aggregate(df, order_by, F.max, col(value_col)).select(
        *df.columns, preceding_max
    )


def _with_prefix_aggregate(
    df: DataFrame, order_by: Order, agg_func: Callable[[Column], Column], value: Column
) -> DataFrame:
    """Aggregate all preceding rows in a total order, as two partial results the caller combines.

    Rows are range-partitioned. Only one total per partition goes through a single task and is
    broadcast. The partitions are materialized because their bounds come from sampling.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    repartitioned = df.repartitionByRange(*order_by)
    with_range_id = materialize(
        repartitioned.withColumn("_range", spark_partition_id())
    )
    global_window = Window.orderBy("_range").rowsBetween(*preceding_frame)
    partition_window = (
        Window.partitionBy("_range").orderBy(*order_by).rowsBetween(*preceding_frame)
    )
    prefix_totals = (
        with_range_id.groupBy("_range")
        .agg(agg_func(value).alias("_total"))
        .select(
            "_range",
            agg_func(col("_total")).over(global_window).alias("_earlier_ranges"),
        )
    )
    return with_range_id.withColumn(
        "_this_range", agg_func(value).over(partition_window)
    ).join(broadcast(prefix_totals), "_range")
