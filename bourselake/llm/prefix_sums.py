"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_prefix_sum(
    df: DataFrame,
    value_col: str,
    order_col: str,
    block: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `value_col`, partitioned by `group_cols` and ordered by `order_col`.

    `block` must be non-decreasing in `order_col`, and neither it nor the group columns may be null. Each task
    processes either the rows of one block or one row per block of a group, so a good number of blocks is
    roughly the square root of the row count.
    """
    blocked_df = df.withColumn("block", block)
    block_totals = blocked_df.groupBy(*group_cols, "block").agg(
        F.sum(value_col).alias("total")
    )
    block_cumsum = F.sum("total").over(Window.partitionBy(*group_cols).orderBy("block"))
    block_offsets = block_totals.select(
        *group_cols, "block", (block_cumsum - F.col("total")).alias("block_start")
    )
    row_cumsum = F.sum(value_col).over(
        Window.partitionBy(*group_cols, "block").orderBy(order_col)
    )
    joined_df = blocked_df.join(block_offsets, [*group_cols, "block"])
    return joined_df.withColumn(
        "before", F.col("block_start") + row_cumsum - F.col(value_col)
    ).drop("block", "block_start")
