"""Exact ranks and medians without sorting an entire table or group in a single task.

Rows are partitioned into ordered blocks. One window runs within each block, and a second window
over the block sizes computes each block's offset.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.frames import lookup
from tillbook.scratch import materialize


def compute_value_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str, block_width: float
) -> DataFrame:
    """Compute the row count ``n``, ``n_before`` and ``n_total`` per group and numeric value.

    Each block covers a value range of ``block_width``, which bounds its distinct count: for money
    and a width of 100, a block has at most 10,000 distinct values.
    """
    counts_df = df.groupBy(*group_cols, value_col).agg(F.count("*").alias("n"))
    return with_running_totals(
        counts_df.withColumn("block", F.floor(F.col(value_col) / block_width)),
        group_cols,
        [value_col],
    )


def compute_lower_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, block_width: float
) -> DataFrame:
    """Compute each group's median (the lower one for even counts) and row count ``n_total``."""
    return (
        compute_value_ranks(df, group_cols, value_col, block_width)
        .filter("(n_total - 1) DIV 2 BETWEEN n_before AND n_before + n - 1")
        .selectExpr(*group_cols, f"{value_col} AS median", "n_total")
    )


def with_global_row_number(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str = "place",
    block_col: str | None = None,
) -> DataFrame:
    """Add a 1-based row number to a DataFrame of any size. ``order_by`` must have no ties.

    The blocks are range partitions. Their boundaries come from sampling, so they are materialized
    once to keep them consistent across later steps.

    If ``order_by`` is a single integer column made up of gapless sequences, ``block_col`` may name
    a column that identifies each sequence and increases with them. The sequences then serve as the
    blocks, so the rows are computed once and need no sorting.
    """
    if block_col:
        (sequence_col,) = order_by
        materialized_df = materialize(df)
        with_offsets_df = lookup(
            materialized_df,
            materialize(_compute_offsets(materialized_df, block_col, sequence_col)),
            [block_col],
            "inner",
        )
        return with_offsets_df.select(
            *df.columns, (sequence_col + F.col("_shift")).alias(output_col)
        )
    partitioned_df = df.repartitionByRange(*order_by)
    blocks_df = materialize(partitioned_df.withColumn("block", F.spark_partition_id()))
    return with_running_totals(
        blocks_df.withColumn("n", F.lit(1)), [], order_by
    ).selectExpr(*df.columns, f"n_before + 1 AS {output_col}")


def _compute_offsets(df: DataFrame, block_col: str, sequence_col: Column) -> DataFrame:
    """Compute the per-block ``_shift`` that converts ``sequence_col`` to a global row number."""
    block_start = F.min(sequence_col).alias("first")
    block_size = F.count("*").alias("n")
    block_sizes_df = materialize(df.groupBy(block_col).agg(block_start, block_size))
    return with_running_totals(
        block_sizes_df.withColumn("block", F.col(block_col)), [], ["first"]
    ).select(block_col, F.expr("n_before + 1 - first AS _shift"))


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add each group's exclusive running sum of ``n`` (``n_before``) and total (``n_total``)."""
    group_window = Window.partitionBy(*group_cols)
    block_size = F.col("block_size")
    offsets_df = (
        df.groupBy(*group_cols, "block")
        .agg(F.sum("n").alias("block_size"))
        .select(
            *group_cols,
            "block",
            (F.sum(block_size).over(group_window.orderBy("block")) - block_size).alias(
                "offset"
            ),
            F.sum(block_size).over(group_window).alias("n_total"),
        )
    )
    running_window = (
        Window.partitionBy(*group_cols, "block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    within_block_df = df.withColumn(
        "n_before", F.sum("n").over(running_window) - F.col("n")
    )
    return (
        lookup(within_block_df, offsets_df, [*group_cols, "block"], "inner")
        .withColumn("n_before", F.expr("n_before + offset"))
        .drop("block", "offset")
    )
