"""Top-k reports, ranks, running totals and exact order statistics."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from wayledger.functions.measures import or_zero
from wayledger.session import settle

type Order = Sequence[Column | str]

RANGE_ID = "_range"


def summary_row_number(order_by: Order) -> Column:
    """Number the rows of a summary from 1. Runs in a single task, so avoid it on detail rows."""
    return row_number().over(Window.orderBy(*order_by))


def rank_summary(summary_df: DataFrame, order_by: Order) -> DataFrame:
    """Rank the rows of a summary, adding ``rank_no`` as the first column."""
    return summary_df.select(summary_row_number(order_by).alias("rank_no"), "*")


def top_k(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with ``rank_no``. Scales because each task emits at most ``k``."""
    return rank_summary(df.orderBy(*order_by).limit(k), order_by)


def top_k_per_group(
    df: DataFrame, within: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with ``rank_no``.

    For ``k`` up to 1,000, Spark applies the group limit in each task before the shuffle, so a hot
    group costs no more than any other.
    """
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= k)


def with_range_id(df: DataFrame, within: Sequence[str], order_by: Order) -> DataFrame:
    """Range-partition the rows evenly and add the partition id as the ``RANGE_ID`` column.

    A hot group, or a run of ties broken by ``order_by``, spans several partitions. Spark samples
    the range boundaries, so the result is materialized to keep them stable for downstream reads.
    """
    partitioned_df = df.repartitionByRange(*within, *order_by)
    return settle(partitioned_df.withColumn(RANGE_ID, spark_partition_id()))


def _compute_range_offsets(
    partitioned_df: DataFrame, within: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """For each range of a split group, sum the group's preceding ranges and all its other ranges.

    Only the first and last group in a range can cross a boundary, so the result has at most two
    rows per shuffle partition regardless of the data.
    """
    group_window = Window.partitionBy(*(f"_piece.{name}" for name in within))
    running_window = group_window.orderBy(f"_piece.{RANGE_ID}")
    subtotals = partitioned_df.groupBy("_piece").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offsets = subtotals.select(
        "_piece",
        count("*").over(group_window).alias("_pieces"),
        *(
            (F.sum(name).over(running_window) - col(name)).alias(name)
            for name in amounts
        ),
        *(
            (F.sum(name).over(group_window) - col(name)).alias(f"{name}_all")
            for name in amounts
        ),
    )
    return offsets.filter("_pieces > 1").drop("_pieces")


def with_running_totals(
    df: DataFrame, within: Sequence[str], order_by: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add each amount's per-group running total as ``name`` and group total as ``name_all``.

    Amounts must not be null. An amount of 1 yields the row number and the group size. No task
    processes an entire hot group: each range partition is summed separately, then offset by the
    totals of the others. Input that already has a ``RANGE_ID`` for this ordering is not
    range-partitioned again.
    """
    partitioned_df = (
        df if RANGE_ID in df.columns else with_range_id(df, within, order_by)
    )
    partitioned_df = partitioned_df.withColumn("_piece", struct(RANGE_ID, *within))
    local_window = Window.partitionBy("_piece").orderBy(*order_by)
    running_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        name + suffix: or_zero(name + suffix) + F.sum(amount).over(frame)
        for suffix, frame in [("", running_frame), ("_all", full_frame)]
        for name, amount in amounts.items()
    }
    offsets = broadcast(_compute_range_offsets(partitioned_df, within, amounts))
    return (
        partitioned_df.join(offsets, "_piece", "left")
        .withColumns(totals)
        .drop("_piece", RANGE_ID)
    )


def with_rank(
    df: DataFrame, order_by: Order, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows consecutively from 1 by ``order_by``. Scales to any group size."""
    return with_running_totals(df, within, order_by, {name: lit(1)}).drop(f"{name}_all")


def compute_order_statistics(
    df: DataFrame,
    within: Sequence[str],
    value_column: str,
    positions: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return each group's ``row_count`` and the exact values at the given sorted positions.

    Each position is a function from the row count to a 1-based index. This avoids Spark's
    ``percentile``, which holds all distinct values of a group in the memory of one task.
    """
    value_counts = df.groupBy(*within, value_column).agg(count("*").alias("_copies"))
    cumulative_counts = with_running_totals(
        value_counts, within, [value_column], {"_last": col("_copies")}
    )
    first_rank = expr("_last - _copies + 1")
    last_rank = col("_last")
    group_size = col("_last_all")
    statistics = (
        F.max(
            when(position(group_size).between(first_rank, last_rank), col(value_column))
        ).alias(name)
        for name, position in positions.items()
    )
    return cumulative_counts.groupBy(*within).agg(
        F.max(group_size).alias("row_count"), *statistics
    )
