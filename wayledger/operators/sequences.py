"""Lag and lead operators for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from wayledger.operators.ranking import Order


def _build_neighbour_struct(
    columns: Sequence[str], offset: int, window: WindowSpec
) -> Column:
    """Build a struct of ``columns`` from the row at ``offset``, or null if there is no such row.

    A struct passed to the window function would be built before the shuffle and shuffled in
    addition to its source columns.
    """
    values = (lead(name, offset).over(window).alias(name) for name in columns)
    return when(isnotnull(lead("_block", offset).over(window)), struct(*values))


def _prune_first_pass(
    first_pass_df: DataFrame, where: Column, payload_columns: Sequence[str]
) -> DataFrame:
    """Keep the rows that may match ``where``, flagged ``_wanted``, and each block's last row.

    ``payload_columns`` are set to null in unflagged rows. The first row of each block after block 0
    is always flagged, since only those rows have a predecessor that is still unresolved.
    """
    flagged_df = first_pass_df.withColumn(
        "_wanted", expr("_first AND _block > 0") | where
    )
    masked_columns = {name: when(col("_wanted"), col(name)) for name in payload_columns}
    return flagged_df.filter("_last OR _wanted").withColumns(masked_columns)


def _with_neighbour(
    df: DataFrame,
    key: str,
    order_by: Order,
    block_id: Column,
    columns: Sequence[str],
    offset: int,
    where: Column | None = None,
) -> DataFrame:
    """Add the adjacent row in two window passes: within each block, then across boundary rows."""
    output_column = "next" if offset > 0 else "previous"
    block_window = Window.partitionBy(key, "_block").orderBy(*order_by)
    result_df = df.withColumn("_block", block_id).withColumns(
        {
            output_column: _build_neighbour_struct(columns, offset, block_window),
            "_first": isnull(lag("_block").over(block_window)),
            "_last": isnull(lead("_block").over(block_window)),
        }
    )
    if where is not None:
        payload_columns = [
            column for column in df.columns if column not in {key, *order_by, *columns}
        ]
        result_df = _prune_first_pass(
            result_df, where, [output_column, *payload_columns]
        )
    # A group's boundary rows share one window partition (null _lane); other rows stay in their block.
    result_df = result_df.withColumn("_lane", expr("if(_first OR _last, NULL, _block)"))
    boundary_window = Window.partitionBy(key, "_lane").orderBy(*order_by)
    result_df = result_df.withColumn(
        output_column,
        coalesce(
            output_column, _build_neighbour_struct(columns, offset, boundary_window)
        ),
    )
    if where is not None:
        result_df = result_df.filter(col("_wanted") & where)
    return result_df.drop("_block", "_first", "_last", "_lane", "_wanted")


def with_previous(
    df: DataFrame,
    key: str,
    order_by: Order,
    block_id: Column,
    columns: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``columns`` (null for a group's first row).

    ``block_id`` splits a group into blocks that each fit in one task. It must be non-null and
    non-decreasing with respect to ``order_by``.

    ``where`` filters the result and may reference ``previous``. Unlike filtering afterwards, it
    drops rows before the second shuffle. It requires column names in ``order_by`` and block ids
    starting at 0. Negative ids are clamped to 0.
    """
    if where is not None:
        block_id = greatest(block_id, lit(0))
    return _with_neighbour(df, key, order_by, block_id, columns, -1, where)


def with_next(
    df: DataFrame, key: str, order_by: Order, block_id: Column, columns: Sequence[str]
) -> DataFrame:
    """Like :func:`with_previous`, but add ``next`` from the following row."""
    return _with_neighbour(df, key, order_by, block_id, columns, 1)
