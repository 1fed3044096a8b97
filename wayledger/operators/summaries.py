"""Case- and accent-insensitive aggregation by label.

Each label is displayed with its smallest spelling in code point order. Taking the minimum of a
string forces a sort aggregate instead of a hash aggregate, so each operator hash-aggregates the
rows first and selects spellings from the small result.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, rank, row_number, when

from wayledger.functions.labels import fold
from wayledger.operators.joins import lookup_join
from wayledger.operators.ranking import top_k_per_group
from wayledger.session import SHUFFLE_PARTITIONS

NORMALIZED_LABEL = "folded"


def sum_by_label(
    df: DataFrame,
    column: str,
    alias: str,
    measures: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``measures`` per normalized label in ``column`` and ``by`` group.

    The label is returned as ``alias``. ``measures`` must be additive across spellings. A label gets
    the same spelling in all its rows, so ``by`` should have low cardinality, such as months or days.
    """
    subtotals = df.groupBy(column, *by).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    totals = [F.sum(name).alias(name) for name in measures]
    subtotals = subtotals.withColumn(NORMALIZED_LABEL, fold(column))
    if not by:
        return (
            subtotals.groupBy(NORMALIZED_LABEL)
            .agg(F.min(column).alias(alias), *totals)
            .drop(NORMALIZED_LABEL)
        )
    labelled_df = subtotals.withColumn(
        alias, F.min(column).over(Window.partitionBy(NORMALIZED_LABEL))
    )
    return (
        labelled_df.groupBy(NORMALIZED_LABEL, alias, *by)
        .agg(*totals)
        .drop(NORMALIZED_LABEL)
    )


def _join_labels_to_parents(
    df: DataFrame, parents: DataFrame, column: str, key: str, row_count: Column
) -> DataFrame:
    """Aggregate by key and normalized label, keeping the smallest spelling, and join ``parents``.

    The join reuses the sort that selects the spelling. Duplicate parent rows after the first have
    their columns set to null, so each key and value counts once.
    """
    # Fix the partition count: coalescing by compressed size would give a task too many rows to sort.
    num_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    normalized_df = df.repartition(num_partitions, key).withColumn(
        NORMALIZED_LABEL, fold(column)
    )
    label_counts = normalized_df.groupBy(key, NORMALIZED_LABEL).agg(
        F.min(column).alias(column), row_count
    )
    parent_window = Window.partitionBy(key).orderBy(*parents.columns)
    flagged_parents = parents.withColumn(
        "_first", rank().over(parent_window) == row_number().over(parent_window)
    )
    masked_columns = {name: when(col("_first"), col(name)) for name in parents.columns}
    return lookup_join(label_counts, flagged_parents, [key], by_hash=False).withColumns(
        masked_columns
    )


def aggregate_distinct_by_label(
    df: DataFrame,
    column: str,
    key: str,
    value_column: str | None = None,
    copies: str = "1",
    parents: DataFrame | None = None,
) -> DataFrame:
    """Return ``row_count``, exact ``key_count`` and the ``value_column`` sum per non-null label.

    ``value_column`` is summed once per key. A key that appears under two spellings counts once, so
    distinct counts are not additive across spellings. Grouping sets aggregate by key and by
    spelling in a single pass. For pre-aggregated input, ``copies`` names the row count column.

    If ``parents`` is given, it supplies ``value_column``, and the result is computed as if ``df``
    were inner-joined to it on ``key``. The join and the count share one shuffle, so all rows for a
    key go to one task. Pre-aggregate the input so that a hot key has at most one row per spelling.
    """
    distinct_columns = [key, value_column] if value_column else [key]
    df = df.filter(isnotnull(column))
    row_count = F.sum(expr(copies)).alias("row_count")
    if parents is None:
        label_counts = (
            df.withColumn(NORMALIZED_LABEL, fold(column))
            .groupingSets(
                [[NORMALIZED_LABEL, *distinct_columns], [NORMALIZED_LABEL, column]],
                NORMALIZED_LABEL,
                column,
                *distinct_columns
            )
            .agg(row_count)
        )
    else:
        label_counts = _join_labels_to_parents(
            df, parents.select(*distinct_columns), column, key, row_count
        )
    measures = {
        "row_count": F.sum(when(isnotnull(column), col("row_count"))),
        "key_count": count(key),
        **({value_column: F.sum(value_column)} if value_column else {}),
    }
    subtotals = label_counts.groupBy(NORMALIZED_LABEL, column).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    totals = [F.sum(name).alias(name) for name in measures]
    return (
        subtotals.groupBy(NORMALIZED_LABEL)
        .agg(F.min(column).alias(column), *totals)
        .drop(NORMALIZED_LABEL)
    )


def get_distinct_labels(df: DataFrame, column: str, alias: str) -> DataFrame:
    """Return each distinct label's normalized form (``folded``) and its spelling as ``alias``."""
    spellings = (
        df.select(column)
        .distinct()
        .select(fold(column).alias(NORMALIZED_LABEL), column)
    )
    return top_k_per_group(spellings, [NORMALIZED_LABEL], [column], 1).select(
        NORMALIZED_LABEL, col(column).alias(alias)
    )


def over_all_rows(aggregate: Column) -> Column:
    """Apply ``aggregate`` over an unpartitioned window. Use it on summaries, not detail rows."""
    return aggregate.over(Window.partitionBy())
