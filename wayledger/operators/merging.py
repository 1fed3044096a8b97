"""Select the changed rows to upsert into an existing table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, isnotnull, isnull, struct

from wayledger.operators.ranking import top_k_per_group


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key. Null versions count as oldest."""
    return top_k_per_group(df, keys, [desc(name) for name in version_columns], 1).drop(
        "rank_no"
    )


def select_newer_rows(
    changes_df: DataFrame,
    target_df: DataFrame,
    key: str,
    version_columns: Sequence[str],
) -> DataFrame:
    """Return the latest change per key, unless ``target_df`` has the same or a newer version.

    This makes late-arriving and replayed changes safe. Target rows without a version are filtered
    out before the join.
    """
    latest_df = get_latest_per_key(changes_df, [key], version_columns)
    if version_columns[0] not in target_df.columns:
        return latest_df
    target_versions = target_df.filter(isnotnull(version_columns[0])).select(
        key, struct(*version_columns).alias("_held")
    )
    is_newer = isnull("_held") | (struct(*version_columns) > col("_held"))
    return (
        latest_df.join(target_versions, key, "left")
        .filter(is_newer)
        .select(*changes_df.columns)
    )
