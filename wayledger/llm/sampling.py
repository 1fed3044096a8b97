"""Bounded, deterministic sampling of classifier training data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, xxhash64

from wayledger.llm.steps import materialize_stage
from wayledger.operators.joins import salted_lookup_join
from wayledger.operators.ranking import top_k_per_group


def sample_per_class(df: DataFrame, label_col: str, size: int) -> DataFrame:
    """Return the ``size`` distinct rows with the smallest hashes for each non-null label.

    Adds ``rank_no`` and ``class_rows``, the number of distinct rows in the class. Rows whose hash
    is far above the expected cutoff for their class size are filtered out before ranking.
    """
    df = materialize_stage(df.distinct())
    class_counts = materialize_stage(
        df.groupBy(label_col).agg(count("*").alias("class_rows"))
    )
    normalized_hash = xxhash64(*df.drop(label_col).columns) / 2.0**64 + 0.5
    expected_rank = normalized_hash * col("class_rows")
    candidates = salted_lookup_join(df, class_counts, [label_col]).filter(
        expected_rank <= 2 * size + 100
    )
    return top_k_per_group(
        candidates, [label_col], [normalized_hash, *df.columns], size
    )
