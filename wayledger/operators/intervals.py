"""Operators on date intervals with inclusive start and end dates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr, floor, unix_date

from wayledger.operators.joins import salted_lookup_join

_BUCKET_DAYS = 16


def find_overlapping_pairs(
    intervals: DataFrame,
    group_key: str,
    key: str,
    start: str,
    end: str,
    min_days: int = 1,
) -> DataFrame:
    """Return one row per pair of intervals in a group that overlap by at least ``min_days`` days.

    Returns ``group_key``, ``id_a`` and ``id_b`` (the smaller ``key`` first), ``shared_from`` and
    ``shared_days``. Two intervals overlap only if the later one starts inside the earlier one, so
    each start date is joined only to the intervals covering its date bucket. The cost scales with
    the number of overlaps rather than quadratically with group size. ``intervals`` should be
    materialized.
    """
    bucketed_df = intervals.filter(datediff(end, start) >= min_days - 1).select(
        group_key,
        expr(f"struct({start} AS first, {key} AS key, {end} AS last) AS period"),
        floor(unix_date(start) / _BUCKET_DAYS).alias("_bucket"),
        floor((unix_date(end) - (min_days - 1)) / _BUCKET_DAYS).alias("_last_bucket"),
    )
    start_buckets = bucketed_df.selectExpr(group_key, "_bucket", "period AS later")
    covered_buckets = bucketed_df.selectExpr(
        group_key,
        "explode(sequence(_bucket, _last_bucket)) AS _bucket",
        "period AS earlier",
    )
    pairs = salted_lookup_join(
        start_buckets, covered_buckets, [group_key, "_bucket"]
    ).filter("earlier < later")
    return pairs.selectExpr(
        group_key,
        "least(earlier.key, later.key) AS id_a",
        "greatest(earlier.key, later.key) AS id_b",
        "later.first AS shared_from",
        "datediff(least(earlier.last, later.last), later.first) + 1 AS shared_days",
    ).filter(col("shared_days") >= min_days)
