"""Exact similarity join for strings within edit distance two, without comparing all pairs.

Two edits affect at most two of a string's five segments, so near-duplicates match exactly on the
other three, and their remainders are also within two edits. Strings are bucketed by the matching
segments, and oversized buckets are split recursively on the remainder.
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, length

from wayledger.operators.joins import lookup_join, union_all, semi_join, anti_join
from wayledger.session import repartition_without_coalescing, settle, settle_as_table

MAX_EDITS = 2

_SEGMENTS = 5
_BUCKET_KEY = ("owner", "signature")

# Possible length changes of the two edited segments, given that the string does not get shorter.
_ZERO_LENGTH_DELTAS = ((0, 0),)
_LENGTH_DELTAS = ((0, 0), (1, -1), (-1, 1), (1, 0), (0, 1), (1, 1), (2, 0), (0, 2))


def _split_buckets(
    df: DataFrame, length_deltas: tuple[tuple[int, int], ...]
) -> DataFrame:
    """Assign each string to one sub-bucket per way of excluding two segments from its ``rest``.

    Segment boundaries are based on the length of ``rest`` minus the length deltas. The two excluded
    segments become the new ``rest``.
    """
    variants_sql = ", ".join(
        f"({i}, {j}, {delta_i}, {delta_j})"
        for i, j in combinations(range(_SEGMENTS), 2)
        for delta_i, delta_j in length_deltas
    )

    def build_offset_sql(segment: str) -> str:
        return f"int(({segment}) * size DIV {_SEGMENTS})"

    bounds = {
        "i_from": build_offset_sql("i"),
        "i_to": f"{build_offset_sql('i + 1')} + grow_i",
        "j_from": f"{build_offset_sql('j')} + grow_i",
        "j_to": f"{build_offset_sql('j + 1')} + grow_i + grow_j",
    }
    signature_segments_sql = "left(rest, i_from), substr(rest, i_to + 1, j_from - i_to), substr(rest, j_to + 1)"
    remainder_sql = "substr(rest, i_from + 1, i_to - i_from) || substr(rest, j_from + 1, j_to - j_from)"
    return (
        settle(repartition_without_coalescing(df, "owner", "text"))
        .selectExpr("*", f"inline(array({variants_sql})) AS (i, j, grow_i, grow_j)")
        .withColumn("size", expr("length(rest) - grow_i - grow_j"))
        .withColumns({name: expr(bound) for name, bound in bounds.items()})
        .selectExpr(
            "owner",
            f"xxhash64(signature, size, i, j, {signature_segments_sql}) AS signature",
            "text",
            f"{remainder_sql} AS rest",
        )
    )


def _find_oversized_buckets(df: DataFrame, bucket_size: int) -> DataFrame:
    """Return oversized buckets, except those with remainders so short that all pairs match."""
    bucket_stats = df.groupBy(*_BUCKET_KEY).agg(
        count("*").alias("texts"), F.max(length("rest")).alias("remaining")
    )
    needs_split = (col("texts") > bucket_size) & (col("remaining") > MAX_EDITS)
    return settle_as_table(bucket_stats.filter(needs_split).select(*_BUCKET_KEY))


def _match_within_buckets(longer_df: DataFrame, shorter_df: DataFrame) -> DataFrame:
    return (
        lookup_join(
            longer_df, shorter_df.selectExpr(*_BUCKET_KEY, "text AS other"), _BUCKET_KEY
        )
        .filter("(length(text), text) > (length(other), other)")
        .filter(f"levenshtein(text, other, {MAX_EDITS}) >= 0")
        .selectExpr(
            "owner", "greatest(text, other) AS high", "least(text, other) AS low"
        )
    )


def find_near_duplicate_pairs(
    df: DataFrame, group_key: str, text_column: str, bucket_size: int = 32
) -> DataFrame:
    """Return pairs (``high`` > ``low``) of a group's distinct strings within edit distance two.

    ``bucket_size`` never affects the result. It only sets the size at which comparing strings is
    cheaper than splitting further. ``df`` is read several times, so it should be materialized.
    """
    shorter_df = longer_df = df.selectExpr(
        f"{group_key} AS owner",
        f"xxhash64({group_key}) AS signature",
        f"{text_column} AS text",
        f"{text_column} AS rest",
    )
    matches = []
    while not (
        oversized_buckets := _find_oversized_buckets(shorter_df, bucket_size)
    ).isEmpty():
        matches.append(
            _match_within_buckets(
                longer_df, anti_join(shorter_df, oversized_buckets, _BUCKET_KEY)
            )
        )
        shorter_df = _split_buckets(
            semi_join(shorter_df, oversized_buckets, _BUCKET_KEY), _ZERO_LENGTH_DELTAS
        )
        longer_df = _split_buckets(
            semi_join(longer_df, oversized_buckets, _BUCKET_KEY), _LENGTH_DELTAS
        )
    pairs = union_all([*matches, _match_within_buckets(longer_df, shorter_df)])
    return pairs.distinct().withColumnRenamed("owner", group_key)
