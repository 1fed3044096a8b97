"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    grouping_id,
    isnull,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from wayledger.session import SHUFFLE_PARTITIONS

type HotKeys = Sequence[object]

_HOT_KEY_MIN_ROWS = 10_000
_KEY_HASH = "_key_hash"
_SALT = "_salt"
_CANDIDATE = "_candidate"

# Sparse lookups broadcast tables up to this size. For larger tables they broadcast a Bloom filter.
_SPARSE_BYTES = 2**24
_SIEVE_WORDS = 2**18
# Per-row hash table overhead, and the maximum hash table size per task.
_ROW_BYTES = 64
_TASK_BYTES = 2**27


class LookupTable(NamedTuple):
    """A materialized table to join on ``keys``. The ``hot`` values of the first key are salted."""

    table: DataFrame
    keys: Sequence[str]
    hot: HotKeys = ()


def find_hot_keys_from_counts(
    key_counts: DataFrame, min_rows: float = _HOT_KEY_MIN_ROWS
) -> HotKeys:
    """Return the keys that would fill a shuffle partition, given (key, row count) pairs.

    A hot key has at least ``min_rows`` rows and at least as many as an average partition, so there
    are never more hot keys than partitions. They only affect how :func:`lookup_join` distributes
    work, never its result.
    """
    num_partitions = int(key_counts.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    aggregates = F.sum("rows").alias("rows"), grouping_id().alias("is_total")
    candidates = (
        key_counts.toDF("key", "rows")
        .rollup("key")
        .agg(*aggregates)
        .filter(col("rows") >= min_rows)
    )
    top_counts = candidates.orderBy(desc("is_total"), desc("rows")).take(
        num_partitions + 1
    )
    return [
        row.key
        for row in top_counts[1:]
        if row.rows * num_partitions >= top_counts[0].rows
    ]


def estimate_hot_keys(keys_df: DataFrame, min_rows: int = _HOT_KEY_MIN_ROWS) -> HotKeys:
    """Estimate the hot keys of a single-column DataFrame from a sample.

    See :func:`find_hot_keys_from_counts` for the thresholds.
    """
    fraction = min(1.0, 100 / min_rows)
    return find_hot_keys_from_counts(
        keys_df.sample(fraction, seed=0).select("*", lit(1)), fraction * min_rows
    )


def deduplicate_hot_keys(table: DataFrame, key: str) -> DataFrame:
    """Drop duplicate rows for hot ``key`` values only. ``table`` must be cheap to scan.

    The right side of a semi or anti join is never split, so one heavily duplicated row could
    overload a task. This prevents that like ``distinct`` would, without shuffling the other keys.
    """
    key_hash = xxhash64(key)
    is_hot = key_hash.isin(*estimate_hot_keys(table.select(key_hash)))
    return table.filter(~is_hot).union(table.filter(is_hot).distinct())


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, key: Column, hot: HotKeys
) -> tuple[DataFrame, ...]:
    """Salt hot-key rows by partition id and replicate matching lookup rows across all salts.

    Unlike a random salt, this sends a row to the same partition when its task is retried.
    """
    num_salts = int(rows.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    is_hot = key.isin(*hot)
    salt = when(is_hot | isnull(key), spark_partition_id() % num_salts).otherwise(0)
    lookup_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    return rows.withColumn(_SALT, salt), table.withColumn(_SALT, explode(lookup_salts))


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    skew_key: Column,
    hot: HotKeys,
    by_hash: bool = True,
) -> DataFrame:
    extra_keys = []
    if hot:
        rows, table = _salt_hot_keys(rows, table, skew_key, hot)
        extra_keys.append(_SALT)
    if by_hash:
        key_hash = xxhash64(*keys)
        rows = rows.withColumn(_KEY_HASH, key_hash)
        table = table.withColumn(_KEY_HASH, key_hash)
        extra_keys.insert(0, _KEY_HASH)
    return rows.join(table, [*extra_keys, *keys], how).drop(*extra_keys)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys = (),
    *,
    by_hash: bool = True,
) -> DataFrame:
    """Equi-join ``rows``, which may be arbitrarily skewed, to ``table``.

    ``how`` is inner or one of the left joins. The ``hot`` values of the first key are salted.

    Adaptive query execution (AQE) splits any other hot key, but only if both sides come directly
    from a shuffle and no later step relies on the join's partitioning. A plain join no longer
    qualifies once ``table`` or the result is grouped by the key. Adding the key's hash to the join
    keys gives this join its own partitioning, so it can always be split. It also speeds up the
    sort, because zero-padded ids share a prefix and hashes do not.

    The hash adds eight incompressible bytes to every shuffled row. Disable ``by_hash`` if the join
    can be split without it or does not need splitting.

    There is no broadcast hint. Spark broadcasts ``table`` only if it is under the size threshold.
    """
    return _join(rows, table, keys, how, col(keys[0]), hot, by_hash)


def salted_lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like :func:`lookup_join`, but detect the hot keys first. ``rows`` must be cheap to scan."""
    key_hash = xxhash64(*keys)
    return _join(
        rows, table, keys, how, key_hash, estimate_hot_keys(rows.select(key_hash))
    )


def _estimate_hash_table_bytes(table: DataFrame) -> int:
    """Estimate the memory needed to build a hash table from ``table``."""
    values = concat_ws("", *(col(name).cast("string") for name in table.columns))
    return table.agg(F.sum(octet_length(values) + _ROW_BYTES)).first()[0] or 0


def with_hash_join_hint(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on a materialized table to avoid sorting the wider probe side.

    Hash tables cannot spill, so the hint is skipped if the partitions would be too large.
    """
    num_partitions = int(table.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    return (
        table.hint("shuffle_hash")
        if _estimate_hash_table_bytes(table) <= num_partitions * _TASK_BYTES
        else table
    )


def _mark_bloom_candidates(rows: DataFrame, partners: LookupTable) -> DataFrame:
    """Flag rows that may match, using a bounded-size Bloom filter. False positives are possible."""
    key_hash = xxhash64(*partners.keys).alias(_KEY_HASH)
    word_index = expr(f"pmod({_KEY_HASH} >> 18, {_SIEVE_WORDS}) AS _word")
    bitmask = " | ".join(
        f"shiftleft(1L, int(({_KEY_HASH} >> {shift}) & 63))" for shift in (0, 6, 12)
    )
    bloom_filter = (
        partners.table.select(key_hash)
        .groupBy(word_index)
        .agg(expr(f"bit_or({bitmask}) AS _bits"))
    )
    probed_df = (
        rows.select("*", key_hash)
        .select("*", word_index)
        .join(broadcast(bloom_filter), "_word", "left")
    )
    is_candidate = expr(f"{_CANDIDATE} OR (({bitmask}) & ~nvl(_bits, 0L)) = 0")
    return probed_df.withColumn(_CANDIDATE, is_candidate).select(*rows.columns)


def sparse_lookup_join(rows: DataFrame, *partners: LookupTable) -> DataFrame:
    """Left-join ``rows`` to materialized lookup tables when few rows are expected to match.

    Avoids shuffling unmatched rows. Small tables are broadcast. For larger tables only a Bloom
    filter is broadcast, and ``rows`` is read twice (once for candidate matches and once for the
    rest), so it must be cheap to scan.
    """
    if all(
        _estimate_hash_table_bytes(table) <= _SPARSE_BYTES for table, _, _ in partners
    ):
        for table, keys, _ in partners:
            rows = rows.join(broadcast(table), list(keys), "left")
        return rows
    flagged_df = reduce(
        _mark_bloom_candidates, partners, rows.withColumn(_CANDIDATE, lit(False))
    )
    joined_df = flagged_df.filter(_CANDIDATE)
    for table, keys, hot_keys in partners:
        joined_df = lookup_join(joined_df, table, keys, "left", hot_keys)
    return union_all(
        [joined_df, flagged_df.filter(~col(_CANDIDATE))], fill_missing=True
    ).drop(_CANDIDATE)


def semi_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], hot: HotKeys = ()
) -> DataFrame:
    """Return the rows whose key is in ``table``, preserving duplicates. Null keys never match."""
    return lookup_join(rows, table.select(*keys), keys, "left_semi", hot).selectExpr(
        *rows.columns
    )


def anti_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is null or not in ``table``, preserving duplicates."""
    return lookup_join(rows, table.select(*keys), keys, "left_anti").selectExpr(
        *rows.columns
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. ``fill_missing`` fills missing columns with null."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)
