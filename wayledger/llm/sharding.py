"""Contiguous, byte-balanced sharding with global prefix sums, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    xxhash64,
)

from wayledger.llm.corpus import (
    DOCUMENT_KEY,
    distinct_documents,
    key_columns,
    text_bytes,
)
from wayledger.llm.steps import materialize_stage
from wayledger.operators.joins import lookup_join
from wayledger.operators.ranking import with_running_totals

_GROUP_KEY = ["text_hash", "text_crc32"]


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Partition the documents into ``shards`` contiguous ranges of about equal byte size.

    Documents are ordered by text hash, which interleaves the sources, and then by id. Prefix sums
    are computed per partition and offset by the totals of the preceding partitions. Each document
    is assigned to the shard containing its midpoint, so a shard deviates from its target size by
    at most the size of the largest document.

    Identical texts are adjacent and form a group. A shard boundary moves to the nearer end of a
    group unless the group is larger than the largest document, so duplicates are split across
    shards only when needed for balance.

    Returns one row per input row: ``doc_id``, ``size`` (UTF-8 bytes, plus 1 for a separator),
    ``text_crc32``, ``shard``, ``slot`` (a consecutive zero-based index within the shard) and
    ``DOCUMENT_KEY``. Null text is treated as empty, null ids sort last in their group, and each
    duplicate row gets its own slot. Shards may be empty if there are too few documents or one is
    very long. Empty input returns no rows.
    """
    doc_sizes = docs.select(
        "doc_id",
        *key_columns(),
        (length(text_bytes()).cast("long") + 1).alias("size"),
        xxhash64(text_bytes()).alias("text_hash"),
        crc32(text_bytes()).alias("text_crc32"),
    )
    doc_sizes = materialize_stage(doc_sizes)
    total_bytes, max_doc_bytes = doc_sizes.selectExpr(
        "nvl(sum(size), 1)", "nvl(max(size), 0)"
    ).first()
    increments = {"end": col("size"), "nth": lit(1)}
    doc_offsets = materialize_stage(
        with_running_totals(doc_sizes, [], [*_GROUP_KEY, *DOCUMENT_KEY], increments)
    )
    doc_offsets = doc_offsets.withColumn("start", col("end") - col("size"))

    def shard_at_midpoint(start_col: str, end_col: str) -> Column:
        return expr(
            f"int(CAST({start_col} + {end_col} AS DECIMAL(20)) * {shards} DIV {2 * total_bytes})"
        )

    # Both broadcast tables have at most one row per shard.
    boundary_groups = (
        doc_offsets.groupBy(_GROUP_KEY)
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .filter(shard_at_midpoint("start", "start") != shard_at_midpoint("end", "end"))
        .filter(col("end") - col("start") <= max_doc_bytes)
        .select(*_GROUP_KEY, shard_at_midpoint("start", "end").alias("shard"))
    )
    assignments = doc_offsets.join(broadcast(boundary_groups), _GROUP_KEY, "left")
    assignments = assignments.withColumn(
        "shard", coalesce("shard", shard_at_midpoint("start", "end"))
    )
    shard_starts = assignments.groupBy("shard").agg(F.min("nth").alias("first"))
    return assignments.join(broadcast(shard_starts), "shard").selectExpr(
        "doc_id", "size", "text_crc32", "shard", "nth - first AS slot", *DOCUMENT_KEY
    )


def write_shards(docs: DataFrame, assignments: DataFrame, output_dir: str) -> None:
    """Write ``slot`` and the full ``document`` to a new ``output_dir``, partitioned by shard.

    A large shard is written by multiple tasks; reading its files in name order gives slot order.
    """
    df = lookup_join(
        assignments.select(*DOCUMENT_KEY, "shard", "slot"),
        distinct_documents(docs),
        DOCUMENT_KEY,
    )
    df = df.select("shard", "slot", col("row").alias("document"))
    df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
