"""Entry points that run each operator with its production parameters on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from wayledger.llm import (
    exact_dedup,
    language,
    line_dedup,
    mixing,
    packing,
    quality,
    sharding,
    simhash,
    substring_dedup,
)
from wayledger.llm.corpus import DOCUMENT_KEY, read_documents, read_labels
from wayledger.llm.tokenizer import load_tokenizer, count_tokens_per_document

# Mixing weights, assigned to the sources round-robin.
SOURCE_WEIGHTS = (3, 1, 2)

# DuckDB equivalent of exact_duplicate_groups.
EXACT_DUPLICATE_GROUPS_SQL = r"""
WITH compared AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM compared
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the exact and near duplicates of earlier lines in the corpus."""
    return line_dedup.dedup_lines(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sample count in a 1.5-epoch mix, capped at 2 epochs per source."""
    docs = read_documents(spark, data_dir)
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).drop(*DOCUMENT_KEY)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return exact_dedup.find_exact_duplicates(read_documents(spark, data_dir)).drop(
        *DOCUMENT_KEY
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and its rule-based and model-based quality results."""
    docs = read_documents(spark, data_dir)
    model = quality.train_quality_model(docs, read_labels(spark, data_dir))
    return quality.evaluate_quality(docs, model)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicates(read_documents(spark, data_dir)).drop(
        *DOCUMENT_KEY
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a bucket, batch and slot to each sequence of each tokenized document."""
    return packing.pack_batches(
        count_tokens_per_document(read_documents(spark, data_dir), load_tokenizer())
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return each document's removal stats and output hash."""
    return substring_dedup.remove_repeated_substrings(
        read_documents(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 20% ``held_out`` split from training."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)
    predictions = language.identify_languages(
        docs, language.train_language_models(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 8 shards balanced by byte size, the strategy recorded in ``law``.

    ``grown_shard`` is always null because adding a shard would move every boundary.
    """
    assignments = sharding.assign_shards(read_documents(spark, data_dir), shards=8)
    strategy_expr = "'bytes' AS law"
    grown_shard_expr = "int(NULL) AS grown_shard"
    return assignments.selectExpr(
        "doc_id", "size", "text_crc32", strategy_expr, "shard", "slot", grown_shard_expr
    )
