"""Corpus pipeline: quality filtering, exact and near deduplication, source mixing and packing.

Each stage takes the SparkSession, the previous stage's output and the input table directory. All
stages except packing preserve their input columns, regardless of column names.

Edge cases: null and empty texts fail the quality rules, exact deduplication removes duplicate rows,
null IDs sort last in tie-breaks, null is treated as a separate source, long texts are not
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from wayledger.llm import exact_dedup, mixing, packing, quality, simhash
from wayledger.llm.corpus import read_documents, read_labels
from wayledger.llm.queries import SOURCE_WEIGHTS
from wayledger.llm.steps import materialize_stage
from wayledger.llm.tokenizer import load_tokenizer, count_tokens_per_document


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or by a model trained on the data in ``sf_dir``."""
    model = quality.train_quality_model(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir)
    )
    return quality.drop_low_quality(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component, linking SimHashes within Hamming distance 4."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that each source meets its target size."""
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mixing.apply_mix(docs, plan)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens of every document copy into batches bucketed by sequence length."""
    return packing.pack_batches(count_tokens_per_document(docs, load_tokenizer()))


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_stage(stage(spark, docs, sf_dir))
    return docs
