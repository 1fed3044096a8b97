"""Schema conventions for document tables, and helpers for filtering them by operator results.

A document is a row with a long ``doc_id`` and a string ``text``. Both are nullable and ids may be
duplicated, so operators identify a document by ``DOCUMENT_KEY``: its id (nulls last) and a hash of
its text. Operators select only the columns they need, which avoids column name collisions.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    row_number,
    struct,
    xxhash64,
)

DOCUMENT_KEY = ("id_key", "text_key")

# ASCII whitespace, matching Python's ``bytes.split``. A word is a run of any other characters.
WHITESPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_ID = 2**63 - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and any other columns."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``labels``: a ``quality`` label (1 or 0) for a subset of ``doc_id`` values."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def key_columns() -> list[Column]:
    """Derive the ``DOCUMENT_KEY`` columns from ``doc_id`` and ``text``."""
    exprs = coalesce("doc_id", lit(_MAX_ID)), xxhash64(isnull("doc_id"), "text")
    return [expr.alias(name) for expr, name in zip(exprs, DOCUMENT_KEY)]


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def distinct_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``DOCUMENT_KEY``, returning each key with its full ``row`` as a struct.

    Rows with the same id and text are ordered by a hash of all columns for a deterministic result.
    Duplicates are dropped within each task before the shuffle as well as after it.
    """
    keyed_docs = docs.select(*key_columns(), struct("*").alias("row"))
    window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        xxhash64(col("row").cast("string"))
    )
    return (
        keyed_docs.withColumn("nth", row_number().over(window))
        .filter("nth = 1")
        .drop("nth")
    )


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the full rows marked ``kept`` in ``decisions``, deduplicated by ``DOCUMENT_KEY``."""
    kept_keys = decisions.filter("kept").select(*DOCUMENT_KEY).distinct()
    return (
        distinct_documents(docs)
        .join(kept_keys, list(DOCUMENT_KEY), "left_semi")
        .select("row.*")
    )
