"""Exact deduplication using a Patricia trie, where identical texts map to the same terminal node.

A trie key is the text's hash and length followed by all of its bytes. Hash and length only select
the partition and the subtree; equality is checked on the full bytes.
"""

import hashlib
import struct
from collections.abc import Iterator
from functools import partial

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, lower, pmod

from wayledger.llm.corpus import (
    DOCUMENT_KEY,
    WHITESPACE,
    filter_kept_documents,
    key_columns,
    text_or_empty,
)
from wayledger.llm.kernels.patricia import PatriciaTrie
from wayledger.llm.steps import (
    Batches,
    Columns,
    make_batch_udf,
    map_batches,
    iter_batch_rows,
    materialize_stage,
)
from wayledger.operators.joins import lookup_join

_ROUTING_KEY_FORMAT = ">QI"
_ROUTING_KEY_BYTES = struct.calcsize(_ROUTING_KEY_FORMAT)
_NUM_SALTS = 1024
_CANDIDATE_SCHEMA = "priority long, id_key long, text_key long, doc_id long, group_size long, salts array<int>"


def _merge(held: tuple, new: tuple) -> tuple:
    """Merge two trie values: keep the smaller candidate, sum the row counts and union the salts."""
    held[2].update(new[2])
    return min(held[0], new[0]), held[1] + new[1], held[2]


def _select_local_candidates(
    batches: Batches, ignored: bytes, trie_bytes: int
) -> Iterator[Columns]:
    """Combine duplicates before the shuffle, emitting one candidate per distinct buffered text."""
    trie = PatriciaTrie(_merge)

    def flush(target_bytes: int) -> Columns:
        candidates = [
            (
                key[:_ROUTING_KEY_BYTES],
                key[_ROUTING_KEY_BYTES:],
                *best_candidate,
                row_count,
                list(salts),
            )
            for key, (best_candidate, row_count, salts) in trie.spill(target_bytes)
        ]
        return list(zip(*candidates))

    for batch in batches:
        for text, salt, *candidate in iter_batch_rows(batch):
            content = text.translate(None, ignored)
            routing_key = struct.pack(
                _ROUTING_KEY_FORMAT, xxhash.xxh3_64_intdigest(content), len(content)
            )
            trie.insert(routing_key + content, (candidate, 1, {salt}))
            if trie.size > trie_bytes:
                yield flush(trie_bytes * 3 // 4)
    yield flush(0)


def _merge_candidates(batches: Batches, trie_bytes: int) -> Iterator[Columns]:
    """Merge candidates after the shuffle into one canonical document per text.

    Candidates arrive sorted by routing key (hash and length), so whenever it changes, every subtree
    in the trie is complete and safe to flush.
    """
    trie = PatriciaTrie(_merge)
    prev_routing_key = None

    def flush() -> Columns:
        canonical_docs = [
            (
                hashlib.sha256(key[_ROUTING_KEY_BYTES:]).digest(),
                *best_candidate,
                row_count,
                list(salts),
            )
            for key, (best_candidate, row_count, salts) in trie.spill()
        ]
        return list(zip(*canonical_docs))

    for batch in batches:
        for routing_key, content, *candidate, row_count, salts in iter_batch_rows(
            batch
        ):
            if routing_key != prev_routing_key and trie.size > trie_bytes:
                yield flush()
            prev_routing_key = routing_key
            trie.insert(routing_key + content, (candidate, row_count, set(salts)))
    yield flush()


def find_exact_duplicates(
    docs: DataFrame, ignored: bytes = WHITESPACE, trie_bytes: int = 2**24
) -> DataFrame:
    """Group documents whose texts are identical after removing the ``ignored`` ASCII characters.

    Each group keeps the document with the most code points, breaking ties by smallest id. Returns
    one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` of the
    compared bytes, and ``DOCUMENT_KEY``.

    Null text is treated as empty, and null ids sort last in ties. Rows with the same id and text
    all count towards ``group_size`` and get the same result. Empty input returns no rows. Each task
    buffers about ``trie_bytes``, or one text if that is larger. A group of any size is shuffled as
    one candidate per task, and its result is joined back to its rows using up to 1,024 salts.
    """
    keyed_docs = docs.select(
        text_or_empty().cast("binary").alias("content"),
        pmod(F.hash("doc_id"), lit(_NUM_SALTS)).alias("salt"),
        (-length(text_or_empty())).alias("priority"),
        *key_columns(),
        "doc_id",
    )
    candidates = map_batches(
        keyed_docs,
        partial(_select_local_candidates, ignored=ignored, trie_bytes=trie_bytes),
        f"route binary, content binary, {_CANDIDATE_SCHEMA}",
    )
    canonical_docs = map_batches(
        candidates.repartition("route").sortWithinPartitions("route"),
        partial(_merge_candidates, trie_bytes=trie_bytes),
        f"digest binary, {_CANDIDATE_SCHEMA}",
    )
    canonical_docs = materialize_stage(canonical_docs).select(
        "digest",
        explode("salts").alias("salt"),
        col("doc_id").alias("keep_id"),
        F.struct(*DOCUMENT_KEY).alias("owner"),
        "group_size",
    )
    digest_udf = make_batch_udf(
        lambda texts: [
            hashlib.sha256(text.translate(None, ignored)).digest() for text in texts
        ],
        "binary",
    )
    hashed_docs = materialize_stage(
        keyed_docs.select(
            "doc_id", *DOCUMENT_KEY, "salt", digest_udf("content").alias("digest")
        )
    )
    return lookup_join(hashed_docs, canonical_docs, ["digest", "salt"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.struct(*DOCUMENT_KEY) == col("owner")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
        *DOCUMENT_KEY,
    )


def drop_exact_duplicates(docs: DataFrame, ignored: bytes = WHITESPACE) -> DataFrame:
    """Return the canonical row of each :func:`find_exact_duplicates` group, with all columns."""
    return filter_kept_documents(docs, find_exact_duplicates(docs, ignored))
