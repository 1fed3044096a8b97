"""Tests for substring deduplication against a brute-force count of all sliding windows."""

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpora import create_documents_df, edge_case_rows, generate_text
from tests.support import assert_same_rows, read_rows
from wayledger.llm import queries, substring_dedup
from wayledger.llm.substring_dedup import remove_repeated_substrings


def expected_deduplicated_texts(docs, size):
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in docs]

    def hash_windows(text):
        return (
            hash(text[start : start + size]) for start in range(len(text) - size + 1)
        )

    hash_counts = Counter(
        window_hash for _, text in texts for window_hash in hash_windows(text)
    )
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for start, window_hash in enumerate(hash_windows(text)):
            if hash_counts[window_hash] > 1:
                mask[start : start + size] = b"x" * size
        spans = tuple(match.span() for match in re.finditer(b"x+", mask))
        yield doc_id, len(text), spans, bytes(
            b for b, masked in zip(text, mask) if not masked
        )


def assert_matches_reference(spark, rows, size, **options):
    actual = remove_repeated_substrings(
        create_documents_df(spark, rows), size, **options
    ).collect()
    actual = [
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in actual
    ]
    assert Counter(actual) == Counter(expected_deduplicated_texts(rows, size))


def test_handles_edge_cases_overlaps_and_length_threshold(spark):
    at_threshold, too_short, split_text = (
        generate_text(seed, 200, "abcdefg") for seed in range(3)
    )
    rows = [
        *edge_case_rows(),
        (1, f"1{at_threshold[:400]}1{too_short[:399]}1"),
        (2, f"2{too_short[:399]}2{at_threshold[:400]}"),
        (3, split_text[:300]),
        (4, split_text[300:600]),
        (5, split_text),
        (6, "z" * 400),
        (7, "y" * 401),
        (8, "é" + "xw" * 30_000 + "è"),
        (9, generate_text("period", 25) * 4),
    ]
    assert_matches_reference(spark, rows, 400)


@pytest.mark.parametrize(("size", "anchor_bytes"), [(24, 3), (2, 80)])
def test_splitting_skewed_anchors_across_shards_preserves_results(
    spark, size, anchor_bytes
):
    rng = random.Random(size)

    def generate_noise():
        return "".join(rng.choices("abé", [8, 3, 1], k=rng.randrange(50)))

    shared_text = "a passage that most documents share"
    rows = [
        (n, generate_noise() + shared_text * (n % 3) + generate_noise())
        for n in range(150)
    ]
    assert_matches_reference(
        spark, rows, size, anchor_bytes=anchor_bytes, shard_bytes=1000
    )


def run_with_memory_tracking(batch_fn, rows, **options):
    batch = pa.record_batch({str(n): column for n, column in enumerate(zip(*rows))})
    tracemalloc.start()
    try:
        result = [
            row
            for columns in batch_fn([batch], 400, **options)
            for row in zip(*columns)
        ]
        return result, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_rare_anchor_search_uses_bounded_memory():
    rows = [
        (n, 500, random.Random(n).randbytes(500), n, -n, 1 + n % 2, n)
        for n in range(4000)
    ]
    actual, peak_bytes = run_with_memory_tracking(
        substring_dedup._find_repeats_in_batches, rows, shard_bytes=2**21
    )
    assert actual == [(n, -n, 0, 500) for n in range(1, 4000, 2)]
    assert peak_bytes < 50e6


def test_chunks_sharing_a_frequent_anchor_are_searched_together():
    rows = [
        (7, 400_000, random.Random(n % 799).randbytes(500), n, 0, 1, n)
        for n in range(800)
    ]
    actual, _ = run_with_memory_tracking(
        substring_dedup._find_repeats_in_batches, rows, shard_bytes=2**21
    )
    assert actual == [(0, 0, 0, 500), (799, 0, 0, 500)]


def test_overlapping_chunks_are_merged_before_suffix_sorting(monkeypatch):
    text = random.Random(1).randbytes(799)
    calls = []
    original = substring_dedup.suffix_array
    monkeypatch.setattr(
        substring_dedup, "suffix_array", lambda s: calls.append(s) or original(s)
    )
    copies_by_offset = {200: 1, 0: 2, 300: 2, 100: 2}
    rows = [
        (pos, 499, text[pos : pos + 499], pos, 0, n, pos)
        for pos, n in copies_by_offset.items()
    ]
    actual, _ = run_with_memory_tracking(
        substring_dedup._find_repeats_in_batches, rows, shard_bytes=2**21
    )
    assert actual == [(0, 0, 0, 499), (100, 0, 0, 499), (300, 0, 0, 499)]
    assert calls == [text]


def test_chunking_long_texts_covers_each_window_once_in_bounded_memory():
    texts = [random.Random(0).randbytes(3_000_000), b"z" * 400, b"z" * 1500]
    rows = [(text, n) for n, text in enumerate(texts)]
    chunks, peak_bytes = run_with_memory_tracking(
        substring_dedup._split_by_anchor, rows, anchor_bytes=80
    )
    window_counts = [0] * len(texts)
    for n, *_, start, size, _ in chunks:
        assert start == window_counts[n] and 400 <= size <= 720
        window_counts[n] += size - 399
    assert window_counts == [len(text) - 399 for text in texts]
    assert peak_bytes < 50e6


def test_handles_empty_input(spark):
    assert_matches_reference(spark, [], 400)


def test_query_matches_reference(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in expected_deduplicated_texts(docs, 400)
    ]
    assert_same_rows(queries.repeated_substrings(spark, sample_dir), expected)
