"""Test bucket boundaries against exhaustive search and check that batches cover every token."""

import base64
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import create_documents_df, edge_case_rows, generate_text
from tests.support import assert_same_rows, collect_multiset, read_rows
from wayledger.llm import packing, queries
from wayledger.llm.tokenizer import load_tokenizer, count_tokens_per_document


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 99), max_size=10),
    st.integers(1, 5),
)
def test_bucket_boundaries_minimize_padding(histogram, max_buckets):
    def total_padded_length(boundaries):
        return sum(
            n * min(b for b in boundaries if b >= size) for size, n in histogram.items()
        )

    actual = packing.find_optimal_boundaries(histogram, max_buckets)
    lengths = sorted(histogram)
    candidates = (
        splits for n in range(max_buckets) for splits in combinations(lengths, n)
    )
    assert len(actual) <= max_buckets
    assert total_padded_length(actual) == min(
        total_padded_length([*splits, *lengths[-1:]]) for splits in candidates
    )


def assert_valid_packing(packed_df, lengths, max_length, max_buckets, batch_tokens):
    rows = sorted(packed_df.collect(), key=lambda row: row.token_start)
    token_counts = Counter()
    batches = defaultdict(list)
    boundaries = packing.find_optimal_boundaries(
        Counter(row.n_tokens for row in rows), max_buckets
    )
    for row in rows:
        assert (
            row.token_start == token_counts[row[:2]]
            and row.token_start % max_length == 0
        )
        assert (
            row.padded_length
            == min(b for b in boundaries if b >= row.n_tokens)
            <= max_length
        )
        token_counts[row[:2]] += row.n_tokens
        batches[row.batch_id, row.padded_length].append(row.slot)
    assert Counter(
        (doc_id, size) for (doc_id, _), size in token_counts.items()
    ) == Counter(lengths)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * length <= batch_tokens
        )
        assert (
            len(slots) == batch_tokens // length
            or (batch_id + 1, length) not in batches
        )


def test_packs_each_token_exactly_once_with_edge_cases(
    spark, as_on_a_cluster, tmp_path
):
    ranks_path = tmp_path / "bytes.tiktoken"
    ranks_path.write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(bytes([n])), n) for n in range(256))
    )
    rows = [
        *edge_case_rows(),
        *((n, generate_text(n, n % 70)) for n in range(300)),
        (1, "<|endoftext|>"),
    ]
    expected = [(doc_id, len((text or "").encode()) + 1) for doc_id, text, *_ in rows]
    lengths = count_tokens_per_document(
        create_documents_df(spark, rows), load_tokenizer(str(ranks_path))
    )
    assert_same_rows(lengths, expected)

    lengths = lengths.union(spark.sql("VALUES (7, NULL), (8, 0)")).selectExpr(
        "*", "0 AS bucket"
    )
    packed_df = packing.pack_batches(
        lengths, max_length=256, buckets=4, batch_tokens=1000
    )
    assert_valid_packing(packed_df, expected, 256, 4, 1000)
    assert collect_multiset(packed_df) == collect_multiset(
        packing.pack_batches(lengths.repartition(3), 256, 4, 1000)
    )


def test_handles_empty_input_and_rejects_undersized_token_budget(spark):
    lengths = spark.createDataFrame([], "doc_id long, n_tokens long")
    assert packing.pack_batches(lengths).collect() == []
    with pytest.raises(ValueError, match="must hold"):
        packing.pack_batches(lengths, batch_tokens=100)


def test_query_packs_full_corpus_with_low_padding(spark, sample_dir):
    encode = load_tokenizer().encode_ordinary
    docs = read_rows(sample_dir, "documents")
    lengths = [(doc["doc_id"], len(encode(doc["text"])) + 1) for doc in docs]
    packed_df = queries.packed_batches(spark, sample_dir)
    assert_valid_packing(packed_df, lengths, 2048, 16, 65_536)
    assert packed_df.selectExpr("sum(n_tokens) / sum(padded_length)").first()[0] > 0.93
