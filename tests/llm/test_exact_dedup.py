"""Test exact deduplication against dictionary-based and SQL reference implementations."""

import hashlib
from collections import defaultdict

import duckdb
import pytest

from tests.llm.corpora import (
    create_documents_df,
    id_sort_key,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_multiset
from wayledger.llm import exact_dedup, queries

ROWS = [
    *edge_case_rows(),
    (1, "ab c"),
    (2, " a\tb\nc"),
    (3, "a  b c"),
    (4, "abcd"),
    (5, "Ab c"),
    (6, "ab c"),
    *((100 + n, generate_text(n % 40 if n % 3 else "hot", 9)) for n in range(1500)),
]


def expected_duplicate_groups(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups["".join(split_words(text))].append((doc_id, text))
    for content, group in groups.items():
        canonical = min(
            group, key=lambda doc: (-len(doc[1] or ""), id_sort_key(doc[0]))
        )
        digest = hashlib.sha256(content.encode()).hexdigest()
        yield from (
            (doc, (doc[0], canonical[0], len(group), doc == canonical, digest))
            for doc in group
        )


@pytest.mark.parametrize("trie_bytes", [2**24, 3000])
def test_canonical_documents_are_independent_of_spill_threshold(spark, trie_bytes):
    result_df = exact_dedup.find_exact_duplicates(
        create_documents_df(spark, ROWS), trie_bytes=trie_bytes
    )
    assert_same_rows(
        result_df.select(result_df.columns[:5]),
        [row for _, row in expected_duplicate_groups(ROWS)],
    )


def test_keeps_one_full_row_per_duplicate_group(spark):
    docs = create_documents_df(spark, ROWS)
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = {
        (*doc, "extra"): 1 for doc, row in expected_duplicate_groups(ROWS) if row[3]
    }
    assert collect_multiset(deduped_df, "doc_id", "text", "kept") == expected


def test_supports_whitespace_sensitive_matching(spark):
    result_df = exact_dedup.find_exact_duplicates(
        create_documents_df(spark, [(1, "a b"), (2, "ab"), (3, "ab")]), b""
    )
    assert_same_rows(result_df.select("doc_id", "keep_id"), [(1, 1), (2, 2), (3, 2)])


def test_handles_empty_input(spark):
    assert (
        exact_dedup.drop_exact_duplicates(create_documents_df(spark, [])).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.execute(queries.EXACT_DUPLICATE_GROUPS_SQL).fetchall()
    assert_same_rows(queries.exact_duplicate_groups(spark, sample_dir), expected)
