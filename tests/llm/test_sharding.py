"""Test shard assignments against a global running sum and verify the written shards."""

import zlib
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest
import xxhash

from tests.llm.corpora import (
    create_documents_df,
    id_sort_key,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, read_rows
from wayledger.llm import queries, sharding

DUPLICATE_ROWS = [
    (n, generate_text(n % 90, 4) if n % 3 else "a third of all rows")
    for n in range(600)
]


def expected_shard_assignments(rows, num_shards):
    docs = [((text or "").encode(), doc_id) for doc_id, text, *_ in rows]
    docs.sort(
        key=lambda doc: (
            xxhash.xxh64_intdigest(doc[0], 42) ^ 2**63,
            id_sort_key(doc[1]),
        )
    )
    sizes = [len(text) + 1 for text, _ in docs]
    offset = 0
    next_slot = Counter()
    for text, group in groupby(docs, lambda doc: doc[0]):
        group = list(group)
        size = len(text) + 1
        group_offset = offset
        for _, doc_id in group:
            colocate = len(group) * size <= max(sizes)
            twice_midpoint = (
                2 * group_offset + len(group) * size if colocate else 2 * offset + size
            )
            shard = twice_midpoint * num_shards // (2 * sum(sizes))
            yield doc_id, size, zlib.crc32(text), shard, next_slot[shard]
            next_slot[shard] += 1
            offset += size


@pytest.mark.parametrize(
    ("rows", "shards"),
    [
        (edge_case_rows() + DUPLICATE_ROWS, 8),
        ([*DUPLICATE_ROWS, (600, generate_text(1, 50))], 13),
        (DUPLICATE_ROWS[:2], 5),
        ([], 8),
    ],
)
def test_shard_boundaries_match_global_running_sum(
    spark, as_on_a_cluster, assert_stays_in_the_jvm, rows, shards
):
    result_df = sharding.assign_shards(create_documents_df(spark, rows), shards)
    assert_same_rows(
        result_df.select(result_df.columns[:5]),
        expected_shard_assignments(rows, shards),
    )
    assert_stays_in_the_jvm(result_df)


def test_written_shards_contain_all_rows_in_slot_order(
    spark, as_on_a_cluster, tmp_path
):
    docs = create_documents_df(spark, edge_case_rows() + DUPLICATE_ROWS)
    sharding.write_shards(docs, sharding.assign_shards(docs, 2), str(tmp_path / "out"))
    written_rows = Counter()
    for shard_dir in tmp_path.glob("out/shard=*"):
        files = sorted(shard_dir.glob("*.parquet"))
        rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        written_rows.update(tuple(row["document"].values()) for row in rows)
    assert written_rows == Counter(map(tuple, docs.collect()))


def test_query_balances_shards_by_byte_size(spark, sample_dir):
    result_df = queries.balanced_shards(spark, sample_dir)
    expected = list(
        expected_shard_assignments(
            map(dict.values, read_rows(sample_dir, "documents")), 8
        )
    )
    assert_same_rows(result_df.drop("law", "grown_shard"), expected)
    sizes = [row[1] for row in expected]
    totals = [total for _, total in result_df.groupBy("shard").sum("size").collect()]
    assert len(totals) == 8 and all(
        abs(total - sum(sizes) / 8) <= max(sizes) for total in totals
    )
