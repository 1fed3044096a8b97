"""Test SimHash groups against reference fingerprints and brute-force pairwise comparison."""

import random
import re

import pytest
import xxhash

from tests.llm.corpora import (
    find_connected_components,
    create_documents_df,
    id_sort_key,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_multiset, read_rows
from wayledger.llm import queries, simhash


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = ("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int("0" + "".join(bits), 2)


def within_hamming_distance(max_distance):
    return lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance


def expected_near_duplicates(docs):
    fingerprints = [reference_simhash(text) for _, text in docs]
    groups = find_connected_components(fingerprints, within_hamming_distance(4))
    for doc, fingerprint in zip(docs, fingerprints):
        group = (
            other
            for other, other_fingerprint in zip(docs, fingerprints)
            if other_fingerprint in groups[fingerprint]
        )
        yield doc, fingerprint, min(group, key=lambda other: id_sort_key(other[0]))


@pytest.mark.parametrize(("distance", "segments"), [(4, 3), (4, 2), (1, 4), (7, 4)])
def test_preserves_connected_components_in_oversized_buckets(spark, distance, segments):
    rng = random.Random(distance)
    fingerprints = [
        0,
        -1,
        -(2**63),
        *(rng.randrange(-(2**63), 2**63) for _ in range(30)),
    ]
    for _ in range(500):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ (flip_mask - (flip_mask >> 63 << 64))
        )
    fingerprints_df = spark.createDataFrame(zip(set(fingerprints)), "fingerprint long")
    edges = collect_multiset(
        simhash.find_near_duplicate_edges(
            fingerprints_df, distance, segments, tile_size=3
        )
    )
    actual = find_connected_components(
        fingerprints, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert actual == find_connected_components(
        fingerprints, within_hamming_distance(distance)
    )


def test_keeps_one_full_row_per_group_with_edge_cases(spark):
    variants = [
        (n, f"{generate_text('base', 900)} {generate_text(n, 1)}")
        for n in range(10, 30)
    ]
    rows = [
        *edge_case_rows(),
        *variants,
        (1, "A b"),
        (2, "a\tB "),
        (3, "É b"),
        (4, "é b"),
    ]
    docs = create_documents_df(spark, rows)
    expected = list(expected_near_duplicates([row[:2] for row in rows]))
    result_df = simhash.find_near_duplicates(docs).select(
        "doc_id", "component_id", "kept"
    )
    assert_same_rows(
        result_df,
        [(doc[0], canonical[0], doc == canonical) for doc, _, canonical in expected],
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_multiset(deduped_df, "doc_id", "text") == {
        canonical: 1 for _, _, canonical in expected
    }


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = [
        (doc[0], f"{fingerprint:016x}", canonical[0])
        for doc, fingerprint, canonical in expected_near_duplicates(docs)
    ]
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_dir).drop("kept"), expected
    )
