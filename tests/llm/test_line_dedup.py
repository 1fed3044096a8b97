"""Test line deduplication against brute-force pairwise Jaccard similarity."""

import random
from collections import Counter
from contextlib import nullcontext
from functools import cache

import pytest

from tests.llm.corpora import (
    find_connected_components,
    create_documents_df,
    id_sort_key,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import collect_multiset, get_physical_plan
from wayledger.llm import line_dedup
from wayledger.llm.line_dedup import LineSimilarityConfig, dedup_lines


@cache
def shingles(line):
    encoded = line.encode("utf-16-be")
    return {
        encoded[start : start + 20] for start in range(0, max(len(encoded) - 19, 1), 2)
    }


def jaccard(a, b):
    intersection_size = len(shingles(a) & shingles(b))
    return intersection_size / (len(shingles(a)) + len(shingles(b)) - intersection_size)


def expected_deduplicated_lines(rows):
    doc_counts = Counter(
        row[:2] for row in sorted(rows, key=lambda row: id_sort_key(row[0]))
    )
    nonblank_lines = (
        line
        for _, text in doc_counts
        for line in (text or "").split("\n")
        if split_words(line)
    )
    groups = find_connected_components(
        nonblank_lines, lambda a, b: jaccard(a, b) >= 0.8
    )
    seen = set()
    for doc_id, text in doc_counts:
        lines, removed = [] if text is None else text.split("\n"), []
        for line_index, line in enumerate(lines):
            if groups.get(line) in seen:
                removed.append(line_index)
            elif line in groups:
                seen.add(groups[line])
        deduped_text = text and "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        yield from [(doc_id, deduped_text, len(lines), removed)] * doc_counts[
            doc_id, text
        ]


def assert_matches_reference(result_df, rows):
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected_deduplicated_lines(rows), key=repr
    )


def random_letters(seed, size):
    return "".join(random.Random(seed).choices("abcdefghijéж", k=size))


def test_handles_transitive_matches_threshold_and_edge_cases(
    spark, assert_stays_in_the_jvm
):
    chain_text = random_letters(1, 500)
    boundary_text = random_letters(2, 110)
    rows = [
        *edge_case_rows(),
        (1, f"menu\n\n{boundary_text[:89]}\n\n menu\nmenu\n"),
        (2, f"{boundary_text[:109]}\n{random_letters(3, 89)}\n \n \nmenu"),
        (3, random_letters(3, 110)),
        *(
            (
                40 - n,
                f"{generate_text(n, 9)}\n{chain_text[15 * n : 15 * n + 200]}\nmenu",
            )
            for n in range(20)
        ),
    ]
    assert jaccard(boundary_text[:89], boundary_text[:109]) == 0.8
    result_df = dedup_lines(create_documents_df(spark, rows))
    assert_matches_reference(result_df, rows)
    assert_stays_in_the_jvm(result_df)


def test_matches_lines_dissimilar_to_bucket_pivot(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_TILE_LINES", 4)
    prefix = random_letters("stem", 300)
    rows = [(n, prefix) for n in range(5)]
    rows += [
        (10 + n, prefix + random_letters(n // 2, 90) + "xy"[n % 2]) for n in range(120)
    ]
    assert_matches_reference(
        dedup_lines(
            create_documents_df(spark, rows), LineSimilarityConfig(bands=3, band_rows=1)
        ),
        rows,
    )


def test_lsh_has_high_recall_at_threshold(spark):
    rows = [(n, random_letters(n // 2, (89, 109)[n % 2])) for n in range(2000)]
    group_sizes_df = (
        line_dedup.find_duplicate_lines(create_documents_df(spark, rows))
        .groupBy("root")
        .count()
    )
    assert group_sizes_df.filter("count = 2").count() >= 985


def test_identical_shingle_sets_match_regardless_of_frequency(spark):
    rows = [(n, f"{generate_text(n // 2, 15)} " * (5, 20)[n % 2]) for n in range(200)]
    assert all(jaccard(a, b) == 1 for (_, a), (_, b) in zip(rows[::2], rows[1::2]))
    assert_matches_reference(dedup_lines(create_documents_df(spark, rows)), rows)


@pytest.mark.parametrize(
    "pair",
    [
        lambda seed: (generate_text(seed, 15), " ".join([generate_text(seed, 15)] * 5)),
        lambda seed: (random_letters(seed, 13), random_letters(seed, 14)),
    ],
    ids=["a phrase and its repetition", "fewer shingles than signature values"],
)
def test_lsh_has_high_recall_with_few_distinct_shingles(spark, pair):
    pairs = [pair(seed) for seed in range(1000)]
    assert all(jaccard(a, b) >= 0.8 for a, b in pairs)
    rows = list(enumerate(line for lines in pairs for line in lines))
    group_sizes_df = (
        line_dedup.find_duplicate_lines(create_documents_df(spark, rows))
        .groupBy("root")
        .count()
    )
    assert group_sizes_df.filter("count = 2").count() >= 985


def test_signatures_are_independent_of_shingles_per_row(spark, monkeypatch):
    lines = line_dedup._explode_lines(
        create_documents_df(
            spark, [(n, random_letters(n % 70, n % 70 + 1)) for n in range(90)]
        )
    )
    keys = line_dedup._compute_band_keys(lines, LineSimilarityConfig())
    assert "Some(32)" in get_physical_plan(keys)
    monkeypatch.setattr(line_dedup, "_ROW_SHINGLES", 3)
    assert collect_multiset(keys) == collect_multiset(
        line_dedup._compute_band_keys(lines, LineSimilarityConfig())
    )
    assert collect_multiset(keys, "copies") == {(1,): 50, (2,): 20}


def test_ranks_skip_overflow_check_without_changing_signatures(
    spark, settings, monkeypatch
):
    settings({"spark.sql.ansi.enabled": "true", "spark.sql.adaptive.enabled": "false"})
    lines = line_dedup._explode_lines(
        create_documents_df(
            spark, [(n, random_letters(n, 10 * n + 1)) for n in range(50)]
        )
    )
    keys = line_dedup._compute_band_keys(lines, LineSimilarityConfig())
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    assert "multiplyExact" not in get_physical_plan(keys, "codegen")
    monkeypatch.setattr(line_dedup, "unchecked_arithmetic", nullcontext)
    checked_keys = line_dedup._compute_band_keys(lines, LineSimilarityConfig())
    assert "multiplyExact" in get_physical_plan(checked_keys, "codegen")
    assert collect_multiset(keys) == collect_multiset(checked_keys)


def test_handles_empty_input(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []
