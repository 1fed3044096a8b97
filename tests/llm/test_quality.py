"""Test quality statistics against a reference implementation, and held-out model accuracy."""

import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_multiset, read_rows
from wayledger.llm import quality, queries
from wayledger.llm.corpus import read_documents, read_labels

BASE_COLUMNS = ["doc_id", *quality.STATISTICS, "base_failed"]


def evaluate_base_rules(doc_id, text, *_):
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = [tuple(words[n : n + 3]) for n in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        sum(
            bool(split_words(line)) and line in lines[:n]
            for n, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_handles_edge_case_rows_and_labels(spark):
    numbers = [str(n) for n in range(50)]
    # Simulate low-quality text by inserting symbols between words.
    rows = [
        (n, generate_text(n).replace(" ", " " if n % 2 else "$$$ ")) for n in range(40)
    ]
    rows += [
        *edge_case_rows(),
        (50, " ".join(numbers)),
        (51, " ".join(numbers[1:])),
        (52, " ".join(numbers[:25] + ["x"] * 25)),
        (53, " ".join(numbers[:24] + ["x"] * 26)),
        (54, "a\n\na\r\na\n \n \n<b>"),
    ]
    labels = [(n, n % 2) for n in range(30)] * 2 + [
        (None, 1),
        (31, None),
        (77, 0),
        (9001, 0),
    ]
    docs = create_documents_df(spark, rows)
    model = quality.train_quality_model(docs, create_labels_df(spark, labels))
    scored_df = quality.evaluate_quality(docs, model)
    assert_same_rows(
        scored_df.select(BASE_COLUMNS), [evaluate_base_rules(*row) for row in rows]
    )

    filtered_df = quality.drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    ids = collect_multiset(filtered_df, "doc_id")
    assert ids == collect_multiset(
        scored_df.filter("NOT base_failed AND probability >= 0.5"), "doc_id"
    )
    assert [n for n in range(40) if (n,) in ids] == list(range(1, 40, 2)) and ids[
        9007,
    ] == 4


@pytest.mark.parametrize("rows", [[], [(1, generate_text(1)), (2, "short")]])
def test_falls_back_to_base_rules_with_insufficient_training_data(spark, rows):
    docs = create_documents_df(spark, rows)
    model = quality.train_quality_model(docs, create_labels_df(spark, [(1, 0)]))
    assert_same_rows(
        quality.drop_low_quality(docs, model).select("doc_id", "text"), rows[:1]
    )


def test_predicts_held_out_labels_with_calibrated_probabilities(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    labels = read_labels(spark, sample_dir)
    model = quality.train_quality_model(
        docs, labels.filter("doc_id % 2 = 0"), rows_per_class=100
    )
    scored_df = quality.evaluate_quality(docs, model)
    held_out = scored_df.join(labels.filter("doc_id % 2 = 1"), "doc_id").collect()
    passed_base_rules = [row for row in held_out if not row.base_failed]
    assert all(row.kept for row in passed_base_rules if row.quality)
    is_false_positive = [row.kept for row in passed_base_rules if not row.quality]
    assert len(is_false_positive) >= 8 and sum(is_false_positive) <= 0.1 * len(
        is_false_positive
    )
    assert abs(sum(row.probability - row.quality for row in held_out)) <= 0.05 * len(
        held_out
    )


def test_query_returns_statistics_for_every_document(spark, sample_dir):
    expected = [
        evaluate_base_rules(*row.values()) for row in read_rows(sample_dir, "documents")
    ]
    assert_same_rows(
        queries.quality_verdicts(spark, sample_dir).select(BASE_COLUMNS), expected
    )
