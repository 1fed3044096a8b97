"""Test language identification on held-out documents and on texts with no usable features."""

import zlib

import pytest

from tests.llm.corpora import create_documents_df, edge_case_rows, generate_text
from tests.support import assert_same_rows, read_rows
from wayledger.llm import language, queries


def generate_cyrillic_text(seed, num_words=60):
    return generate_text(seed, num_words, ("жи", "ло", "да", "вер", "ну"))


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    predictions = queries.predicted_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels
    }
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in predictions)


def test_handles_edge_cases_and_scores_full_text(spark):
    train_rows = [
        *edge_case_rows(),
        (1, generate_cyrillic_text(1), "bb"),
        (2, "q", "cc"),
        (3, "123", "dd"),
    ]
    models = language.train_language_models(create_documents_df(spark, train_rows))
    assert [model.name for model in models] == ["aa", "bb", "cc"]
    rows = [
        *edge_case_rows(),
        (1, f"{generate_text(1, 900)} {generate_cyrillic_text(2, 3000).upper()}"),
        (2, "12 + 3 → ½"),
    ]
    result_df = language.identify_languages(create_documents_df(spark, rows), models)
    expected = [
        (row[0], "aa" if (row[1] or "").strip() else "und") for row in edge_case_rows()
    ]
    assert_same_rows(
        result_df.select("doc_id", "lang_pred"), [*expected, (1, "bb"), (2, "und")]
    )


def test_tie_selects_first_language_with_zero_confidence(spark):
    docs = create_documents_df(
        spark, [(1, generate_text(1), "b"), (2, generate_text(1), "a")]
    )
    result_df = language.identify_languages(docs, language.train_language_models(docs))
    assert_same_rows(result_df.select("lang_pred", "score"), [("a", 0.0)] * 2)
    with pytest.raises(ValueError, match="more than 1"):
        language.train_language_models(docs, max_languages=1)


@pytest.mark.parametrize("rows", [[], [(1, "unlabelled")]])
def test_predicts_undetermined_without_training_data(spark, rows):
    docs = create_documents_df(spark, rows)
    result_df = language.identify_languages(docs, language.train_language_models(docs))
    assert_same_rows(result_df, [(1, "und", 0.0, None)] * len(rows))
