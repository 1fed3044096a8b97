"""Test the full pipeline stage by stage on sample data with injected and edge-case rows."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import create_documents_df, edge_case_rows
from tests.support import collect_multiset, read_rows
from wayledger.llm.steps import materialize_stage


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    rows = [tuple(row.values())[:4] for row in read_rows(sample_dir, "documents")]
    high_quality_ids = {
        row["doc_id"] for row in read_rows(sample_dir, "labels") if row["quality"]
    }
    clean_text = max(
        (text for doc_id, text, *_ in rows if doc_id in high_quality_ids), key=len
    )
    # Inject synthetic low-quality and duplicate documents.
    injected_docs = {
        -10: clean_text + " " * 99,
        -9: clean_text.replace(" ", "### "),
        -8: clean_text.replace(" ", "\t"),
        -7: clean_text + " the",
    }
    docs = create_documents_df(
        spark, [*rows, *rows[:50], *edge_case_rows(), *injected_docs.items()]
    )
    columns, stage_ids = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize_stage(stage(spark, docs, sample_dir))
        assert docs.columns == columns
        stage_ids.append(collect_multiset(docs, "doc_id"))
    retained_ids = [
        [doc_id for doc_id in injected_docs if (doc_id,) in ids] for ids in stage_ids
    ]
    assert retained_ids == [[-10, -8, -7], [-10, -7], [-10], [-10]]
    assert (
        len(stage_ids[2]) > 0.65 * len(rows)
        and stage_ids[3].keys() <= stage_ids[2].keys()
    )
    assert stage_ids[3][-10,] == 2 and stage_ids[3].total() > 1.3 * stage_ids[2].total()

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, sample_dir)
    assert (
        collect_multiset(packed_df.filter("token_start = 0"), "doc_id") == stage_ids[3]
    )


def test_handles_empty_input(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert (
        collect_multiset(corpus_pipeline.run_pipeline(spark, str(tmp_path)))
        == Counter()
    )
