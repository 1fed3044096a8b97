"""Compare queries expressible in SQL against DuckDB, using sample data with edge cases added."""

import inspect

import pytest
from tests.support import assert_same_rows, run_reference_sql
from wayledger.queries import layers, quality


@pytest.mark.parametrize(
    ("query", "row_id", "statement"),
    [
        (layers.silver_payments, "id_pagamento", "payments_without_ids"),
        (layers.silver_tickets, "id_passagem", "tickets_without_ids"),
        (layers.silver_legs, "id_trecho", "legs_without_ids"),
    ],
)
def test_child_tables_match_reference_sql_and_have_unique_ids(
    spark, messy_dir, as_on_a_cluster, query, row_id, statement
):
    actual_df = query(spark, messy_dir)
    expected = run_reference_sql(messy_dir, statement)
    assert_same_rows(actual_df.drop(row_id), expected)
    assert actual_df.select(row_id).dropna().distinct().count() == len(expected)
