"""Shuffle and sort behaviour of the jobs. All test data is synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    assert_same_rows,
    collect_multiset,
    make_leg,
    make_payment,
    get_physical_plan,
    make_ticket,
    trip,
)
from wayledger import session
from wayledger.jobs import history, refresh
from wayledger.model import TABLE_SPECS, PAYMENTS
from wayledger.operators import joins
from wayledger.plans import acceptance
from wayledger.queries import layers, questions

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

DETAIL_COLUMNS_PATTERN = "nome_ug_pagadora|taxa_servico|origem_cidade"


@pytest.fixture
def data(dataset):
    """Two valid trips, two with a duplicate id and one with a null id, plus child records."""
    start_dates = {
        "1": "1/2/2025",
        "2": "1/3/2025",
        "3": "x",
        " 3": "1/4/2025",
        None: "1/5/2025",
    }
    return dataset(
        raw_viagem=[
            trip(trip_id, data_inicio=day) for trip_id, day in start_dates.items()
        ],
        raw_pagamento=[
            make_payment(" 1"),
            make_payment("2", "-1"),
            make_payment("3"),
            make_payment(None),
        ],
        raw_passagem=[make_ticket("2"), make_ticket("9"), make_ticket("9")],
        raw_trecho=[
            make_leg("1", 1),
            make_leg("1", "01"),
            make_leg("1"),
            make_leg("1"),
            make_leg("9", 1),
            make_leg("9", 1),
        ],
    )


@pytest.fixture
def writes(spark, monkeypatch):
    """Capture each subsequent write's plan and whether concurrent file writers were enabled."""
    captured = []

    def spy_on(write):
        def wrapper(writer, *args, **kwargs):
            # Writes run in several threads, so their plans cannot be captured from stdout.
            execution = writer._df._jdf.queryExecution()
            plan = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
            captured.append(
                (plan, int(spark.conf.get(session.MAX_CONCURRENT_WRITERS)) > 1)
            )
            return write(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "insertInto"):
        monkeypatch.setattr(
            DataFrameWriter, name, spy_on(getattr(DataFrameWriter, name))
        )
    return captured


def count_plan_nodes(node_type, column_pattern, writes):
    """Count ``node_type`` nodes (e.g. Exchange or Sort) whose input matches ``column_pattern``."""
    pattern = rf"\(\d+\) {node_type}\nInput.*(?:{column_pattern})"
    return sum(len(re.findall(pattern, plan)) for plan, _ in writes)


def test_unsorted_writes_restores_session_config(spark):
    with pytest.raises(InterruptedError), session.unsorted_writes(spark):
        with session.unsorted_writes(spark):
            pass
        assert spark.conf.get(session.MAX_CONCURRENT_WRITERS) == "16"
        raise InterruptedError
    assert spark.conf.get(session.MAX_CONCURRENT_WRITERS, None) is None


@pytest.mark.parametrize("sieved", [False, True])
def test_partitioning_trips_avoids_extra_shuffles(
    warehouse, data, writes, monkeypatch, sieved
):
    if sieved:
        monkeypatch.setattr(joins, "_SPARSE_BYTES", 0)
    history.partition_raw_by_month(warehouse, data)
    months = {
        "1": "2025-02",
        "2": "2025-03",
        "3": "2025-04",
        " 3": "2025-04",
        None: "unknown",
    }
    assert_same_rows(
        warehouse.table("raw_viagem").select("id_viagem", "ref_month"), months.items()
    )
    assert count_plan_nodes("Exchange", "motivo", writes) == int(sieved)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000).selectExpr("id", "false AS _candidate")
    lookup = joins.LookupTable(spark.range(0, 200_000, 10), ["id"])
    candidates_df = joins._mark_bloom_candidates(df, lookup).filter("_candidate")
    matched, total = candidates_df.selectExpr(
        "count_if(id % 10 = 0)", "count(*)"
    ).first()
    assert matched == 20_000 and total < 20_100


@pytest.mark.parametrize("sieved", [False, True])
def test_orphans_are_detected_by_join_key(spark, data, writes, monkeypatch, sieved):
    if sieved:
        monkeypatch.setattr(joins, "_SPARSE_BYTES", 0)
    assert collect_multiset(layers.silver_rejects(spark, data.folder)) == {
        ("raw_viagem", "3", "bad_value"): 1,
        ("raw_viagem", "3", "duplicate_key"): 1,
        ("raw_viagem", None, "missing_required"): 1,
        ("raw_pagamento", "2", "negative"): 1,
        ("raw_pagamento", "3", "orphan"): 1,
        ("raw_pagamento", None, "orphan"): 1,
        ("raw_passagem", "9", "orphan"): 2,
        ("raw_trecho", "1", "duplicate_key"): 2,
        ("raw_trecho", "9", "orphan"): 2,
    }
    assert sieved or count_plan_nodes("Exchange", DETAIL_COLUMNS_PATTERN, writes) == 0


def test_refresh_does_not_shuffle_or_sort_full_rows(spark, data, writes):
    result_df = layers.silver_refresh(spark, data.folder).filter(
        "table_name = 'silver_trecho'"
    )
    assert_same_rows(result_df, [("silver_trecho", 6, 2, 2, 2, True)])
    assert count_plan_nodes("Exchange", f"motivo|{DETAIL_COLUMNS_PATTERN}", writes) == 0
    assert [
        unsorted for plan, unsorted in writes if re.search(DETAIL_COLUMNS_PATTERN, plan)
    ] == [True] * 3


def test_bloom_filtered_child_rows_get_unique_ids(warehouse, dataset, monkeypatch):
    monkeypatch.setattr(joins, "_SPARSE_BYTES", 0)
    monkeypatch.setattr(joins, "_SIEVE_WORDS", 1)
    trips = [trip(str(n)) for n in range(70)]
    payments = [make_payment(str(n)) for n in range(100)]
    refresh.refresh_table(
        warehouse, PAYMENTS, dataset(raw_viagem=trips, raw_pagamento=payments)
    )
    silver_df = warehouse.table("silver_pagamento")
    assert collect_multiset(silver_df, "id_viagem") == {(str(n),): 1 for n in range(70)}
    assert len(collect_multiset(silver_df, "id_pagamento")) == 70


def test_quality_gate_does_not_shuffle_full_rows(spark, data, writes):
    assert collect_multiset(layers.quality_gate(spark, data.folder), "gate_passed") == {
        (False,): 11
    }
    assert count_plan_nodes("Exchange", DETAIL_COLUMNS_PATTERN, writes) == 0


def test_trip_ids_are_shuffled_once_for_all_child_tables(warehouse, data, writes):
    refresh.refresh_silver(warehouse, data)
    assert sum(plan.count("/target=silver_viagem") for plan, _ in writes) == 1
    orphans = refresh.get_quarantined_rows(warehouse).filter("reason = 'orphan'")
    assert collect_multiset(orphans, "table_name", "id_viagem") == {
        ("raw_pagamento", "3"): 1,
        ("raw_pagamento", None): 1,
        ("raw_passagem", "9"): 2,
        ("raw_trecho", "9"): 2,
    }


def test_quarantine_replay_does_not_shuffle_full_raw_rows(spark, data, writes):
    assert (
        layers.quarantine_replay(spark, data.folder)
        .filter("outcome = old_reason")
        .count()
        == 12
    )
    writes_from_raw = [write for write in writes if "quarantine_id" not in write[0]]
    assert (
        count_plan_nodes("Exchange", "taxa_servico|origem_cidade", writes_from_raw) == 0
    )


def test_key_verification_does_not_shuffle_full_ticket_or_leg_rows(spark, data, writes):
    assert collect_multiset(
        layers.verify_silver_keys(spark, data.folder), "passed"
    ) == {(True,): 8}
    assert count_plan_nodes("Exchange", "taxa_servico|origem_cidade", writes) == 0


def test_business_questions_shuffle_only_required_columns(spark, data, writes):
    assert (3, "1") in collect_multiset(
        questions.business_answers(spark, data.folder), "question", "answer"
    )
    assert count_plan_nodes("Exchange", DETAIL_COLUMNS_PATTERN, writes) == 0


def test_strict_validation_does_not_shuffle_full_rows(data):
    result_df = acceptance.run_strict_validation(
        {spec: data.table(spec.raw_table) for spec in TABLE_SPECS}
    )
    assert (
        count_plan_nodes(
            "Exchange",
            DETAIL_COLUMNS_PATTERN,
            [(get_physical_plan(result_df, "formatted"), False)],
        )
        == 0
    )
    orphan_counts = {
        row.table_name: row.row_count
        for row in result_df.collect()
        if row.reason == "orphan"
    }
    assert orphan_counts == {
        "silver_pagamento": 1,
        "silver_passagem": 2,
        "silver_trecho": 2,
    }
