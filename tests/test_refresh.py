"""Tests for the lenient, strict and quality-gated Silver refresh modes."""

import pytest

from tests.support import (
    assert_same_rows,
    collect_multiset,
    make_leg,
    make_payment,
    make_ticket,
    trip,
)
from wayledger.jobs import refresh
from wayledger.plans.acceptance import Limits
from wayledger.queries import layers


def get_stored_trip_ids(warehouse):
    return sorted(row.id_viagem for row in warehouse.table("silver_viagem").collect())


def test_quarantine_stores_raw_values_and_first_rejection_reason(warehouse, dataset):
    rejected = [
        (make_payment(" 9 ", "x", None), "orphan", "id_viagem"),
        (make_payment("1", "x", None), "missing_required", "tipo_pagamento"),
        (make_payment("1", "x", "t" * 51), "bad_value", "valor"),
        (make_payment("1", "-1", "t" * 51), "too_long", "tipo_pagamento"),
        (make_payment("1", "-0,01"), "negative", "valor"),
    ]
    payments = [row for row, _, _ in rejected] + [
        make_payment("1", cod_ug_pagadora="x" * 99)
    ] * 2
    data = dataset(raw_viagem=[trip("1", valor_devolucao="-1")], raw_pagamento=payments)
    for _ in range(2):
        refresh.refresh_silver(warehouse, data)
    expected = [
        (row["id_viagem"].strip(), *violation, tuple(row.values()))
        for row, *violation in rejected
    ]
    assert_same_rows(warehouse.table("quarantine_pagamento"), expected)
    assert (
        len(collect_multiset(warehouse.table("silver_pagamento"), "id_pagamento")) == 2
    )


def test_refresh_publishes_nothing_when_a_child_table_fails(warehouse, dataset):
    refresh.refresh_silver(warehouse, dataset(raw_viagem=[trip("1")]))
    new_data = dataset(raw_viagem=[trip("2")])

    class MissingLegsDataset:
        def table(self, name):
            if name == "raw_trecho":
                raise OSError("the legs are gone")
            return new_data.table(name)

    with pytest.raises(OSError):
        refresh.refresh_silver(warehouse, MissingLegsDataset())
    assert get_stored_trip_ids(warehouse) == ["1"]


def test_strict_refresh_tolerates_orphans_only(warehouse, dataset):
    valid_data = dataset(
        raw_viagem=[trip("1")],
        raw_passagem=[make_ticket("9", valor_passagem="-1")],
        raw_trecho=[make_leg("1"), make_leg("1")],
    )
    expected = [
        ("silver_viagem", 1, 0, 0, True, 1),
        ("silver_pagamento", 0, 0, 0, True, 0),
        ("silver_passagem", 1, 1, 0, True, 0),
        ("silver_trecho", 2, 0, 0, True, 2),
    ]
    assert_same_rows(refresh.refresh_silver_strict(warehouse, valid_data), expected)

    invalid_data = dataset(
        raw_viagem=[trip("2")], raw_passagem=[make_ticket("2", taxa_servico="-0,01")]
    )
    with pytest.raises(
        refresh.RefreshRejectedError, match="silver_passagem.taxa_servico is negative"
    ):
        refresh.refresh_silver_strict(warehouse, invalid_data)
    assert get_stored_trip_ids(warehouse) == ["1"]


def test_quality_gate_passes_at_threshold_and_fails_above_it(warehouse, dataset):
    dates = {"data_inicio": "1/1/2025", "data_fim": "1/1/2025"}
    thresholds = Limits(discard_rate=0.5)
    at_threshold = dataset(raw_viagem=[trip("1", **dates), trip(None)])
    checks = refresh.refresh_silver_gated(warehouse, at_threshold, thresholds)
    assert collect_multiset(checks, "gate_passed") == {(True,): 11}

    above_threshold = dataset(raw_viagem=[trip("2", **dates), trip(None), trip(None)])
    with pytest.raises(
        refresh.RefreshRejectedError, match="discard_rate of silver_viagem"
    ) as exc_info:
        refresh.refresh_silver_gated(warehouse, above_threshold, thresholds)
    assert collect_multiset(exc_info.value.report, "passed") == {
        (True,): 10,
        (False,): 1,
    }
    assert get_stored_trip_ids(warehouse) == ["1"]


def test_key_constraints_hold_after_merging_feeds(spark, messy_dir):
    assert collect_multiset(
        layers.verify_silver_keys(spark, messy_dir), "violating_rows"
    ) == {(0,): 8}


def test_verify_keys_detects_violations_from_manual_edits(warehouse, dataset):
    refresh.refresh_silver(
        warehouse, dataset(raw_viagem=[trip("1")], raw_trecho=[make_leg("1", 1)])
    )
    legs = warehouse.table("silver_trecho")
    warehouse.replace("silver_trecho", legs.union(legs).union(legs.replace("1", "2")))
    failed_checks = refresh.verify_keys(warehouse).filter("NOT passed")
    expected = [("primary_key", 3), ("foreign_key", 1), ("unique", 2)]
    assert_same_rows(
        failed_checks.select("constraint_name", "violating_rows"), expected
    )
