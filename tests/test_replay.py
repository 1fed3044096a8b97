"""Tests for quarantine replay: which rows are admitted, and that reruns are idempotent."""

from collections import Counter

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_multiset,
    make_leg,
    make_payment,
    read_rows,
    make_feed_record,
    inject_failure,
    make_ticket,
    trip,
)
from wayledger.jobs import feeds, refresh, replay
from wayledger.model import TABLE_SPECS, LEGS, PAYMENTS, TRIPS
from wayledger.queries import layers
from wayledger.sources.dataset import CORRECTIONS, SCHEMAS
from wayledger.specs import FieldType

CORRECTION_ROWS = [
    ("raw_viagem", " 2", "data_fim", "x", "still bad"),
    ("raw_viagem", " 2", "data_fim", "x", "1/1/2025"),
    ("raw_viagem", "2", "valor_diarias", "5", "the id is not as delivered"),
    ("raw_viagem", None, "id_viagem", None, "1"),
    ("raw_viagem", "4 ", "id_viagem", "4 ", "5"),
    ("raw_pagamento", "1", "valor", "x", None),
    ("raw_pagamento", "1", "valor", "1,00", "the row was valid"),
    ("raw_passagem", "01", "id_viagem", "01", "1"),
    ("raw_passagem", "01", "valor_passagem", "x", "-1"),
    ("raw_trecho", "1", "sequencia_trecho", "x", "1"),
    ("raw_trecho", "1", "sequencia_trecho", "02", "3"),
]
TABLES = {
    "raw_viagem": [
        trip("1"),
        trip(" 2", data_fim="x", valor_diarias="5"),
        trip("3", None),
        trip(None),
        trip("4"),
        trip("4 "),
    ],
    "raw_pagamento": [
        make_payment("1"),
        make_payment("1", "x"),
        *[make_payment("2", "7")] * 2,
        make_payment("9"),
    ],
    "raw_passagem": [
        make_ticket("01", valor_passagem="x"),
        make_ticket("3", valor_passagem="8"),
    ],
    "raw_trecho": [
        make_leg("1", 1),
        make_leg("1", "x"),
        make_leg("1", 2),
        make_leg("1", "02", numero_diarias="0,5"),
    ],
    "feed_viagem": [
        make_feed_record(1, 0, trip("3")),
        make_feed_record(2, 0, trip("6")),
    ],
    "feed_pagamento": [make_feed_record(1, 0, make_payment("6", "3"))] * 2,
    CORRECTIONS: [
        dict(zip(SCHEMAS[CORRECTIONS].names, (n, *fix)))
        for n, fix in enumerate(CORRECTION_ROWS)
    ],
}
STILL_QUARANTINED = [
    ("raw_viagem", "1", "missing_required", "duplicate_key", None),
    ("raw_pagamento", "9", "orphan", "orphan", None),
    ("raw_passagem", "1", "orphan", "negative", None),
    ("raw_trecho", "1", "bad_value", "duplicate_key", None),
]


def test_replay_reports_outcome_for_every_quarantined_row(spark, dataset):
    released = [
        ("raw_viagem", "2", "bad_value", "admitted", 5),
        ("raw_viagem", "3", "missing_required", "superseded", None),
        ("raw_viagem", "4", "duplicate_key", "admitted", 0),
        ("raw_viagem", "5", "duplicate_key", "admitted", 0),
        ("raw_pagamento", "1", "bad_value", "admitted", None),
        *[("raw_pagamento", "2", "orphan", "admitted", 7)] * 2,
        ("raw_pagamento", "6", "orphan", "admitted", 3),
        ("raw_passagem", "3", "orphan", "admitted", 8),
        ("raw_trecho", "1", "duplicate_key", "admitted", None),
        ("raw_trecho", "1", "duplicate_key", "admitted", 0.5),
    ]
    result = layers.quarantine_replay(spark, dataset(**TABLES).folder)
    assert_same_rows(result, released + STILL_QUARANTINED)


def test_replay_is_idempotent_after_interruptions(warehouse, dataset, monkeypatch):
    data = dataset(**TABLES)
    refresh.refresh_silver(warehouse, data)
    feeds.merge_trip_feed(warehouse, data.table("feed_viagem"))
    replay.replay_quarantine(warehouse, data.table(CORRECTIONS).limit(0))
    for table in ("quarantine_viagem", "quarantine_pagamento"):
        inject_failure(monkeypatch, "replace", table)
        with pytest.raises(InterruptedError):
            replay.replay_quarantine(warehouse, data.table(CORRECTIONS))
    rerun = replay.replay_quarantine(warehouse, data.table(CORRECTIONS))

    expected = [
        (table, trip_id, reason) for table, trip_id, _, reason, _ in STILL_QUARANTINED
    ]
    assert_same_rows(rerun.select("table_name", "id_viagem", "outcome"), expected)
    assert_same_rows(refresh.get_quarantined_rows(warehouse), expected)
    assert [warehouse.table(spec.silver_table).count() for spec in TABLE_SPECS] == [
        6,
        4,
        1,
        3,
    ]
    assert collect_multiset(refresh.verify_keys(warehouse), "passed") == {(True,): 8}


def link_of(row):
    return row["id_viagem"] and row["id_viagem"].strip(" ")


def get_unique_key(spec, row):
    sequence = brute_force.unsigned(row["sequencia_trecho"]) if spec is LEGS else 0
    return (link_of(row), sequence) if spec.unique else (None,)


def expected_rejection_reasons(spec, rows, parent_ids, existing_rows=()):
    """Yield the first rejection reason for each row, or None if the row is valid."""
    parsers = {
        FieldType.AMOUNT: brute_force.amount,
        FieldType.DATE: brute_force.day,
        FieldType.INTEGER: brute_force.unsigned,
        FieldType.TEXT: str,
    }
    key_counts = Counter(get_unique_key(spec, row) for row in [*rows, *existing_rows])
    for row in rows:
        cells = [
            (field, (row[field.name] or "").strip(" ")) for field in spec.kept_fields
        ]
        violations = {
            "orphan": spec is not TRIPS and link_of(row) not in parent_ids,
            "missing_required": any(
                f.required and row[f.name] is None for f, _ in cells
            ),
            "bad_value": any(
                text and parsers[f.kind](text) is None for f, text in cells
            ),
            "too_long": any(f.width and len(text) > f.width for f, text in cells),
            "negative": any(
                f.non_negative and (parsers[f.kind](text) or 0) < 0 for f, text in cells
            ),
            "duplicate_key": None not in (key := get_unique_key(spec, row))
            and key_counts[key] > 1,
        }
        yield next(filter(violations.get, violations), None)


def test_replay_matches_reference_implementation_on_sample_data(spark, messy_dir):
    corrections = sorted(
        tuple(row.values()) for row in read_rows(messy_dir, CORRECTIONS)
    )
    latest_corrections = {correction[1:5]: correction[5] for correction in corrections}
    feed = read_rows(messy_dir, TRIPS.feed_table)
    feed_trip_ids = {
        link_of(row)
        for row in feed
        if not next(expected_rejection_reasons(TRIPS, [row], ()))
    }
    old_trip_ids = set()
    new_trip_ids = set(feed_trip_ids)
    expected = []
    for spec in TABLE_SPECS:
        table, rows = spec.raw_table, read_rows(messy_dir, spec.raw_table)
        if spec is PAYMENTS:
            rows += {
                r["record_id"]: r for r in read_rows(messy_dir, spec.feed_table)
            }.values()
        old_reasons = list(expected_rejection_reasons(spec, rows, old_trip_ids))
        silver_rows = [row for row, reason in zip(rows, old_reasons) if not reason]
        corrected_rows = [
            {
                c: latest_corrections.get((table, row["id_viagem"], c, value), value)
                for c, value in row.items()
            }
            for row, reason in zip(rows, old_reasons)
            if reason
        ]
        new_reasons = expected_rejection_reasons(
            spec, corrected_rows, new_trip_ids, silver_rows
        )
        for row, old_reason, new_reason in zip(
            corrected_rows, filter(None, old_reasons), new_reasons
        ):
            outcome = (
                "superseded"
                if spec is TRIPS and link_of(row) in feed_trip_ids
                else new_reason or "admitted"
            )
            expected.append((table, link_of(row), old_reason, outcome))
        if spec is TRIPS:
            old_trip_ids = set(map(link_of, silver_rows))
            new_trip_ids |= old_trip_ids | {
                row[1] for row in expected if row[3] == "admitted"
            }
    assert_same_rows(
        layers.quarantine_replay(spark, messy_dir).drop("amount"), expected
    )
