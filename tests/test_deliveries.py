"""Tests for CSV and ZIP ingestion and the extract stage."""

import gzip
import zipfile
import zlib

import pytest

from tests import brute_force
from tests.support import (
    make_archive,
    assert_same_rows,
    collect_multiset,
    make_archive_members,
    make_leg,
    make_payment,
    read_rows,
    run_reference_sql,
    trip,
    write_dataset,
    zip_bytes,
)
from wayledger.jobs import extract
from wayledger.model import TABLE_SPECS, TRIPS
from wayledger.plans import acceptance
from wayledger.queries import layers, streams

COLUMN_COUNTS = {spec.file_name(2025): len(spec.fields) for spec in TABLE_SPECS}
RAW_TABLE_BY_FILE = {spec.file_name(2025): spec.raw_table for spec in TABLE_SPECS}
TRIP_FILE = "2025_Viagem.csv"


@pytest.fixture(scope="module")
def members(messy_dir):
    """Return the reference parser's status and records, keyed by archive ID and member name."""
    return {
        row["archive_id"]: {
            name: brute_force.parse_archive_member(
                row["file_bytes"], name, COLUMN_COUNTS[name]
            )
            for name in COLUMN_COUNTS
        }
        for row in read_rows(messy_dir, "zip_archives")
    }


@pytest.fixture(scope="module")
def files(messy_dir):
    """Return the monthly files with ``records`` from the reference parser (None if not loadable)."""
    rows = read_rows(messy_dir, "monthly_files")
    for row in rows:
        column_count = COLUMN_COUNTS.get(row["file_name"])
        row["records"] = column_count and brute_force.parse_csv_records(
            row["file_bytes"], column_count
        )
    return rows


def loads(readings):
    return all(status == "ok" for status, _ in readings.values())


def expected_raw_records(members, name):
    records = [
        row for readings in filter(loads, members.values()) for row in readings[name][1]
    ]
    return brute_force.pad_records(records, COLUMN_COUNTS[name])


def test_archives_to_gold(spark, messy_dir, members, tmp_path):
    def build_raw_rows(spec):
        return [
            dict(zip(spec.raw_columns, row))
            for row in expected_raw_records(members, spec.file_name(2025))
        ]

    raw_tables = {spec.raw_table: build_raw_rows(spec) for spec in TABLE_SPECS}
    expected = run_reference_sql(
        write_dataset(tmp_path, **raw_tables), "gold_agency_spend"
    )
    assert_same_rows(layers.archives_to_gold(spark, messy_dir), expected)


def test_guarded_archive_reload(spark, dataset):
    valid_members = make_archive_members(
        raw_viagem=[trip("1")], raw_pagamento=[make_payment("1")]
    )
    data = dataset(
        zip_archives=[
            make_archive(1, valid_members),
            make_archive(2, b"not an archive"),
        ]
    )
    actual_df = layers.guarded_archive_reload(spark, data.folder)
    runs = actual_df.groupBy("run_no", "archives_sound", "archives_failed", "published")
    expected = [
        (1, 1, 1, False, 0),
        (2, 1, 1, True, 5),
        (3, 0, 1, False, 5),
        (4, 0, 2, False, 5),
    ]
    assert_same_rows(runs.sum("stored_rows"), expected)
    assert actual_df.count() == 36


def test_stream_files_to_raw(spark, messy_dir, files):
    def build_ledger_entry(file):
        table = RAW_TABLE_BY_FILE.get(file["file_name"])
        records = file["records"]
        status = (
            "ignored" if not table else "malformed" if records is None else "loaded"
        )
        return file["file_id"], table, status, len(records or [])

    assert_same_rows(
        streams.stream_files_to_raw(spark, messy_dir), map(build_ledger_entry, files)
    )


def test_archives_are_validated_independently(dataset):
    cases = [
        (make_archive_members(), ("accepted", 0, 0, 0)),
        (b"not an archive", ("extract_failed", None, None, None)),
        (
            make_archive_members(
                raw_viagem=[trip("1")],
                raw_pagamento=[make_payment("1"), make_payment("2", "-1")],
            ),
            ("accepted", 3, 1, 0),
        ),
        (
            make_archive_members(
                raw_viagem=[trip("1"), trip("2")],
                raw_trecho=[make_leg("2", 1), make_leg("2", "01")],
            ),
            ("transform_failed", 4, 0, 2),
        ),
        (
            make_archive_members(
                raw_viagem=[trip("2"), trip(" 2")],
                raw_trecho=[make_leg("2", 1), make_leg("2", "x")],
            ),
            ("transform_failed", 4, 0, 3),
        ),
    ]
    data = dataset(
        zip_archives=[make_archive(n, content) for n, (content, _) in enumerate(cases)]
    )
    actual_df = acceptance.validate_archives(data.table("zip_archives"), 2025)
    assert_same_rows(
        actual_df, [(n, *expected) for n, (_, expected) in enumerate(cases)]
    )


def test_extract_archive_loads_verbatim_and_rejects_corrupt_zip(warehouse, tmp_path):
    row = trip(" 1", motivo='a;"b"\r\n\x00ç\r')
    path = tmp_path / "year 2025%.zip"
    path.write_bytes(
        content := zip_bytes(make_archive_members(raw_viagem=[row, row]).items())
    )
    extract.extract_archive_at(warehouse, str(path))
    # Simulate truncated and empty downloads.
    for corrupt_content in (content[:-30], b""):
        path.write_bytes(corrupt_content)
        with pytest.raises(extract.DeliveryRejectedError, match="1 failed"):
            extract.extract_archive_at(warehouse, str(path))
    assert_same_rows(warehouse.table("raw_viagem"), [row, row])
    checksum = 2 * zlib.crc32("\x1f".join(row.values()).encode())
    assert collect_multiset(extract.compute_control_totals(warehouse), "checksum") == {
        (checksum,): 1,
        (0,): 3,
    }


def test_csv_files_load_verbatim_and_malformed_file_leaves_table_unchanged(
    warehouse, tmp_path
):
    def load_payments_csv(text):
        (tmp_path / "2025_Pagamento.csv").write_bytes(text.encode("latin-1"))
        extract.extract_csv_folder(warehouse, str(tmp_path))

    for name, content in make_archive_members().items():
        (tmp_path / name).write_bytes(content)
    load_payments_csv('x\n"a;""b""\r\nç\\";NA;007\n\n  \nshort\n; ;\n1;5" a;6" b')
    malformed_cases = {
        'header\n1;x;"b\n2;y;c\n': "a quote never closes",
        'header\n1;5" a;6" b' + ";x" * 8: "record 1 has 11 fields, not 10",
        "": "there is no header",
    }
    for text, error in malformed_cases.items():
        with pytest.raises(extract.DeliveryRejectedError) as exc_info:
            load_payments_csv(text)
        assert collect_multiset(exc_info.value.report, "error") == {(error,): 1}
    records = [
        ['a;"b"\r\nç\\', "NA", "007"],
        ["short"],
        ["", " "],
        ["1", '5" a', '6" b'],
    ]
    assert_same_rows(
        warehouse.table("raw_pagamento"), brute_force.pad_records(records, 10)
    )


def test_each_raw_table_is_stored_with_its_own_columns_only(spark, warehouse, tmp_path):
    (tmp_path / "one.zip").write_bytes(
        zip_bytes(make_archive_members(raw_viagem=[trip("1")]).items())
    )
    extract.extract_archive_at(warehouse, str(tmp_path / "one.zip"))
    stored_df = spark.read.parquet(*warehouse.table(TRIPS.raw_table).inputFiles())
    assert stored_df.columns == TRIPS.raw_columns


def test_gzipped_parts_load_verbatim_and_corrupt_part_leaves_table_unchanged(
    warehouse, tmp_path
):
    row = trip(" 1", motivo='a;"b"\r\nç')
    for name, content in make_archive_members(raw_viagem=[row]).items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "part.csv.gz").write_bytes(gzip.compress(content))
    extract.extract_csv_folder(warehouse, str(tmp_path))
    # Simulate a truncated download.
    part_path = tmp_path / TRIP_FILE / "part.csv.gz"
    part_path.write_bytes(part_path.read_bytes()[:-4])
    with pytest.raises(extract.DeliveryRejectedError) as exc_info:
        extract.extract_csv_folder(warehouse, str(tmp_path))
    assert collect_multiset(exc_info.value.report, "status") == {("damaged",): 1}
    assert_same_rows(warehouse.table("raw_viagem"), [row])
