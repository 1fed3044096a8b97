"""Test data builders and assertion helpers. All names and amounts in the tests are synthetic."""

import contextlib
import csv
import io
import zipfile
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from wayledger.model import TABLE_SPECS, LEGS, PAYMENTS, TICKETS, TRIPS
from wayledger.queries.equivalents import load_equivalent_sql
from wayledger.sources.dataset import SCHEMAS
from wayledger.sources.warehouse import Warehouse

FEED_START = datetime(2025, 7, 1)


def make_raw_row(spec, trip_id, **values):
    """Build a raw row, defaulting unspecified columns to empty strings."""
    assert values.keys() <= set(spec.raw_columns)
    return {**dict.fromkeys(spec.raw_columns, ""), "id_viagem": trip_id, **values}


def trip(trip_id, agency="A", **values):
    return make_raw_row(TRIPS, trip_id, nome_orgao_superior=agency, **values)


def make_payment(trip_id, amount="1,00", payment_type="DIÁRIAS", **values):
    return make_raw_row(
        PAYMENTS, trip_id, valor=amount, tipo_pagamento=payment_type, **values
    )


def make_ticket(trip_id, **values):
    return make_raw_row(TICKETS, trip_id, **values)


def make_leg(trip_id, sequence="", **values):
    return make_raw_row(LEGS, trip_id, sequencia_trecho=str(sequence), **values)


def make_feed_record(record_id, offset_hours, row, hours_late=0):
    """Build a feed record issued ``offset_hours`` after ``FEED_START``."""
    issued_at = FEED_START + timedelta(hours=offset_hours)
    received_at = issued_at + timedelta(hours=hours_late)
    return {
        "record_id": record_id,
        "issued_at": issued_at,
        "received_at": received_at,
        **row,
    }


def csv_bytes(spec, rows):
    buffer = io.StringIO(newline="")
    writer = csv.DictWriter(buffer, spec.raw_columns, delimiter=";")
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().encode("latin-1")


def zip_bytes(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()


def make_archive_members(year=2025, **tables):
    """Build the four CSV members of an archive from rows keyed by raw table name."""
    return {
        s.file_name(year): csv_bytes(s, tables.get(s.raw_table, []))
        for s in TABLE_SPECS
    }


def make_archive(archive_id, content):
    content = content if isinstance(content, bytes) else zip_bytes(content.items())
    return {
        "archive_id": archive_id,
        "archive_name": f"{archive_id}.zip",
        "file_bytes": content,
    }


def make_monthly_file(
    file_id, content, name="2025_Viagem.csv", month="2025-01", sender=1, day=0
):
    return {
        "file_id": file_id,
        "sender_id": sender,
        "ref_month": month,
        "file_name": name,
        "received_at": datetime(2025, 4, 20) + timedelta(days=day),
        "file_bytes": content,
    }


def append_rows(folder, name, rows):
    """Append rows to a dataset table as a new Parquet part file."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name])), path)


def write_dataset(folder, **tables):
    for name in SCHEMAS:
        append_rows(folder, name, tables.get(name, []))
    return str(folder)


def read_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_reference_sql(folder, name):
    """Run the named DuckDB reference query on a dataset and return its rows as dictionaries."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{pattern}')")
        result = connection.execute(load_equivalent_sql(name))
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def collect_multiset(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def assert_same_rows(df, expected):
    """Assert that rows match the expected tuples or dicts in any order, with float tolerance."""
    expected = list(expected)
    if expected and isinstance(expected[0], dict):
        assert df.columns == list(expected[0])
        expected = [tuple(row.values()) for row in expected]
    actual_counts = collect_multiset(df)
    expected_counts = Counter(expected)

    def sort_rows(rows):
        return sorted(
            rows.elements(), key=lambda r: [repr(v) for v in r if type(v) is not float]
        )

    extra = sort_rows(actual_counts - expected_counts)
    missing = sort_rows(expected_counts - actual_counts)
    assert len(extra) == len(missing), f"surplus {extra[:3]}, missing {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing):
        approx_row = tuple(
            pytest.approx(v, rel=1e-9) if type(v) is float else v for v in expected_row
        )
        assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"


def get_physical_plan(df, mode="simple"):
    """Return the physical plan as text. This is the final plan if ``df`` has been collected."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def inject_failure(monkeypatch, method, table):
    """Simulate a job interruption by failing the next call to a Warehouse method for a table."""
    original = getattr(Warehouse, method)

    def fail_once(self, name, *args):
        if name != table:
            return original(self, name, *args)
        monkeypatch.setattr(Warehouse, method, original)
        raise InterruptedError("stopped by the test")

    monkeypatch.setattr(Warehouse, method, fail_once)
