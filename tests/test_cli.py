"""Tests for the CLI, run in-process with the test Spark session."""

import pytest

from tests.support import (
    collect_multiset,
    make_archive_members,
    make_payment,
    trip,
    zip_bytes,
)
from wayledger import cli


@pytest.fixture
def run(warehouse, capsys):
    def invoke_cli(*args):
        exit_code = cli.main(["--database", warehouse.database, *args], warehouse.spark)
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return invoke_cli


def test_runs_each_stage_from_zip_extract_to_sql_query(run, tmp_path):
    members = make_archive_members(
        raw_viagem=[trip("1", "Órgão")], raw_pagamento=[make_payment("1", "1.234,50")]
    )
    (tmp_path / "delivery.zip").write_bytes(zip_bytes(members.items()))
    assert run("create-layers")[0] == 0
    assert run("extract-archives", "--zips", str(tmp_path))[0] == 0
    assert run("refresh-silver")[0] == 0
    assert run("verify-keys")[0] == 0
    assert run("build-gold")[0] == 0
    assert "Órgão" not in run("report", "top_agencies_by_paid", "--set", "k=0")[1]
    assert run("report", "agency_report_rows", "--save-as", "shown")[0] == 0
    assert "R$ 1.234,50" in run("sql", "SELECT total_pago_text FROM shown")[1]


def test_unreadable_delivery_leaves_tables_unchanged(run, warehouse, tmp_path):
    content = zip_bytes(
        make_archive_members(
            raw_viagem=[trip("1")], raw_pagamento=[make_payment("1")]
        ).items()
    )
    (tmp_path / "whole.zip").write_bytes(content)
    # Simulate corruption by truncating the archive.
    (tmp_path / "cut.zip").write_bytes(content[: len(content) // 2])
    tables = ("raw_viagem", "silver_pagamento", "gold_orgao_gastos")
    assert run("run-all", "--zips", str(tmp_path))[0] == 0
    version = warehouse.version(*tables)
    for options in (
        ["cut.zip"],
        ["whole.zip", "--year", "2024"],
        ["*", "--max-failed", "0"],
    ):
        exit_code, output = run(
            "run-all", "--zips", f"{tmp_path}/{options[0]}", *options[1:]
        )
        assert exit_code == cli.EXIT_CHECK_FAILED and "1 failed" in output
    assert warehouse.version(*tables) == version
    assert [collect_multiset(warehouse.table(table)).total() for table in tables] == [
        1,
        1,
        1,
    ]


@pytest.mark.parametrize(
    ("command", "named"),
    [("refresh-strict", "duplicate_key"), ("refresh-gated", "discard_rate of")],
)
def test_rejected_refresh_exits_with_error_and_reports_reason(
    run, dataset, command, named
):
    exit_code, output = run(
        command, "--data", dataset(raw_viagem=[trip("1"), trip("1")]).folder
    )
    assert exit_code == cli.EXIT_CHECK_FAILED
    assert named in output
