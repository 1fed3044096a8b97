"""End-to-end tests on 21 synthetic rows, from ZIP archive to seven hand-calculated answers."""

from decimal import Decimal as D

import pytest

from tests.support import (
    make_archive,
    assert_same_rows,
    make_archive_members,
    make_leg,
    make_payment,
    make_ticket,
    trip,
)
from wayledger.jobs import layers, refresh
from wayledger.jobs.reports import run_report
from wayledger.sources.dataset import SCHEMAS
from wayledger.sources.warehouse import Warehouse

AMOUNTS = ["valor_diarias", "valor_passagens", "valor_devolucao", "valor_outros_gastos"]
TRIP_COLUMNS = ["data_inicio", "data_fim", *AMOUNTS]
TRIPS = [
    (
        " 001 ",
        "Ministério A",
        "01/03/2025",
        "01/03/2025",
        "1.272,97",
        "500,00",
        "72,97",
        "",
    ),
    ("002", "MINISTERIO A", "28/02/2024", "01/03/2024", "100,00", "", "", "0,50"),
    ("003", "Órgão B", "01/01/2025", "19/01/2026", "0,00", "0,00", "0,00", "0,00"),
    ("004", "", "10/03/2025", "", "", "", "50,00", ""),
    ("005", "Órgão B", "05/03/2025", "03/03/2025", "10,005", "", "", ""),
]
PAYMENTS = [
    make_payment("001", "1.272,97"),
    make_payment("001", "500,00", "PASSAGEM"),
    make_payment("002", "100,00"),
    make_payment("002", ""),
    make_payment("003", "0,00", ""),
    make_payment("999", "9,99", "PASSAGEM"),
]
TICKETS = [
    make_ticket(
        "001", valor_passagem="500,00", taxa_servico="0,00", data_emissao="20/02/2025"
    ),
    make_ticket("002", taxa_servico="1,50"),
    make_ticket("999", valor_passagem="-1,00"),
]
LEGS = [
    ("001", "1", "São Paulo", "SP", "Aéreo"),
    ("001", "2", "Brasília", "DF", "Aéreo"),
    ("001", "3", "São Paulo", "SP", "Veículo Oficial"),
    ("002", "1", "São Paulo", "SP", "Inválido"),
    ("003", "", "Lisboa", "", ""),
    ("003", "", "Brasília", "DF", "Aéreo"),
    ("999", "1", "Recife", "PE", "Aéreo"),
]


@pytest.fixture(scope="module")
def loaded(spark):
    """Return the warehouse after running the full pipeline twice to exercise idempotency."""
    members = make_archive_members(
        raw_viagem=[
            trip(*row[:2], **dict(zip(TRIP_COLUMNS, row[2:]))) for row in TRIPS
        ],
        raw_pagamento=PAYMENTS,
        raw_passagem=TICKETS,
        raw_trecho=[
            make_leg(
                trip_id,
                sequence,
                destino_cidade=city,
                destino_uf=state,
                meio_transporte=mode,
            )
            for trip_id, sequence, city, state, mode in LEGS
        ],
    )
    archives = spark.createDataFrame(
        [make_archive(1, members)], SCHEMAS["zip_archives"]
    )
    warehouse = Warehouse.scratch(spark)
    for _ in range(2):
        layers.run_all_stages(warehouse, archives)
    return warehouse


def test_only_orphans_are_rejected(loaded):
    expected = [
        ("silver_viagem", 5, 5, 0, 0, False),
        ("silver_pagamento", 6, 5, 1, 0, True),
        ("silver_passagem", 3, 2, 1, 0, True),
        ("silver_trecho", 7, 6, 1, 0, True),
    ]
    assert_same_rows(refresh.reconcile(loaded), expected)


def test_top_agencies_by_cost(loaded):
    expected = [
        (1, "MINISTERIO A", 2, D("1800.50"), D("900.25")),
        (2, "Órgão B", 2, D("10.01"), D("5.005")),
        (3, "", 1, D("-50"), D("-50")),
    ]
    assert_same_rows(run_report(loaded, "top_agencies_by_cost"), expected)


def test_top_destinations_by_mean_cost(loaded):
    expected = [(1, "São Paulo/SP", 2, D("900.25")), (2, "Brasília/DF", 2, D("850"))]
    assert_same_rows(
        run_report(loaded, "top_destinations_by_mean_cost", min_trips=2), expected
    )
    assert run_report(loaded, "top_destinations_by_mean_cost", min_trips=3).isEmpty()


def test_longest_trips_and_mean_duration(loaded):
    result_df = run_report(loaded, "longest_trips")
    expected = [
        (1, "003", 384, D("0")),
        (2, "002", 3, D("100.50")),
        (3, "001", 1, D("1700")),
        (4, "005", -1, D("10.01")),
        (5, "004", None, D("-50")),
    ]
    assert_same_rows(
        result_df.select("rank_no", "id_viagem", "duracao_dias", "valor_total"),
        expected,
    )
    assert_same_rows(
        run_report(loaded, "mean_trip_duration"), [(5, 4, D("96.75"), D("96.8"))]
    )


def test_payment_types(loaded):
    expected = [
        (1, "DIÁRIAS", 3, D("686.485"), D("1372.97")),
        (2, "PASSAGEM", 1, D("500"), D("500")),
        (3, "", 1, D("0"), D("0")),
    ]
    assert_same_rows(run_report(loaded, "payment_types_by_mean"), expected)


def test_transport_modes_and_destination_states(loaded):
    modes = [(1, "Aéreo", 3, 60), (2, "Inválido", 1, 20), (3, "Veículo Oficial", 1, 20)]
    assert_same_rows(run_report(loaded, "transport_mode_share"), modes)
    states = [(1, "SP", 3, 2), (2, "DF", 2, 2)]
    assert_same_rows(run_report(loaded, "top_destination_states"), states)


def test_agencies_by_amount_paid(loaded):
    expected = [
        (1, "MINISTERIO A", 2, 4, D("1872.97"), D("624.323333")),
        (2, "Órgão B", 1, 1, 0, 0),
    ]
    assert_same_rows(run_report(loaded, "top_agencies_by_paid"), expected)
    unpaid = run_report(loaded, "authorized_vs_paid").select("orgao", "unpaid_trips")
    assert_same_rows(unpaid, [("MINISTERIO A", 0), ("Órgão B", 1), ("", 1)])


def test_orphan_check_reads_stored_raw_tables(loaded):
    tables = ["raw_pagamento", "raw_passagem", "raw_trecho"]
    assert_same_rows(
        run_report(loaded, "orphans"), [(t, "999", "unknown_trip", 1) for t in tables]
    )
