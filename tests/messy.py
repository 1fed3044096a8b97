"""Edge-case data for every table: ties, nulls, duplicates, key skew, Unicode and corrupt files.

All data is synthetic, including the deliberately corrupted values and archives.
"""

import random
import zipfile

from tests.support import (
    make_archive,
    csv_bytes,
    make_archive_members,
    make_leg,
    make_monthly_file,
    make_payment,
    make_feed_record,
    trip,
    zip_bytes,
)
from wayledger.model import CHILD_SPECS, LEGS, PAYMENTS, TRIPS
from wayledger.specs import FieldType

SKEWED_TRIP_ID = "hot"

_VALID_VALUES = {
    FieldType.AMOUNT: [
        "",
        " ",
        None,
        "0,00",
        "0",
        "-0,004",
        ",5",
        "+12,",
        "10,005",
        "1.272,97",
    ]
    + ["1272.97", " 50,00 ", "50", "99.999.999,99", "000000000007,1"],
    FieldType.DATE: [
        "",
        None,
        "1/3/2025",
        "01/03/2025",
        " 02/03/2025 ",
        "3/3/2025",
        "31/03/2025",
    ]
    + ["29/02/2024", "31/12/2024", "15/06/2025", "18/03/2025"],
}
_INVALID_VALUES = {
    FieldType.AMOUNT: [
        "R$ 5",
        "1,2,3",
        "NA",
        ".",
        "-",
        "1e3",
        "5\n",
        "٥",
        "99999999,995",
    ]
    + ["-0,005", "-7"],
    FieldType.DATE: [
        "31/02/2025",
        "29/02/2100",
        "00/00/0000",
        "01/03/25",
        "2025-03-01",
        "1/1/0999",
    ],
    FieldType.INTEGER: ["-1", "+1", "1.5", "2147483648", "1º", "1\t"],
}
_LABEL_VARIANTS = {
    "orgao": [
        "Órgão B",
        "ORGAO B",
        "orgao b",
        "O\u0301rgão B",
        "Órgão  B",
        "Łódź",
        "🚆" * 50,
        "",
    ],
    "cidade": [
        "São Paulo",
        "SAO PAULO",
        "Brasília",
        "Brasi\u0301lia",
        "A/B",
        "A",
        "Itu\t",
        "Итý",
    ],
    "uf": ["SP", "sp", "DF", "B/SP", "SP\u00a0"],
    "tipo": ["DIÁRIAS", "diarias", "PASSAGEM", " Passagem ", "Restituição"],
    "meio": ["Aéreo", "AEREO", "Inválido", " INVALIDO", "Inva\u0301lido", "Fluvial"],
    "urgente": ["SIM", "sím", "NÃO"],
    "cpf": ["***.111.111-**", "***.222.222-**"],
    "viajante": [
        "Ana Lis",
        "ANA LIS",
        "Ana Liz",
        "Ana Luz",
        "Anna Luzia",
        "NOME SOB RESERVA",
        "Ç",
    ],
    "destinos": [
        "São Paulo/SP, Brasília/DF",
        " , ,A/B/SP ,",
        "Itu",
        "/",
        "/SP, sao paulo /",
        ",",
    ],
}


def _random_value(rng, field):
    if field.kind is FieldType.INTEGER:
        valid_values = [
            "",
            None,
            "01",
            "2147483647",
            str(rng.randint(1, 5)),
            str(rng.randint(1, 9)),
        ]
        return rng.choice(
            _INVALID_VALUES[field.kind] if rng.random() < 0.04 else valid_values
        )
    if field.kind is not FieldType.TEXT:
        return rng.choice(
            (_INVALID_VALUES if rng.random() < 0.03 else _VALID_VALUES)[field.kind]
        )
    draw = rng.random()
    if draw < 0.02 and field.width:
        return f" {'ã' * (field.width + rng.randint(0, 1))} "
    if draw < 0.1:
        return rng.choice([None, "", "  "])
    variants = [
        labels
        for word, labels in _LABEL_VARIANTS.items()
        if word in field.name.split("_")
    ]
    return rng.choice(variants[0] if variants else ["x", "X", "NULL"])


def _random_row(rng, spec, trip_id):
    return {
        **{field.name: _random_value(rng, field) for field in spec.fields},
        "id_viagem": trip_id,
    }


def _random_trip_id(rng):
    if rng.random() < 1 / 3:
        return SKEWED_TRIP_ID
    number = rng.randrange(420)
    return rng.choice(
        [f"{number:04d}"] * 12 + [f" {number:04d} ", str(number), "", None]
    )


def _generate_feed(rng, spec):
    records = []
    for index in range(300):
        row = _random_row(rng, spec, _random_trip_id(rng))
        hour = rng.choice([0, 1, 168, 169, 336, 700, 800, 868])
        records.append(
            make_feed_record(-2 * index, hour, row, rng.choice([0, 24, 25, 900]))
        )
        if rng.random() < 0.2:
            records.append(
                rng.choice([records[-1], make_feed_record(-2 * index - 1, hour, row)])
            )
    return records


def _edge_case_csv_contents():
    header = b"a;b\r\n"
    return [
        b"",
        b" \t\n\r\n",
        header,
        header + b'1;"never closed\n2;b\n',
        header + b";" * 22,
        b'\n  \n"two\nlines";b\r1;"x\r\ny";"a""b"c\\;NA\r\n \t\r\n""\n"  "\n;\n\x00\x85;007',
    ]


def _generate_archives():
    valid_members = make_archive_members(
        raw_viagem=[trip("z1")],
        raw_pagamento=[make_payment("z1"), make_payment("z2", "-1")],
    )
    uncompressed_zip = zip_bytes(valid_members.items(), zipfile.ZIP_STORED)
    contents = [
        valid_members,
        make_archive_members(),
        make_archive_members(
            raw_viagem=[trip("z2")],
            raw_trecho=[make_leg("z2", 1), make_leg("z2", "01"), make_leg("z1", 1)],
        ),
        make_archive_members(
            raw_viagem=[trip("z3", valor_diarias="-1")],
            raw_pagamento=[make_payment("z3", "x")],
        ),
        make_archive_members(2024, raw_viagem=[trip("z4")]),
        b"not an archive",
        uncompressed_zip[:-30],
        uncompressed_zip.replace(b"z2;", b'"z;'),
        *(
            {**valid_members, "2025_Viagem.csv": content}
            for content in _edge_case_csv_contents()
        ),
    ]
    return [make_archive(-index, content) for index, content in enumerate(contents)]


def _generate_monthly_files(rng):
    contents = _edge_case_csv_contents() + [
        csv_bytes(TRIPS, [trip("m")] * copies) for copies in (1, 2, 3)
    ]
    file_names = ["2025_Viagem.csv"] * 4 + ["2025_Trecho.csv", "2025_viagem.csv", ""]
    return [
        make_monthly_file(
            -index,
            rng.choice(contents),
            rng.choice(file_names),
            month=rng.choice(["2024-11", "2025-01", "março/25", ""]),
            sender=rng.choice([-1, -2]),
            day=rng.choice([0, 5, 11, 30]),
        )
        for index in range(80)
    ]


def generate_tables(seed=11):
    """Generate rows for each table, skewing a third of child rows and feed records to one trip."""
    rng = random.Random(seed)
    trips = [_random_row(rng, TRIPS, f"{index:04d}") for index in range(400)]
    trips += [
        _random_row(rng, TRIPS, trip_id)
        for trip_id in (" 0007 ", None, None, "", "9" * 21)
    ]
    trips += [
        trips[3],
        trips[401],
        trip(SKEWED_TRIP_ID, data_inicio="1/1/2025", data_fim="30/6/2025"),
    ]
    trips.append(
        trip("old", data_inicio="01/10/1582", data_fim="20/10/1582", valor_diarias="1")
    )
    tables = {TRIPS.raw_table: trips}
    for spec in CHILD_SPECS:
        rows = [_random_row(rng, spec, _random_trip_id(rng)) for _ in range(1500)]
        tables[spec.raw_table] = rows + rng.sample(rows, 80)
    for row in tables[LEGS.raw_table]:
        if row["id_viagem"] == SKEWED_TRIP_ID:
            base_sequence = 4096 * rng.randint(1, 8) ** 2
            row["sequencia_trecho"] = str(base_sequence + rng.randint(-90, 90))
    tables.update(
        {spec.feed_table: _generate_feed(rng, spec) for spec in (TRIPS, PAYMENTS)}
    )
    return {
        **tables,
        "zip_archives": _generate_archives(),
        "monthly_files": _generate_monthly_files(rng),
    }
