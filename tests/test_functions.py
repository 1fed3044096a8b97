"""Tests for column expressions against known examples and Python reference implementations."""

import random
import sys
import unicodedata
from datetime import date
from decimal import Decimal
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, substr

from tests import brute_force
from wayledger.functions import display, labels, measures, parsing


def apply(spark, column_fn, values):
    df = spark.createDataFrame(pa.table({"value": values}))
    return df.select(column_fn("value")).toArrow().column(0).to_pylist()


def assert_matches_reference(spark, column_fn, reference_fn, texts):
    results = zip(texts, apply(spark, column_fn, texts))
    assert [
        (text, result) for text, result in results if result != reference_fn(text)
    ] == []


def enumerate_strings(alphabet, max_len):
    return [
        "".join(chars)
        for size in range(max_len + 1)
        for chars in product(alphabet, repeat=size)
    ]


def test_only_spaces_are_trimmed(spark):
    texts = [" a ", "\ta\u00a0", "  ", None]
    assert apply(spark, parsing.trimmed, texts) == ["a", "\ta\u00a0", "", None]
    assert apply(spark, parsing.blank_to_null, texts) == ["a", "\ta\u00a0", None, None]


def test_parses_valid_amounts_and_returns_null_for_invalid(spark):
    valid = {
        "1.272,97": "1272.97",
        "1272.97": "127297",
        "-5,5": "-5.5",
        "10,005": "10.01",
    }
    invalid = ["R$ 5", "1,2,3", "100.000.000,00", "1e3", "5\n", "", None]
    expected = [*map(Decimal, valid.values()), *[None] * len(invalid)]
    assert apply(spark, parsing.locale_decimal, [*valid, *invalid]) == expected


def test_amount_parsing_matches_reference_for_short_strings_and_boundary_values(spark):
    rng = random.Random(1)
    texts = enumerate_strings("05.,-+ x", 5)
    integers = [
        "9" * 7,
        "9" * 8,
        "9" * 9,
        "00" + "9" * 8,
        "99999998",
        "1" + "0" * 8,
        "0" * 60,
    ]
    for sign, integer, fraction in product(
        "+- ", integers, ["", ",99", ",994" + "9" * 50, ",995", ",9"]
    ):
        texts.append(sign + integer + fraction)
        texts += [
            "".join(c + "." * (rng.random() < 0.2) for c in texts[-1])
            for _ in range(20)
        ]
    assert_matches_reference(spark, parsing.locale_decimal, brute_force.amount, texts)


def test_date_parsing_matches_reference(spark):
    numbers = [fmt.format(n) for n in range(33) for fmt in ("{}", "{:02}", "{:03}")]
    years = ["25", "0999", "1000", "1582", "2024", "2025", "9999", "10000"]
    texts = ["/".join(parts) for parts in product(numbers, numbers[:42], years)]
    texts += [f"29/2/{year}" for year in range(990, 10_000)]
    texts += [
        " 1/3/2025 ",
        "1/3/2025\n",
        "1 /3/2025",
        "2025-03-01",
        "1/3/2025 1",
        "",
        None,
    ]
    assert_matches_reference(spark, parsing.dmy_date, brute_force.day, texts)


def test_parses_date_skipped_by_session_time_zone(spark, request):
    request.getfixturevalue("settings")({"spark.sql.session.timeZone": "Pacific/Apia"})
    assert apply(spark, parsing.dmy_date, ["30/12/2011"]) == [date(2011, 12, 30)]


def test_unsigned_integer_parsing_matches_reference(spark):
    boundary_values = [
        2**31 - 1 + step * 10**power for power in range(11) for step in (-1, 0, 1)
    ]
    texts = enumerate_strings("07-+. \t", 4)
    texts += [f"{zeros}{n}" for n in boundary_values for zeros in ("", "000")]
    assert_matches_reference(spark, parsing.unsigned_int, brute_force.unsigned, texts)


def test_fold_normalizes_latin_greek_and_cyrillic(spark):
    letters = [chr(code) for code in [*range(0x500), *range(0x1E00, 0x2000)]]
    texts = [
        *letters,
        "São",
        "Sa\u0303o",
        "AÇÃO nº\u00a01\t",
        "ΟΔΌΣ",
        "İß",
        "🚆 Ł",
        "",
        "が",
    ]
    assert_matches_reference(spark, labels.fold, brute_force.fold, texts)
    normalized = [brute_force.fold(text) for text in texts]
    assert apply(spark, labels.fold, normalized) == normalized


def test_fold_normalizes_all_decomposable_characters(spark):
    characters = map(chr, range(sys.maxunicode + 1))
    composed = [
        char for char in characters if unicodedata.normalize("NFD", char) != char
    ]
    texts = [*composed, "Seul\n서울 É🚆", unicodedata.normalize("NFD", "서울")]
    assert_matches_reference(spark, labels.fold, brute_force.fold, texts)


def test_is_label_is_consistent_with_fold(spark):
    texts = [
        "Inválido",
        "ÍNVALIDO",
        "\u0301inva\u0301lido\u0327",
        "invalido\n",
        "invalidos",
        "",
    ]
    texts += [f"{char}nvalido" for char in map(chr, range(0x2200))]

    def matches_label(text):
        return brute_force.fold(text) == "invalido"

    assert_matches_reference(
        spark, lambda column: labels.is_label(column, "invalido"), matches_label, texts
    )


def test_place_label_is_null_when_city_or_state_is_null(spark):
    df = spark.sql(
        "VALUES ('Itú', 'SP'), ('Lisboa', NULL), (NULL, 'SP') AS places(city, state)"
    )
    places_df = df.select(
        labels.place_label("city", "state"),
        labels.normalized_place_label("city", "state"),
    )
    assert places_df.collect() == [("Itú/SP", "itu/sp"), (None, None), (None, None)]


def test_currency_formatting(spark):
    amounts = [
        *map(Decimal, ["1234.5", "-1234.5", "0", "2.675", "2.665", "-0.001"]),
        None,
    ]
    expected = [
        "R$ 1.234,50",
        "R$ -1.234,50",
        "R$ 0,00",
        "R$ 2,68",
        "R$ 2,66",
        "R$ 0,00",
        None,
    ]
    assert apply(spark, display.currency, amounts) == expected


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.decimals("-99999999.99", "99999999.99", places=2), min_size=30))
def test_currency_format_and_parse_round_trip(spark, amounts):
    def round_trip(column):
        return parsing.locale_decimal(substr(display.currency(column), lit(3)))

    assert apply(spark, round_trip, amounts) == amounts


def test_short_labels_truncate_at_code_points(spark):
    actual = apply(
        spark,
        lambda name: display.format_short_label(name, name),
        ["", "ab", "🚆" * 30],
    )
    assert actual == [" ()", "ab (ab)", f"{'🚆' * 6} ({'🚆' * 28})"]


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("0.01", 32, "0.000313"),
        ("-0.01", 32, "-0.000313"),
        ("99999999999999999.99", 10**9 + 1, "99999999.900000"),
    ],
)
def test_exact_mean_rounds_half_away_from_zero(spark, total, count, mean):
    means = apply(
        spark, lambda total: measures.exact_mean(total, lit(count)), [Decimal(total)]
    )
    assert means == [Decimal(mean)]


def test_percentage_rounds_half_to_even(spark):
    percentages = apply(
        spark, lambda part: measures.percentage(part, lit(2000)), [1, 3, 5, 2000]
    )
    assert percentages == [*map(Decimal, ["0.0", "0.2", "0.2", "100.0"])]
