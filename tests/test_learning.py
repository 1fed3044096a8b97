"""Tests for model accuracy on held-out data and model behaviour on degenerate input."""

import random
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import product
from statistics import mean, median

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_multiset,
    make_leg,
    run_reference_sql,
    trip,
)
from wayledger.learning import forecast, segments, topics, transport_mode, trip_cost
from wayledger.plans.silver import LazySilver
from wayledger.queries import models
from wayledger.queries.wiring import build_lazy_silver


def make_dated_trip(trip_id, cost, day="1/1/2025", agency="A", **overrides):
    overrides.update(data_inicio=day, data_fim=day, valor_diarias=str(cost))
    return trip(str(trip_id), agency, **overrides)


def test_transport_mode_beats_majority_baseline_on_test_set(
    spark, warehouse, messy_dir
):
    expected, train_counts = Counter(), Counter()
    for row in run_reference_sql(messy_dir, "legs_without_ids"):
        mode = brute_force.fold(row["meio_transporte"] or "Inválido")
        day = row["origem_data"]
        if mode == "invalido":
            expected[row["id_viagem"], row["sequencia_trecho"], "fill", None] += 1
        elif day and day >= transport_mode.TEST_START_DATE:
            expected[row["id_viagem"], row["sequencia_trecho"], "test", mode] += 1
        else:
            train_counts[mode] += 1
    result = models.predict_transport_mode(
        spark, messy_dir, warehouse.database
    ).collect()
    assert Counter(row[:4] for row in result) == expected
    assert {row.predicted_mode for row in result} <= train_counts.keys()
    test_rows, [(majority_mode, _)] = [
        row for row in result if row.usage == "test"
    ], train_counts.most_common(1)
    accuracy = mean(row.predicted_mode == row.actual_mode for row in test_rows)
    baseline = mean(majority_mode == row.actual_mode for row in test_rows)
    assert accuracy - baseline >= 0.15
    score = warehouse.table(transport_mode.SCORE_TABLE)
    assert_same_rows(score, [(len(test_rows), accuracy, baseline)])


def test_transport_mode_avoids_label_leakage_and_handles_unseen_places(
    warehouse, dataset
):
    held_out = make_leg(
        "1", origem_data="1/6/2025", origem_uf="new", meio_transporte="Fluvial"
    )
    legs = [make_leg("1", meio_transporte="Aéreo"), make_leg("1"), *[held_out] * 9]
    data = dataset(raw_viagem=[trip("1")], raw_trecho=legs)
    result = transport_mode.suggested_modes(warehouse, LazySilver(data).legs)
    assert collect_multiset(result, "usage", "predicted_mode") == {
        ("test", "aereo"): 9,
        ("fill", "aereo"): 1,
    }


def test_cost_model_halves_baseline_error_without_label_leakage(
    spark, warehouse, messy_dir
):
    result = models.expected_trip_cost(spark, messy_dir, warehouse.database).collect()
    train_median = median(row.valor_total for row in result if row.usage == "train")
    test_rows = [row for row in result if row.usage == "test"]
    error = median(abs(row.expected_cost - float(row.valor_total)) for row in test_rows)
    baseline = float(median(abs(train_median - row.valor_total) for row in test_rows))
    assert error <= baseline / 2
    score = warehouse.table(trip_cost.SCORE_TABLE).first()
    assert tuple(score) == pytest.approx((len(test_rows), error, baseline), rel=0.01)
    assert all(0 <= row.expected_cost < float("inf") for row in result)

    silver = build_lazy_silver(spark, messy_dir)
    perturbed_cost = expr("valor_total * if(data_inicio >= '2025-06-01', 3, 1)")
    trips = silver.trips.withColumn("valor_total", perturbed_cost)
    rerun = trip_cost.expected_costs(warehouse, trips, silver.legs)
    expected = {row.id_viagem: row.expected_cost for row in result}
    assert dict(rerun.select("id_viagem", "expected_cost").collect()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("training", "expected"), [([], None), ([7], 7.0), ([2, 8], 4.0)]
)
def test_cost_model_handles_empty_or_tiny_training_set(
    warehouse, dataset, training, expected
):
    trips = [make_dated_trip(n, cost) for n, cost in enumerate(training)]
    silver = LazySilver(
        dataset(raw_viagem=[*trips, make_dated_trip("t", 99, "1/6/2025")])
    )
    result = trip_cost.expected_costs(warehouse, silver.trips, silver.legs).filter(
        "usage = 'test'"
    )
    assert_same_rows(result.select("expected_cost"), [(expected,)])


def test_segments_meet_explained_variance_threshold(spark, messy_dir):
    result = models.trip_segments(spark, messy_dir).collect()
    features = np.log(
        [[float(r.valor_total), r.duracao_dias, 1 + r.qtd_trechos] for r in result]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.segment for row in result])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert ((features - centroids[labels]) ** 2).sum() <= 0.55 * (features**2).sum()
    assert len({row[1:] for row in result}) == len({row[1:4] for row in result})


@pytest.mark.parametrize("costs", [[5], [5] * 2000 + [6, 7, 8, 9]])
def test_rare_feature_vectors_get_their_own_segments(dataset, costs):
    silver = LazySilver(
        dataset(raw_viagem=[make_dated_trip(n, cost) for n, cost in enumerate(costs)])
    )
    result = collect_multiset(
        segments.trip_segments(silver.trips, silver.legs), "valor_total", "segment"
    )
    assert len(result) == len({segment for _, segment in result}) == len(set(costs))


def test_topic_model_recovers_synthetic_topics_and_preserves_total_cost(dataset):
    rng = random.Random(2)
    vocabulary_by_cost = {
        1: ["vistoria", "ponte", "obra", "concreto", "viaduto", "asfalto"],
        100: ["curso", "aula", "turma", "professor", "prova", "escola"],
        10_000: ["vacina", "hospital", "saude", "leito", "exame", "clinica"],
    }
    trips = [
        make_dated_trip(
            f"{cost}-{n}", cost, motivo=" para a ".join(rng.sample(words, 4)).title()
        )
        for cost, words in vocabulary_by_cost.items()
        for n in range(40)
    ]
    trips += [
        make_dated_trip("blank", 7),
        make_dated_trip("wordless", 7, motivo="Não, 123!"),
    ]
    result = topics.purpose_topics(
        LazySilver(dataset(raw_viagem=trips)).trips, k=3
    ).collect()
    assert sorted(row.custo_total for row in result) == [14, 40, 4000, 400_000]
    for row in result:
        if row.topic is not None:
            assert set(row.top_terms.split(", ")) <= set(
                vocabulary_by_cost[row.custo_medio]
            )


def test_topics_are_distinct_and_invariant_to_partitioning_and_word_order(
    spark, sample_dir, settings
):
    trips = build_lazy_silver(spark, sample_dir).trips
    result = topics.purpose_topics(trips).collect()
    term_counts = Counter(
        term for row in result if row.top_terms for term in row.top_terms.split(", ")
    )
    assert len(term_counts) >= 0.9 * term_counts.total() and "sobre" not in term_counts
    settings({"spark.sql.shuffle.partitions": "3"})
    reversed_words = expr("array_join(reverse(split(motivo, ' ')), ' ')")
    assert (
        topics.purpose_topics(trips.withColumn("motivo", reversed_words)).collect()
        == result
    )


def test_trip_cost_is_split_across_its_notes(spark, dataset):
    notes = [
        (" 1", "ponte viga"),
        ("1", "Vacina"),
        ("2", "VACINA"),
        ("2", None),
        ("9", "ponte"),
    ]
    data = dataset(
        raw_viagem=[
            make_dated_trip(1, 10),
            make_dated_trip(2, 4),
            make_dated_trip(3, 99),
        ],
        purpose_notes=[
            {"id_viagem": trip_id, "texto": text} for trip_id, text in notes
        ],
    )
    result = models.trip_note_topics(spark, data.folder).select(
        "top_terms", "notes", "custo_total"
    )
    assert_same_rows(result, [("ponte, viga", 1, 5), ("vacina", 2, 7), (None, 1, 2)])


def test_single_purpose_produces_one_topic(dataset):
    trips = LazySilver(
        dataset(raw_viagem=[make_dated_trip(1, 5, motivo="Reunião")])
    ).trips
    assert collect_multiset(
        topics.purpose_topics(trips), "top_terms", "qtd_viagens"
    ) == {("reuniao", 1): 1}


def test_forecast_follows_trend_and_ignores_outlier_date(dataset):
    trips = [
        make_dated_trip(f"{agency}{month}-{n}", 10, f"5/{month}/2025", agency)
        for month in range(7, 13)
        for agency, count in [("Flat", 20), ("Rising", 10 * month)]
        for n in range(count)
    ]
    silver = LazySilver(
        dataset(raw_viagem=[*trips, make_dated_trip("stray", 10, "1/1/2205", "Flat")])
    )
    result = sorted(forecast.agency_spend_forecast(silver.trips).collect())
    assert result[:3] == [
        ("Flat", f"2026-0{n}", n, 200, 200, 200, 6) for n in (1, 2, 3)
    ]
    first, _, last = result[3:]
    assert 1150 < first.expected_cost < last.expected_cost
    assert 0 < first.high_cost - first.low_cost < last.high_cost - last.low_cost


def test_forecast_reflects_actual_costs_regardless_of_other_agencies(dataset):
    trips = [make_dated_trip(f"bulk-{n}", 100, "5/1/2025", "Bulk") for n in range(6000)]
    for month in range(42):
        day = f"5/{month % 12 + 1}/{2022 + month // 12}"
        trips += [
            make_dated_trip(f"{month}-{n}", 50_000, day, "Costly") for n in range(2)
        ]
        trips.append(make_dated_trip(month, 0, day, "Refunded", valor_devolucao="30"))
    trips = LazySilver(dataset(raw_viagem=trips)).trips
    assert sorted(forecast.agency_spend_forecast(trips, months=1).collect())[1:] == [
        ("Costly", "2025-07", 1, 100_000, 100_000, 100_000, 42),
        ("Refunded", "2025-07", 1, -30, -30, -30, 42),
    ]
    backtest = forecast.agency_spend_forecast(trips, months=1, as_of="2022-03-31")
    assert collect_multiset(backtest, "forecast_month", "history_months") == {
        ("2022-04", 3): 2
    }


def test_forecast_learns_seasonality_from_past_years_and_ignores_outlier(
    spark, dataset
):
    def get_monthly_cost(year, month):
        return Decimal(900 if month == 3 else 100) + 5000 * ((year, month) == (2022, 8))

    history = [
        {
            "nome_orgao_superior": "A",
            "data_inicio": date(*period, 9),
            "valor_total": get_monthly_cost(*period),
        }
        for period in product(range(2022, 2025), range(1, 13))
    ]
    data = dataset(raw_viagem=[make_dated_trip(1, 100)], past_trips=history)
    result = models.seasonal_spend_forecast(spark, data.folder)
    expected = [(horizon, 900 if horizon == 2 else 100) for horizon in range(1, 13)]
    assert_same_rows(result.select("months_ahead", F.round("expected_cost")), expected)


def test_prediction_interval_covers_held_out_month(spark, sample_dir):
    trips = build_lazy_silver(spark, sample_dir).trips.filter(
        "data_inicio < '2025-06-01'"
    )
    actual = Counter()
    for row in run_reference_sql(sample_dir, "silver_trips"):
        if str(row["data_inicio"]).startswith("2025-06"):
            actual[brute_force.fold(row["nome_orgao_superior"])] += row["valor_total"]
    result = forecast.agency_spend_forecast(trips, months=1).collect()
    covered = [
        row.low_cost <= actual[brute_force.fold(row.orgao)] <= row.high_cost
        for row in result
    ]
    assert {row.forecast_month for row in result} == {"2025-06"}
    assert sum(covered) >= 0.75 * len(covered)
    assert abs(sum(row.expected_cost for row in result) / actual.total() - 1) < 0.15
