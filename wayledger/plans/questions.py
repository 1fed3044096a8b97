"""Queries for the seven business questions.

Labels are case- and accent-insensitive, and ties are broken by label in ascending order. The
``trip_ids`` argument is only needed when a child table still contains orphan rows.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count, desc, expr, isnotnull

from wayledger.functions.labels import place_label
from wayledger.functions.measures import cast_to_total_type, exact_mean, percentage
from wayledger.model import AGENCY, TRIP_ID
from wayledger.operators.joins import union_all, semi_join
from wayledger.operators.ranking import rank_summary, top_k
from wayledger.operators.summaries import (
    aggregate_distinct_by_label,
    over_all_rows,
    sum_by_label,
)

# Below this many trips, a single expensive trip would dominate a destination's mean cost.
MIN_TRIPS_PER_DESTINATION = 30

# Maps each question to the (answer, measure, quantity) columns of its top-ranked row.
_ANSWER_COLUMNS = {
    1: ("orgao", "custo_total", "qtd_viagens"),
    2: ("destino", "custo_medio", "qtd_viagens"),
    3: ("id_viagem", "valor_total", "duracao_dias"),
    4: ("tipo_pagamento", "valor_medio", "qtd_pagamentos"),
    5: ("meio_transporte", "participacao_pct", "qtd_trechos"),
    6: ("destino_uf", "qtd_trechos", "qtd_viagens"),
    7: ("orgao", "total_pago", "qtd_viagens"),
}


def agency_costs(trips: DataFrame) -> DataFrame:
    """Compute the trip count and the total and mean net cost per agency."""
    measures = {"qtd_viagens": count("*"), "custo_total": F.sum("valor_total")}
    return sum_by_label(trips, AGENCY, "orgao", measures).withColumns(
        {
            "custo_total": cast_to_total_type("custo_total"),
            "custo_medio": exact_mean("custo_total", "qtd_viagens"),
        }
    )


def top_agencies_by_cost(trips: DataFrame, k: int = 5) -> DataFrame:
    """Question 1: return the top ``k`` agencies by total net trip cost."""
    return top_k(agency_costs(trips), [desc("custo_total"), "orgao"], k)


def _sum_child_rows_by_label(
    df: DataFrame, label_col: str, trip_ids: DataFrame | None, *agg_exprs: str
) -> DataFrame:
    """Aggregate child rows by ``label_col``, excluding orphans if ``trip_ids`` is given.

    In that case rows are also grouped by trip before the semi join, which reduces a hot trip id to
    a few rows.
    """
    if trip_ids is None:
        return df.groupBy(label_col).agg(*map(expr, agg_exprs))
    return semi_join(
        df.groupBy(TRIP_ID, label_col).agg(*map(expr, agg_exprs)), trip_ids, [TRIP_ID]
    )


def destination_costs(trips: DataFrame, legs: DataFrame, min_trips: int) -> DataFrame:
    """Compute leg count, distinct trip count and mean trip cost per ``city/state``.

    Destinations with fewer than ``min_trips`` trips are excluded. Cost is not apportioned: a trip's
    full cost counts once for every destination it reaches.
    """
    arrivals = legs.groupBy(
        TRIP_ID, place_label("destino_cidade", "destino_uf").alias("destino")
    )
    arrival_counts = arrivals.count()
    return (
        aggregate_distinct_by_label(
            arrival_counts,
            "destino",
            TRIP_ID,
            "valor_total",
            copies="count",
            parents=trips,
        )
        .filter(col("key_count") >= min_trips)
        .select(
            "destino",
            col("row_count").alias("qtd_trechos"),
            col("key_count").alias("qtd_viagens"),
            exact_mean("valor_total", "key_count").alias("custo_medio"),
        )
    )


def top_destinations_by_mean_cost(
    trips: DataFrame,
    legs: DataFrame,
    k: int = 3,
    min_trips: int = MIN_TRIPS_PER_DESTINATION,
) -> DataFrame:
    """Question 2: return the top ``k`` destinations by mean trip cost.

    Destinations with fewer than ``min_trips`` trips are excluded.
    """
    costs = destination_costs(trips, legs, min_trips).drop("qtd_trechos")
    return top_k(costs, [desc("custo_medio"), "destino"], k)


def longest_trips(trips: DataFrame, k: int = 10) -> DataFrame:
    """Question 3: return the ``k`` longest trips, breaking ties by descending cost."""
    trip_details = trips.select(
        TRIP_ID,
        AGENCY,
        "cargo",
        "data_inicio",
        "data_fim",
        "duracao_dias",
        "valor_total",
    )
    return top_k(trip_details, [desc("duracao_dias"), desc("valor_total"), TRIP_ID], k)


def mean_trip_duration(trips: DataFrame) -> DataFrame:
    """Return one row with the mean non-null trip duration, as a baseline for the longest trips."""
    mean_duration = exact_mean(
        F.sum("duracao_dias"), count("duracao_dias"), "decimal(14,4)"
    )
    return trips.agg(
        count("*").alias("qtd_viagens"),
        count("duracao_dias").alias("dated_trips"),
        mean_duration.alias("media"),
        bround(mean_duration, 1).cast("decimal(11,1)").alias("media_shown"),
    )


def payment_types_by_mean(
    payments: DataFrame, trip_ids: DataFrame | None = None
) -> DataFrame:
    """Question 4: rank all payment types by mean payment amount."""
    agg_exprs = (
        "count(*) AS qtd_pagamentos",
        "count(valor) AS priced",
        "sum(valor) AS paid",
    )
    partial_totals = _sum_child_rows_by_label(
        payments, "tipo_pagamento", trip_ids, *agg_exprs
    )
    measures = {name: F.sum(name) for name in ("qtd_pagamentos", "priced", "paid")}
    type_summary = sum_by_label(
        partial_totals, "tipo_pagamento", "tipo_pagamento", measures
    ).select(
        "tipo_pagamento",
        "qtd_pagamentos",
        exact_mean("paid", "priced").alias("valor_medio"),
        cast_to_total_type("paid").alias("valor_total"),
    )
    return rank_summary(type_summary, [desc("valor_medio"), "tipo_pagamento"])


def transport_mode_share(
    legs: DataFrame, trip_ids: DataFrame | None = None
) -> DataFrame:
    """Question 5: compute each transport mode's leg count and share of legs with a non-null mode.

    The ``INVALID_LABEL`` placeholder is kept as a mode because its count shows how many legs were
    recorded incorrectly.
    """
    mode_col = "meio_transporte"
    leg_counts = _sum_child_rows_by_label(
        legs.filter(isnotnull(mode_col)), mode_col, trip_ids, "count(*) AS legs"
    )
    mode_counts = sum_by_label(
        leg_counts, mode_col, mode_col, {"qtd_trechos": F.sum("legs")}
    )
    share = percentage("qtd_trechos", over_all_rows(F.sum("qtd_trechos")))
    return rank_summary(
        mode_counts.withColumn("participacao_pct", share),
        [desc("qtd_trechos"), mode_col],
    )


def state_traffic(legs: DataFrame, trip_ids: DataFrame | None = None) -> DataFrame:
    """Count arriving legs and distinct trips per destination state."""
    if trip_ids is None:
        state_counts = aggregate_distinct_by_label(legs, "destino_uf", TRIP_ID)
    else:
        leg_counts = _sum_child_rows_by_label(
            legs, "destino_uf", trip_ids, "count(*) AS legs"
        )
        state_counts = aggregate_distinct_by_label(
            leg_counts, "destino_uf", TRIP_ID, copies="legs"
        )
    return state_counts.toDF("destino_uf", "qtd_trechos", "qtd_viagens")


def top_destination_states(
    legs: DataFrame, k: int = 10, trip_ids: DataFrame | None = None
) -> DataFrame:
    """Question 6: return the top ``k`` destination states by leg count."""
    return top_k(state_traffic(legs, trip_ids), [desc("qtd_trechos"), "destino_uf"], k)


def top_agencies_by_paid(gold: DataFrame, k: int = 10) -> DataFrame:
    """Question 7: return the top ``k`` agencies by total amount paid for their trips."""
    return top_k(gold, [desc("total_pago"), "orgao"], k)


def select_top_answers(results: Mapping[int, DataFrame]) -> DataFrame:
    """Union the top-ranked row of each question's result into a common schema."""

    def select_top_row(question: int) -> DataFrame:
        answer_col, measure_col, quantity_col = _ANSWER_COLUMNS[question]
        return (
            results[question]
            .filter("rank_no = 1")
            .selectExpr(
                f"{question} AS question",
                f"{answer_col} AS answer",
                f"CAST({measure_col} AS decimal(26,6)) AS measure",
                f"CAST({quantity_col} AS bigint) AS quantity",
            )
        )

    return union_all(map(select_top_row, results))
