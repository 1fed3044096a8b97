"""Row-level tables for reports and drill-downs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    desc,
    monotonically_increasing_id,
)

from wayledger.functions.display import (
    currency,
    in_millions,
    format_short_label,
    truncate_name,
)
from wayledger.functions.labels import normalized_place_label, place_label
from wayledger.functions.measures import cast_to_total_type, or_zero
from wayledger.model import AGENCY, PAYMENTS, TRIP_ID
from wayledger.operators.joins import HotKeys, lookup_join
from wayledger.operators.ranking import rank_summary, with_rank
from wayledger.plans.gold import aggregate_payments_by_trip
from wayledger.session import settle


def trip_report_rows(trips: DataFrame) -> DataFrame:
    """Return each trip with a short display label and its net cost formatted as currency."""
    return trips.select(
        TRIP_ID,
        format_short_label(TRIP_ID, AGENCY).alias("label"),
        "valor_total",
        currency("valor_total").alias("valor_total_text"),
    )


def agency_report_rows(gold: DataFrame) -> DataFrame:
    """Rank the Gold table by total paid and format its names and amounts for display."""
    return rank_summary(gold, [desc("total_pago"), "orgao"]).select(
        "rank_no",
        "orgao",
        truncate_name("orgao").alias("short_name"),
        currency("total_pago").alias("total_pago_text"),
        currency("ticket_medio").alias("ticket_medio_text"),
        in_millions("total_pago").alias("total_millions"),
    )


def payments_with_trips(
    trips: DataFrame, payments: DataFrame, hot_trips: HotKeys = ()
) -> DataFrame:
    """Enrich each payment with its trip's agency, status, start date and total cost."""
    return lookup_join(
        payments.select(TRIP_ID, "tipo_pagamento", "nome_orgao_pagador", "valor"),
        trips.select(TRIP_ID, AGENCY, "situacao", "data_inicio", "valor_total"),
        [TRIP_ID],
        hot=hot_trips,
    )


def legs_with_trip_cost(
    trips: DataFrame, legs: DataFrame, hot_trips: HotKeys = ()
) -> DataFrame:
    """Enrich each leg with a destination label and its trip's agency and total cost."""
    destination = place_label("destino_cidade", "destino_uf").alias("destino")
    return lookup_join(
        legs.select(TRIP_ID, "sequencia_trecho", "meio_transporte", destination),
        trips.select(TRIP_ID, AGENCY, "valor_total"),
        [TRIP_ID],
        hot=hot_trips,
    )


def numbered_payments(payments: DataFrame) -> DataFrame:
    """Assign each payment a deterministic, consecutive ``id_pagamento`` starting at 1.

    Silver ids are only guaranteed to be unique. These ids require a sort, but are stable enough
    to export or cite.
    """
    columns = [field.name for field in PAYMENTS.kept_fields]
    # Duplicate payments are interchangeable, so an arbitrary tiebreaker can split a large group
    # of them without changing the result.
    with_tiebreaker = settle(
        payments.select(*columns, monotonically_increasing_id().alias("copy"))
    )
    numbered = with_rank(with_tiebreaker, [*columns, "copy"], PAYMENTS.row_id)
    return numbered.select(*PAYMENTS.silver_schema.names)


def trip_facts(
    trips: DataFrame, payments: DataFrame, tickets: DataFrame, legs: DataFrame
) -> DataFrame:
    """Build a wide fact table with one row per trip.

    Child tables are aggregated by trip before the joins to avoid double counting.
    """
    ticket_totals = tickets.groupBy(TRIP_ID).agg(
        count("*").alias("tickets"),
        (or_zero(F.sum("valor_passagem")) + or_zero(F.sum("taxa_servico"))).alias(
            "fares"
        ),
    )
    leg_totals = legs.groupBy(TRIP_ID).agg(
        count("*").alias("legs"),
        F.sum("numero_diarias").alias("per_diems"),
        count_distinct(normalized_place_label("destino_cidade", "destino_uf")).alias(
            "places"
        ),
    )
    trip_columns = [TRIP_ID, AGENCY, "data_inicio", "duracao_dias", "valor_total"]
    return (
        trips.select(*trip_columns)
        .join(aggregate_payments_by_trip(payments), TRIP_ID, "left")
        .join(ticket_totals, TRIP_ID, "left")
        .join(leg_totals, TRIP_ID, "left")
        .select(
            *trip_columns,
            or_zero("payments").alias("qtd_pagamentos"),
            cast_to_total_type(or_zero("paid")).alias("total_pago"),
            or_zero("tickets").alias("qtd_passagens"),
            cast_to_total_type(or_zero("fares")).alias("ticket_total"),
            or_zero("legs").alias("qtd_trechos"),
            cast_to_total_type(or_zero("per_diems")).alias("per_diem_count"),
            or_zero("places").alias("destinations"),
        )
    )
