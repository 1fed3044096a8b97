"""Spending aggregations by agency, payer, traveller and time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lead,
    lit,
    month,
    sequence,
    struct,
    trunc,
    when,
    year,
)

from wayledger.functions.labels import UNKNOWN, fold, fold_or_empty, month_label
from wayledger.functions.measures import cast_to_total_type, exact_mean, or_zero, ratio
from wayledger.model import AGENCY, TRIP_ID, REDACTED_NAME
from wayledger.operators.ranking import summary_row_number, top_k, top_k_per_group
from wayledger.operators.summaries import (
    NORMALIZED_LABEL,
    get_distinct_labels,
    over_all_rows,
    sum_by_label,
)
from wayledger.plans.gold import aggregate_payments_by_trip
from wayledger.plans.questions import agency_costs
from wayledger.session import settle


def spend_concentration(trips: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` agencies by cost, their subtotal, and their shares of it and of all cost."""
    agencies = agency_costs(trips).withColumn(
        "all_total", over_all_rows(F.sum("custo_total"))
    )
    top_total = over_all_rows(F.sum("custo_total"))
    return top_k(agencies, [desc("custo_total"), "orgao"], k).select(
        "rank_no",
        "orgao",
        "custo_total",
        cast_to_total_type(top_total).alias("top_total"),
        ratio("custo_total", top_total).alias("share_of_top"),
        ratio("custo_total", "all_total").alias("share_of_all"),
    )


def authorized_vs_paid(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare authorised trip cost with the amount paid and count unpaid trips, per agency."""
    measures = {
        "qtd_viagens": count("*"),
        "unpaid_trips": count_if(isnull("payments")),
        "cost": F.sum("valor_total"),
        "paid": F.sum(or_zero("paid")),
    }
    trips_with_payments = trips.join(
        aggregate_payments_by_trip(payments), TRIP_ID, "left"
    )
    return sum_by_label(trips_with_payments, AGENCY, "orgao", measures).select(
        "orgao",
        "qtd_viagens",
        "unpaid_trips",
        cast_to_total_type("cost").alias("custo_total"),
        cast_to_total_type("paid").alias("total_pago"),
        cast_to_total_type(
            cast_to_total_type("cost") - cast_to_total_type("paid")
        ).alias("gap"),
        summary_row_number([desc("cost"), "orgao"]).alias("cost_rank"),
        summary_row_number([desc("paid"), "orgao"]).alias("paid_rank"),
    )


def payer_spend_rollup(payments: DataFrame) -> DataFrame:
    """Roll up payment counts, distinct trips and amounts by paying agency and paying unit."""
    normalized = payments.withColumns(
        {
            "payer": fold_or_empty("nome_orgao_pagador"),
            "paying_unit": fold_or_empty("nome_ug_pagadora"),
        }
    )
    totals = normalized.rollup("payer", "paying_unit").agg(
        count("*").alias("qtd_pagamentos"),
        count_distinct(TRIP_ID).alias("qtd_viagens"),
        cast_to_total_type(F.sum("valor")).alias("total_pago"),
    )
    grain = "if(payer IS NULL, 'total', if(paying_unit IS NULL, 'payer', 'unit'))"
    return totals.selectExpr(f"{grain} AS grain", "*")


def dashboard_cube(trips: DataFrame) -> DataFrame:
    """Build a cube of trip count, cost and mean duration over agency, start month and urgency.

    Trips are pre-aggregated at the finest grain, so the cube only runs on that summary.
    """
    measures = {
        "trips": count("*"),
        "cost": F.sum("valor_total"),
        "dated": count("duracao_dias"),
        "days": F.sum("duracao_dias"),
    }
    trips_with_month = trips.withColumn("month", trunc("data_inicio", "month"))
    base_totals = sum_by_label(
        trips_with_month, AGENCY, "orgao", measures, by=["month", "viagem_urgente"]
    )
    dimensions = {
        "start_month": month_label("month"),
        "urgency": coalesce(fold("viagem_urgente"), lit(UNKNOWN)),
    }
    return (
        base_totals.withColumns(dimensions)
        .cube("orgao", *dimensions)
        .agg(
            F.sum("trips").alias("qtd_viagens"),
            cast_to_total_type(F.sum("cost")).alias("custo_total"),
            ratio(F.sum("days"), F.sum("dated")).alias("mean_days"),
        )
    )


def cost_mix_by_mode(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """Compare per diem and ticket costs, grouped by each trip's main transport mode.

    The main mode is the most frequent normalized mode among the trip's legs, with ties broken
    lexicographically. It is '' if no leg has a mode.
    """
    raw_mode_counts = (
        legs.dropna(subset="meio_transporte")
        .groupBy(TRIP_ID, "meio_transporte")
        .count()
    )
    mode_counts = raw_mode_counts.groupBy(
        TRIP_ID, fold("meio_transporte").alias("mode")
    ).agg(F.sum("count").alias("legs"))
    main_modes = top_k_per_group(mode_counts, [TRIP_ID], [desc("legs"), "mode"], 1)
    amount_columns = {
        "per_diem_total": "valor_diarias",
        "ticket_total": "valor_passagens",
        "custo_total": "valor_total",
    }
    sums = (
        cast_to_total_type(F.sum(or_zero(amount))).alias(name)
        for name, amount in amount_columns.items()
    )
    per_diem_share = ratio("per_diem_total", expr("per_diem_total + ticket_total"))
    return (
        trips.join(main_modes, TRIP_ID, "left")
        .groupBy(expr("nvl(mode, '') AS main_mode"))
        .agg(count("*").alias("qtd_viagens"), *sums)
        .withColumn("per_diem_share", per_diem_share)
    )


def agency_months(trips: DataFrame) -> DataFrame:
    """Aggregate trip count and cost by agency and ``month``, the first day of the start month."""
    measures = {"qtd_viagens": count("*"), "custo_total": F.sum("valor_total")}
    trips_with_month = trips.withColumn("month", trunc("data_inicio", "month"))
    totals = sum_by_label(trips_with_month, AGENCY, "orgao", measures, by=["month"])
    return totals.filter("month IS NOT NULL").withColumn(
        "custo_total", cast_to_total_type("custo_total")
    )


def agency_monthly_trend(trips: DataFrame) -> DataFrame:
    """Return each agency's monthly cost, change from the prior calendar month and year-to-date total."""
    month_window = Window.partitionBy("orgao").orderBy(
        year("month") * 12 + month("month")
    )
    ytd_window = Window.partitionBy("orgao", year("month")).orderBy("month")
    previous_total = cast_to_total_type(
        or_zero(F.sum("custo_total").over(month_window.rangeBetween(-1, -1)))
    )
    return agency_months(trips).select(
        "orgao",
        month_label("month").alias("start_month"),
        "qtd_viagens",
        "custo_total",
        previous_total.alias("previous_total"),
        ratio(col("custo_total") - previous_total, previous_total).alias("change_rate"),
        cast_to_total_type(F.sum("custo_total").over(ytd_window)).alias("year_to_date"),
    )


def daily_trips_under_way(trips: DataFrame) -> DataFrame:
    """Return active trips and accrued cost per agency and day, prorating each trip's cost evenly.

    Each trip emits two events regardless of duration: +1 on its start date and -1 on the day after
    its end date. Running sums per agency then give the totals for every day in between.
    """
    has_duration = col("duracao_dias") >= 1
    daily_cost = exact_mean("valor_total", "duracao_dias", "decimal(12,2)")

    def build_event(day: Column, sign: int) -> Column:
        # Trips without a positive duration are kept with a null day, because they still count
        # towards choosing the agency's display label.
        return struct(when(has_duration, day).alias("day"), lit(sign).alias("sign"))

    events = trips.withColumn("daily_cost", daily_cost).select(
        AGENCY,
        "daily_cost",
        inline(
            array(
                build_event(col("data_inicio"), 1),
                build_event(date_add("data_fim", 1), -1),
            )
        ),
    )
    measures = {
        "starting": count_if(col("sign") == 1),
        "trips": F.sum("sign"),
        "cost": F.sum(col("daily_cost") * col("sign")),
    }
    day_window = Window.partitionBy("orgao").orderBy("day")
    intervals = (
        sum_by_label(events, AGENCY, "orgao", measures, by=["day"])
        .filter("day IS NOT NULL")
        .withColumns(
            {
                "trips_under_way": F.sum("trips").over(day_window),
                "accrued_cost": cast_to_total_type(F.sum("cost").over(day_window)),
                "until": date_sub(lead("day").over(day_window), 1),
            }
        )
    )
    return (
        intervals.filter("trips_under_way > 0")
        .withColumn("offset", explode(sequence(lit(0), datediff("until", "day"))))
        .selectExpr(
            "orgao",
            "date_add(day, offset) AS trip_day",
            "trips_under_way",
            "if(offset = 0, starting, 0) AS trips_starting",
            "accrued_cost",
        )
    )


def top_travellers_per_agency(trips: DataFrame, k: int = 10) -> DataFrame:
    """Return each agency's top ``k`` travellers by cost, excluding missing and redacted names."""
    name_totals = trips.groupBy(AGENCY, "nome_viajante").agg(
        count("*").alias("trips"), F.sum("valor_total").alias("cost")
    )
    normalized_names = {
        NORMALIZED_LABEL: fold(AGENCY),
        "traveller": fold("nome_viajante"),
    }
    name_totals = settle(name_totals.withColumns(normalized_names))
    travellers = (
        name_totals.filter(col("traveller") != REDACTED_NAME)
        .groupBy(NORMALIZED_LABEL, "traveller")
        .agg(
            F.sum("trips").alias("qtd_viagens"),
            cast_to_total_type(F.sum("cost")).alias("custo_total"),
        )
    )
    return (
        top_k_per_group(
            travellers, [NORMALIZED_LABEL], [desc("custo_total"), "traveller"], k
        )
        .join(get_distinct_labels(name_totals, AGENCY, "orgao"), NORMALIZED_LABEL)
        .select("orgao", "rank_no", "traveller", "qtd_viagens", "custo_total")
    )
