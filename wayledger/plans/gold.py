"""Gold aggregate of paid trips, payments and amounts by the trip's parent agency.

Payments are pre-aggregated by trip before the join to trips. This replaces a distinct count of
trips with a plain count, and collapses the payments of a skewed trip before any shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wayledger.functions.labels import fold, fold_sql
from wayledger.functions.measures import MEAN_TYPE, TOTAL_TYPE, cast_to_total_type
from wayledger.model import AGENCY, TRIP_ID

GOLD_TABLE = "gold_orgao_gastos"
GOLD_VIEW = "vw_gold_orgao_gastos"

# Per-trip metrics that roll up to the agency. Additive across trips, spellings and batches.
PAYMENT_METRICS = ("paid_trips", "payments", "priced_payments", "paid")

_TRIP_AGGREGATES = (
    "1L AS paid_trips",
    "count(*) AS payments",
    "count(valor) AS priced_payments",
    f"CAST(nvl(sum(valor), 0) AS {TOTAL_TYPE}) AS paid",
)
_AGENCY_AGGREGATES = (
    f"min({AGENCY}) AS orgao",
    "sum(paid_trips) AS qtd_viagens",
    "sum(payments) AS qtd_pagamentos",
    f"CAST(if(sum(priced_payments) > 0, sum(paid), NULL) AS {TOTAL_TYPE}) AS total_pago",
    f"CAST(try_divide(CAST(sum(paid) AS {TOTAL_TYPE}), sum(priced_payments)) AS {MEAN_TYPE}) AS ticket_medio",
)


def aggregate_payments_by_trip(payments: DataFrame) -> DataFrame:
    """Compute ``PAYMENT_METRICS`` for each trip id that has a payment."""
    return payments.groupBy(TRIP_ID).agg(*map(expr, _TRIP_AGGREGATES))


def sum_payment_metrics(metrics: DataFrame, *keys: str) -> DataFrame:
    """Sum ``PAYMENT_METRICS`` grouped by ``keys``."""
    count_exprs = (F.sum(name).alias(name) for name in PAYMENT_METRICS[:-1])
    return metrics.groupBy(*keys).agg(
        *count_exprs, cast_to_total_type(F.sum("paid")).alias("paid")
    )


def aggregate_metrics_by_agency(trips: DataFrame, trip_metrics: DataFrame) -> DataFrame:
    """Sum per-trip metrics by unnormalized agency name. The inner join drops orphans."""
    return sum_payment_metrics(
        trip_metrics.join(trips.select(TRIP_ID, AGENCY), TRIP_ID), AGENCY
    )


def agency_spend_from_metrics(metrics: DataFrame) -> DataFrame:
    """Merge any number of :func:`aggregate_metrics_by_agency` results into Gold rows."""
    merged = metrics.groupBy(fold(AGENCY).alias("folded")).agg(
        *map(expr, _AGENCY_AGGREGATES)
    )
    return merged.drop("folded")


def agency_spend(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute paid trips, payment count, and total and mean payment per agency with payments."""
    return agency_spend_from_metrics(
        aggregate_metrics_by_agency(trips, aggregate_payments_by_trip(payments))
    )


def agency_spend_sql(trips_table: str, payments_table: str) -> str:
    """Return the view SQL equivalent to :func:`agency_spend` over the two named tables."""
    return f"""
        WITH per_trip AS (
            SELECT {TRIP_ID}, {", ".join(_TRIP_AGGREGATES)} FROM {payments_table} GROUP BY {TRIP_ID}
        ), per_spelling AS (
            SELECT {AGENCY}, {", ".join(f"sum({name}) AS {name}" for name in PAYMENT_METRICS)}
            FROM per_trip JOIN {trips_table} USING ({TRIP_ID}) GROUP BY {AGENCY}
        )
        SELECT {", ".join(_AGENCY_AGGREGATES)} FROM per_spelling GROUP BY {fold_sql(AGENCY)}
    """
