"""Queries for the seven business questions and their report tables."""

from pyspark.sql import DataFrame, SparkSession

from wayledger.jobs.gold import answer_questions
from wayledger.model import LEGS, PAYMENTS, TICKETS
from wayledger.plans import gold, questions, reports
from wayledger.queries.wiring import (
    build_lazy_silver,
    build_silver_warehouse,
    materialize_table,
)


def _agency_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = build_lazy_silver(spark, data_dir)
    return gold.agency_spend(silver.trips, silver.with_orphans(PAYMENTS))


def business_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver, Gold and all seven results, and return the top answer to each question."""
    warehouse = build_silver_warehouse(spark, data_dir, PAYMENTS, LEGS)
    return questions.select_top_answers(answer_questions(warehouse))


def top_agencies_by_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 1: Return the top five parent agencies by total net trip cost."""
    return questions.top_agencies_by_cost(build_lazy_silver(spark, data_dir).trips)


def top_destinations_by_mean_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 2: Return the top three destinations by mean trip cost (minimum 30 trips)."""
    silver = build_lazy_silver(spark, data_dir)
    return questions.top_destinations_by_mean_cost(
        silver.trips, silver.with_orphans(LEGS)
    )


def longest_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 3: Return the ten longest trips and their costs."""
    return questions.longest_trips(build_lazy_silver(spark, data_dir).trips)


def mean_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean duration of all trips."""
    return questions.mean_trip_duration(build_lazy_silver(spark, data_dir).trips)


def payment_types_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 4: Rank all payment types by mean payment amount."""
    silver = build_lazy_silver(spark, data_dir)
    return questions.payment_types_by_mean(
        silver.with_orphans(PAYMENTS), silver.trip_ids
    )


def transport_mode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 5: Return the count and share of legs for each transport mode."""
    silver = build_lazy_silver(spark, data_dir)
    return questions.transport_mode_share(silver.with_orphans(LEGS), silver.trip_ids)


def top_destination_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 6: Return the top ten destination states by leg count."""
    silver = build_lazy_silver(spark, data_dir)
    return questions.top_destination_states(
        silver.with_orphans(LEGS), trip_ids=silver.trip_ids
    )


def top_agencies_by_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question 7: Materialize Gold and return the top ten parent agencies by total paid."""
    return questions.top_agencies_by_paid(
        materialize_table(gold.GOLD_TABLE, _agency_spend(spark, data_dir))
    )


def trip_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with a short label and its cost formatted as currency."""
    return reports.trip_report_rows(build_lazy_silver(spark, data_dir).trips)


def agency_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all Gold rows, ranked and formatted for reporting."""
    return reports.agency_report_rows(_agency_spend(spark, data_dir))


def payments_with_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each payment to its trip, as a drill-down for Gold."""
    return build_lazy_silver(spark, data_dir).joined(
        reports.payments_with_trips, PAYMENTS
    )


def legs_with_trip_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each leg to its trip, as a drill-down for the destination ranking."""
    return build_lazy_silver(spark, data_dir).joined(reports.legs_with_trip_cost, LEGS)


def numbered_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver payments with deterministic, consecutive ids."""
    return reports.numbered_payments(build_lazy_silver(spark, data_dir).payments)


def trip_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a fact table with one row per trip, aggregating its payments, tickets and legs."""
    silver = build_lazy_silver(spark, data_dir)
    child_tables = map(silver.with_orphans, (PAYMENTS, TICKETS, LEGS))
    return materialize_table(
        "gold_trip_facts", reports.trip_facts(silver.trips, *child_tables)
    )
