"""Analysis stage: build the Gold table and view, and answer the business questions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from wayledger.jobs.feeds import (
    append_payment_feed,
    merge_trip_feed,
    with_pending_payments,
)
from wayledger.model import AGENCY, LEGS, PAYMENTS, TRIP_ID, TRIPS
from wayledger.operators.cleaning import select_typed_keys
from wayledger.operators.joins import estimate_hot_keys, union_all, semi_join
from wayledger.plans import gold, questions
from wayledger.plans.gold import GOLD_TABLE, GOLD_VIEW
from wayledger.session import settle_as_table, run_concurrently
from wayledger.sources.warehouse import Warehouse

GOLD_AGGREGATES_TABLE = "gold_orgao_tallies"

_SOURCE_TABLES = (TRIPS.silver_table, PAYMENTS.silver_table)


def _write_gold(warehouse: Warehouse, aggregates_df: DataFrame) -> None:
    """Write Gold and its additive aggregates, tagging the aggregates with their Silver version."""
    silver_version = lit(warehouse.version(*_SOURCE_TABLES))
    warehouse.replace(
        GOLD_AGGREGATES_TABLE,
        aggregates_df.withColumn("silver_version", silver_version),
    )
    warehouse.replace(
        GOLD_TABLE,
        gold.agency_spend_from_metrics(warehouse.table(GOLD_AGGREGATES_TABLE)),
    )


def build_gold(warehouse: Warehouse) -> None:
    """Define the Gold view over Silver and materialize the same rows in the Gold table."""
    warehouse.define_view(
        GOLD_VIEW, gold.agency_spend_sql(*map(warehouse.qualified, _SOURCE_TABLES))
    )
    trips_df, payments_df = map(warehouse.table, _SOURCE_TABLES)
    _write_gold(
        warehouse,
        gold.aggregate_metrics_by_agency(
            trips_df, gold.aggregate_payments_by_trip(payments_df)
        ),
    )


def _aggregates_are_current(warehouse: Warehouse) -> bool:
    if not warehouse.has(GOLD_AGGREGATES_TABLE):
        return False
    is_current = col("silver_version") == warehouse.version(*_SOURCE_TABLES)
    return not warehouse.table(GOLD_AGGREGATES_TABLE).filter(is_current).isEmpty()


def update_gold(
    warehouse: Warehouse, trip_feed_df: DataFrame, payment_feed_df: DataFrame
) -> None:
    """Apply both feeds to stored Silver and incrementally update Gold for the affected trips.

    The agencies and payment totals of those trips are read once, before Silver changes, and
    combined with the feeds into one signed delta to the stored aggregates. Gold is rebuilt first
    only if the aggregates are missing or stale, such as after a refresh or an interrupted update.
    """
    if not _aggregates_are_current(warehouse):
        build_gold(warehouse)
    feeds = trip_feed_df, with_pending_payments(warehouse, payment_feed_df)
    feed_keys_df = union_all(
        select_typed_keys(feed_df, TRIPS, [TRIP_ID]) for feed_df in feeds
    )
    affected_keys_df = settle_as_table(feed_keys_df.distinct())
    trips_df, payments_df = map(warehouse.table, _SOURCE_TABLES)
    trip_agencies_df = semi_join(
        trips_df.select(TRIP_ID, AGENCY), affected_keys_df, [TRIP_ID]
    )
    payments_df = semi_join(
        payments_df,
        affected_keys_df,
        [TRIP_ID],
        estimate_hot_keys(payments_df.select(TRIP_ID)),
    )
    trip_agencies_df, prior_totals_df = map(
        settle_as_table,
        (trip_agencies_df, gold.aggregate_payments_by_trip(payments_df)),
    )

    upserted_trips_df = merge_trip_feed(warehouse, trip_feed_df).select(TRIP_ID, AGENCY)
    added_totals_df = gold.aggregate_payments_by_trip(
        append_payment_feed(warehouse, payment_feed_df)
    )

    retractions_df = gold.aggregate_metrics_by_agency(
        trip_agencies_df, prior_totals_df
    ).withColumns({name: -col(name) for name in gold.PAYMENT_METRICS})
    additions_df = gold.aggregate_metrics_by_agency(
        trip_agencies_df.join(upserted_trips_df, TRIP_ID, "left_anti").union(
            upserted_trips_df
        ),
        gold.sum_payment_metrics(
            prior_totals_df.union(added_totals_df), TRIP_ID
        ).withColumn("paid_trips", lit(1)),
    )
    existing_df = warehouse.table(GOLD_AGGREGATES_TABLE).drop("silver_version")
    aggregates_df = gold.sum_payment_metrics(
        union_all([existing_df, retractions_df, additions_df]), AGENCY
    )
    _write_gold(warehouse, aggregates_df.filter("paid_trips > 0"))


def answer_questions(warehouse: Warehouse) -> dict[int, DataFrame]:
    """Rebuild Gold, write each question's full result to ``gold_question_<n>`` and return them."""
    trips_df, payments_df, legs_df = (
        warehouse.table(spec.silver_table) for spec in (TRIPS, PAYMENTS, LEGS)
    )

    def rebuild_and_query_gold() -> DataFrame:
        build_gold(warehouse)
        return questions.top_agencies_by_paid(warehouse.table(GOLD_TABLE))

    queries = {
        1: lambda: questions.top_agencies_by_cost(trips_df),
        2: lambda: questions.top_destinations_by_mean_cost(trips_df, legs_df),
        3: lambda: questions.longest_trips(trips_df),
        4: lambda: questions.payment_types_by_mean(payments_df),
        5: lambda: questions.transport_mode_share(legs_df),
        6: lambda: questions.top_destination_states(legs_df),
        7: rebuild_and_query_gold,
    }

    def write_result(question_number: int) -> DataFrame:
        warehouse.replace(
            f"gold_question_{question_number}", queries[question_number]()
        )
        return warehouse.table(f"gold_question_{question_number}")

    return dict(zip(queries, run_concurrently(warehouse.spark, write_result, queries)))
