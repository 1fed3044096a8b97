"""Run a named analysis against the warehouse tables."""

import inspect

from pyspark.sql import DataFrame

from wayledger.learning import forecast, segments, topics, transport_mode, trip_cost
from wayledger.model import LEGS, PAYMENTS, TICKETS, TRIP_ID, TRIPS
from wayledger.operators.joins import estimate_hot_keys
from wayledger.plans import (
    audits,
    estimates,
    fares,
    itineraries,
    quality,
    questions,
    reports,
    spending,
)
from wayledger.plans.gold import GOLD_TABLE
from wayledger.sources.warehouse import Warehouse

# Input tables are injected into an analysis by parameter name.
_TABLE_BY_PARAMETER = {
    "trips": TRIPS.silver_table,
    "payments": PAYMENTS.silver_table,
    "tickets": TICKETS.silver_table,
    "legs": LEGS.silver_table,
    "gold": GOLD_TABLE,
    "raw_trips": TRIPS.raw_table,
}

REPORTS = {
    analysis.__name__: analysis
    for analysis in (
        questions.top_agencies_by_cost,
        questions.top_destinations_by_mean_cost,
        questions.longest_trips,
        questions.mean_trip_duration,
        questions.payment_types_by_mean,
        questions.transport_mode_share,
        questions.top_destination_states,
        questions.top_agencies_by_paid,
        reports.trip_report_rows,
        reports.agency_report_rows,
        reports.payments_with_trips,
        reports.legs_with_trip_cost,
        reports.numbered_payments,
        reports.trip_facts,
        quality.trip_key_violations,
        quality.leg_key_violations,
        quality.orphans,
        quality.orphan_repairs,
        quality.required_fields,
        quality.negative_amounts,
        quality.domain_violations,
        quality.column_profile,
        quality.label_spellings,
        spending.spend_concentration,
        spending.authorized_vs_paid,
        spending.cost_mix_by_mode,
        spending.payer_spend_rollup,
        spending.dashboard_cube,
        spending.agency_monthly_trend,
        spending.daily_trips_under_way,
        spending.top_travellers_per_agency,
        itineraries.legs_per_trip,
        itineraries.destination_cost_and_traffic,
        itineraries.agency_mode_gaps,
        itineraries.itinerary_breaks,
        itineraries.stopovers_by_place,
        itineraries.split_destinations,
        itineraries.tickets_without_leg,
        itineraries.place_hub_rank,
        fares.route_fares,
        fares.ticket_lead_time,
        fares.cheapest_fare_paths,
        audits.zero_cost_long_trips,
        audits.trip_cost_ranking,
        audits.cost_outliers,
        audits.trip_payment_gaps,
        audits.repeated_payments,
        audits.cancelled_trips_paid,
        audits.overlapping_trips,
        audits.audit_sample,
        audits.traveller_identities,
        estimates.cost_quantiles,
        estimates.busy_routes,
        transport_mode.suggested_modes,
        trip_cost.expected_costs,
        segments.trip_segments,
        topics.purpose_topics,
        forecast.agency_spend_forecast,
    )
}


def run_report(warehouse: Warehouse, name: str, **options: object) -> DataFrame:
    """Run analysis ``name`` on warehouse tables. ``options`` override defaults such as ``k``."""
    analysis = REPORTS[name]
    for parameter in inspect.signature(analysis).parameters:
        if parameter in _TABLE_BY_PARAMETER:
            options[parameter] = warehouse.table(_TABLE_BY_PARAMETER[parameter])
        elif parameter in ("raw", "warehouse"):
            options[parameter] = warehouse
        elif parameter == "hot_trips":
            child_table = next(
                table for table in ("payments", "tickets", "legs") if table in options
            )
            options[parameter] = estimate_hot_keys(options[child_table].select(TRIP_ID))
    return analysis(**options)
