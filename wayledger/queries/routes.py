"""Queries on places, itineraries and fares."""

from pyspark.sql import DataFrame, SparkSession

from wayledger.model import LEGS, TICKETS
from wayledger.plans import estimates, fares, itineraries
from wayledger.queries.wiring import build_lazy_silver, materialize_table


def legs_per_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inbound legs per trip by state, to distinguish stopovers from final destinations."""
    return itineraries.legs_per_trip(build_lazy_silver(spark, data_dir).legs)


def destination_cost_and_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank frequently visited destinations by mean trip cost and by traffic."""
    silver = build_lazy_silver(spark, data_dir)
    return itineraries.destination_cost_and_traffic(
        silver.trips, silver.with_orphans(LEGS)
    )


def agency_mode_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report legs with a missing or invalid transport mode, per agency."""
    silver = build_lazy_silver(spark, data_dir)
    return itineraries.agency_mode_gaps(silver.trips, silver.with_orphans(LEGS))


def itinerary_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legs that do not connect to the previous leg."""
    return itineraries.itinerary_breaks(build_lazy_silver(spark, data_dir).legs)


def stopovers_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down arrivals at each place into stopovers, stays and trip ends."""
    return itineraries.stopovers_by_place(build_lazy_silver(spark, data_dir).legs)


def split_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each trip's stated destinations into rows and check them against its legs."""
    silver = build_lazy_silver(spark, data_dir)
    return itineraries.split_destinations(silver.trips, silver.with_orphans(LEGS))


def tickets_without_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets whose route has no match in their trip's itinerary."""
    silver = build_lazy_silver(spark, data_dir)
    legs = silver.with_orphans(LEGS)
    return itineraries.tickets_without_leg(
        silver.tickets, legs, silver.hot_trips(TICKETS)
    )


def place_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each place in the graph of legs."""
    return itineraries.place_hub_rank(build_lazy_silver(spark, data_dir).legs)


def route_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, median and maximum ticket price per route and transport mode."""
    return fares.route_fares(build_lazy_silver(spark, data_dir).tickets)


def ticket_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ticket counts and prices by lead time in days and trip urgency."""
    return build_lazy_silver(spark, data_dir).joined(fares.ticket_lead_time, TICKETS)


def cheapest_fare_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest-fare path from the busiest origin to every place."""
    return fares.cheapest_fare_paths(build_lazy_silver(spark, data_dir).tickets)


def approx_trips_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize trip sketches per state and month, and use them to estimate distinct trips."""
    sketches = estimates.build_state_month_sketches(
        build_lazy_silver(spark, data_dir).legs
    )
    return estimates.estimate_trips_per_state(
        materialize_table("gold_state_month_sketches", sketches)
    )


def approx_busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent routes using a fixed-size sketch."""
    return estimates.busy_routes(build_lazy_silver(spark, data_dir).legs)
