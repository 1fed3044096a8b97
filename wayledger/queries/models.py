"""Prediction, segmentation, topic modelling and forecasting queries."""

from pyspark.sql import DataFrame, SparkSession

from wayledger.learning import forecast, segments, topics, transport_mode, trip_cost
from wayledger.model import LEGS
from wayledger.queries.wiring import build_lazy_silver, resolve_warehouse
from wayledger.sources.dataset import PAST_TRIPS, PURPOSE_NOTES, Dataset


def predict_transport_mode(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Predict the mode of unlabelled and held-out legs, and store model and baseline accuracy."""
    legs = build_lazy_silver(spark, data_dir).legs
    return transport_mode.suggested_modes(resolve_warehouse(spark, database), legs)


def expected_trip_cost(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Predict each trip's cost, and store the held-out error of the model and a baseline."""
    silver = build_lazy_silver(spark, data_dir)
    warehouse = resolve_warehouse(spark, database)
    return trip_cost.expected_costs(warehouse, silver.trips, silver.with_orphans(LEGS))


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trips into five segments by cost, duration and number of legs."""
    silver = build_lazy_silver(spark, data_dir)
    return segments.trip_segments(silver.trips, silver.with_orphans(LEGS))


def trip_purpose_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics from stated trip purposes and return the cost per topic."""
    return topics.purpose_topics(build_lazy_silver(spark, data_dir).trips)


def agency_spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each agency's trip cost for the next three months, with a 90% prediction interval."""
    return forecast.agency_spend_forecast(build_lazy_silver(spark, data_dir).trips)


def trip_note_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract topics (areas of work) from trip notes and return the cost per topic."""
    notes = Dataset(spark, data_dir).table(PURPOSE_NOTES)
    return topics.note_topics(build_lazy_silver(spark, data_dir).trips, notes)


def seasonal_spend_forecast(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Forecast each agency's spend for the next twelve months, using prior years' seasonality."""
    past_trips = Dataset(spark, data_dir).table(PAST_TRIPS).drop("trip_key")
    trips = past_trips.union(
        build_lazy_silver(spark, data_dir).trips.select(*past_trips.columns)
    )
    return forecast.agency_spend_forecast(trips, months=12, as_of=as_of)
