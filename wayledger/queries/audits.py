"""Anomaly detection and sampling queries for audits."""

from pyspark.sql import DataFrame, SparkSession

from wayledger.model import PAYMENTS, TRIPS
from wayledger.plans import audits
from wayledger.queries.wiring import build_lazy_silver
from wayledger.sources.dataset import Dataset


def zero_cost_long_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips with above-average duration and zero recorded cost."""
    return audits.zero_cost_long_trips(build_lazy_silver(spark, data_dir).trips)


def trip_cost_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all trips by cost, with a cumulative share to show spend concentration."""
    return audits.trip_cost_ranking(build_lazy_silver(spark, data_dir).trips)


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips that are high-cost outliers within their agency."""
    return audits.cost_outliers(build_lazy_silver(spark, data_dir).trips)


def trip_payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find declared per diem and ticket costs that do not match their payments."""
    silver = build_lazy_silver(spark, data_dir)
    return audits.trip_payment_gaps(silver.trips, silver.with_orphans(PAYMENTS))


def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate payments."""
    return audits.repeated_payments(build_lazy_silver(spark, data_dir).payments)


def cancelled_trips_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cancelled trips whose payments have not been fully refunded."""
    silver = build_lazy_silver(spark, data_dir)
    return audits.cancelled_trips_paid(silver.trips, silver.with_orphans(PAYMENTS))


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find travellers booked on trips with overlapping dates."""
    return audits.overlapping_trips(build_lazy_silver(spark, data_dir).trips)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 2% sample of trips, stratified by agency."""
    return audits.audit_sample(build_lazy_silver(spark, data_dir).trips)


def traveller_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the spelling variants of each traveller's name to a single identity."""
    return audits.traveller_identities(Dataset(spark, data_dir).table(TRIPS.raw_table))
