"""Spending queries by agency, payer, traveller and time."""

from pyspark.sql import DataFrame, SparkSession

from wayledger.model import LEGS, PAYMENTS
from wayledger.plans import estimates, spending
from wayledger.queries.wiring import build_lazy_silver, materialize_table


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the combined cost of the top five agencies and each agency's share."""
    return spending.spend_concentration(build_lazy_silver(spark, data_dir).trips)


def authorized_vs_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each agency's authorised trip cost with the amount paid."""
    silver = build_lazy_silver(spark, data_dir)
    return spending.authorized_vs_paid(silver.trips, silver.with_orphans(PAYMENTS))


def payer_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up amounts by paying agency and paying unit, with subtotals and a grand total."""
    return spending.payer_spend_rollup(build_lazy_silver(spark, data_dir).payments)


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a cube of trip count, cost and duration over agency, month and urgency."""
    return materialize_table(
        "gold_trip_cube",
        spending.dashboard_cube(build_lazy_silver(spark, data_dir).trips),
    )


def cost_mix_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare per diem and ticket costs, grouped by each trip's main transport mode."""
    silver = build_lazy_silver(spark, data_dir)
    return spending.cost_mix_by_mode(silver.trips, silver.with_orphans(LEGS))


def agency_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's monthly cost, month-over-month change and year-to-date total."""
    return spending.agency_monthly_trend(build_lazy_silver(spark, data_dir).trips)


def daily_trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active trips and accrued cost per agency and day."""
    return spending.daily_trips_under_way(build_lazy_silver(spark, data_dir).trips)


def top_travellers_per_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agency's top ten travellers by cost."""
    return spending.top_travellers_per_agency(build_lazy_silver(spark, data_dir).trips)


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of trip cost per agency."""
    return estimates.cost_quantiles(build_lazy_silver(spark, data_dir).trips)
