"""Streaming queries that process all available input and return the resulting table."""

from pyspark.sql import DataFrame, SparkSession

from wayledger.model import AGENCY, PAYMENTS, TRIP_ID, TRIPS
from wayledger.plans.gold import GOLD_TABLE
from wayledger.queries.wiring import build_lazy_silver
from wayledger.session import settle_as_table
from wayledger.sources.dataset import MONTHLY_FILES, Dataset
from wayledger.sources.warehouse import Warehouse
from wayledger.streaming import files, payments, trips
from wayledger.streaming.batches import BATCH_ID


def stream_files_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming CSV files to Raw exactly once and return the file ledger."""
    warehouse = Warehouse.scratch(spark)
    files.append_files(
        warehouse, Dataset(spark, data_dir).stream(MONTHLY_FILES)
    ).awaitTermination()
    return files.summarize_streamed_files(warehouse)


def stream_silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and validate incoming payments and append them to Silver."""
    warehouse = Warehouse.scratch(spark)
    feed = Dataset(spark, data_dir).stream(PAYMENTS.feed_table)
    trip_ids = settle_as_table(build_lazy_silver(spark, data_dir).trip_ids)
    payments.append_silver_payments(warehouse, feed, trip_ids).awaitTermination()
    return warehouse.table(payments.STREAMED_PAYMENTS).drop(BATCH_ID)


def stream_gold_agency_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the Gold table from the raw payments stream."""
    warehouse = Warehouse.scratch(spark)
    stream = Dataset(spark, data_dir).stream(PAYMENTS.raw_table)
    trip_agencies = settle_as_table(
        build_lazy_silver(spark, data_dir).trips.select(TRIP_ID, AGENCY)
    )
    payments.maintain_gold(warehouse, stream, trip_agencies).awaitTermination()
    return warehouse.table(GOLD_TABLE)


def stream_trip_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each trip from the feed."""
    warehouse = Warehouse.scratch(spark)
    feed = Dataset(spark, data_dir).stream(TRIPS.feed_table)
    trips.maintain_current_trips(warehouse, feed).awaitTermination()
    return warehouse.table(trips.CURRENT_TRIPS)


def stream_daily_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain payment totals by issue date and type, including late-arriving records."""
    warehouse = Warehouse.scratch(spark)
    feed = Dataset(spark, data_dir).stream(PAYMENTS.feed_table)
    payments.maintain_daily_totals(warehouse, feed).awaitTermination()
    return warehouse.table(payments.DAILY_PAYMENTS).drop("issue_month")


def stream_payments_after_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip version to the payments issued in the week after it."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    feeds = dataset.stream(TRIPS.feed_table), dataset.stream(PAYMENTS.feed_table)
    trips.watch_payments_after_change(warehouse, *feeds).awaitTermination()
    return warehouse.table(trips.PAYMENTS_AFTER_CHANGE).drop(BATCH_ID)
