"""Data quality checks and profiling for the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from wayledger.plans import quality
from wayledger.queries.wiring import build_lazy_silver
from wayledger.sources.dataset import Dataset
from wayledger.specs import FieldType


def parse_money_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct amount string in Raw as a decimal, flagging blank and invalid values."""
    return quality.profile_conversions(
        Dataset(spark, data_dir), FieldType.AMOUNT, "amount"
    )


def parse_date_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct date string in Raw, flagging blank and invalid values."""
    return quality.profile_conversions(
        Dataset(spark, data_dir), FieldType.DATE, "parsed_date"
    )


def parse_sequence_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct leg sequence number in Raw, flagging blank and invalid values."""
    return quality.profile_conversions(
        Dataset(spark, data_dir), FieldType.INTEGER, "number"
    )


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant in the report grouping columns to its canonical label."""
    silver = build_lazy_silver(spark, data_dir)
    return quality.label_spellings(silver.trips, silver.payments, silver.legs)


def check_trip_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate trip ids."""
    return quality.trip_key_violations(Dataset(spark, data_dir))


def check_leg_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate leg sequence numbers within a trip."""
    return quality.leg_key_violations(Dataset(spark, data_dir))


def check_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trip ids in payments, tickets and legs that are missing from Silver, with reasons."""
    return quality.orphans(Dataset(spark, data_dir))


def orphan_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orphan trip ids to trips whose ids differ only by dropped zeros or extra padding."""
    return quality.orphan_repairs(Dataset(spark, data_dir))


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nulls and empty strings in the six required columns."""
    return quality.required_fields(Dataset(spark, data_dir))


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report negative amounts in the five columns that must be non-negative."""
    return quality.negative_amounts(Dataset(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values that do not fit the type or width of their Silver column."""
    return quality.domain_violations(Dataset(spark, data_dir))


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each Raw column for missing values, placeholders and maximum length."""
    return quality.column_profile(Dataset(spark, data_dir))
