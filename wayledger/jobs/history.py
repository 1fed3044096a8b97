"""Raw history partitioned by month: backfill, retention and incremental monthly loads."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from wayledger.functions.labels import UNKNOWN, month_label
from wayledger.functions.parsing import dmy_date, trimmed
from wayledger.model import DEFAULT_YEAR, TABLE_SPECS, TRIP_ID, TRIPS
from wayledger.operators.joins import (
    LookupTable,
    with_hash_join_hint,
    estimate_hot_keys,
    lookup_join,
    sparse_lookup_join,
    union_all,
    semi_join,
)
from wayledger.operators.merging import get_latest_per_key
from wayledger.plans.resends import SLOT
from wayledger.session import settle_as_table, run_concurrently
from wayledger.sources.dataset import TableProvider
from wayledger.sources.deliveries import manifest, raw_table_of, unpack_files
from wayledger.sources.unpacking import OK
from wayledger.sources.warehouse import Warehouse
from wayledger.specs import TableSpec

MONTH_COLUMN = "ref_month"
MONTHLY_LEDGER = "monthly_file_ledger"

_MONTH_PATTERN = "[0-9]{4}-(0[1-9]|1[0-2])"

_LEDGER_SCHEMA = (
    StructType()
    .add("file_id", LongType())
    .add("table_name", StringType())
    .add(MONTH_COLUMN, StringType())
    .add("sender_id", LongType())
    .add("received_at", TimestampNTZType())
    .add("status", StringType())
    .add("error", StringType())
    .add("record_count", LongType())
)


def partition_raw_by_month(warehouse: Warehouse, raw: TableProvider) -> None:
    """Copy the four Raw tables from another source, partitioned by trip start month.

    A trip and its child rows always share a month, so whole partitions can be dropped. Rows whose
    trip is missing or undated go to the 'unknown' partition. Each table keeps its old history until
    the new one is written.

    Child rows are shuffled once to join to their trips; a trip row is shuffled only if its id is
    duplicated. Each task writes one file per month in its data.
    """
    if isinstance(raw, Warehouse) and raw.folder == warehouse.folder:
        raise ValueError("the monthly history needs a warehouse of its own")
    join_key = trimmed(TRIP_ID).alias("_trip")
    start_date = when(isnotnull(TRIP_ID), dmy_date("data_inicio"))
    agg_exprs = F.min(start_date).alias("_start"), expr("count(*) > 1 AS repeated")
    trip_summary_df = settle_as_table(
        raw.table(TRIPS.raw_table).groupBy(join_key).agg(*agg_exprs)
    )
    duplicates_df = trip_summary_df.filter("repeated").drop("repeated")
    start_dates_df = with_hash_join_hint(trip_summary_df.drop("repeated"))

    def write_partitioned_table(spec: TableSpec) -> None:
        keyed_df = raw.table(spec.raw_table).select("*", join_key)
        hot_keys = estimate_hot_keys(keyed_df.select("_trip"))
        if spec is TRIPS:
            dated_df = sparse_lookup_join(
                keyed_df, LookupTable(duplicates_df, ["_trip"], hot_keys)
            )
            dated_df = dated_df.withColumn("_start", coalesce("_start", start_date))
        else:
            dated_df = lookup_join(
                keyed_df, start_dates_df, ["_trip"], "left", hot_keys
            )
        output_df = dated_df.withColumn(MONTH_COLUMN, month_label("_start")).selectExpr(
            *spec.raw_columns, MONTH_COLUMN
        )
        warehouse.replace_owned(spec.raw_table, output_df, MONTH_COLUMN)

    run_concurrently(warehouse.spark, write_partitioned_table, TABLE_SPECS)


def stored_row_counts(warehouse: Warehouse, group_column: str) -> DataFrame:
    """Count the rows of the four Raw tables, grouped by ``table_name`` and ``group_column``."""
    combined_df = union_all(
        warehouse.table(spec.raw_table).selectExpr(
            f"'{spec.raw_table}' AS table_name", group_column
        )
        for spec in TABLE_SPECS
    )
    return combined_df.groupBy("table_name", group_column).agg(
        count("*").alias("row_count")
    )


def drop_months_before(warehouse: Warehouse, cutoff: str) -> None:
    """Drop month partitions before ``cutoff`` (e.g. '2025-03') without rewriting the others."""
    if not re.fullmatch(_MONTH_PATTERN, cutoff):
        raise ValueError(f"{cutoff!r} is not a month such as '2025-03'")
    # Process child tables first so that an interrupted run leaves no orphan rows.
    for spec in reversed(TABLE_SPECS):
        months = warehouse.partitions(spec.raw_table)
        expired_months = [
            month for month in months if month != UNKNOWN and month < cutoff
        ]
        warehouse.drop_partitions(spec.raw_table, MONTH_COLUMN, expired_months)


def _get_active_files(ledger_df: DataFrame) -> DataFrame:
    return get_latest_per_key(
        ledger_df.filter(col("status") == OK), SLOT, ["received_at", "file_id"]
    )


def _filter_from_first_new_file(files_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Filter out files received before the earliest new one, so the scan can skip their content."""
    earliest_df = files_df.join(ledger_df, "file_id", "left_anti").agg(
        F.min("received_at").cast("string")
    )
    return files_df.filter(
        col("received_at") >= lit(earliest_df.first()[0]).cast("timestamp_ntz")
    )


def _months_to_rewrite(active_files_df: DataFrame) -> dict[str, dict[str, int]]:
    """Return the expected row count, by table and month, of partitions with a new active file."""
    months_df = active_files_df.groupBy("table_name", MONTH_COLUMN).agg(
        F.sum("record_count").alias("size"), bool_or("is_new").alias("changed")
    )
    row_counts = {spec.raw_table: {} for spec in TABLE_SPECS}
    for table_name, month, row_count, _ in months_df.filter("changed").collect():
        row_counts[table_name][month] = row_count
    return row_counts


def _rewrite_months(
    warehouse: Warehouse,
    table_name: str,
    row_counts: dict[str, int],
    active_files_df: DataFrame,
    incoming_df: DataFrame,
) -> None:
    """Overwrite the given month partitions with the existing and incoming rows of active files."""
    new_df = lookup_join(
        incoming_df,
        active_files_df.filter("is_new").select("file_id", MONTH_COLUMN),
        ["file_id"],
    )
    warehouse.ensure(table_name, new_df.schema, MONTH_COLUMN)
    if non_empty_months := [
        month for month, row_count in row_counts.items() if row_count
    ]:
        existing_df = warehouse.table(table_name).filter(
            col(MONTH_COLUMN).isin(non_empty_months)
        )
        retained_df = semi_join(
            existing_df, active_files_df.filter("NOT is_new"), ["file_id"]
        )
        warehouse.overwrite_partitions(
            table_name, retained_df.unionByName(new_df), MONTH_COLUMN
        )
    warehouse.drop_partitions(
        table_name, MONTH_COLUMN, row_counts.keys() - non_empty_months
    )


def load_monthly_files(
    warehouse: Warehouse, files_df: DataFrame, year: int = DEFAULT_YEAR
) -> None:
    """Load the files that are not yet recorded in the ledger.

    The active file for each table, month and sender is the most recently received valid one. Only
    months whose active files change are rewritten. The ledger records each file's status and is
    written last, so an interrupted run can simply be retried.
    """
    warehouse.ensure(MONTHLY_LEDGER, _LEDGER_SCHEMA)
    ledger_df = warehouse.table(MONTHLY_LEDGER)
    files_df = files_df.withColumn("table_name", raw_table_of("file_name", year))
    files_df = _filter_from_first_new_file(
        files_df.filter("table_name IS NOT NULL"), ledger_df
    )
    unpacked = unpack_files(
        files_df.join(ledger_df, "file_id", "left_anti"), manifest(year)
    ).settled()
    new_entries_df = files_df.join(unpacked.verdicts, "file_id").select(
        *_LEDGER_SCHEMA.names
    )
    all_entries_df = ledger_df.withColumn("is_new", lit(False)).union(
        new_entries_df.select("*", lit(True))
    )

    # Invalid month labels are preserved in the ledger but map to the 'unknown' partition.
    partition_month = when(
        col(MONTH_COLUMN).rlike(rf"^{_MONTH_PATTERN}\z"), col(MONTH_COLUMN)
    ).otherwise(UNKNOWN)
    active_files_df = settle_as_table(
        _get_active_files(all_entries_df).withColumn(MONTH_COLUMN, partition_month)
    )
    months_by_table = _months_to_rewrite(active_files_df)

    def load_table(spec: TableSpec) -> None:
        incoming_df = unpacked.records(spec.file_name(year))
        _rewrite_months(
            warehouse,
            spec.raw_table,
            months_by_table[spec.raw_table],
            active_files_df,
            incoming_df,
        )

    run_concurrently(warehouse.spark, load_table, TABLE_SPECS)
    warehouse.append(MONTHLY_LEDGER, new_entries_df)


def monthly_load_summary(warehouse: Warehouse) -> DataFrame:
    """Return the active file and its stored row count for each table, month and sender."""
    return (
        _get_active_files(warehouse.table(MONTHLY_LEDGER))
        .join(
            stored_row_counts(warehouse, "file_id"), ["table_name", "file_id"], "left"
        )
        .selectExpr(*SLOT, "file_id", "nvl(row_count, 0) AS row_count")
    )


def malformed_monthly_files(warehouse: Warehouse) -> DataFrame:
    """Return the monthly files that could not be read, with their errors."""
    return (
        warehouse.table(MONTHLY_LEDGER).filter(col("status") != OK).drop("record_count")
    )
