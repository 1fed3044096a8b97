"""Apply incremental feeds of corrected trips and new payments to stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wayledger.functions.measures import or_zero
from wayledger.model import PAYMENTS, TRIP_ID, TRIPS
from wayledger.operators.cleaning import (
    VALIDATION_COLUMNS,
    classify,
    find_hot_foreign_keys,
    select_typed_keys,
    with_row_id,
)
from wayledger.operators.constraints import ORPHAN
from wayledger.operators.merging import select_newer_rows
from wayledger.plans.silver import LazySilver
from wayledger.plans.versions import (
    HISTORY_TABLE,
    RECORD_ID,
    VERSION_COLUMNS,
    build_version_history,
)
from wayledger.session import settle_as_table
from wayledger.sources.dataset import TableProvider
from wayledger.sources.warehouse import Warehouse
from wayledger.specs import TableSpec

# Unique id of a quarantined row. In Silver, it marks rows replayed from quarantine.
QUARANTINE_ID = "quarantine_id"


def upsert_into(
    warehouse: Warehouse,
    table_name: str,
    changes_df: DataFrame,
    keys: Sequence[str],
    partition_by: str,
) -> None:
    """Upsert materialized, deduplicated changes into a table, rewriting the affected partitions.

    ``partition_by`` must be determined by the keys and yield a bounded number of small partitions.
    """
    warehouse.ensure(table_name, changes_df.schema, partition_by)
    if affected_partitions := [
        row[0] for row in changes_df.select(partition_by).distinct().collect()
    ]:
        existing_df = warehouse.table(table_name).filter(
            col(partition_by).isin(affected_partitions)
        )
        merged_df = existing_df.join(changes_df, list(keys), "left_anti").unionByName(
            changes_df
        )
        warehouse.overwrite_partitions(
            table_name, merged_df.hint("rebalance", partition_by), partition_by
        )


def _feed_quarantine_table(spec: TableSpec) -> str:
    return f"quarantine_{spec.feed_table}"


def _quarantine_records(
    warehouse: Warehouse, spec: TableSpec, classified_df: DataFrame
) -> None:
    """Append new invalid records to the feed's quarantine table and overwrite its orphan partition.

    ``classified_df`` must include the previously quarantined orphans.
    """
    table_name = _feed_quarantine_table(spec)
    is_orphan = col("reason") == ORPHAN
    rejected_df = classified_df.select(*VERSION_COLUMNS, spec.link, *VALIDATION_COLUMNS)
    warehouse.ensure(table_name, rejected_df.schema, "reason")
    existing_df = warehouse.table(table_name).filter(~is_orphan)
    warehouse.append(
        table_name,
        rejected_df.filter(~is_orphan).join(existing_df, RECORD_ID, "left_anti"),
    )
    if rejected_df.filter(is_orphan).isEmpty():
        warehouse.drop_partitions(table_name, "reason", [ORPHAN])
    else:
        warehouse.overwrite_partitions(
            table_name, rejected_df.filter(is_orphan), "reason"
        )


def upsert_trips(warehouse: Warehouse, trips_df: DataFrame) -> None:
    """Upsert trips from the feed or from quarantine into Silver."""
    lineage_types = {
        "issued_at": "timestamp_ntz",
        RECORD_ID: "long",
        QUARANTINE_ID: "string",
    }
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in lineage_types.items()
        if name not in trips_df.columns
    }
    changes_df = trips_df.withColumns(missing_columns).selectExpr(
        *TRIPS.silver_schema.names, *lineage_types
    )
    warehouse.add_changes(TRIPS.silver_table, changes_df, TRIP_ID, VERSION_COLUMNS)


def merge_trip_feed(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Merge a batch of trip versions into Silver and return the upserted rows.

    The most recently issued version takes precedence, so late-arriving older records are ignored.
    Only newer versions are written; existing rows stay in place until the table is compacted.
    """
    classified_df = classify(
        feed_df.dropDuplicates([RECORD_ID]),
        TRIPS,
        keep=VERSION_COLUMNS,
        check_unique=False,
    )
    classified_df = settle_as_table(classified_df)
    existing_df = warehouse.table(TRIPS.silver_table)
    upserts_df = settle_as_table(
        select_newer_rows(
            classified_df.filter("reason IS NULL"),
            existing_df,
            TRIP_ID,
            VERSION_COLUMNS,
        )
    )
    upsert_trips(warehouse, upserts_df)
    _quarantine_records(warehouse, TRIPS, classified_df)
    return upserts_df


def rebuild_trip_history(
    warehouse: Warehouse, raw: TableProvider, feed_df: DataFrame
) -> None:
    """Rebuild the version history from Raw, since stored Silver may already include the feed."""
    warehouse.replace(
        HISTORY_TABLE, build_version_history(LazySilver(raw).trips, feed_df)
    )


def classify_payment_records(payments_df: DataFrame, trips_df: DataFrame) -> DataFrame:
    """Validate a batch of payment records and materialize the result.

    Trips are first filtered to those the batch references. A small batch then only scans the trips
    table, which the outer join that detects orphans would otherwise shuffle in full.
    """
    referenced_trips_df = trips_df.join(
        select_typed_keys(payments_df, PAYMENTS, [TRIP_ID]).distinct(),
        TRIP_ID,
        "left_semi",
    )
    hot_keys = find_hot_foreign_keys(payments_df, PAYMENTS)
    return settle_as_table(
        classify(
            payments_df, PAYMENTS, referenced_trips_df, hot_keys, keep=VERSION_COLUMNS
        )
    )


def append_child_rows(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> None:
    """Append rows to a Silver child table, assigning surrogate keys above the current maximum."""
    max_id = (
        warehouse.table(spec.silver_table).agg(or_zero(F.max(spec.row_id))).first()[0]
    )
    warehouse.append(spec.silver_table, with_row_id(df, spec.row_id, after=max_id))


def with_pending_payments(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Union a payment feed batch with the orphan payments quarantined by earlier batches."""
    if not warehouse.has(table_name := _feed_quarantine_table(PAYMENTS)):
        return feed_df
    pending_df = (
        warehouse.table(table_name)
        .filter(col("reason") == ORPHAN)
        .select(*VERSION_COLUMNS, "delivered.*")
    )
    return feed_df.unionByName(pending_df, allowMissingColumns=True)


def append_payment_feed(warehouse: Warehouse, feed_df: DataFrame) -> DataFrame:
    """Idempotently append valid payments for existing trips to Silver and return the new rows.

    A payment that arrives before its trip is quarantined and revalidated with every batch.
    It is removed from quarantine only after it has been written to Silver.
    """
    table_name = PAYMENTS.silver_table
    warehouse.add_columns(table_name, [feed_df.schema[RECORD_ID]])
    existing_df = warehouse.table(table_name)
    trips_df = warehouse.table(TRIPS.silver_table)
    deduplicated_df = with_pending_payments(warehouse, feed_df).dropDuplicates(
        [RECORD_ID]
    )
    new_df = settle_as_table(deduplicated_df.join(existing_df, RECORD_ID, "left_anti"))
    classified_df = classify_payment_records(new_df, trips_df)
    append_child_rows(
        warehouse, PAYMENTS, valid_df := classified_df.filter("reason IS NULL")
    )
    _quarantine_records(warehouse, PAYMENTS, classified_df)
    return valid_df
