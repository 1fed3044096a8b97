"""Reprocess quarantined rows after source corrections or late-arriving trips.

A quarantined row keeps its original values, so the same corrections always give the same result.
It is also assigned an id that is carried into Silver. Silver is written before the quarantine
table, so a retry after a failure between the two writes uses that id to skip rows already loaded.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    max_by,
    struct,
)

from wayledger.jobs.feeds import QUARANTINE_ID, append_child_rows, upsert_trips
from wayledger.model import CHILD_SPECS, LEGS, PAYMENTS, TICKETS, TRIP_ID, TRIPS
from wayledger.operators.cleaning import (
    classify,
    find_hot_foreign_keys,
    materialize_duplicate_keys,
    select_typed_keys,
)
from wayledger.operators.joins import (
    lookup_join,
    salted_lookup_join,
    union_all,
    semi_join,
    anti_join,
)
from wayledger.plans.versions import RECORD_ID
from wayledger.session import settle_as_table, run_concurrently
from wayledger.sources.warehouse import Warehouse
from wayledger.specs import TableSpec

ADMITTED = "admitted"
SUPERSEDED = "superseded"

# Amount column shown in the report for rows loaded into Silver.
_AMOUNT_COLUMNS = {
    TRIPS: "valor_total",
    PAYMENTS: "valor",
    TICKETS: "valor_passagem",
    LEGS: "numero_diarias",
}


def _get_pending_rows(warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    table_name = spec.quarantine_table
    silver_df = warehouse.table(spec.silver_table)
    if QUARANTINE_ID not in warehouse.table(table_name).columns:
        warehouse.replace(
            table_name,
            warehouse.table(table_name).withColumn(QUARANTINE_ID, expr("uuid()")),
        )
    if QUARANTINE_ID not in silver_df.columns:
        return warehouse.table(table_name)
    return anti_join(warehouse.table(table_name), silver_df, [QUARANTINE_ID])


def _apply_corrections(
    pending_df: DataFrame, spec: TableSpec, corrections: DataFrame
) -> DataFrame:
    """Apply the latest correction to each raw value, keeping the original record in ``entry``."""
    latest_corrections_df = (
        corrections.filter(col("table_name") == spec.raw_table)
        .groupBy(array(TRIP_ID, "column_name", "old_text").alias("cell"))
        .agg(max_by(struct("new_text"), "correction_id").alias("change"))
    )
    cell_keys = ", ".join(
        f"array(delivered.{TRIP_ID}, '{column}', delivered.{column})"
        for column in spec.raw_columns
    )
    cell_keys = pending_df.selectExpr(
        QUARANTINE_ID, f"explode(array({cell_keys})) AS cell"
    )
    changes_by_row = salted_lookup_join(
        cell_keys, latest_corrections_df, ["cell"]
    ).groupBy(QUARANTINE_ID)
    changes_by_row = changes_by_row.agg(
        expr("map_from_entries(collect_list((cell[1], change))) AS changes")
    )
    corrected_exprs = (
        f"nvl2(changes['{column}'], changes['{column}'].new_text, delivered.{column}) AS {column}"
        for column in spec.raw_columns
    )
    joined_df = pending_df.join(changes_by_row, QUARANTINE_ID, "left")
    return joined_df.selectExpr(
        QUARANTINE_ID, "(reason, delivered) AS entry", *corrected_exprs
    )


def _revalidate_rows(
    warehouse: Warehouse, spec: TableSpec, raw_df: DataFrame
) -> DataFrame:
    """Validate materialized raw rows against the Silver rows that share their trip ids."""
    trip_ids_df = settle_as_table(select_typed_keys(raw_df, spec, [TRIP_ID]).distinct())
    trips_df = semi_join(warehouse.table(TRIPS.silver_table), trip_ids_df, [TRIP_ID])
    existing_df = semi_join(warehouse.table(spec.silver_table), trip_ids_df, [TRIP_ID])
    parent_args = (
        () if spec is TRIPS else (trips_df, find_hot_foreign_keys(raw_df, spec))
    )
    duplicate_keys = (
        materialize_duplicate_keys(raw_df, spec, rivals=existing_df)
        if spec.unique
        else None
    )
    classified_df = classify(
        raw_df, spec, *parent_args, keep=[QUARANTINE_ID, "entry"], shared=duplicate_keys
    )
    if spec is TRIPS and RECORD_ID in trips_df.columns:
        superseded_df = trips_df.filter(isnotnull(RECORD_ID)).select(
            TRIP_ID, lit(SUPERSEDED).alias("fate")
        )
        classified_df = lookup_join(classified_df, superseded_df, [TRIP_ID], "left")
        classified_df = classified_df.withColumn("reason", coalesce("fate", "reason"))
    return classified_df


def _replay_table(
    warehouse: Warehouse, corrections: DataFrame, spec: TableSpec
) -> DataFrame:
    corrected_df = settle_as_table(
        _apply_corrections(_get_pending_rows(warehouse, spec), spec, corrections)
    )
    classified_df = settle_as_table(_revalidate_rows(warehouse, spec, corrected_df))
    if spec is TRIPS:
        upsert_trips(warehouse, classified_df.filter("reason IS NULL"))
    else:
        warehouse.add_columns(spec.silver_table, [classified_df.schema[QUARANTINE_ID]])
        append_child_rows(warehouse, spec, classified_df.filter("reason IS NULL"))
    rejected_df = classified_df.filter(col("reason") != SUPERSEDED)
    quarantine_columns = (
        spec.link,
        "reason",
        "failed_column",
        "entry.delivered",
        QUARANTINE_ID,
    )
    warehouse.replace(spec.quarantine_table, rejected_df.select(*quarantine_columns))
    return classified_df.selectExpr(
        f"'{spec.raw_table}' AS table_name",
        spec.link,
        "entry.reason AS old_reason",
        f"nvl(reason, '{ADMITTED}') AS outcome",
        f"CAST(if(reason IS NULL, {_AMOUNT_COLUMNS[spec]}, NULL) AS decimal(12,2)) AS amount",
    )


def replay_quarantine(warehouse: Warehouse, corrections: DataFrame) -> DataFrame:
    """Move quarantined rows that are now valid into stored Silver and report each row's outcome.

    A correction replaces one value in all rows whose original trip id and text match it; the
    highest correction id takes precedence. Trips are replayed first so that child rows can
    reference them. Existing Silver rows take precedence on key conflicts, and a quarantined trip
    is dropped as superseded if the feed has already supplied a valid version.
    """
    replay = partial(_replay_table, warehouse, corrections)
    return union_all(
        [replay(TRIPS), *run_concurrently(warehouse.spark, replay, CHILD_SPECS)]
    )
