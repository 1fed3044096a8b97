"""Transform stage: build typed, validated Silver tables and their quarantine tables from Raw.

All tables are staged first and published together at the end, so a failed or rejected refresh
leaves stored Silver unchanged. ``raw`` defaults to the warehouse's own Raw layer.
"""

import logging
import operator
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnull, lit, when

from wayledger.model import CHILD_SPECS, TABLE_SPECS, TRIP_ID, TRIPS
from wayledger.operators import constraints
from wayledger.operators.cleaning import (
    VALIDATION_COLUMNS,
    classify,
    find_hot_foreign_keys,
    find_orphan_keys,
    find_orphan_keys_by_table,
    materialize_duplicate_keys,
    with_row_id,
)
from wayledger.operators.joins import union_all
from wayledger.plans.acceptance import (
    STRICT_COUNT_EXPRS,
    Limits,
    run_quality_checks,
    run_strict_validation,
)
from wayledger.plans.silver import LazySilver
from wayledger.session import settle, settle_as_table, run_concurrently
from wayledger.sources.dataset import TableProvider
from wayledger.sources.warehouse import StagedTable, Warehouse
from wayledger.specs import TableSpec

log = logging.getLogger(__name__)


class CheckFailed(Exception):
    """A data quality check failed. The message names the failure; ``report`` has the metrics."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


class RefreshRejectedError(CheckFailed):
    """Silver was not published because the checks listed in ``failures`` failed."""

    def __init__(self, failures: Sequence[str], report: DataFrame):
        super().__init__(
            "Silver was not published: " + "; ".join(sorted(failures)), report
        )


def _build_classifier(raw: TableProvider, spec: TableSpec) -> Callable[..., DataFrame]:
    """Return a function that classifies the table's rows given its ``orphans``.

    Hot keys and duplicate keys do not depend on the parent table, so they are computed eagerly.
    """
    raw_df = raw.table(spec.raw_table)
    hot_keys = () if spec is TRIPS else find_hot_foreign_keys(raw_df, spec)
    duplicate_keys = materialize_duplicate_keys(raw_df, spec) if spec.unique else None
    return partial(classify, raw_df, spec, hot=hot_keys, shared=duplicate_keys)


def _classify_raw_rows(
    raw: TableProvider, spec: TableSpec, parents_df: DataFrame | None
) -> DataFrame:
    orphan_keys = (
        None
        if parents_df is None
        else find_orphan_keys(raw.table(spec.raw_table), spec, parents_df)
    )
    return _build_classifier(raw, spec)(orphans=orphan_keys)


def _stage_table(
    warehouse: Warehouse, spec: TableSpec, classified_df: DataFrame
) -> dict[str, StagedTable]:
    """Stage valid and quarantined rows in a single pass."""
    if spec.row_id:
        classified_df = with_row_id(classified_df, spec.row_id)
    target_table = when(isnull("reason"), spec.silver_table).otherwise(
        spec.quarantine_table
    )
    columns_by_table = {
        spec.silver_table: spec.silver_schema.names,
        spec.quarantine_table: [spec.link, *VALIDATION_COLUMNS],
    }
    return warehouse.draft(
        classified_df.withColumn("target", target_table), "target", columns_by_table
    )


def _stage_silver(
    warehouse: Warehouse,
    raw: TableProvider,
    children: Sequence[TableSpec] = CHILD_SPECS,
) -> dict[str, StagedTable]:
    """Stage trips while counting child keys, then stage child tables validated against them."""
    initial_tasks = [
        lambda: _stage_table(warehouse, TRIPS, _classify_raw_rows(raw, TRIPS, None))
    ]
    initial_tasks += [partial(_build_classifier, raw, spec) for spec in children]
    staged_tables, *classifiers = run_concurrently(
        warehouse.spark, operator.call, initial_tasks
    )
    trips_df = warehouse.preview(staged_tables[TRIPS.silver_table])
    child_dfs = {spec: raw.table(spec.raw_table) for spec in children}
    orphan_keys = find_orphan_keys_by_table(child_dfs, trips_df, TRIP_ID)

    def stage_child_table(spec: TableSpec) -> dict[str, StagedTable]:
        classified_df = classifiers[children.index(spec)](orphans=orphan_keys[spec])
        return _stage_table(warehouse, spec, classified_df)

    for staged_child in run_concurrently(warehouse.spark, stage_child_table, children):
        staged_tables.update(staged_child)
    return staged_tables


def refresh_silver(
    warehouse: Warehouse,
    raw: TableProvider | None = None,
    children: Sequence[TableSpec] = CHILD_SPECS,
) -> None:
    """Rebuild the Silver trips and ``children``, quarantining orphan and invalid rows."""
    warehouse.publish(_stage_silver(warehouse, raw or warehouse, children).values())


def refresh_table(
    warehouse: Warehouse, spec: TableSpec, raw: TableProvider | None = None
) -> None:
    """Rebuild one Silver table and its quarantine table, deriving valid parent keys from Raw."""
    raw = raw or warehouse
    parents_df = None if spec is TRIPS else LazySilver(raw).trip_ids
    warehouse.publish(
        _stage_table(
            warehouse, spec, _classify_raw_rows(raw, spec, parents_df)
        ).values()
    )


def refresh_quarantine(warehouse: Warehouse, raw: TableProvider | None = None) -> None:
    """Rebuild only the quarantine tables, to return rows to the source without changing Silver."""
    raw = raw or warehouse
    trip_ids_df = settle_as_table(LazySilver(raw).trip_ids)

    def write_quarantine_table(spec: TableSpec) -> None:
        classified_df = _classify_raw_rows(
            raw, spec, None if spec is TRIPS else trip_ids_df
        )
        rejected_df = classified_df.filter("reason IS NOT NULL").select(
            spec.link, *VALIDATION_COLUMNS
        )
        warehouse.replace(spec.quarantine_table, rejected_df)

    run_concurrently(warehouse.spark, write_quarantine_table, TABLE_SPECS)


def get_quarantined_rows(warehouse: Warehouse) -> DataFrame:
    """Return the Raw table name, trip id and rejection reason of every quarantined row."""
    return union_all(
        warehouse.table(spec.quarantine_table).selectExpr(
            f"'{spec.raw_table}' AS table_name", spec.link, "reason"
        )
        for spec in TABLE_SPECS
    )


def refresh_silver_strict(
    warehouse: Warehouse, raw: TableProvider | None = None
) -> DataFrame:
    """Refresh Silver, or raise RefreshRejectedError if any row other than an orphan is rejected.

    No rows are written until all four tables are validated. Returns the counts per table.
    """
    raw = raw or warehouse
    for spec in TABLE_SPECS:
        if not warehouse.has(spec.silver_table):
            warehouse.ensure(spec.silver_table, spec.silver_schema)
    validation_df = settle(
        run_strict_validation({spec: raw.table(spec.raw_table) for spec in TABLE_SPECS})
    )
    violations = [
        f"{row.table_name}.{row.failed_column} is {row.reason} in {row.row_count} rows"
        for row in validation_df.filter(col("reason") != constraints.ORPHAN).collect()
    ]
    if not violations:
        refresh_silver(warehouse, raw)
    silver_counts_df = union_all(
        warehouse.table(spec.silver_table).selectExpr(
            f"'{spec.silver_table}' AS table_name", "count(*) AS stored_rows"
        )
        for spec in TABLE_SPECS
    )
    report_df = (
        validation_df.unionByName(silver_counts_df, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            *map(expr, STRICT_COUNT_EXPRS),
            lit(not violations).alias("published"),
            F.sum("stored_rows").alias("stored_rows"),
        )
    )
    if violations:
        raise RefreshRejectedError(violations, report_df)
    return report_df


def refresh_silver_gated(
    warehouse: Warehouse,
    raw: TableProvider | None = None,
    thresholds: Limits = Limits(),
) -> DataFrame:
    """Refresh Silver, or raise RefreshRejectedError if the staged tables exceed ``thresholds``.

    Returns one row per quality check.
    """
    raw = raw or warehouse
    staged_tables = _stage_silver(warehouse, raw)
    raw_dfs = {spec: raw.table(spec.raw_table) for spec in TABLE_SPECS}
    staged_dfs = {
        spec: warehouse.preview(staged_tables[spec.silver_table])
        for spec in TABLE_SPECS
    }
    checks_df = settle(run_quality_checks(raw_dfs, staged_dfs, thresholds))
    failures = [
        f"{check.check_name} of {check.subject} is {check.observed:.4f}, above {check.max_rate}"
        for check in checks_df.filter("NOT passed").collect()
    ]
    if failures:
        raise RefreshRejectedError(failures, checks_df)
    warehouse.publish(staged_tables.values())
    return checks_df


def reconcile(warehouse: Warehouse, raw: TableProvider | None = None) -> DataFrame:
    """Reconcile each table's Raw row count with its Silver, orphan and rejected row counts."""
    raw = raw or warehouse
    tagged_df = union_all(
        df.selectExpr(f"'{spec.silver_table}' AS table_name", f"{kind} AS kind")
        for spec in TABLE_SPECS
        for df, kind in [
            (raw.table(spec.raw_table), "'raw'"),
            (warehouse.table(spec.silver_table), "'silver'"),
            (
                warehouse.table(spec.quarantine_table),
                "if(reason = 'orphan', reason, 'rejected')",
            ),
        ]
    )
    placeholder_rows_sql = ", ".join(
        f"('{spec.silver_table}', 'listed')" for spec in TABLE_SPECS
    )
    kinds = ("raw", "silver", "orphan", "rejected")
    return (
        tagged_df.union(warehouse.spark.sql(f"VALUES {placeholder_rows_sql}"))
        .groupBy("table_name")
        .agg(*(count_if(col("kind") == kind).alias(f"{kind}_rows") for kind in kinds))
        .withColumn("has_discards", expr("raw_rows != silver_rows"))
    )


def log_dropped_rows(reconciliation_df: DataFrame) -> None:
    """Log a warning for each table in which :func:`reconcile` found dropped rows."""
    for row in reconciliation_df.filter("has_discards").collect():
        log.warning(
            "%(table_name)s keeps %(silver_rows)d of %(raw_rows)d rows: "
            "%(orphan_rows)d orphans, %(rejected_rows)d rejected",
            row.asDict(),
        )


def verify_keys(warehouse: Warehouse) -> DataFrame:
    """Check the primary key, unique and foreign key constraints of the stored Silver tables.

    Parquet does not enforce constraints, so use this after merges, appends or manual changes.
    """
    trip_ids_df = warehouse.table(TRIPS.silver_table).select(TRIP_ID)
    checks = []
    for spec in TABLE_SPECS:
        silver_df = warehouse.table(spec.silver_table)
        primary_key = spec.row_id or spec.link
        checks.append(
            (
                spec,
                "primary_key",
                [primary_key],
                constraints.find_primary_key_violations(silver_df, primary_key),
            )
        )
        if spec in CHILD_SPECS:
            orphans_df = constraints.find_foreign_key_violations(
                silver_df, trip_ids_df, spec.link
            )
            checks.append((spec, "foreign_key", [spec.link], orphans_df))
        if spec.unique not in ((), (primary_key,)):
            duplicates_df = constraints.find_duplicate_keys(silver_df, spec.unique)
            checks.append((spec, "unique", spec.unique, duplicates_df))
    return union_all(
        violations_df.selectExpr(
            f"'{spec.silver_table}' AS table_name",
            f"'{constraint_name}' AS constraint_name",
            f"'{', '.join(key_columns)}' AS key_columns",
            "nvl(sum(row_count), 0) AS violating_rows",
            "count(*) = 0 AS passed",
        )
        for spec, constraint_name, key_columns, violations_df in checks
    )
