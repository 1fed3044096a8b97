"""Queries that build and update the Silver and Gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wayledger.jobs import extract, feeds, gold, layers, refresh, replay
from wayledger.model import (
    CHILD_SPECS,
    DEFAULT_YEAR,
    TABLE_SPECS,
    LEGS,
    PAYMENTS,
    TICKETS,
    TRIPS,
)
from wayledger.operators.joins import union_all
from wayledger.plans.acceptance import Limits
from wayledger.plans.gold import GOLD_TABLE, GOLD_VIEW
from wayledger.plans.versions import HISTORY_TABLE, RECORD_ID
from wayledger.queries.wiring import resolve_warehouse, build_silver_warehouse
from wayledger.session import settle
from wayledger.sources.dataset import ARCHIVES, CORRECTIONS, Dataset
from wayledger.sources.warehouse import Warehouse
from wayledger.specs import TableSpec

PAYMENT_TRAIL_SQL = """
    SELECT 'raw_pagamento' AS object_name, count(*) AS row_count, count(*) AS payments,
           CAST(NULL AS decimal(22,2)) AS total_paid
    FROM raw_pagamento
    UNION ALL
    SELECT 'silver_pagamento', count(*), count(*), CAST(sum(valor) AS decimal(22,2))
    FROM silver_pagamento
    UNION ALL
    SELECT 'gold_orgao_gastos', count(*), nvl(sum(qtd_pagamentos), 0),
           CAST(sum(total_pago) AS decimal(22,2))
    FROM gold_orgao_gastos
    UNION ALL
    SELECT 'vw_gold_orgao_gastos', count(*), nvl(sum(qtd_pagamentos), 0),
           CAST(sum(total_pago) AS decimal(22,2))
    FROM vw_gold_orgao_gastos
"""


def create_layers(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Create the eight empty Raw and Silver tables, and list their columns from the catalog.

    Fails if a raw table in ``data_dir`` does not match its declared schema.
    """
    Dataset(spark, data_dir).check_layouts(spec.raw_table for spec in TABLE_SPECS)
    warehouse = resolve_warehouse(spark, database)
    layers.create_layers(warehouse)
    return layers.describe_layers(warehouse)


def _build_silver_table(
    spark: SparkSession, data_dir: str, spec: TableSpec
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    refresh.refresh_table(warehouse, spec, Dataset(spark, data_dir))
    return warehouse.table(spec.silver_table)


def silver_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid trips with typed columns, net cost and duration; quarantine the rest."""
    return _build_silver_table(spark, data_dir, TRIPS)


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid payments of valid trips with surrogate keys; quarantine the rest."""
    return _build_silver_table(spark, data_dir, PAYMENTS)


def silver_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid tickets of valid trips with surrogate keys; quarantine the rest."""
    return _build_silver_table(spark, data_dir, TICKETS)


def silver_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid legs of valid trips with surrogate keys; quarantine the rest."""
    return _build_silver_table(spark, data_dir, LEGS)


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all Silver tables and reconcile their row counts with Raw."""
    return refresh.reconcile(
        build_silver_warehouse(spark, data_dir, *CHILD_SPECS), Dataset(spark, data_dir)
    )


def silver_refresh_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver only if no row violates a constraint. Return the report either way."""
    try:
        return refresh.refresh_silver_strict(
            Warehouse.scratch(spark), Dataset(spark, data_dir)
        )
    except refresh.RefreshRejectedError as error:
        return error.report


def quality_gate(
    spark: SparkSession, data_dir: str, thresholds: Limits = Limits()
) -> DataFrame:
    """Rebuild Silver only if it meets ``thresholds``. Return the check results either way."""
    warehouse = Warehouse.scratch(spark)
    try:
        return refresh.refresh_silver_gated(
            warehouse, Dataset(spark, data_dir), thresholds
        )
    except refresh.RefreshRejectedError as error:
        return error.report


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows excluded from Silver and return them with their rejection reasons."""
    warehouse = Warehouse.scratch(spark)
    refresh.refresh_quarantine(warehouse, Dataset(spark, data_dir))
    return refresh.get_quarantined_rows(warehouse)


def _build_gold_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = build_silver_warehouse(spark, data_dir, PAYMENTS)
    gold.build_gold(warehouse)
    return warehouse


def gold_agency_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold table and view of payments per parent agency, and return the table."""
    return _build_gold_warehouse(spark, data_dir).table(GOLD_TABLE)


def archives_to_gold(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Run the full pipeline on the source archives and return the Gold table."""
    warehouse = Warehouse.scratch(spark)
    layers.run_all_stages(
        warehouse, Dataset(spark, data_dir).table(ARCHIVES), year, min_sound=0
    )
    return warehouse.table(GOLD_TABLE)


def guarded_archive_reload(
    spark: SparkSession, data_dir: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Reload a warehouse four times, reporting row counts to show what a rejected load preserves.

    The runs load all archives with no failures allowed, all archives with no failure limit, only
    the failed archives, and all archives with the wrong year.
    """
    warehouse = Warehouse.scratch(spark)
    archives = Dataset(spark, data_dir).table(ARCHIVES)
    reports = []

    def reload_archives(
        batch: DataFrame, year: int, max_failed: int | None = None
    ) -> DataFrame:
        try:
            layers.run_all_stages(
                warehouse, batch, year, recreate=False, max_failed=max_failed
            )
            outcome = extract.count_extract_results(
                warehouse.table(extract.EXTRACT_REPORT)
            )
            published, failures = True, extract.get_failed_files(warehouse)
        except extract.DeliveryRejectedError as error:
            outcome, published, failures = error.outcome, False, error.report
        counts = layers.stored_rows(warehouse).selectExpr(
            f"{len(reports) + 1} AS run_no",
            "table_name",
            f"{outcome.sound}L AS archives_sound",
            f"{outcome.failed}L AS archives_failed",
            f"{published} AS published",
            "stored_rows",
        )
        reports.append(settle(counts))
        return failures

    reload_archives(archives, year, max_failed=0)
    failed_files = reload_archives(archives, year)
    reload_archives(archives.join(failed_files, "archive_id", "left_semi"), year)
    reload_archives(archives, year - 1)
    return union_all(reports)


def layer_sql(
    spark: SparkSession, data_dir: str, query: str = PAYMENT_TRAIL_SQL
) -> DataFrame:
    """Run a SQL query over payments and trips in all layers; by default, trace payments to Gold."""
    warehouse = _build_gold_warehouse(spark, data_dir)
    for spec in (TRIPS, PAYMENTS):
        warehouse.attach(spec.raw_table, Dataset(spark, data_dir).path(spec.raw_table))
    return warehouse.sql(query)


def gold_snapshot_and_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the payment feed to Silver, then union the Gold snapshot with the live view."""
    warehouse = _build_gold_warehouse(spark, data_dir)
    feeds.append_payment_feed(
        warehouse, Dataset(spark, data_dir).table(PAYMENTS.feed_table)
    )
    snapshot = warehouse.table(GOLD_TABLE).selectExpr("'table' AS source", "*")
    return snapshot.union(
        warehouse.table(GOLD_VIEW).selectExpr("'view' AS source", "*")
    )


def upsert_trips(
    spark: SparkSession, data_dir: str, second_batch_from: str = "2025-08-01"
) -> DataFrame:
    """Upsert the trip feed into the Silver trips table in two batches, and return the table."""
    warehouse = build_silver_warehouse(spark, data_dir)
    feed = Dataset(spark, data_dir).table(TRIPS.feed_table)
    is_first_batch = col("received_at") < lit(second_batch_from).cast("timestamp_ntz")
    for batch_filter in (is_first_batch, ~is_first_batch):
        feeds.merge_trip_feed(warehouse, feed.filter(batch_filter))
    return warehouse.table(TRIPS.silver_table).select(
        *TRIPS.silver_schema.names, RECORD_ID
    )


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 trip history, with a validity period for each version."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    feeds.rebuild_trip_history(warehouse, dataset, dataset.table(TRIPS.feed_table))
    return warehouse.table(HISTORY_TABLE)


def gold_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and Gold, apply both feeds, and return the incrementally updated Gold table."""
    dataset = Dataset(spark, data_dir)
    warehouse = _build_gold_warehouse(spark, data_dir)
    gold.update_gold(
        warehouse, dataset.table(TRIPS.feed_table), dataset.table(PAYMENTS.feed_table)
    )
    return warehouse.table(GOLD_TABLE)


def verify_silver_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver, apply both feeds, and validate all key constraints on the stored tables."""
    dataset = Dataset(spark, data_dir)
    warehouse = build_silver_warehouse(spark, data_dir, *CHILD_SPECS)
    feeds.merge_trip_feed(warehouse, dataset.table(TRIPS.feed_table))
    feeds.append_payment_feed(warehouse, dataset.table(PAYMENTS.feed_table))
    return refresh.verify_keys(warehouse)


class _DatasetWithFeedPayments(Dataset):
    """A dataset whose raw payments table also includes the deduplicated payment feed."""

    def table(self, name: str) -> DataFrame:
        df = super().table(name)
        if name != PAYMENTS.raw_table:
            return df
        feed_payments = super().table(PAYMENTS.feed_table).dropDuplicates([RECORD_ID])
        return df.union(feed_payments.select(*df.columns))


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the trip feed, replay quarantined rows with corrections, and return each outcome."""
    dataset = _DatasetWithFeedPayments(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh.refresh_silver(warehouse, dataset)
    feeds.merge_trip_feed(warehouse, dataset.table(TRIPS.feed_table))
    return replay.replay_quarantine(warehouse, dataset.table(CORRECTIONS))
