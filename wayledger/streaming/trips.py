"""Streaming queries for the current state of each trip and the payments issued after a change."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from wayledger.model import PAYMENTS, TRIP_ID, TRIPS
from wayledger.operators.cleaning import select_valid_rows
from wayledger.operators.joins import salted_lookup_join
from wayledger.plans.versions import RECORD_ID, TRACKED_COLUMNS, VERSION_COLUMNS
from wayledger.sources.warehouse import Warehouse
from wayledger.streaming.batches import BATCH_ID, BatchTable, landed, start

CURRENT_TRIPS = "silver_viagem_current"
FEED_EVENTS = "feed_events"
PAYMENTS_AFTER_CHANGE = "payments_after_change"


def maintain_current_trips(
    warehouse: Warehouse, feed: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest valid version (by issue time) and the version count of each trip.

    Both use partial aggregation, so trips with many versions do not cause skew.
    Each micro-batch appends only the changed trips; compact the table periodically.
    """
    value_columns = [*TRACKED_COLUMNS, "duracao_dias"]
    latest_version = max_by(
        struct(RECORD_ID, "issued_at", *value_columns), struct(*VERSION_COLUMNS)
    )
    current_trips = (
        select_valid_rows(feed, TRIPS, VERSION_COLUMNS)
        .select(TRIP_ID, *VERSION_COLUMNS, *value_columns)
        .dropDuplicates([RECORD_ID])
        .groupBy(TRIP_ID)
        .agg(latest_version.alias("latest"), count("*").alias("versions"))
        .select(TRIP_ID, "latest.*", "versions")
    )
    warehouse.ensure(CURRENT_TRIPS, current_trips.schema)

    def write_batch(changed_trips: DataFrame, batch_id: int) -> None:
        warehouse.add_changes(CURRENT_TRIPS, changed_trips, TRIP_ID, ["versions"])

    return start(warehouse, CURRENT_TRIPS, current_trips, write_batch, every, "update")


def _join_versions_to_payments(
    versions: DataFrame, payments: DataFrame, window: int
) -> DataFrame:
    """Join each trip version to the trip's payments issued up to ``window`` microseconds later.

    Both inputs may contain mixed events and are filtered on ``is_version``. The range join is
    binned by time, so a version is compared only with payments in the same bin or the next one.
    """
    time_bin_expr = f"floor(issued / {window + 1}BD)"
    versions = versions.filter("is_version").selectExpr(
        TRIP_ID,
        f"explode(array({time_bin_expr}, {time_bin_expr} + 1)) AS slot",
        "struct(*) AS version",
    )
    payments = payments.filter("NOT is_version").selectExpr(
        TRIP_ID, f"{time_bin_expr} AS slot", "struct(*) AS payment"
    )
    return (
        salted_lookup_join(payments, versions, [TRIP_ID, "slot"])
        .filter(f"payment.issued - version.issued BETWEEN 0 AND {window}")
        .selectExpr(
            f"version.{RECORD_ID} AS trip_record_id",
            f"payment.{RECORD_ID} AS payment_record_id",
            TRIP_ID,
            "version.situacao",
            "payment.tipo_pagamento",
            "payment.valor",
        )
    )


def watch_payments_after_change(
    warehouse: Warehouse,
    trip_feed: DataFrame,
    payment_feed: DataFrame,
    within: timedelta = timedelta(hours=168),
    every: str | None = None,
) -> StreamingQuery:
    """Match trip versions to payments issued up to ``within`` later and append each pair once.

    Either side may arrive arbitrarily late, so a stream-stream join could never evict state and
    would keep all rows for a hot trip ID in one partition. Events are stored in a table instead,
    partitioned into periods of ``within`` or one day, whichever is longer. A pair is emitted by the
    micro-batch in which its second event arrives, and each micro-batch reads only the partitions
    for its own events and the adjacent periods.
    """
    window = within // timedelta(microseconds=1)
    issued_micros_expr = (
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', issued_at) AS issued"
    )
    versions = select_valid_rows(trip_feed, TRIPS, VERSION_COLUMNS).selectExpr(
        "true AS is_version", RECORD_ID, issued_micros_expr, TRIP_ID, "situacao"
    )
    payments = select_valid_rows(payment_feed, PAYMENTS, VERSION_COLUMNS).selectExpr(
        "false AS is_version",
        RECORD_ID,
        issued_micros_expr,
        TRIP_ID,
        "tipo_pagamento",
        "valor",
    )
    events = versions.unionByName(payments, allowMissingColumns=True)
    period_micros = max(window + 1, timedelta(days=1) // timedelta(microseconds=1))
    events = events.dropDuplicates(["is_version", RECORD_ID])
    events = events.withColumn(
        "period", expr(f"bigint(floor(issued / {period_micros}BD))")
    )
    warehouse.ensure(
        FEED_EVENTS, events.selectExpr("*", f"0L AS {BATCH_ID}").schema, "period"
    )
    empty_events = warehouse.table(FEED_EVENTS).limit(0)
    pairs_table = BatchTable(
        warehouse,
        PAYMENTS_AFTER_CHANGE,
        _join_versions_to_payments(empty_events, empty_events, window).schema,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        new_events = landed(
            warehouse, FEED_EVENTS, batch.selectExpr("*", f"{batch_id}L AS {BATCH_ID}")
        )
        periods = (
            new_events.selectExpr("explode(sequence(period - 1, period + 1))")
            .distinct()
            .collect()
        )
        stored_events = warehouse.table(FEED_EVENTS).filter(
            col("period").isin([row[0] for row in periods])
        )
        prior_events = stored_events.filter(col(BATCH_ID) < batch_id)
        new_pairs = _join_versions_to_payments(
            prior_events.unionByName(new_events), new_events, window
        ).union(_join_versions_to_payments(new_events, prior_events, window))
        pairs_table.write(new_pairs, batch_id)
        replayed_events = stored_events.filter(col(BATCH_ID) == batch_id)
        events_to_append = new_events.join(
            replayed_events, ["is_version", RECORD_ID], "left_anti"
        )
        warehouse.append(FEED_EVENTS, events_to_append.hint("rebalance", "period"))

    return start(warehouse, PAYMENTS_AFTER_CHANGE, events, write_batch, every)
