"""Streaming jobs that load payments into Silver, Gold and daily totals.

There are no watermarks, so records are counted and duplicates detected no matter how late they
arrive. The state therefore retains one id per record, distributed evenly across the state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull
from pyspark.sql.streaming import StreamingQuery

from wayledger.functions.labels import fold, month_label
from wayledger.functions.measures import cast_to_total_type
from wayledger.functions.parsing import locale_decimal
from wayledger.jobs.feeds import classify_payment_records, upsert_into
from wayledger.model import AGENCY, PAYMENTS, TRIP_ID
from wayledger.operators import constraints
from wayledger.operators.cleaning import VALIDATION_COLUMNS, classify, select_valid_rows
from wayledger.plans import gold
from wayledger.plans.versions import RECORD_ID, VERSION_COLUMNS
from wayledger.sources.warehouse import Warehouse
from wayledger.specs import FieldType
from wayledger.streaming.batches import (
    BATCH_ID,
    BatchTable,
    landed,
    start,
    write_batch_to_tables,
)

STREAMED_PAYMENTS = "silver_pagamento_stream"
STREAM_QUARANTINE = "quarantine_pagamento_stream"
RUNNING_TOTALS = "gold_running_tallies"
DAILY_PAYMENTS = "gold_daily_payments"


def append_silver_payments(
    warehouse: Warehouse, feed: DataFrame, trips: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the feed, append valid payments for ``trips`` to Silver and quarantine the rest."""
    silver_cols = [
        RECORD_ID,
        "issued_at",
        *(field.name for field in PAYMENTS.kept_fields),
    ]
    quarantine_cols = [RECORD_ID, "issued_at", TRIP_ID, *VALIDATION_COLUMNS]
    template_df = classify(feed, PAYMENTS, keep=VERSION_COLUMNS)
    silver = BatchTable(
        warehouse, STREAMED_PAYMENTS, template_df.select(*silver_cols).schema
    )
    quarantine = BatchTable(
        warehouse, STREAM_QUARANTINE, template_df.select(*quarantine_cols).schema
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_payment_records(
            landed(warehouse, STREAMED_PAYMENTS, batch), trips
        )
        is_valid = isnull("reason")
        write_batch_to_tables(
            {
                silver: classified.filter(is_valid),
                quarantine: classified.filter(~is_valid),
            },
            batch_id,
        )

    return start(
        warehouse,
        STREAMED_PAYMENTS,
        feed.dropDuplicates([RECORD_ID]),
        write_batch,
        every,
    )


def maintain_gold(
    warehouse: Warehouse,
    payments: DataFrame,
    trips: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally maintain the Gold table as the aggregate of all raw payments streamed so far.

    The state store holds a running payment count per trip. A trip is newly paid if that equals its
    count in the batch, which keeps the distinct count exact. Each batch is aggregated by agency and
    merged into a small running totals table, so it reads no other output of earlier batches.
    """
    amounts = select_valid_rows(payments, PAYMENTS).select(TRIP_ID, "valor")
    running_counts = amounts.groupBy(TRIP_ID).agg(count("*").alias("so_far"))
    template_df = gold.aggregate_metrics_by_agency(
        trips, gold.aggregate_payments_by_trip(amounts)
    )
    warehouse.ensure(
        RUNNING_TOTALS, template_df.selectExpr("*", f"0L AS {BATCH_ID}").schema
    )
    warehouse.ensure(
        gold.GOLD_TABLE, gold.agency_spend_from_metrics(template_df).schema
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = landed(warehouse, RUNNING_TOTALS, batch)
        running_totals = warehouse.table(RUNNING_TOTALS)
        if running_totals.filter(col(BATCH_ID) == batch_id).isEmpty():
            trip_metrics = gold.aggregate_payments_by_trip(
                batch.filter("so_far IS NULL")
            )
            trip_metrics = trip_metrics.join(
                batch.filter("so_far IS NOT NULL"), TRIP_ID
            )
            trip_metrics = trip_metrics.withColumn(
                "paid_trips", expr("bigint(so_far = payments)")
            )
            totals = running_totals.drop(BATCH_ID).unionByName(
                gold.aggregate_metrics_by_agency(trips, trip_metrics)
            )
            totals = gold.sum_payment_metrics(totals, AGENCY).selectExpr(
                "*", f"{batch_id}L AS {BATCH_ID}"
            )
            warehouse.replace(RUNNING_TOTALS, totals)
        agency_spend = gold.agency_spend_from_metrics(warehouse.table(RUNNING_TOTALS))
        warehouse.replace(gold.GOLD_TABLE, agency_spend)

    amounts_and_counts = amounts.unionByName(running_counts, allowMissingColumns=True)
    return start(
        warehouse, RUNNING_TOTALS, amounts_and_counts, write_batch, every, "update"
    )


def maintain_daily_totals(
    warehouse: Warehouse,
    feed: DataFrame,
    late_after_hours: int = 24,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain payment totals by issue date and type; late records count toward their issue date."""
    rules = [
        constraints.require_not_null("tipo_pagamento"),
        constraints.require_parseable("valor", FieldType.AMOUNT),
        constraints.non_negative("valor"),
    ]
    is_late = expr(f"received_at > issued_at + INTERVAL {late_after_hours:d} HOURS")
    totals = (
        feed.filter(~constraints.violates_any_rule(rules))
        .select(
            RECORD_ID,
            col("issued_at").cast("date").alias("issue_day"),
            fold("trim(tipo_pagamento)").alias("payment_type"),
            locale_decimal("valor").alias("valor"),
            is_late.alias("late"),
        )
        .dropDuplicates([RECORD_ID])
        .groupBy("issue_day", "payment_type")
        .agg(
            count("*").alias("qtd_pagamentos"),
            cast_to_total_type(F.sum("valor")).alias("total_pago"),
            count_if("late").alias("late_payments"),
        )
        .withColumn("issue_month", month_label("issue_day"))
    )
    warehouse.ensure(DAILY_PAYMENTS, totals.schema, "issue_month")

    def write_batch(updated_totals: DataFrame, batch_id: int) -> None:
        updated_totals = landed(warehouse, DAILY_PAYMENTS, updated_totals)
        merge_keys = ["issue_day", "payment_type"]
        upsert_into(
            warehouse, DAILY_PAYMENTS, updated_totals, merge_keys, "issue_month"
        )

    return start(warehouse, DAILY_PAYMENTS, totals, write_batch, every, "update")
