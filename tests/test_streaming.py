"""Streaming results match batch results across micro-batches, failures and restarts."""

import random
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from tests import messy
from tests.support import (
    append_rows,
    assert_same_rows,
    csv_bytes,
    make_monthly_file,
    make_payment,
    make_feed_record,
    run_reference_sql,
    inject_failure,
    trip,
    write_dataset,
)
from wayledger.model import TRIPS
from wayledger.plans.gold import GOLD_TABLE
from wayledger.plans.silver import LazySilver
from wayledger.session import settle
from wayledger.sources.dataset import Dataset
from wayledger.streaming import files, payments, trips

# Stream name -> (job, inputs, output table, write that is made to fail in the second micro-batch).
STREAMS = {
    "stream_silver_payments": (
        payments.append_silver_payments,
        ["feed_pagamento", "trips"],
        payments.STREAMED_PAYMENTS,
        ("overwrite_partitions", payments.STREAM_QUARANTINE),
    ),
    "stream_gold_agency_spend": (
        payments.maintain_gold,
        ["raw_pagamento", "trips"],
        GOLD_TABLE,
        ("replace", GOLD_TABLE),
    ),
    "stream_daily_payments": (
        payments.maintain_daily_totals,
        ["feed_pagamento"],
        payments.DAILY_PAYMENTS,
        ("overwrite_partitions", payments.DAILY_PAYMENTS),
    ),
    "stream_trip_upsert": (
        trips.maintain_current_trips,
        ["feed_viagem"],
        trips.CURRENT_TRIPS,
        ("add_changes", trips.CURRENT_TRIPS),
    ),
    "stream_payments_after_change": (
        trips.watch_payments_after_change,
        ["feed_viagem", "feed_pagamento"],
        trips.PAYMENTS_AFTER_CHANGE,
        ("append", trips.FEED_EVENTS),
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_after_restart(
    spark, warehouse, tmp_path, monkeypatch, name
):
    job, inputs, output_table, failing_write = STREAMS[name]
    tables = messy.generate_tables()
    streamed = [table for table in inputs if table != "trips"]
    for table in streamed:
        random.Random(3).shuffle(tables[table])
    first_batch = {table: tables[table][::2] for table in streamed}
    data = Dataset(spark, write_dataset(tmp_path, **{**tables, **first_batch}))
    input_dfs = [
        data.stream(t) if t in streamed else settle(LazySilver(data).trips)
        for t in inputs
    ]
    start_query = partial(job, warehouse, *input_dfs)

    start_query().awaitTermination()
    for table in streamed:
        append_rows(tmp_path, table, tables[table][1::2])
    inject_failure(monkeypatch, *failing_write)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        start_query().awaitTermination()
    for _ in range(2):
        start_query().awaitTermination()

    expected = run_reference_sql(tmp_path, name)
    assert_same_rows(warehouse.table(output_table).select(*expected[0]), expected)


def test_replaying_file_batch_is_idempotent(warehouse, dataset, monkeypatch):
    content = csv_bytes(TRIPS, [trip("1"), trip("1")])
    data = dataset(
        monthly_files=[
            make_monthly_file(1, content),
            make_monthly_file(2, content, "notes.txt"),
        ]
    )
    append_rows(
        data.folder,
        "monthly_files",
        [make_monthly_file(3, content), make_monthly_file(4, b"")],
    )
    start_query = partial(
        files.append_files, warehouse, data.stream("monthly_files", files_per_batch=1)
    )
    inject_failure(monkeypatch, "overwrite_partitions", files.FILE_LEDGER)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        start_query().awaitTermination()
    start_query().awaitTermination()
    expected = [
        (1, "raw_viagem", "loaded", 2),
        (2, None, "ignored", 0),
        (3, "raw_viagem", "loaded", 2),
        (4, "raw_viagem", "malformed", 0),
    ]
    assert_same_rows(files.summarize_streamed_files(warehouse), expected)


def list_parquet_files(location):
    return set(Path(urlparse(location).path).rglob("*.parquet"))


def test_gold_file_count_does_not_grow_across_batches(spark, warehouse, dataset):
    data, file_counts = dataset(), []
    agencies = spark.sql("SELECT '1' AS id_viagem, 'A' AS nome_orgao_superior")
    for num_batches in (2, 8):
        for _ in range(num_batches):
            append_rows(data.folder, "raw_pagamento", [make_payment("1")])
        stream = data.stream("raw_pagamento", files_per_batch=1)
        payments.maintain_gold(warehouse, stream, agencies).awaitTermination()
        file_counts.append(len(list_parquet_files(warehouse.folder)))
    assert file_counts[0] == file_counts[1]
    assert_same_rows(warehouse.table(GOLD_TABLE), [("A", 1, 10, 10, 1)])


def test_event_files_outside_join_window_are_pruned(warehouse, dataset):
    data = dataset()

    def ingest_weeks(weeks):
        for week in weeks:
            append_rows(
                data.folder,
                "feed_viagem",
                [make_feed_record(week, 200 * week, trip("1"))],
            )
            append_rows(
                data.folder,
                "feed_pagamento",
                [make_feed_record(week, 200 * week + 1, make_payment("1"))],
            )
        feeds = (
            data.stream(name, files_per_batch=1)
            for name in ("feed_viagem", "feed_pagamento")
        )
        trips.watch_payments_after_change(warehouse, *feeds).awaitTermination()

    ingest_weeks([50])
    # Deliberately corrupt these files so that any micro-batch that reads them fails.
    for file in list_parquet_files(f"{warehouse.folder}/{trips.FEED_EVENTS}"):
        file.write_bytes(b"unreadable")
    append_rows(
        data.folder,
        "feed_pagamento",
        [make_feed_record(-n, n, make_payment("2")) for n in (1, 99_999)],
    )
    ingest_weeks(range(60, 69))
    matched_df = warehouse.table(trips.PAYMENTS_AFTER_CHANGE).select("trip_record_id")
    assert_same_rows(matched_df, zip([50, *range(60, 69)]))


def test_file_batches_do_not_leak_temp_directories(spark, warehouse, dataset):
    data, dir_listings = dataset(), []
    for file_ids in (range(2), range(2, 10)):
        for file_id in file_ids:
            append_rows(
                data.folder, "monthly_files", [make_monthly_file(file_id, b"header\n1")]
            )
        stream = data.stream("monthly_files", files_per_batch=1)
        files.append_files(warehouse, stream).awaitTermination()
        root_dirs = (
            spark.conf.get("spark.checkpoint.dir"),
            urlparse(warehouse.folder).path,
        )
        dir_listings.append([set(Path(root_dir).iterdir()) for root_dir in root_dirs])
    assert dir_listings[0] == dir_listings[1]
    assert warehouse.table("raw_viagem").count() == 10
