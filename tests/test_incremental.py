"""Tests for monthly history and feed merges: incremental writes and recovery after failures."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_same_rows,
    collect_multiset,
    csv_bytes,
    make_monthly_file,
    make_payment,
    make_feed_record,
    inject_failure,
    trip,
)
from wayledger.jobs import feeds, gold, history, refresh
from wayledger.model import AGENCY, PAYMENTS, TRIPS
from wayledger.plans.gold import GOLD_TABLE, GOLD_VIEW
from wayledger.sources.dataset import Dataset


def get_table_files(warehouse, table, condition):
    files_df = warehouse.table(table).filter(condition).selectExpr("input_file_name()")
    return {Path(urlparse(row[0]).path) for row in files_df.collect()}


def test_retention_drops_old_partitions_without_rewriting_others(warehouse, dataset):
    data = dataset(
        raw_viagem=[
            trip("1", data_inicio="28/2/2025"),
            trip("2", data_inicio="1/3/2025"),
        ],
        raw_pagamento=[make_payment(" 1"), make_payment("2 "), make_payment(None)],
    )
    for _ in range(2):
        history.partition_raw_by_month(warehouse, data)
    expired_files = get_table_files(warehouse, "raw_pagamento", "ref_month = '2025-02'")
    retained_files = get_table_files(
        warehouse, "raw_pagamento", "ref_month != '2025-02'"
    )
    for _ in range(2):
        history.drop_months_before(warehouse, "2025-03")
    months = {"2 ": "2025-03", None: "unknown"}
    expected = [
        {**make_payment(trip_id), "ref_month": month}
        for trip_id, month in months.items()
    ]
    assert_same_rows(warehouse.table("raw_pagamento"), expected)
    assert get_table_files(warehouse, "raw_pagamento", "true") == retained_files
    assert expired_files and not any(path.exists() for path in expired_files)
    with pytest.raises(ValueError):
        history.drop_months_before(warehouse, "2025-3")


def test_interrupted_partitioning_preserves_existing_history(
    warehouse, dataset, monkeypatch
):
    history.partition_raw_by_month(warehouse, dataset(raw_viagem=[trip("old")]))
    inject_failure(monkeypatch, "append", "raw_viagem__unfinished")
    with pytest.raises(InterruptedError):
        history.partition_raw_by_month(warehouse, dataset(raw_viagem=[trip("new")]))
    assert collect_multiset(warehouse.table("raw_viagem"), "id_viagem") == {("old",): 1}


def test_resent_file_replaces_only_its_sender_and_month_on_retry(
    warehouse, dataset, monkeypatch
):
    def make_trips_file(file_id, trip_ids, **metadata):
        return make_monthly_file(
            file_id, csv_bytes(TRIPS, map(trip, trip_ids)), **metadata
        )

    def load_files(files):
        history.load_monthly_files(
            warehouse, dataset(monthly_files=files).table("monthly_files")
        )

    first_batch = [
        make_trips_file(1, "aa"),
        make_trips_file(2, "b", sender=2),
        make_trips_file(3, "c", month="2025-02", day=5),
        make_trips_file(4, "d", month="2025-03"),
    ]
    second_batch = [
        make_trips_file(5, "ee", day=1),
        make_monthly_file(6, b'header\n"never closed', sender=2, day=1),
        make_trips_file(7, "f", month="2025-02", day=4),
        make_trips_file(8, "", month="2025-03"),
    ]
    load_files(first_batch)
    february_files = get_table_files(warehouse, "raw_viagem", "ref_month = '2025-02'")
    inject_failure(monkeypatch, "append", history.MONTHLY_LEDGER)
    with pytest.raises(InterruptedError):
        load_files(second_batch)
    load_files(first_batch + second_batch)

    actual = collect_multiset(warehouse.table("raw_viagem"), "id_viagem", "file_id")
    assert actual == {("e", 5): 2, ("b", 2): 1, ("c", 3): 1}
    assert (
        get_table_files(warehouse, "raw_viagem", "ref_month = '2025-02'")
        == february_files
    )
    assert warehouse.table(history.MONTHLY_LEDGER).count() == 8
    malformed_df = history.malformed_monthly_files(warehouse).select("file_id", "error")
    assert_same_rows(malformed_df, [(6, "a quote never closes")])


def test_merge_writes_only_batch_rows(spark, warehouse, dataset, sample_dir):
    def count_rows_by_file():
        files = Path(urlparse(warehouse.folder).path).rglob("*.parquet")
        return {file: pq.read_metadata(file).num_rows for file in files}

    refresh.refresh_silver(warehouse, Dataset(spark, sample_dir), children=())
    trips = warehouse.table("silver_viagem").collect()
    for record_id, row in enumerate(trips[:2]):
        counts_before = count_rows_by_file()
        feed = dataset(feed_viagem=[make_feed_record(record_id, 0, trip(row[0]))])
        feeds.merge_trip_feed(warehouse, feed.table("feed_viagem"))
        assert count_rows_by_file().items() > counts_before.items()
        assert sum(count_rows_by_file().values()) == sum(counts_before.values()) + 1
    assert warehouse.sql(
        "SELECT count(*), count(record_id) FROM silver_viagem"
    ).first() == (
        len(trips),
        2,
    )


def test_merge_ignores_stale_records_after_compaction(warehouse, dataset):
    unchanged_id = "1"
    updated_id = "2"
    inserted_id = "3"
    refresh.refresh_silver(
        warehouse,
        dataset(raw_viagem=[trip(unchanged_id), trip(updated_id)]),
        children=(),
    )
    first_batch = dataset(feed_viagem=[make_feed_record(1, 10, trip(updated_id, "B"))])
    second_batch = dataset(
        feed_viagem=[
            make_feed_record(2, 5, trip(updated_id, "late")),
            make_feed_record(3, 5, trip(inserted_id, "C")),
            *[make_feed_record(4, 99, trip(updated_id, "invalid", data_fim="x"))] * 2,
        ]
    )
    feeds.merge_trip_feed(warehouse, first_batch.table("feed_viagem"))
    warehouse.compact("silver_viagem")
    assert not warehouse.has_changes("silver_viagem")
    compacted_files = set(warehouse.table("silver_viagem").inputFiles())
    for batch in (second_batch, second_batch):
        feeds.merge_trip_feed(warehouse, batch.table("feed_viagem"))

    merged_df = warehouse.table("silver_viagem").select(
        "id_viagem", AGENCY, "record_id"
    )
    assert_same_rows(
        merged_df,
        [(unchanged_id, "A", None), (updated_id, "B", 1), (inserted_id, "C", 3)],
    )
    assert set(warehouse.table("silver_viagem").inputFiles()) > compacted_files
    quarantined_df = warehouse.table("quarantine_feed_viagem").select(
        "record_id", "reason"
    )
    assert_same_rows(quarantined_df, [(4, "bad_value")])

    refresh.refresh_silver(
        warehouse, dataset(raw_viagem=[trip(unchanged_id)]), children=()
    )
    assert warehouse.table("silver_viagem").schema == TRIPS.silver_schema


def test_gold_update_matches_full_rebuild_after_repeated_failures(
    warehouse, dataset, monkeypatch
):
    data = dataset(
        raw_viagem=list(map(trip, "1234", ["Leaves", "STAYS", "Stays", "Quiet"])),
        raw_pagamento=[
            make_payment("1"),
            make_payment("2", "2"),
            make_payment("3", "4"),
            make_payment("4", ""),
        ],
        feed_viagem=[
            make_feed_record(1, 0, trip("1", "New")),
            make_feed_record(2, 0, trip("2", "stays")),
        ],
        feed_pagamento=[
            make_feed_record(1, 0, make_payment("1", "8")),
            make_feed_record(2, 0, make_payment("9", "16")),
        ],
    )
    refresh.refresh_silver(warehouse, data, [PAYMENTS])
    gold.build_gold(warehouse)

    def run_update():
        gold.update_gold(
            warehouse, data.table("feed_viagem"), data.table("feed_pagamento")
        )

    for method, table in [("append", "silver_pagamento"), ("replace", GOLD_TABLE)]:
        inject_failure(monkeypatch, method, table)
        with pytest.raises(InterruptedError):
            run_update()
    run_update()
    expected = [
        ("New", 1, 2, 9, 4.5),
        ("Stays", 2, 2, 6, 3),
        ("Quiet", 1, 1, None, None),
    ]
    assert_same_rows(warehouse.table(GOLD_TABLE), expected)
    assert_same_rows(warehouse.table(GOLD_VIEW), expected)


def test_gold_update_reuses_stored_aggregates_until_silver_is_refreshed(
    warehouse, dataset
):
    data = dataset(raw_viagem=[trip("1"), trip("2")], raw_pagamento=[make_payment("1")])
    refresh.refresh_silver(warehouse, data, [PAYMENTS])

    def update_and_get_total(record_id):
        feed = dataset(
            feed_pagamento=[make_feed_record(record_id, 0, make_payment("2"))]
        )
        gold.update_gold(
            warehouse, feed.table("feed_viagem"), feed.table("feed_pagamento")
        )
        return warehouse.table(GOLD_TABLE).first().total_pago

    gold.build_gold(warehouse)
    modified_df = warehouse.table(gold.GOLD_AGGREGATES_TABLE).withColumn(
        "paid", col("paid") + 100
    )
    warehouse.replace(gold.GOLD_AGGREGATES_TABLE, modified_df)
    assert [update_and_get_total(1), update_and_get_total(2)] == [102, 103]
    refresh.refresh_silver(warehouse, data, [PAYMENTS])
    assert update_and_get_total(3) == 2


def test_orphan_payment_is_quarantined_until_its_trip_arrives(warehouse, dataset):
    refresh.refresh_silver(warehouse, dataset(raw_viagem=[trip("1")]), [PAYMENTS])
    payments = [
        make_feed_record(1, 0, make_payment("1")),
        make_feed_record(2, 0, make_payment("2", "4")),
    ]
    quarantine_snapshots = []
    for feed in (
        dataset(feed_pagamento=payments),
        dataset(feed_viagem=[make_feed_record(1, 9, trip("2"))]),
    ):
        gold.update_gold(
            warehouse, feed.table("feed_viagem"), feed.table("feed_pagamento")
        )
        quarantine_snapshots.append(
            collect_multiset(
                warehouse.table("quarantine_feed_pagamento"), "record_id", "reason"
            )
        )
    assert quarantine_snapshots == [{(2, "orphan"): 1}, {}]
    assert collect_multiset(warehouse.table("silver_pagamento"), "record_id") == {
        (1,): 1,
        (2,): 1,
    }
    assert_same_rows(warehouse.table(GOLD_TABLE), [("A", 2, 2, 5, 2.5)])
