"""Creating, replacing and partitioning warehouse tables, and the JDBC connector."""

import pytest
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, read_rows, inject_failure
from wayledger.jobs import layers
from wayledger.model import TABLE_SPECS
from wayledger.queries import layers as layer_queries
from wayledger.sources.warehouse import Warehouse


def test_create_layers_resets_layer_tables_and_preserves_others(
    spark, warehouse, sample_dir
):
    for name in ("silver_viagem", "notes"):
        warehouse.replace(name, spark.range(3))
    columns = layer_queries.create_layers(
        spark, sample_dir, warehouse.database
    ).collect()
    assert len(columns) == 113 and {column.row_count for column in columns} == {0}
    assert ("silver_viagem", 17, "valor_total", "decimal(12,2)", 0) in columns
    assert ("silver_trecho", 1, "id_trecho", "bigint", 0) in columns
    for spec in TABLE_SPECS:
        raw_columns = sorted(
            column[1:3] for column in columns if column.table_name == spec.raw_table
        )
        assert raw_columns == list(
            enumerate(read_rows(sample_dir, spec.raw_table)[0], start=1)
        )
    assert warehouse.table("notes").count() == 3


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    warehouse.replace("t", spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "t", spark.range(9).selectExpr("if(id < 8, id, raise_error('no')) AS id")
        )
    assert_same_rows(warehouse.table("t"), [(0,), (1,), (2,)])


def test_self_referencing_replace_alternates_between_two_directories(spark, tmp_path):
    warehouse_dir = tmp_path / "it's here"
    warehouse = Warehouse(spark, "alternating", str(warehouse_dir))
    warehouse.replace("t", spark.range(1))
    warehouse.define_view("v", f"SELECT id FROM {warehouse.qualified('t')}")
    for _ in range(4):
        warehouse.replace("t", warehouse.table("v").selectExpr("id + 1 AS id"))
    assert_same_rows(warehouse.sql("SELECT * FROM v"), [(4,)])
    assert len(list(warehouse_dir.iterdir())) == 2
    assert spark.catalog.currentDatabase() == "default"


def test_layers_can_be_recreated_after_partitioning_changes(spark, warehouse):
    df = spark.sql("VALUES (1, 'a'), (2, 'b') AS t(n, part)")
    warehouse.recreate("raw_viagem", df.schema)
    warehouse.append("raw_viagem", df)
    for partition_by in (None, "part", "part", None):
        warehouse.replace("raw_viagem", warehouse.table("raw_viagem"), partition_by)
        assert_same_rows(warehouse.table("raw_viagem"), [(1, "a"), (2, "b")])
    layers.create_layers(warehouse)
    assert warehouse.table("raw_viagem").isEmpty()


def test_interrupted_schema_change_completes_on_reopen(spark, warehouse, monkeypatch):
    warehouse.replace("t", spark.range(1))
    inject_failure(monkeypatch, "_rename", "t__next")
    with pytest.raises(InterruptedError):
        warehouse.replace("t", warehouse.table("t").selectExpr("id", "'new' AS note"))
    assert_same_rows(Warehouse(spark, warehouse.database).table("t"), [(0, "new")])


def test_interrupted_first_upsert_leaves_table_unchanged(spark, warehouse, monkeypatch):
    warehouse.replace("t", spark.range(2))
    changes_df = spark.sql("SELECT 1L AS id, 7 AS version")
    inject_failure(monkeypatch, "define_view", "t")
    with pytest.raises(InterruptedError):
        warehouse.add_changes("t", changes_df, "id", ["version"])
    assert_same_rows(Warehouse(spark, warehouse.database).table("t"), [(0,), (1,)])
    for _ in range(2):
        warehouse.add_changes("t", changes_df, "id", ["version"])
    assert_same_rows(warehouse.table("t"), [(0, None), (1, 7)])
    warehouse.drop("t")
    assert warehouse.sql("SHOW TABLES").isEmpty()


def test_overwrite_partitions_rejects_non_empty_unpartitioned_table(spark, warehouse):
    df = spark.sql("VALUES (1, 'a'), (2, 'b') AS t(n, part)")
    warehouse.replace("t", df)
    with pytest.raises(ValueError, match="another layout"):
        warehouse.overwrite_partitions("t", df.limit(1), "part")
    assert warehouse.table("t").count() == 2


def test_rejects_invalid_database_identifier(spark):
    with pytest.raises(ValueError, match="plain"):
        Warehouse(spark, "a`; DROP TABLE b")
