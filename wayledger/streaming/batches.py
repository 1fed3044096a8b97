"""Helpers for exactly-once streaming writes to warehouse tables.

Spark replays an interrupted micro-batch with the same batch id, so every sink here is
idempotent: it overwrites that batch's partition, upserts by key, or records the id of the
last batch it processed.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from wayledger.session import (
    SHUFFLE_PARTITIONS,
    get_fixed_partition_count,
    run_concurrently,
)
from wayledger.sources.warehouse import Warehouse

BATCH_ID = "batch_id"


def start(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query, checkpointed under ``name`` in the warehouse directory.

    With a ``trigger_interval``, such as '5 minutes', it runs until stopped. Otherwise it processes
    all available input and terminates.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.folder}/_progress/{name}")
        .foreachBatch(write_batch)
        .trigger(**trigger)
    )
    # This setting fixes the number of state partitions when a query first starts.
    spark = stream.sparkSession
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, get_fixed_partition_count(spark))
    try:
        return writer.start()
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, original_partitions)


def landed(
    warehouse: Warehouse, name: str, batch: DataFrame, partition_by: str | None = None
) -> DataFrame:
    """Materialize a micro-batch as a table, replacing the previous batch, and read it back.

    The batch is then computed only once, has accurate size statistics, and benefits from AQE skew
    join handling, which is disabled in the session of a stateful stream.
    """
    warehouse.replace(f"{name}_last_batch", batch, partition_by)
    return warehouse.table(f"{name}_last_batch")


class BatchTable:
    """A streaming sink table with one partition per micro-batch."""

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType):
        self._warehouse = warehouse
        self._name = name
        self._columns = schema.names
        warehouse.ensure(
            name, StructType([*schema, StructField(BATCH_ID, LongType())]), BATCH_ID
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` to the batch's partition, overwriting any earlier attempt."""
        output_df = df.selectExpr(*self._columns, f"{batch_id}L AS {BATCH_ID}")
        self._warehouse.overwrite_partitions(self._name, output_df, BATCH_ID)

    def rows(self) -> DataFrame:
        """Return the rows of all batches, including the ``batch_id`` column."""
        return self._warehouse.table(self._name)


def write_batch_to_tables(
    dfs_by_table: Mapping[BatchTable, DataFrame], batch_id: int
) -> None:
    """Write a micro-batch's outputs to their tables concurrently."""
    spark = next(iter(dfs_by_table.values())).sparkSession
    run_concurrently(
        spark, lambda table: table.write(dfs_by_table[table], batch_id), dfs_by_table
    )
