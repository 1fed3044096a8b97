"""Streaming ingestion of CSV files into the Raw history tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wayledger.jobs.history import stored_row_counts
from wayledger.model import DEFAULT_YEAR, TABLE_SPECS
from wayledger.sources.deliveries import manifest, raw_table_of, unpack_files
from wayledger.sources.unpacking import OK
from wayledger.sources.warehouse import Warehouse
from wayledger.streaming.batches import BatchTable, landed, start, write_batch_to_tables

FILE_LEDGER = "file_ledger"

_LEDGER_SCHEMA = (
    StructType()
    .add("file_id", "long")
    .add("file_name", "string")
    .add("table_name", "string")
    .add("status", "string")
    .add("error", "string")
)


def append_files(
    warehouse: Warehouse,
    files: DataFrame,
    year: int = DEFAULT_YEAR,
    every: str | None = None,
) -> StreamingQuery:
    """Append each well-formed file to its Raw table with its ``file_id``, keeping existing rows.

    The ledger records every file as 'loaded', 'malformed' or, for an unknown name, 'ignored'.
    """
    ledger = BatchTable(warehouse, FILE_LEDGER, _LEDGER_SCHEMA)
    raw_tables = {
        spec.file_name(year): BatchTable(
            warehouse, spec.raw_table, spec.raw_schema.add("file_id", "long")
        )
        for spec in TABLE_SPECS
    }
    ledger_cols = {
        "file_name": col("member_name"),
        "table_name": raw_table_of("member_name", year),
        "status": expr(f"if(status = '{OK}', 'loaded', status)"),
    }

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        unpacked = unpack_files(
            batch, manifest(year), store=partial(landed, warehouse, "verdicts")
        )
        unpacked = unpacked.settled(partial(landed, warehouse, "pieces"))
        write_batch_to_tables(
            {table: unpacked.records(name) for name, table in raw_tables.items()},
            batch_id,
        )
        ledger.write(unpacked.verdicts.withColumns(ledger_cols), batch_id)

    return start(warehouse, FILE_LEDGER, files, write_batch, every)


def summarize_streamed_files(warehouse: Warehouse) -> DataFrame:
    """Return the file ledger with the number of rows loaded from each file."""
    return (
        warehouse.table(FILE_LEDGER)
        .join(
            stored_row_counts(warehouse, "file_id").drop("table_name"),
            "file_id",
            "left",
        )
        .selectExpr(
            "file_id", "table_name", "status", "nvl(row_count, 0) AS rows_loaded"
        )
    )
