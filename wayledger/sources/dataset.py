"""A directory of Parquet tables, each read with its declared schema."""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from wayledger.model import TABLE_SPECS, PAYMENTS, TRIPS

ARCHIVES = "zip_archives"
MONTHLY_FILES = "monthly_files"
CORRECTIONS = "corrections"
PAST_TRIPS = "past_trips"
PURPOSE_NOTES = "purpose_notes"

_FEED_ENVELOPE = [
    StructField("record_id", LongType()),
    StructField("issued_at", TimestampNTZType()),
    StructField("received_at", TimestampNTZType()),
]

SCHEMAS = {
    **{spec.raw_table: spec.raw_schema for spec in TABLE_SPECS},
    TRIPS.feed_table: StructType(_FEED_ENVELOPE + TRIPS.raw_schema.fields),
    PAYMENTS.feed_table: StructType(_FEED_ENVELOPE + PAYMENTS.raw_schema.fields),
    ARCHIVES: StructType()
    .add("archive_id", LongType())
    .add("archive_name", StringType())
    .add("file_bytes", BinaryType()),
    MONTHLY_FILES: StructType()
    .add("file_id", LongType())
    .add("sender_id", LongType())
    .add("ref_month", StringType())
    .add("file_name", StringType())
    .add("received_at", TimestampNTZType())
    .add("file_bytes", BinaryType()),
    CORRECTIONS: StructType()
    .add("correction_id", LongType())
    .add("table_name", StringType())
    .add("id_viagem", StringType())
    .add("column_name", StringType())
    .add("old_text", StringType())
    .add("new_text", StringType()),
    PAST_TRIPS: StructType()
    .add("trip_key", LongType())
    .add("nome_orgao_superior", StringType())
    .add("data_inicio", DateType())
    .add("valor_total", DecimalType(12, 2)),
    PURPOSE_NOTES: StructType()
    .add("note_id", LongType())
    .add("id_viagem", StringType())
    .add("texto", StringType()),
}


class TableProvider(Protocol):
    """Interface for reading tables by name, implemented by datasets and warehouses."""

    def table(self, name: str) -> DataFrame:
        """Read the table as a DataFrame."""


@dataclass(frozen=True)
class Dataset:
    """A directory in which each ``<name>.parquet`` is a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path to the table's Parquet data."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the table with its declared schema."""
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def check_layouts(self, names: Iterable[str]) -> None:
        """Validate tables against their declared schemas, as a missing column would read as null."""
        for name in names:
            actual_schema = self.spark.read.parquet(
                self.path(name)
            ).schema.simpleString()
            if actual_schema != SCHEMAS[name].simpleString():
                raise ValueError(
                    f"{name} does not have its declared layout, but {actual_schema}"
                )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream that also picks up files added later."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source rejects a path to a single file, but accepts a glob that matches it.
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(self.folder))
        return reader.parquet(f"{escaped_dir}/{{{name}}}.parquet")
