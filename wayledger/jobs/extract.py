"""Extract stage: load delivered files into string-typed Raw tables and report on each file."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wayledger.jobs.refresh import CheckFailed
from wayledger.model import DEFAULT_YEAR, TABLE_SPECS
from wayledger.operators.joins import union_all
from wayledger.session import run_concurrently
from wayledger.sources import deliveries
from wayledger.sources.deliveries import Unpacked, manifest
from wayledger.sources.unpacking import OK
from wayledger.sources.warehouse import StagedTable, Warehouse

EXTRACT_REPORT = "extract_report"


class ExtractCounts(NamedTuple):
    """Counts of the valid and failed archives or standalone files in a delivery."""

    sound: int
    failed: int


class DeliveryRejectedError(CheckFailed):
    """The delivery was rejected and no table changed. ``report`` has each failure's error."""

    def __init__(self, outcome: ExtractCounts, report: DataFrame):
        message = f"nothing was loaded: {outcome.failed} failed, {outcome.sound} sound"
        super().__init__(message, report)
        self.outcome = outcome


def count_extract_results(results_df: DataFrame) -> ExtractCounts:
    """Count valid and failed deliveries in validation results, such as the extract report."""
    deliveries_df = results_df.select(results_df.columns[0], "loads").distinct()
    return ExtractCounts(
        *deliveries_df.selectExpr("count_if(loads)", "count_if(NOT loads)").first()
    )


def _filter_failures(results_df: DataFrame) -> DataFrame:
    return results_df.filter(col("status") != OK).drop(
        "record_count", "short_records", "loads"
    )


def _enforce_delivery_thresholds(
    unpacked: Unpacked, max_failed: int | None, min_sound: int = 1
) -> Unpacked:
    if min_sound or max_failed is not None:
        counts = count_extract_results(unpacked.verdicts)
        if (
            counts.sound < min_sound
            or max_failed is not None
            and counts.failed > max_failed
        ):
            raise DeliveryRejectedError(counts, _filter_failures(unpacked.verdicts))
    return unpacked


def validate_archives(
    archives_df: DataFrame, year: int, max_failed: int | None = None, min_sound: int = 1
) -> Unpacked:
    """Validate all archives, raising DeliveryRejectedError if too many fail or too few pass."""
    return _enforce_delivery_thresholds(
        deliveries.unpack_archives(archives_df, manifest(year)), max_failed, min_sound
    )


def write_unpacked_tables(
    warehouse: Warehouse,
    unpacked: Unpacked,
    table_by_file: Mapping[str, str],
    keep: Sequence[str] = (),
) -> None:
    """Overwrite each file's target table in ``table_by_file``, and the extract report.

    Tables are staged concurrently and published once all are complete. The report has one row per
    expected file, with the error for any that could not be read. Pass the delivery's key column in
    ``keep`` to store it with each record.
    """
    dfs_by_table = {}
    for file_name, table_name in table_by_file.items():
        records_df = unpacked.records(file_name).selectExpr(
            *keep, *unpacked.layouts[file_name]
        )
        dfs_by_table.setdefault(table_name, []).append(records_df)
    dfs_by_table[EXTRACT_REPORT] = [unpacked.verdicts]

    def stage_table(table_name: str) -> StagedTable:
        return warehouse.draft_table(
            table_name, union_all(dfs_by_table[table_name], fill_missing=True)
        )

    warehouse.publish(run_concurrently(warehouse.spark, stage_table, dfs_by_table))


def write_raw_tables(warehouse: Warehouse, unpacked: Unpacked, year: int) -> None:
    """Overwrite the four Raw tables with the records of an accepted delivery."""
    write_unpacked_tables(
        warehouse,
        unpacked,
        {spec.file_name(year): spec.raw_table for spec in TABLE_SPECS},
    )


def extract_archives(
    warehouse: Warehouse,
    archives_df: DataFrame,
    year: int = DEFAULT_YEAR,
    max_failed: int | None = None,
    min_sound: int = 1,
) -> None:
    """Overwrite the four Raw tables with the records of all archives whose four members are valid.

    Raises DeliveryRejectedError without changing any table if fewer than ``min_sound`` archives
    are valid or more than ``max_failed`` fail.
    """
    write_raw_tables(
        warehouse, validate_archives(archives_df, year, max_failed, min_sound), year
    )


def extract_archive_at(
    warehouse: Warehouse, path: str, year: int = DEFAULT_YEAR
) -> None:
    """Overwrite the four Raw tables from one archive of any size, streamed from ``path``."""
    extract_archives(
        warehouse, deliveries.list_archives(warehouse.spark, path), year, max_failed=0
    )


def extract_csv_folder(
    warehouse: Warehouse, folder: str, year: int = DEFAULT_YEAR
) -> None:
    """Overwrite the four Raw tables from a year's unzipped files; ``folder`` may be a glob.

    Raises DeliveryRejectedError without changing any table if any file is malformed.
    """
    layouts = manifest(year)
    files_df = union_all(
        deliveries.list_files(warehouse.spark, folder, file_name)
        for file_name in layouts
    )
    write_raw_tables(
        warehouse,
        _enforce_delivery_thresholds(
            deliveries.unpack_files(files_df, layouts), max_failed=0
        ),
        year,
    )


def get_failed_files(warehouse: Warehouse) -> DataFrame:
    """Return the files that the last extract could not read, with their errors."""
    return _filter_failures(warehouse.table(EXTRACT_REPORT))


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute the row count, character count and ``checksum`` of each stored Raw table.

    The checksum sums the CRC-32 of each row's values joined by U+001F, so a sender can reproduce
    it regardless of row order.
    """
    return union_all(
        warehouse.table(spec.raw_table).selectExpr(
            f"'{spec.raw_table}' AS table_name",
            "count(*) AS rows_loaded",
            "nvl(sum(length(concat_ws('', *))), 0) AS characters_loaded",
            "nvl(sum(crc32(binary(concat_ws(chr(31), *)))), 0) AS checksum",
        )
        for spec in TABLE_SPECS
    )


def extract_summary(warehouse: Warehouse) -> DataFrame:
    """Return each Raw table's size with the last extract's loaded and failed archive counts."""
    loaded_count, failed_count = count_extract_results(warehouse.table(EXTRACT_REPORT))
    totals_df = compute_control_totals(warehouse).drop("checksum")
    return totals_df.selectExpr(
        "*",
        f"{loaded_count}L AS archives_loaded",
        f"{failed_count}L AS archives_failed",
    )
