"""The command line: one command per job, each working on one warehouse."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wayledger.jobs import (
    extract,
    feeds,
    gold,
    history,
    layers,
    refresh,
    replay,
    reports,
)
from wayledger.model import DEFAULT_YEAR, PAYMENTS, TRIPS
from wayledger.plans import acceptance, questions, resends, versions
from wayledger.plans.gold import GOLD_TABLE
from wayledger.session import build_session, settle
from wayledger.sources import deliveries, jdbc
from wayledger.sources.dataset import ARCHIVES, CORRECTIONS, MONTHLY_FILES, Dataset
from wayledger.sources.warehouse import Warehouse
from wayledger.streaming import files, payments, trips

type Options = argparse.Namespace
type Command = Callable[[Warehouse, Options], list[DataFrame]]

EXIT_CHECK_FAILED = 3

# Per stream: the job, the tables it follows, and whether it looks trips up in stored Silver.
_STREAMS = {
    "files": (files.append_files, [MONTHLY_FILES], False),
    "silver-payments": (payments.append_silver_payments, [PAYMENTS.feed_table], True),
    "gold": (payments.maintain_gold, [PAYMENTS.raw_table], True),
    "daily-payments": (payments.maintain_daily_totals, [PAYMENTS.feed_table], False),
    "current-trips": (trips.maintain_current_trips, [TRIPS.feed_table], False),
    "payments-after-change": (
        trips.watch_payments_after_change,
        [TRIPS.feed_table, PAYMENTS.feed_table],
        False,
    ),
}


def _load_dataset(warehouse: Warehouse, options: Options) -> Dataset | None:
    return Dataset(warehouse.spark, options.data) if options.data else None


def _list_archives(warehouse: Warehouse, options: Options) -> DataFrame:
    if options.data:
        return _load_dataset(warehouse, options).table(ARCHIVES)
    return deliveries.list_archives(warehouse.spark, options.zips)


def create_layers(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """Recreate the Raw and Silver tables, empty."""
    layers.create_layers(warehouse)
    return []


def check_archives(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """List the archives that a strict load would refuse, without loading anything."""
    verdicts = acceptance.validate_archives(
        _list_archives(warehouse, options), options.year
    )
    return [verdicts.filter("status != 'accepted'")]


def extract_archives(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """Replace Raw by the contents of ZIP archives, or fail if they cannot be read."""
    archives = _list_archives(warehouse, options)
    extract.extract_archives(warehouse, archives, options.year, options.max_failed)
    return [extract.extract_summary(warehouse), extract.get_failed_files(warehouse)]


def extract_csv(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """Replace Raw by the contents of unzipped CSV files."""
    extract.extract_csv_folder(warehouse, options.folder, options.year)
    return [extract.compute_control_totals(warehouse)]


def refresh_silver(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """Rebuild Silver, and quarantine the rows that do not belong in it."""
    refresh.refresh_silver(warehouse, _load_dataset(warehouse, options))
    return [refresh.reconcile(warehouse, _load_dataset(warehouse, options))]


def refresh_strict(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """Rebuild Silver, or fail if any row but an orphan breaks a constraint."""
    return [refresh.refresh_silver_strict(warehouse, _load_dataset(warehouse, options))]


def refresh_gated(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """Rebuild Silver, or fail if too many rows are discarded, null or out of range."""
    limits = acceptance.Limits(
        options.discard_rate, options.null_rate, options.range_rate
    )
    return [
        refresh.refresh_silver_gated(
            warehouse, _load_dataset(warehouse, options), limits
        )
    ]


def verify_keys(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """Test stored Silver against its primary, unique and foreign keys."""
    checks = settle(refresh.verify_keys(warehouse))
    if not checks.filter("NOT passed").isEmpty():
        raise refresh.CheckFailed("stored Silver breaks its keys", checks)
    return [checks]


def build_gold(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """Rebuild the Gold table and view from Silver."""
    gold.build_gold(warehouse)
    return [warehouse.table(GOLD_TABLE)]


def answer_questions(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """Rebuild Gold and answer the seven business questions."""
    results = gold.answer_questions(warehouse)
    ordered = [result.orderBy("rank_no") for result in results.values()]
    return [*ordered, questions.select_top_answers(results)]


def run_all(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """Run every stage from ZIP archives to Gold."""
    archives = _list_archives(warehouse, options)
    layers.run_all_stages(
        warehouse, archives, options.year, recreate=False, max_failed=options.max_failed
    )
    return [extract.get_failed_files(warehouse), warehouse.table(GOLD_TABLE)]


def partition_raw(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """Store raw tables split by the month in which each trip starts."""
    history.partition_raw_by_month(warehouse, _load_dataset(warehouse, options))
    return [history.stored_row_counts(warehouse, history.MONTH_COLUMN)]


def discard_months(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """Drop the months of Raw history before a cut-off."""
    history.drop_months_before(warehouse, options.before)
    return [history.stored_row_counts(warehouse, history.MONTH_COLUMN)]


def load_monthly(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """Load the monthly files that have not been loaded yet."""
    delivered = _load_dataset(warehouse, options).table(MONTHLY_FILES)
    history.load_monthly_files(warehouse, delivered, options.year)
    return [
        history.monthly_load_summary(warehouse),
        history.malformed_monthly_files(warehouse),
    ]


def apply_feeds(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """Merge corrected trips and new payments into Silver, and adjust Gold."""
    data = _load_dataset(warehouse, options)
    gold.update_gold(
        warehouse, data.table(TRIPS.feed_table), data.table(PAYMENTS.feed_table)
    )
    return [warehouse.table(GOLD_TABLE)]


def replay_quarantine(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """Admit the quarantined rows that corrections or newly arrived trips have made valid."""
    rows = replay.replay_quarantine(
        warehouse, _load_dataset(warehouse, options).table(CORRECTIONS)
    )
    return [
        rows.groupBy("table_name", "outcome").count().orderBy("table_name", "outcome")
    ]


def compact(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """Rewrite a table that has taken changes, so that it is quick to read again."""
    warehouse.compact(options.table)
    return []


def audit_resends(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """List the records that re-sent monthly files added or withdrew."""
    delivered = _load_dataset(warehouse, options).table(MONTHLY_FILES)
    return [resends.resent_file_changes(delivered, options.year)]


def trip_history(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """Rebuild the version history of all trips from their raw rows and the trip feed."""
    data = _load_dataset(warehouse, options)
    feeds.rebuild_trip_history(warehouse, data, data.table(TRIPS.feed_table))
    return [warehouse.table(versions.HISTORY_TABLE)]


def stream(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """Run a streaming job over new input, once or continuously."""
    job, followed, needs_trips = _STREAMS[options.name]
    inputs = [
        _load_dataset(warehouse, options).stream(n, options.files_per_batch)
        for n in followed
    ]
    if needs_trips:
        inputs.append(warehouse.table(TRIPS.silver_table))
    job(warehouse, *inputs, every=options.every).awaitTermination()
    return []


def report(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """Run an analysis over the stored tables."""
    rows = reports.run_report(warehouse, options.name, **dict(options.set))
    if options.save_as:
        warehouse.replace(options.save_as, rows)
        rows = warehouse.table(options.save_as)
    return [rows]


def sql(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """Run SQL text over the tables of any layer."""
    return [warehouse.sql(options.text)]


def export(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    """Replace a table of a relational database by a table of the warehouse."""
    database = jdbc.Database.configured(warehouse.spark, options.url)
    jdbc.write_table(warehouse.table(options.table), database, options.table)
    return []


def _assignment(text: str) -> tuple[str, object]:
    """A parameter of an analysis with its value in JSON, such as ``k=20``."""
    name, value = text.split("=", 1)
    return name, json.loads(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wayledger", description=__doc__)
    parser.add_argument(
        "--database", default="travel", help="the warehouse's catalog database"
    )
    parser.add_argument(
        "--location", help="its folder, if the database has yet to be created"
    )
    parser.add_argument(
        "--show", type=int, default=40, help="how many rows of a result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    data = {"metavar": "FOLDER", "help": "a folder of Parquet tables"}
    year = {"type": int, "default": DEFAULT_YEAR, "help": "the year in the file names"}
    for command in (create_layers, verify_keys, build_gold, answer_questions):
        add(command)
    loads = add(extract_archives), add(run_all)
    for added in loads:
        added.add_argument(
            "--max-failed", type=int, help="load nothing if more archives fail"
        )
    for added in (add(check_archives), *loads):
        source = added.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--zips", metavar="PATH", help="a folder or pattern of ZIP files"
        )
        source.add_argument("--data", **data)
        added.add_argument("--year", **year)
    added = add(extract_csv)
    added.add_argument(
        "folder", help="a folder, or pattern of folders, with the four files"
    )
    added.add_argument("--year", **year)
    gated = add(refresh_gated)
    for limit in ("discard_rate", "null_rate", "range_rate"):
        default = getattr(acceptance.Limits, limit)
        gated.add_argument(f"--{limit.replace('_', '-')}", type=float, default=default)
    for added in (add(refresh_silver), add(refresh_strict), gated):
        added.add_argument(
            "--data", metavar="FOLDER", help="raw tables to use instead of Raw"
        )
    for added in map(
        add, (partition_raw, apply_feeds, replay_quarantine, trip_history)
    ):
        added.add_argument("--data", required=True, **data)
    add(discard_months).add_argument("--before", required=True, metavar="YYYY-MM")
    add(compact).add_argument("table", nargs="?", default=TRIPS.silver_table)
    for added in map(add, (load_monthly, audit_resends)):
        added.add_argument("--data", required=True, **data)
        added.add_argument("--year", **year)
    added = add(stream)
    added.add_argument("name", choices=_STREAMS)
    added.add_argument("--data", required=True, **data)
    added.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
    )
    added.add_argument("--files-per-batch", type=int)
    added = add(report)
    added.add_argument(
        "name", choices=reports.REPORTS, metavar="name", help="%(choices)s"
    )
    added.add_argument(
        "--save-as", metavar="TABLE", help="store the result under this name"
    )
    added.add_argument(
        "--set", type=_assignment, action="append", default=[], metavar="NAME=VALUE"
    )
    add(sql).add_argument("text")
    added = add(export)
    added.add_argument("table")
    added.add_argument("--url", required=True, help="the JDBC address")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the exit status: 0, or 3 if the data failed a check."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("wayledger").setLevel(logging.INFO)
    # Each command is a process of its own, so the catalog has to outlive the session.
    spark = spark or build_session(settings={"spark.sql.catalogImplementation": "hive"})
    try:
        results = options.command(
            Warehouse(spark, options.database, options.location), options
        )
    except refresh.CheckFailed as failure:
        failure.report.show(options.show, truncate=False)
        print(failure, file=sys.stderr)
        return EXIT_CHECK_FAILED
    for rows in results:
        rows.show(options.show, truncate=False)
    return 0
