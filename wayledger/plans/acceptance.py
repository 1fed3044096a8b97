"""Validation checks that decide whether a delivery or refresh can be published."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
)

from wayledger.functions.measures import or_zero, ratio
from wayledger.model import TABLE_SPECS, LEGS, PAYMENTS, TICKETS, TRIP_ID, TRIPS
from wayledger.operators.cleaning import (
    classify,
    find_hot_foreign_keys,
    find_orphan_keys,
    select_typed_keys,
)
from wayledger.operators.constraints import ORPHAN
from wayledger.operators.joins import union_all
from wayledger.operators.summaries import over_all_rows
from wayledger.session import settle, run_concurrently
from wayledger.sources.deliveries import manifest, unpack_archives
from wayledger.specs import TableSpec

type ByEntity = Mapping[TableSpec, DataFrame]

STRICT_COUNT_EXPRS = (
    "nvl(sum(row_count), 0) AS raw_rows",
    f"nvl(sum(row_count) FILTER (WHERE reason = '{ORPHAN}'), 0) AS orphan_rows",
    f"nvl(sum(row_count) FILTER (WHERE reason != '{ORPHAN}'), 0) AS violating_rows",
)

# Silver columns whose null rate is checked by the quality gate.
_NULL_CHECK_COLUMNS = {
    TRIPS: ("data_inicio", "data_fim"),
    PAYMENTS: ("valor",),
    TICKETS: ("data_emissao",),
    LEGS: ("destino_cidade",),
}


@dataclass(frozen=True)
class Limits:
    """Maximum row failure rates allowed by the quality gate."""

    discard_rate: float = 0.025
    null_rate: float = 0.01
    range_rate: float = 0.01
    longest_trip_days: int = 366


def run_strict_validation(raw_tables: ByEntity, scope: Sequence[str] = ()) -> DataFrame:
    """Count Raw rows by ``table_name``, ``reason`` and ``failed_column``.

    Valid rows have a null reason. A child row is an orphan only if no raw trip has its id: an
    invalid trip fails the whole load anyway, and its children should still be validated. Each
    ``scope`` group is validated independently.
    """
    parent_keys = select_typed_keys(
        raw_tables[TRIPS], TRIPS, [TRIP_ID], scope
    ).distinct()

    def validate_table(spec: TableSpec) -> DataFrame:
        hot_keys = (
            () if spec is TRIPS else find_hot_foreign_keys(raw_tables[spec], spec)
        )
        orphan_keys = (
            None
            if spec is TRIPS
            else find_orphan_keys(raw_tables[spec], spec, parent_keys, scope)
        )
        classified = classify(
            raw_tables[spec], spec, hot=hot_keys, scope=scope, orphans=orphan_keys
        )
        table_name = lit(spec.silver_table).alias("table_name")
        return classified.select(*scope, table_name, "reason", "failed_column")

    results = union_all(
        run_concurrently(parent_keys.sparkSession, validate_table, raw_tables)
    )
    return results.groupBy(*results.columns).agg(count("*").alias("row_count"))


def run_quality_checks(
    raw_tables: ByEntity, silver_tables: ByEntity, thresholds: Limits
) -> DataFrame:
    """Check the Silver tables' discard, null and out-of-range rates against ``thresholds``."""

    def check_table(spec: TableSpec) -> DataFrame:
        raw_count = raw_tables[spec].agg(count("*")).scalar()
        silver_count = count("*")
        check_counts = [
            ("discard_rate", spec.silver_table, raw_count - silver_count, raw_count)
        ]
        for col_name in _NULL_CHECK_COLUMNS[spec]:
            check_counts.append(
                ("null_rate", col_name, count_if(isnull(col_name)), silver_count)
            )
        if spec is TRIPS:
            duration_out_of_range = ~col("duracao_dias").between(
                1, thresholds.longest_trip_days
            )
            check_counts.append(
                (
                    "range_rate",
                    "duracao_dias",
                    count_if(duration_out_of_range),
                    silver_count,
                )
            )
            check_counts.append(
                (
                    "range_rate",
                    "valor_total",
                    count_if(col("valor_total") < 0),
                    silver_count,
                )
            )
        check_structs = (
            struct(
                lit(check_name).alias("check_name"),
                lit(subject).alias("subject"),
                failed_count.alias("failing_rows"),
                total_count.alias("total_rows"),
                or_zero(ratio(failed_count, total_count)).alias("observed"),
                lit(float(getattr(thresholds, check_name))).alias("max_rate"),
            )
            for check_name, subject, failed_count, total_count in check_counts
        )
        return (
            silver_tables[spec]
            .agg(array(*check_structs).alias("checks"))
            .select(inline("checks"))
        )

    return (
        union_all(map(check_table, TABLE_SPECS))
        .withColumn("passed", expr("observed <= max_rate"))
        .withColumn("gate_passed", over_all_rows(bool_and("passed")))
    )


def audit_archives(archives: DataFrame, year: int) -> DataFrame:
    """Report whether each expected archive member is readable and whether its archive loads."""
    member_statuses = unpack_archives(archives, manifest(year)).verdicts
    return member_statuses.withColumnRenamed("loads", "archive_loads")


def validate_archives(archives: DataFrame, year: int) -> DataFrame:
    """Report whether each archive would pass a strict extract and transform on its own."""
    unpacked = unpack_archives(archives, manifest(year)).settled()
    records = [unpacked.records(spec.file_name(year)) for spec in TABLE_SPECS]
    raw_tables = dict(
        zip(TABLE_SPECS, run_concurrently(archives.sparkSession, settle, records))
    )
    return (
        unpacked.verdicts.select("archive_id", "loads")
        .distinct()
        .join(
            run_strict_validation(raw_tables, scope=["archive_id"]),
            "archive_id",
            "left",
        )
        .groupBy("archive_id", "loads")
        .agg(*map(expr, STRICT_COUNT_EXPRS))
        .selectExpr(
            "archive_id",
            """CASE WHEN NOT loads THEN 'extract_failed'
                    WHEN violating_rows > 0 THEN 'transform_failed'
                    ELSE 'accepted' END AS status""",
            "if(loads, raw_rows, NULL) AS raw_rows",
            "if(loads, orphan_rows, NULL) AS orphan_rows",
            "if(loads, violating_rows, NULL) AS violating_rows",
        )
    )
