"""Raw data quality reports: constraint violations, parse errors, missing values, label variants."""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    regexp_replace,
    struct,
    when,
)

from wayledger.functions.labels import fold, is_label_sql
from wayledger.functions.measures import ratio
from wayledger.functions.parsing import locale_decimal, trimmed
from wayledger.model import (
    AGENCY,
    CHILD_SPECS,
    TABLE_SPECS,
    INVALID_LABEL,
    LEGS,
    TRIP_ID,
    TRIPS,
)
from wayledger.operators import constraints
from wayledger.operators.cleaning import select_typed_keys
from wayledger.operators.joins import union_all, semi_join
from wayledger.plans.silver import LazySilver, validate_trip_ids
from wayledger.sources.dataset import TableProvider
from wayledger.specs import FieldType, TableSpec

_DOMAIN_ERROR_CODES = {
    FieldType.TEXT: "too_long",
    FieldType.AMOUNT: "bad_amount",
    FieldType.DATE: "bad_date",
    FieldType.INTEGER: "bad_integer",
}


def _run_check_per_table(
    raw: TableProvider,
    check: Callable[[DataFrame, TableSpec], DataFrame],
    specs: Iterable[TableSpec] = TABLE_SPECS,
) -> DataFrame:
    """Run ``check`` on each Raw table and union the results, prepending a ``table_name`` column."""
    return union_all(
        check(raw.table(spec.raw_table), spec).selectExpr(
            f"'{spec.raw_table}' AS table_name", "*"
        )
        for spec in specs
    )


def _unpivot_columns(
    df: DataFrame, columns: Sequence[str], value_col: str
) -> DataFrame:
    return df.unpivot([], list(columns), "column_name", value_col)


def trip_key_violations(raw: TableProvider) -> DataFrame:
    """Find null or duplicate trip ids, with total and distinct row counts for each."""
    trips = raw.table(TRIPS.raw_table).withColumn(TRIP_ID, trimmed(TRIP_ID))
    invalid_keys = constraints.find_primary_key_violations(trips, TRIP_ID)
    # Compare all columns only for the few violating rows. The struct makes the join key null-safe.
    join_key = struct(TRIP_ID).alias("key")
    violating_rows = semi_join(
        trips.select("*", join_key), invalid_keys.select(join_key), ["key"]
    )
    return (
        violating_rows.groupBy(*TRIPS.raw_columns)
        .count()
        .groupBy(expr(f"nvl2({TRIP_ID}, 'duplicate', 'null') AS problem"), TRIP_ID)
        .agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
    )


def leg_key_violations(raw: TableProvider) -> DataFrame:
    """Find duplicate leg sequence numbers within a trip."""
    keys = select_typed_keys(raw.table(LEGS.raw_table), LEGS, LEGS.unique)
    return constraints.find_duplicate_keys(keys, LEGS.unique)


def orphans(raw: TableProvider) -> DataFrame:
    """Find child table trip ids that are missing from Silver, with the reason for each."""
    foreign_keys = _run_check_per_table(
        raw, lambda df, spec: select_typed_keys(df, spec, [TRIP_ID]), CHILD_SPECS
    )
    reason_expr = f"if({TRIP_ID} IS NULL, 'null_id', nvl2(accepted, 'rejected_trip', 'unknown_trip'))"
    return (
        foreign_keys.groupBy("table_name", TRIP_ID)
        .count()
        .join(validate_trip_ids(raw.table(TRIPS.raw_table)), TRIP_ID, "left")
        .filter("accepted IS NOT TRUE")
        .selectExpr(
            "table_name", TRIP_ID, f"{reason_expr} AS reason", "count AS row_count"
        )
    )


def orphan_repairs(raw: TableProvider) -> DataFrame:
    """Find unknown trip ids that match exactly one Silver trip, ignoring leading zeros and padding.

    Spreadsheets drop leading zeros and exports append tabs. No data is modified; the result gives
    the data provider the most likely correction for each id.
    """
    normalized_id = regexp_replace(TRIP_ID, r"^[0\s\h]+|[\s\h]+\z", "").alias("bare_id")
    candidate_ids = (
        LazySilver(raw)
        .trip_ids.groupBy(normalized_id)
        .agg(F.min(TRIP_ID).alias("meant_id"), count("*").alias("trips"))
        .filter("trips = 1 AND bare_id != ''")
    )
    unknown_ids = (
        orphans(raw).filter("reason = 'unknown_trip'").select("*", normalized_id)
    )
    return unknown_ids.join(candidate_ids, "bare_id").select(
        "table_name", TRIP_ID, "meant_id", "row_count"
    )


def required_fields(raw: TableProvider) -> DataFrame:
    """Count nulls and empty strings per required column. Only nulls fail the check."""

    def count_missing_values(df: DataFrame, spec: TableSpec) -> DataFrame:
        count_structs = (
            struct(
                lit(rule.column).alias("column_name"),
                count("*").alias("row_count"),
                count_if(rule.broken).alias("null_rows"),
                count_if(trimmed(rule.column) == "").alias("empty_rows"),
            )
            for rule in constraints.row_rules(spec)
            if rule.reason == constraints.MISSING_REQUIRED
        )
        return df.agg(array(*count_structs).alias("counts")).select(inline("counts"))

    return _run_check_per_table(raw, count_missing_values).withColumn(
        "passed", col("null_rows") == 0
    )


def _find_invalid_values(raw: TableProvider, reasons: Sequence[str]) -> DataFrame:
    """Return a row per raw value that violates a rule for one of ``reasons``, in one pass per table."""

    def find_violations(df: DataFrame, spec: TableSpec) -> DataFrame:
        rules = [rule for rule in constraints.row_rules(spec) if rule.reason in reasons]

        def build_violation_struct(rule: constraints.Rule) -> Column:
            error_code = _DOMAIN_ERROR_CODES[spec.field(rule.column).kind]
            metadata_sql = f"'{rule.column}' AS column_name, '{error_code}' AS problem"
            return when(
                rule.broken,
                expr(f"struct({metadata_sql}, trim({rule.column}) AS bad_text)"),
            )

        return (
            df.filter(constraints.violates_any_rule(rules))
            .select(
                trimmed(TRIP_ID).alias(TRIP_ID),
                explode(array(*map(build_violation_struct, rules))),
            )
            .filter("col IS NOT NULL")
            .select("col.column_name", TRIP_ID, "col.problem", "col.bad_text")
        )

    return _run_check_per_table(raw, find_violations)


def negative_amounts(raw: TableProvider) -> DataFrame:
    """Find amounts that violate a non-negative constraint."""
    violations = _find_invalid_values(raw, [constraints.NEGATIVE])
    return violations.withColumn("amount", locale_decimal("bad_text")).drop(
        "problem", "bad_text"
    )


def domain_violations(raw: TableProvider) -> DataFrame:
    """Find values that do not fit the type or maximum length of their Silver column."""
    return _find_invalid_values(raw, [constraints.BAD_VALUE, constraints.TOO_LONG])


def profile_conversions(
    raw: TableProvider, field_type: FieldType, output_col: str
) -> DataFrame:
    """Count each distinct raw string in ``field_type`` columns and parse it into ``output_col``."""
    columns_by_spec = {
        spec: [f.name for f in spec.fields if f.kind is field_type]
        for spec in TABLE_SPECS
    }
    unpivoted = union_all(
        _unpivot_columns(raw.table(spec.raw_table), cols, "text")
        for spec, cols in columns_by_spec.items()
        if cols
    )
    grouped_values = unpivoted.groupBy("column_name", expr("nvl(text, '') AS raw_text"))
    value_format = constraints.FORMATS_BY_TYPE[field_type]
    status = when(trimmed("raw_text") == "", "blank").when(
        value_format.fits("raw_text"), "ok"
    )
    return grouped_values.agg(count("*").alias("row_count")).withColumns(
        {"status": status.otherwise("bad"), output_col: value_format.parse("raw_text")}
    )


def column_profile(raw: TableProvider) -> DataFrame:
    """Profile each Raw column for nulls, blanks, invalid placeholders and maximum length."""

    def profile_table(df: DataFrame, spec: TableSpec) -> DataFrame:
        def build_stats_sql(col_name: str) -> str:
            return f"""struct(
                '{col_name}' AS column_name,
                count(*) AS row_count,
                count(*) - count({col_name}) AS null_rows,
                count(*) FILTER (WHERE trim({col_name}) = '') AS blank_rows,
                count(*) FILTER (WHERE {is_label_sql(f"trim({col_name})", INVALID_LABEL)})
                    AS placeholder_rows,
                max(length({col_name})) AS longest)"""

        column_stats = df.selectExpr(
            f"array({', '.join(map(build_stats_sql, spec.raw_columns))}) AS columns"
        )
        return column_stats.select(inline("columns"))

    derived_cols = {
        "missing_rate": ratio(expr("null_rows + blank_rows"), "row_count"),
        "placeholder_rate": ratio("placeholder_rows", "row_count"),
        "max_length": col("longest"),
    }
    return (
        _run_check_per_table(raw, profile_table)
        .withColumns(derived_cols)
        .drop("longest")
    )


def label_spellings(
    trips: DataFrame, payments: DataFrame, legs: DataFrame
) -> DataFrame:
    """Map each spelling variant of the report grouping labels to its canonical display label."""
    unpivoted = union_all(
        [
            _unpivot_columns(trips, [AGENCY], "spelling"),
            _unpivot_columns(payments, ["tipo_pagamento"], "spelling"),
            _unpivot_columns(
                legs, ["meio_transporte", "destino_uf", "destino_cidade"], "spelling"
            ),
        ]
    )
    canonical_label = F.min("spelling").over(
        Window.partitionBy("column_name", "folded")
    )
    return (
        unpivoted.filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("row_count"))
        .withColumn("folded", fold("spelling"))
        .select(
            "column_name",
            "spelling",
            "folded",
            canonical_label.alias("label"),
            "row_count",
        )
    )
