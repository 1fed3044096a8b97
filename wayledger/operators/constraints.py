"""Table constraints as distributed checks, since Parquet tables do not enforce them.

Row rules are expressions over raw strings, derived from a table spec. Key checks take typed rows
and return the violations. They pre-aggregate by key before the shuffle, so hot keys cause no skew.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, isnull, length

from wayledger.functions import parsing
from wayledger.specs import FieldType, TableSpec

# Reasons for rejecting a row from Silver, in order of reporting precedence.
ORPHAN = "orphan"
MISSING_REQUIRED = "missing_required"
BAD_VALUE = "bad_value"
TOO_LONG = "too_long"
NEGATIVE = "negative"
DUPLICATE_KEY = "duplicate_key"

FORMATS_BY_TYPE = {
    FieldType.AMOUNT: parsing.AMOUNT,
    FieldType.DATE: parsing.DATE,
    FieldType.INTEGER: parsing.UNSIGNED,
}


@dataclass(frozen=True, eq=False)
class Rule:
    """A single-column constraint. A row violates it if ``broken`` is true; null passes."""

    reason: str
    column: str
    broken: Column


def require_not_null(column: str) -> Rule:
    """Require a non-null value. Empty strings pass."""
    return Rule(MISSING_REQUIRED, column, isnull(column))


def require_parseable(column: str, field_type: FieldType) -> Rule:
    """Require the value to be blank or parseable as ``field_type``."""
    return Rule(BAD_VALUE, column, ~FORMATS_BY_TYPE[field_type].fits(column))


def require_max_length(column: str, max_length: int) -> Rule:
    """Require the trimmed value to have at most ``max_length`` characters."""
    return Rule(TOO_LONG, column, length(parsing.trimmed(column)) > max_length)


def non_negative(column: str) -> Rule:
    """Require the amount to be non-negative after rounding. Blank and unparseable values pass."""
    has_minus_sign = col(column).contains("-")
    return Rule(NEGATIVE, column, has_minus_sign & (parsing.locale_decimal(column) < 0))


@cache
def row_rules(spec: TableSpec) -> tuple[Rule, ...]:
    """Return all row-level rules for ``spec``, in order of reporting precedence."""
    fields = spec.kept_fields
    return (
        *(require_not_null(field.name) for field in fields if field.required),
        *(
            require_parseable(field.name, field.kind)
            for field in fields
            if field.kind is not FieldType.TEXT
        ),
        *(
            require_max_length(field.name, field.width)
            for field in fields
            if field.width
        ),
        *(non_negative(field.name) for field in fields if field.non_negative),
    )


def violates_any_rule(rules: Sequence[Rule]) -> Column:
    """Return whether a raw row violates any of ``rules``. The result is never null."""
    return reduce(or_, (rule.broken for rule in rules)).eqNullSafe(True)


@cache
def obeys_row_rules(spec: TableSpec) -> Column:
    """Return whether a raw row passes all :func:`row_rules`."""
    return ~violates_any_rule(row_rules(spec))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Keys containing a null are ignored."""
    key_counts = df.groupBy(*keys).agg(expr(f"count({', '.join(keys)}) AS row_count"))
    return key_counts.filter("row_count > 1")


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return duplicate or null primary key values with their ``row_count``."""
    key_counts = df.groupBy(key).agg(count("*").alias("row_count"))
    return key_counts.filter(isnull(key) | (col("row_count") > 1))


def find_foreign_key_violations(
    children: DataFrame, parents: DataFrame, key: str
) -> DataFrame:
    """Return foreign key values that have no matching parent, with their ``row_count``."""
    key_counts = children.groupBy(key).agg(count("*").alias("row_count"))
    return key_counts.join(parents, key, "left_anti")
