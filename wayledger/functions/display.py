"""Column expressions that format values for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bround,
    concat,
    format_number,
    left,
    lit,
    right,
    translate,
)

from wayledger.functions.measures import Value, ratio


def currency(amount: Value) -> Column:
    """Format an amount as BRL (``R$ 1.234,50``), rounding half to even and preserving nulls."""
    formatted = format_number(bround(amount, 2), 2)
    return concat(lit("R$ "), translate(formatted, ",.", ".,"))


def truncate_name(name: Value, length: int = 45) -> Column:
    """Truncate a name to fit a chart axis."""
    return left(name, lit(length))


def format_short_label(
    key: Value, name: Value, key_length: int = 6, name_length: int = 28
) -> Column:
    """Build a label from a key suffix and a truncated name: ``000123 (Ministério…)``."""
    key_suffix = right(key, lit(key_length))
    return concat(key_suffix, lit(" ("), truncate_name(name, name_length), lit(")"))


def in_millions(amount: Value) -> Column:
    """Convert an amount to millions without rounding."""
    return ratio(amount, lit(1_000_000))
