"""Money and duration arithmetic. Monetary amounts use decimal types throughout."""

from collections.abc import Sequence
from functools import reduce
from operator import add, sub

from pyspark.sql import Column
from pyspark.sql.functions import bround, coalesce, col, datediff, lit, try_divide

type Value = Column | str

TOTAL_TYPE = "decimal(22,2)"
MEAN_TYPE = "decimal(16,6)"


def _to_column(value: Value) -> Column:
    return col(value) if isinstance(value, str) else value


def or_zero(value: Value) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def net_total(plus: Sequence[Value], minus: Sequence[Value] = ()) -> Column:
    """Sum ``plus`` and subtract ``minus``, treating nulls as 0. The result may be negative."""
    return reduce(sub, map(or_zero, minus), reduce(add, map(or_zero, plus)))


def inclusive_days(start_date: Value, end_date: Value) -> Column:
    """Return the inclusive day count (1 for a same-day trip), or null if either date is null."""
    return datediff(end_date, start_date) + 1


def cast_to_total_type(amount: Value) -> Column:
    """Cast an amount to the decimal type used for all monetary totals."""
    return _to_column(amount).cast(TOTAL_TYPE)


def exact_mean(total: Value, count: Value, data_type: str = MEAN_TYPE) -> Column:
    """Return ``total / count`` rounded half away from zero, or null if ``count`` is 0.

    Spark's built-in ``avg`` uses floating point for low-precision decimals and, unlike a sum and
    a count, its results cannot be merged across partial aggregates.
    """
    return try_divide(cast_to_total_type(total), count).cast(data_type)


def ratio(numerator: Value, denominator: Value) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null on division by zero."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def percentage(part: Value, total: Value) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half to even to one decimal place."""
    unrounded = try_divide(cast_to_total_type(_to_column(part) * 100), total)
    return bround(unrounded, 1).cast("decimal(4,1)")
