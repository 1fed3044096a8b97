"""Forecast monthly trip cost per agency using exponential smoothing with a damped trend.

The method and its prediction intervals follow Hyndman et al. (2008), model (A, Ad, N). Series with
at least two years of history are seasonally adjusted first.
"""

from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from math import sqrt
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array_sort,
    col,
    count,
    expr,
    lit,
    max_by,
    months_between,
    reverse,
    sequence,
    shiftright,
    struct,
    transform,
    trunc,
    when,
)

from wayledger.functions.labels import month_label
from wayledger.functions.measures import cast_to_total_type
from wayledger.plans.spending import agency_months
from wayledger.session import settle


@dataclass(frozen=True)
class SmoothingParams:
    """Smoothing coefficients for the level (alpha) and trend (beta), and trend damping (phi)."""

    level: float = 0.7
    trend: float = 0.1
    damping: float = 0.8


def _end_of_longest_run(months: DataFrame) -> date | None:
    """Return the end of the longest run of consecutive months with trips, the latest if tied."""
    row_number = F.row_number().over(Window.orderBy("month"))
    calendar = (
        months.select("month")
        .distinct()
        .withColumn("run", add_months("month", -row_number))
    )
    runs = calendar.groupBy("run").agg(
        count("*").alias("months"), F.max("month").alias("end")
    )
    return runs.agg(max_by("end", struct("months", "end"))).first()[0]


def _monthly_series(trips: DataFrame, as_of: date | str | None) -> DataFrame:
    """Build each agency's monthly ``costs`` series through ``last_month``, filling gaps with 0."""
    monthly_costs = settle(agency_months(trips))
    last_month = trunc(
        lit(as_of or _end_of_longest_run(monthly_costs)).cast("date"), "month"
    )
    return (
        monthly_costs.withColumn("age", months_between(last_month, "month").cast("int"))
        .filter("age >= 0")
        .groupBy("orgao")
        .agg(
            F.max("age").alias("oldest"),
            count("*").alias("active_months"),
            expr(
                "map_from_entries(collect_list((age, double(custo_total)))) AS by_age"
            ),
        )
        .select(
            "orgao",
            "active_months",
            last_month.alias("last_month"),
            expr("transform(sequence(oldest, 0), age -> nvl(by_age[age], 0)) AS costs"),
        )
    )


def _median(values: Column) -> Column:
    sorted_values = array_sort(values)
    size = F.size(values)
    return (
        sorted_values[shiftright(size - 1, 1)] + sorted_values[shiftright(size, 1)]
    ) / 2


def _deseasonalize(series: DataFrame) -> DataFrame:
    """Seasonally adjust ``costs`` and add the 12 monthly components as ``seasons``, latest first.

    A month's component is its median deviation from the yearly median, over the complete ``years``.
    """
    years = col("years")
    reversed_costs = reverse("costs")

    def estimate_seasonality(lag: Column) -> Column:
        def compute_deviation(year: Column) -> Column:
            return reversed_costs[12 * year + lag] - _median(
                F.slice(reversed_costs, 12 * year + 1, 12)
            )

        median_deviation = _median(
            transform(sequence(lit(0), years - 1), compute_deviation)
        )
        return when(years > 1, median_deviation).otherwise(0.0)

    adjusted_sql = (
        "reverse(transform(reverse(costs), (cost, age) -> cost - seasons[age % 12]))"
    )
    return (
        series.withColumn("years", expr("int(size(costs) DIV 12)"))
        .withColumn("seasons", transform(lit(list(range(12))), estimate_seasonality))
        .withColumn("costs", expr(adjusted_sql))
    )


def _smooth(costs_col: str, smoothing: SmoothingParams) -> Column:
    """Return a series' final ``level`` and ``trend`` and its sum of ``squared`` one-step errors."""

    def make_state(level: Column, trend: Column, sse: Column) -> Column:
        return struct(level.alias("level"), trend.alias("trend"), sse.alias("squared"))

    def update_state(state: Column, cost: Column) -> Column:
        trend = smoothing.damping * state["trend"]
        error = cost - state["level"] - trend
        return make_state(
            state["level"] + trend + smoothing.level * error,
            trend + smoothing.trend * error,
            state["squared"] + error * error,
        )

    return aggregate(
        costs_col, make_state(col(costs_col)[0], lit(0.0), lit(0.0)), update_state
    )


def agency_spend_forecast(
    trips: DataFrame,
    months: int = 3,
    coverage: float = 0.9,
    as_of: date | str | None = None,
    smoothing: SmoothingParams = SmoothingParams(),
) -> DataFrame:
    """Forecast cost per agency and month, with a prediction interval at the ``coverage`` level.

    The model uses the actual net cost of every month through that of ``as_of``, so outliers widen
    the interval. ``as_of`` defaults to the end of the longest run of consecutive months with trips,
    which is robust to mistyped years and independent of trip volume. An agency with one active
    month has no error estimate yet, so its cost is used as the standard deviation.
    """
    trend_factors = list(
        accumulate(smoothing.damping ** (n + 1) for n in range(months))
    )
    variance_terms = (
        (smoothing.level + smoothing.trend * factor) ** 2 for factor in trend_factors
    )
    variances = accumulate(variance_terms, initial=1)
    z = NormalDist().inv_cdf((1 + coverage) / 2)
    horizon_sql = ", ".join(
        f"({months_ahead}, {factor}D, {z * sqrt(variance)}D)"
        for months_ahead, (factor, variance) in enumerate(
            zip(trend_factors, variances), start=1
        )
    )
    fitted = _deseasonalize(_monthly_series(trips, as_of)).select(
        "orgao",
        "last_month",
        "active_months",
        "years",
        "seasons",
        F.size("costs").alias("history_months"),
        _smooth("costs", smoothing).alias("fit"),
        expr(f"inline(array({horizon_sql})) AS (months_ahead, carried, spreads)"),
    )
    expected = expr(
        "fit.level + carried * fit.trend + seasons[pmod(-months_ahead, 12)]"
    )
    stddev = expr(
        "nvl(sqrt(try_divide(fit.squared, active_months - 1)), abs(fit.level))"
    )
    # Estimated seasonal components understate in-sample error and add out-of-sample error.
    margin = stddev * expr(
        "spreads * if(years > 1, sqrt((years + 1) / (years - 1)), 1)"
    )
    return fitted.select(
        "orgao",
        month_label(add_months("last_month", "months_ahead")).alias("forecast_month"),
        "months_ahead",
        cast_to_total_type(expected).alias("expected_cost"),
        cast_to_total_type(expected - margin).alias("low_cost"),
        cast_to_total_type(expected + margin).alias("high_cost"),
        "history_months",
    )
