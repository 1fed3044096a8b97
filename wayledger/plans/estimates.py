"""Approximate aggregations using bounded-size sketches that are built per task and then merged."""

from math import ceil, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from wayledger.functions.labels import fold, normalized_place_label, month_label
from wayledger.model import AGENCY, TRIP_ID

# 2^14 registers: at most 16 kB per sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14


def build_state_month_sketches(legs: DataFrame) -> DataFrame:
    """Build an exact leg count and a trip id HLL sketch per destination state and arrival month."""
    state = fold("destino_uf").alias("state_name")
    return (
        legs.filter("destino_uf IS NOT NULL")
        .groupBy(state, month_label("destino_data").alias("arrival_month"))
        .agg(
            count("*").alias("qtd_trechos"),
            hll_sketch_agg(TRIP_ID, _SKETCH_BITS).alias("trip_sketch"),
        )
    )


def estimate_trips_per_state(sketches: DataFrame) -> DataFrame:
    """Estimate distinct trips per state and month from sketches, with an 'all' months rollup."""
    state_rollup = sketches.groupBy(
        "state_name", lit("all").alias("arrival_month")
    ).agg(
        F.sum("qtd_trechos").alias("qtd_trechos"),
        hll_union_agg("trip_sketch").alias("trip_sketch"),
    )
    estimate = hll_sketch_estimate("trip_sketch")
    return (
        sketches.unionByName(state_rollup)
        .withColumn("approx_trips", estimate)
        .drop("trip_sketch")
    )


def cost_quantiles(
    trips: DataFrame, percents: tuple[int, ...] = (50, 90, 99), accuracy: int = 10_000
) -> DataFrame:
    """Estimate trip cost percentiles per agency, with relative rank error <= 1 / ``accuracy``."""
    cost_cents = (col("valor_total") * 100).cast("bigint")
    probabilities = [percent / 100 for percent in percents]
    agency_quantiles = trips.groupBy(fold(AGENCY).alias("folded")).agg(
        F.min(AGENCY).alias("orgao"),
        count("*").alias("qtd_viagens"),
        percentile_approx(cost_cents, probabilities, accuracy).alias("quantiles"),
    )
    percentile_map = map_from_arrays(lit(list(percents)), "quantiles")
    return agency_quantiles.select(
        "*", explode(percentile_map).alias("pct", "cents")
    ).selectExpr(
        "orgao",
        "pct",
        "qtd_viagens",
        "CAST(cents * 0.01BD AS decimal(12,2)) AS approx_cost",
    )


def busy_routes(legs: DataFrame, share: float = 0.002) -> DataFrame:
    """Find heavy-hitter routes among legs with a known origin and destination.

    Returns every route with at least ``share`` of those legs, and none with less than half of that.
    A frequent-items sketch with m counters has an error of at most 3.5 / m of the total count. It
    is sized to keep the error within ``share`` / 4, and results are filtered at 0.75 * ``share``.
    """
    num_counters = 2 ** ceil(log2(14 / share))
    complete_legs = legs.dropna(
        subset=["origem_cidade", "origem_uf", "destino_cidade", "destino_uf"]
    )
    routes = complete_legs.select(
        normalized_place_label("origem_cidade", "origem_uf").alias("origin"),
        normalized_place_label("destino_cidade", "destino_uf").alias("destination"),
    )
    # The sketch takes a single string key. Prefix it with the origin's length to split it later.
    route_key_expr = "concat(lpad(length(origin), 4, '0'), origin, destination)"
    summary = routes.agg(
        count("*").alias("total_legs"),
        expr(
            f"approx_top_k({route_key_expr}, {ceil(2 / share)}, {num_counters})"
        ).alias("busiest"),
    )
    return (
        summary.selectExpr("total_legs", "inline(busiest) AS (route, approx_legs)")
        .filter(col("approx_legs") >= 0.75 * share * col("total_legs"))
        .selectExpr(
            "substr(route, 5, int(left(route, 4))) AS origin",
            "substr(route, 5 + int(left(route, 4))) AS destination",
            "approx_legs",
            "total_legs",
        )
    )
