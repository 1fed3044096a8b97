"""Ticket fare analysis by route, booking lead time and multi-hop path."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, expr, floor, lit

from wayledger.functions.labels import (
    fold,
    fold_or_empty,
    normalized_place_label,
    is_label,
)
from wayledger.functions.measures import TOTAL_TYPE, cast_to_total_type, exact_mean
from wayledger.model import TRIP_ID, URGENT
from wayledger.operators.graphs import find_shortest_paths
from wayledger.operators.joins import HotKeys, lookup_join
from wayledger.operators.ranking import compute_order_statistics
from wayledger.session import settle

FARE = "valor_passagem"

_LEAD_TIME_BUCKET = """
    CASE WHEN notice IS NULL THEN 'unknown'
         WHEN notice < 0 THEN 'after_start'
         WHEN notice <= 6 THEN '0_6'
         WHEN notice <= 14 THEN '7_14'
         WHEN notice <= 29 THEN '15_29'
         ELSE '30_plus' END
"""


def _format_route_endpoint(endpoint: str) -> Column:
    """Format an outbound endpoint as ``city/state/country``; foreign locations have no state."""
    parts = ", ".join(
        f"nvl({part}_{endpoint}_ida, '')" for part in ("cidade", "uf", "pais")
    )
    return fold(f"concat_ws('/', {parts})")


def route_fares(tickets: DataFrame) -> DataFrame:
    """Compute the minimum, exact median and maximum fare per directed route and transport mode."""
    tickets_with_route = tickets.dropna(
        subset=["cidade_origem_ida", "cidade_destino_ida"]
    )
    priced_tickets = tickets_with_route.filter(col(FARE) > 0)
    route_cols = {
        "origin": _format_route_endpoint("origem"),
        "destination": _format_route_endpoint("destino"),
        "transport_mode": fold_or_empty("meio_transporte"),
    }
    positions = {
        "min_fare": lambda n: lit(1),
        "lower_middle": lambda n: floor((n + 1) / 2),
        "upper_middle": lambda n: floor(n / 2) + 1,
        "max_fare": lambda n: n,
    }
    return compute_order_statistics(
        priced_tickets.withColumns(route_cols), list(route_cols), FARE, positions
    ).selectExpr(
        *route_cols,
        "row_count AS tickets",
        "min_fare",
        "CAST((lower_middle + upper_middle) / 2 AS decimal(11,3)) AS median_fare",
        "max_fare",
    )


def ticket_lead_time(
    trips: DataFrame, tickets: DataFrame, hot_trips: HotKeys = ()
) -> DataFrame:
    """Aggregate tickets and fares by urgency and lead time bucket (days from issue to departure)."""
    departures = trips.select(TRIP_ID, "data_inicio", "viagem_urgente")
    return (
        lookup_join(tickets, departures, [TRIP_ID], hot=hot_trips)
        .withColumn("notice", datediff("data_inicio", "data_emissao"))
        .groupBy(
            is_label("viagem_urgente", URGENT).eqNullSafe(True).alias("urgent"),
            expr(_LEAD_TIME_BUCKET).alias("notice_band"),
        )
        .agg(
            count("*").alias("tickets"),
            cast_to_total_type(F.sum(FARE)).alias("total_fare"),
            exact_mean(F.sum(FARE), count(FARE)).alias("mean_fare"),
        )
    )


def cheapest_fare_paths(tickets: DataFrame) -> DataFrame:
    """Find the lowest-fare path from the origin with the most tickets to every reachable place."""
    origin_cols = ("cidade_origem_ida", "uf_origem_ida")
    destination_cols = ("cidade_destino_ida", "uf_destino_ida")
    edges = settle(
        tickets.filter(col(FARE) > 0)
        .groupBy(*origin_cols, *destination_cols)
        .agg(F.min(FARE).alias("price"), count("*").alias("tickets"))
        .groupBy(
            normalized_place_label(*origin_cols).alias("source"),
            normalized_place_label(*destination_cols).alias("target"),
        )
        .agg(F.min("price").alias("price"), F.sum("tickets").alias("tickets"))
    ).filter("source != target")
    departure_counts = edges.groupBy("source").agg(F.sum("tickets").alias("tickets"))
    top_origin = departure_counts.orderBy(desc("tickets"), "source").first()
    start_node = lit(top_origin.source if top_origin else None).cast("string")
    direct_fares = edges.filter(col("source") == start_node).selectExpr(
        "target AS node", "price"
    )
    seed = tickets.sparkSession.range(1, numPartitions=1).select(
        start_node.alias("node")
    )
    return (
        find_shortest_paths(edges.drop("tickets"), seed, TOTAL_TYPE)
        .join(direct_fares, "node", "left")
        .select("node", start_node, "cost", "hops", "price")
        .toDF("place", "start_place", "total_fare", "hops", "direct_fare")
    )
