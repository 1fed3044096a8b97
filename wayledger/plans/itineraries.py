"""Itinerary analysis and consistency checks across legs, tickets and declared destinations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    posexplode,
    rank,
    split,
    substring_index,
    when,
)

from wayledger.functions.labels import (
    fold,
    fold_or_empty,
    normalized_place_label,
    is_label,
    place_label,
)
from wayledger.functions.measures import ratio
from wayledger.functions.parsing import blank_to_null
from wayledger.model import AGENCY, INVALID_LABEL, TRIP_ID
from wayledger.operators.graphs import page_rank
from wayledger.operators.joins import HotKeys, lookup_join, deduplicate_hot_keys
from wayledger.operators.sequences import with_next, with_previous
from wayledger.operators.summaries import sum_by_label
from wayledger.plans.questions import (
    MIN_TRIPS_PER_DESTINATION,
    destination_costs,
    state_traffic,
)
from wayledger.session import settle, settle_as_table

SEQUENCE = "sequencia_trecho"

# Sequence numbers are unique within a trip, so a block holds at most this many of its legs.
_LEGS_PER_BLOCK = 4096


def _with_place_labels(legs: DataFrame) -> DataFrame:
    return legs.withColumns(
        {
            "origin": place_label("origem_cidade", "origem_uf"),
            "destination": place_label("destino_cidade", "destino_uf"),
        }
    )


def _leg_block_id() -> Column:
    return F.expr(f"{SEQUENCE} DIV {_LEGS_PER_BLOCK}")


def legs_per_trip(legs: DataFrame) -> DataFrame:
    """Compute arriving legs per trip by state: near 1 for final stops, higher for stopovers."""
    return state_traffic(legs).withColumn(
        "legs_per_trip", ratio("qtd_trechos", "qtd_viagens")
    )


def destination_cost_and_traffic(
    trips: DataFrame, legs: DataFrame, min_trips: int = MIN_TRIPS_PER_DESTINATION
) -> DataFrame:
    """Rank destinations with at least ``min_trips`` trips by mean trip cost and by leg count.

    Ties share a rank.
    """
    return destination_costs(trips, legs, min_trips).withColumns(
        {
            "cost_rank": rank().over(Window.orderBy(desc("custo_medio"))),
            "traffic_rank": rank().over(Window.orderBy(desc("qtd_trechos"))),
        }
    )


def agency_mode_gaps(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """Count legs with a null or placeholder transport mode for each agency that has legs."""
    count_exprs = {
        "qtd_trechos": count("*"),
        "missing_legs": count_if(isnull("meio_transporte")),
        "invalid_legs": count_if(is_label("meio_transporte", INVALID_LABEL)),
    }
    counts_by_trip = legs.groupBy(TRIP_ID).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    measures = {name: F.sum(name) for name in count_exprs}
    return (
        sum_by_label(
            trips.join(counts_by_trip, TRIP_ID, "left"), AGENCY, "orgao", measures
        )
        .filter("qtd_trechos > 0")
        .withColumn(
            "invalid_rate", ratio("invalid_legs", F.expr("qtd_trechos - missing_legs"))
        )
    )


def itinerary_breaks(legs: DataFrame) -> DataFrame:
    """Find legs whose origin, date or sequence number is inconsistent with the previous leg."""
    sequenced_legs = _with_place_labels(legs.filter(isnotnull(SEQUENCE)))
    lag_cols = [SEQUENCE, "destination", "destino_data"]
    # Most origins match the previous destination exactly, which short-circuits normalization.
    text_differs = F.expr("origin != previous.destination")
    place_differs = text_differs & (fold("origin") != fold("previous.destination"))
    place_break = place_differs.eqNullSafe(True)
    time_break = F.expr("(origem_data < previous.destino_data) IS TRUE")
    sequence_gap = F.expr(f"{SEQUENCE} - previous.{SEQUENCE} > 1")
    has_break = place_break | time_break | sequence_gap
    return with_previous(
        sequenced_legs, TRIP_ID, [SEQUENCE], _leg_block_id(), lag_cols, where=has_break
    ).select(
        TRIP_ID,
        SEQUENCE,
        col(f"previous.{SEQUENCE}").alias("previous_sequence"),
        place_break.alias("place_break"),
        time_break.alias("time_break"),
        sequence_gap.alias("sequence_gap"),
    )


def stopovers_by_place(legs: DataFrame) -> DataFrame:
    """Count final arrivals, stopovers, overnight stays and total nights per place."""
    sequenced_legs = _with_place_labels(legs.filter(isnotnull(SEQUENCE)))
    arrivals = with_next(
        sequenced_legs, TRIP_ID, [SEQUENCE], _leg_block_id(), ["origem_data"]
    )
    arrivals = arrivals.withColumn(
        "waited", datediff("next.origem_data", "destino_data")
    )
    measures = {
        "arrivals": "count(*)",
        "endings": "count_if(next IS NULL)",
        "undated": "count_if(next IS NOT NULL AND waited IS NULL)",
        "stopovers": "count_if(waited <= 0)",
        "stays": "count_if(waited > 0)",
        "nights": "sum(greatest(waited, 0))",
    }
    return (
        arrivals.filter("destination IS NOT NULL")
        .groupBy("destination")
        .agg(*(F.expr(f"{measure} AS {name}") for name, measure in measures.items()))
        .groupBy(fold("destination").alias("place"))
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def split_destinations(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """Explode each trip's free-text destinations and flag whether a leg reached each city."""
    entries = array_remove(split("destinos", " *, *"), "")
    suffix = when(col("piece").contains("/"), substring_index("piece", "/", -1))
    prefix = left("piece", length("piece") - length(suffix) - 1)
    declared = trips.select(
        TRIP_ID, posexplode(entries).alias("position", "piece")
    ).select(
        TRIP_ID,
        (col("position") + 1).alias("item_no"),
        blank_to_null(coalesce(prefix, "piece")).alias("city"),
        blank_to_null(suffix).alias("state_or_country"),
    )
    # Silver has no empty city names, so an entry without a city never matches in the join.
    declared = declared.withColumn("town", fold_or_empty("city"))
    visited = (
        legs.filter("destino_cidade IS NOT NULL")
        .select(TRIP_ID, fold_or_empty("destino_cidade").alias("town"))
        .distinct()
        .withColumn("visited", lit(True))
    )
    return declared.join(visited, [TRIP_ID, "town"], "left").select(
        TRIP_ID,
        "item_no",
        "city",
        "state_or_country",
        isnotnull("visited").alias("reached"),
    )


def tickets_without_leg(
    tickets: DataFrame, legs: DataFrame, hot_trips: HotKeys = ()
) -> DataFrame:
    """Return tickets whose trip has no leg with the same origin and destination cities."""

    def normalize_cities(origin_col: str, destination_col: str) -> dict[str, Column]:
        return {
            "origin": fold_or_empty(origin_col),
            "destination": fold_or_empty(destination_col),
        }

    join_keys = [TRIP_ID, "origin", "destination"]
    leg_routes = legs.withColumns(normalize_cities("origem_cidade", "destino_cidade"))
    leg_routes = settle_as_table(leg_routes.select(*join_keys))
    leg_counts = leg_routes.groupBy(TRIP_ID).agg(count("*").alias("trip_legs"))
    # Deduplicate only hot keys; other trips have too few duplicate routes to justify a shuffle.
    route_lookup = deduplicate_hot_keys(leg_routes, TRIP_ID)
    outbound_cols = ["cidade_origem_ida", "cidade_destino_ida"]
    ticket_routes = tickets.dropna(subset=outbound_cols).withColumns(
        normalize_cities(*outbound_cols)
    )
    unmatched = lookup_join(
        ticket_routes, route_lookup, join_keys, "left_anti", by_hash=False
    )
    enriched = lookup_join(unmatched, leg_counts, [TRIP_ID], "left", hot_trips).fillna(
        0, ["trip_legs"]
    )
    return enriched.select(
        TRIP_ID, *outbound_cols, "data_emissao", "valor_passagem", "trip_legs"
    )


def place_hub_rank(legs: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each place's PageRank in the route graph, with inbound and outbound leg counts."""
    route_counts = legs.groupBy(
        "origem_cidade", "origem_uf", "destino_cidade", "destino_uf"
    ).count()
    normalized_routes = settle(
        route_counts.select(
            normalized_place_label("origem_cidade", "origem_uf").alias("source"),
            normalized_place_label("destino_cidade", "destino_uf").alias("target"),
            "count",
        )
    )
    edges = normalized_routes.filter("source != target").groupBy("source", "target")
    ranks = page_rank(edges.agg(F.sum("count").alias("weight")), iterations)
    return ranks.toDF("place", "legs_in", "legs_out", "score")
