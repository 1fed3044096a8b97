"""Tests for the shuffle behaviour and edge cases of the leg analyses. All data is synthetic."""

import pytest

from tests.support import (
    assert_same_rows,
    collect_multiset,
    make_leg,
    get_physical_plan,
    make_ticket,
    trip,
)
from wayledger.plans import itineraries, questions
from wayledger.queries import routes

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def make_intrastate_leg(trip_id, sequence, origin, destination, **overrides):
    """Build a raw leg between two cities in the same state."""
    city_fields = {"origem_cidade": origin, "destino_cidade": destination}
    return make_leg(
        trip_id, sequence, origem_uf="X", destino_uf="X", **city_fields, **overrides
    )


def create_chained_legs(spark, num_trips, legs_per_trip, cities=1000):
    """Create Silver legs that each start where the previous one ended, cycling over ``cities``."""
    return spark.range(num_trips * legs_per_trip, numPartitions=4).selectExpr(
        f"string(id DIV {legs_per_trip}) AS id_viagem",
        f"int(id % {legs_per_trip} + 1) AS sequencia_trecho",
        f"concat('C', id % {legs_per_trip} % {cities}) AS origem_cidade",
        f"concat('C', (id % {legs_per_trip} + 1) % {cities}) AS destino_cidade",
        "'X' AS origem_uf",
        "'X' AS destino_uf",
        "date_from_unix_date(int(id)) AS origem_data",
        "date_from_unix_date(int(id)) AS destino_data",
    )


def create_tickets_for_legs(legs):
    """Create one Silver ticket for each row of ``legs``."""
    return legs.selectExpr(
        "id_viagem",
        "origem_cidade AS cidade_origem_ida",
        "destino_cidade AS cidade_destino_ida",
        "origem_data AS data_emissao",
        "CAST(1 AS decimal(10,2)) AS valor_passagem",
    )


def create_trips_with_costs(spark, num_trips):
    """Create Silver trips whose total cost equals their numeric ID."""
    cost_expr = "CAST(id AS decimal(12,2)) AS valor_total"
    return spark.range(num_trips).selectExpr("string(id) AS id_viagem", cost_expr)


def collect_shuffle_metrics(df):
    """Execute ``df`` and return the records written and column types for each shuffle."""

    def walk_plan(node):
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            yield records_written, [
                field.dataType().typeName() for field in node.schema().fields()
            ]
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


def test_continuous_trips_reshuffle_only_their_last_leg(spark):
    cross_block, within_block = collect_shuffle_metrics(
        itineraries.itinerary_breaks(create_chained_legs(spark, 100, 10))
    )
    assert (within_block[0], cross_block[0]) == (1000, 100)
    assert "struct" not in within_block[1]


def test_long_continuous_trip_reshuffles_only_block_boundaries(spark):
    result = itineraries.itinerary_breaks(create_chained_legs(spark, 1, 10_000))
    assert [row_count for row_count, _ in collect_shuffle_metrics(result)] == [
        5,
        10_000,
    ]
    assert result.isEmpty()


def test_itinerary_breaks_handles_edge_cases_and_block_boundaries(spark, dataset):
    legs = [
        make_intrastate_leg("1", 1, "A", "São"),
        make_intrastate_leg("1", 2, "SAO", None, destino_data="2/1/2025"),
        make_intrastate_leg("1", 3, "B", "C", origem_data="1/1/2025"),
        *[make_intrastate_leg("1", 4, "C", "D")] * 2,
        make_intrastate_leg("1", 5, "D", "E"),
        make_intrastate_leg("1", "", "Y", "Z"),
        make_intrastate_leg("2", 4095, "A", "B"),
        make_intrastate_leg("2", 4096, "b", "C"),
        make_intrastate_leg("2", 8191, "C", "D", destino_data="2/1/2025"),
        make_intrastate_leg("2", 8192, "E", "F", origem_data="1/1/2025"),
        make_intrastate_leg("2", 2**31 - 1, "F", "G"),
        make_intrastate_leg("3", 5000, "A", "B"),
        *(
            make_intrastate_leg(trip_id, n, "A", "B")
            for trip_id in (None, "twice", "unknown")
            for n in (1, 3)
        ),
    ]
    trips = [trip(trip_id) for trip_id in ("1", "2", "3", None, "twice", "twice")]
    expected = [
        ("1", 3, 2, False, True, False),
        ("1", 5, 3, True, False, True),
        ("2", 8191, 4096, False, False, True),
        ("2", 8192, 8191, True, True, False),
        ("2", 2**31 - 1, 8192, False, False, True),
    ]
    data = dataset(raw_viagem=trips, raw_trecho=legs)
    assert_same_rows(routes.itinerary_breaks(spark, data.folder), expected)
    assert routes.itinerary_breaks(spark, dataset().folder).isEmpty()


def test_ticket_join_shuffles_legs_once_with_only_join_keys(spark):
    tickets = create_tickets_for_legs(create_chained_legs(spark, 5, 11))
    shuffles = collect_shuffle_metrics(
        itineraries.tickets_without_leg(tickets, create_chained_legs(spark, 100, 10))
    )
    assert [shuffle for shuffle in shuffles if shuffle[0] > 100] == [
        (1000, ["string"] * 3)
    ]


def test_hot_trip_routes_are_deduplicated_before_shuffle(spark):
    tickets = create_tickets_for_legs(create_chained_legs(spark, 1, 2))
    result = itineraries.tickets_without_leg(
        tickets, create_chained_legs(spark, 1, 40_000, cities=2)
    )
    assert max(row_count for row_count, _ in collect_shuffle_metrics(result)) <= 8
    assert collect_multiset(result, "cidade_destino_ida", "trip_legs") == {
        ("C2", 40_000): 1
    }


def test_hot_route_tickets_trigger_skew_join(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    tickets = create_tickets_for_legs(create_chained_legs(spark, 1, 40_000, cities=1))
    result = itineraries.tickets_without_leg(
        tickets, create_chained_legs(spark, 100, 2)
    )
    assert len(result.collect()) == 40_000
    assert "skew=true" in get_physical_plan(result)


def test_tickets_without_leg_handles_edge_cases(spark, dataset):
    def make_route_ticket(trip_id, origin, destination):
        return make_ticket(
            trip_id, cidade_origem_ida=origin, cidade_destino_ida=destination
        )

    legs = [
        *[make_intrastate_leg("1", "", "São", "B")] * 2,
        *[make_intrastate_leg("1", 1, "B", "C")] * 2,
        make_intrastate_leg("1", 2, None, "D"),
        make_intrastate_leg(None, 1, "A", "B"),
    ]
    tickets = [
        make_route_ticket("1", "SAO", "b"),
        *[make_route_ticket("1", "B", "São")] * 2,
        make_route_ticket(" 1", "B", "C"),
        make_route_ticket("1", None, "E"),
        make_route_ticket("1", "", "E"),
        *(
            make_route_ticket(trip_id, "A", "B")
            for trip_id in ("no legs", None, "twice", "unknown")
        ),
    ]
    trips = [trip(trip_id) for trip_id in ("1", "no legs", None, "twice", "twice")]
    data = dataset(raw_viagem=trips, raw_trecho=legs, raw_passagem=tickets)
    result = routes.tickets_without_leg(spark, data.folder).drop(
        "data_emissao", "valor_passagem"
    )
    expected = [
        *[("1", "B", "São", 3)] * 2,
        ("1", "B", "C", 3),
        ("no legs", "A", "B", 0),
    ]
    assert_same_rows(result, expected)
    assert routes.tickets_without_leg(spark, dataset().folder).isEmpty()


def test_cost_join_and_per_trip_aggregation_share_a_shuffle(spark):
    trips = create_trips_with_costs(spark, 100)
    legs = create_chained_legs(spark, 100, 10)
    result = questions.top_destinations_by_mean_cost(trips, legs)
    assert [
        shuffle for shuffle in collect_shuffle_metrics(result) if shuffle[0] > 100
    ] == [
        (1000, ["string", "string"]),
        (1000, ["string", "string"]),
    ]
    ranked_places = enumerate(["C1/X", "C10/X", "C2/X"], start=1)
    assert_same_rows(
        result, [(rank, place, 100, 49.5) for rank, place in ranked_places]
    )
    assert questions.top_destinations_by_mean_cost(trips, legs.limit(0)).isEmpty()
    assert questions.top_destinations_by_mean_cost(trips.limit(0), legs).isEmpty()


def test_hot_trip_is_aggregated_by_destination_before_shuffle(spark):
    legs = create_chained_legs(spark, 1, 40_000, cities=2)
    result = questions.destination_costs(
        create_trips_with_costs(spark, 1), legs, min_trips=1
    )
    assert max(row_count for row_count, _ in collect_shuffle_metrics(result)) <= 8
    assert_same_rows(result, [("C0/X", 20_000, 1, 0), ("C1/X", 20_000, 1, 0)])
