"""Tests comparing graph queries with brute-force results, and sketches with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

from tests import brute_force
from tests.support import assert_same_rows, read_rows, run_reference_sql
from wayledger.plans import estimates
from wayledger.queries import audits, routes, spending


def read_complete_routes(data_dir):
    endpoints = (
        (leg["origin"], leg["destination"])
        for leg in run_reference_sql(data_dir, "placed_legs")
    )
    return [route for route in endpoints if all(route)]


def test_place_hub_rank(spark, messy_dir):
    edges = [
        (origin, target)
        for origin, target in read_complete_routes(messy_dir)
        if origin != target
    ]
    out_degree, in_degree = (Counter(nodes) for nodes in zip(*edges))
    scores = brute_force.page_rank(edges)
    expected = [
        (place, in_degree[place], out_degree[place], score)
        for place, score in scores.items()
    ]
    assert_same_rows(routes.place_hub_rank(spark, messy_dir), expected)


def test_cheapest_fare_paths(spark, messy_dir):
    def get_place(ticket, endpoint):
        parts = ticket[f"cidade_{endpoint}_ida"], ticket[f"uf_{endpoint}_ida"]
        return brute_force.fold("/".join(parts)) if all(parts) else None

    tickets = run_reference_sql(messy_dir, "tickets_without_ids")
    edges = [
        (get_place(t, "origem"), get_place(t, "destino"), t["valor_passagem"])
        for t in tickets
    ]
    edges = [edge for edge in edges if all(edge) and edge[0] != edge[1]]
    departures = Counter(source for source, _, _ in edges)
    start = min(departures, key=lambda source: (-departures[source], source))
    expected = [
        (
            node,
            start,
            *best,
            min((p for s, t, p in edges if (s, t) == (start, node)), default=None),
        )
        for node, best in brute_force.shortest_paths(edges, start).items()
    ]
    assert_same_rows(routes.cheapest_fare_paths(spark, messy_dir), expected)


def test_traveller_identities(spark, messy_dir):
    names_by_cpf = defaultdict(Counter)
    for row in read_rows(messy_dir, "raw_viagem"):
        cpf, name = (
            (row[c] or "").strip(" ") for c in ("cpf_viajante", "nome_viajante")
        )
        if cpf and name and brute_force.fold(name) != "nome sob reserva":
            names_by_cpf[cpf][brute_force.fold(name)] += 1
    expected = []
    for cpf, names in names_by_cpf.items():
        edges = [
            pair
            for pair in combinations(names, 2)
            if brute_force.edit_distance(*pair) <= 2
        ]
        roots = brute_force.connected_component_roots(names, edges)
        for name, row_count in names.items():
            total = sum(names[other] for other in names if roots[other] == roots[name])
            expected.append((cpf, name, row_count, roots[name], total))
    assert_same_rows(audits.traveller_identities(spark, messy_dir), expected)


def test_distinct_trip_estimates_are_within_five_percent(spark, messy_dir):
    trip_ids = defaultdict(list)
    for leg in run_reference_sql(messy_dir, "legs_without_ids"):
        if leg["destino_uf"]:
            month = f"{leg['destino_data']:%Y-%m}" if leg["destino_data"] else "unknown"
            for period in (month, "all"):
                trip_ids[brute_force.fold(leg["destino_uf"]), period].append(
                    leg["id_viagem"]
                )
    result = routes.approx_trips_per_state(spark, messy_dir).collect()
    expected = [(*key, len(ids)) for key, ids in trip_ids.items()]
    assert sorted(row[:3] for row in result) == sorted(expected)
    for row in result:
        exact_count = len(set(trip_ids[row[:2]]))
        assert abs(row.approx_trips - exact_count) <= max(2, 0.05 * exact_count)


def test_cost_quantiles_are_observed_values_within_rank_tolerance(spark, messy_dir):
    costs = defaultdict(list)
    for trip in run_reference_sql(messy_dir, "agency_trips"):
        costs[trip["orgao"]].append(trip["valor_total"])
    result = spending.approx_cost_quantiles(spark, messy_dir).collect()
    expected = [
        (agency, pct, len(costs[agency])) for agency in costs for pct in (50, 90, 99)
    ]
    assert sorted(row[:3] for row in result) == sorted(expected)
    for agency, pct, size, cost in result:
        sorted_costs = sorted(costs[agency])
        tolerance = 0.002 * size + 1
        min_rank = bisect_left(sorted_costs, cost) + 1
        max_rank = bisect_right(sorted_costs, cost)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= size * pct / 100 <= max_rank + tolerance
        )


def test_busy_routes_includes_all_heavy_hitters(spark, messy_dir):
    exact = Counter(read_complete_routes(messy_dir))
    result = {
        row[:2]: row for row in routes.approx_busy_routes(spark, messy_dir).collect()
    }
    assert result.keys() >= {
        route for route, count in exact.items() if count >= 0.002 * exact.total()
    }
    for route, row in result.items():
        assert row.total_legs == exact.total()
        assert (
            abs(row.approx_legs - exact[route]) <= 0.001 * exact.total() <= exact[route]
        )


def test_busy_routes_when_cardinality_exceeds_sketch_capacity(spark):
    city = "CASE WHEN id % 500 = 0 THEN 'busy' WHEN id % 1100 = 1 THEN 'calm' ELSE string(id) END"
    legs = spark.range(100_000).selectExpr(
        f"{city} AS origem_cidade",
        "'A' AS origem_uf",
        "'B' AS destino_cidade",
        "'C' AS destino_uf",
    )
    [route] = estimates.busy_routes(legs).collect()
    assert route[:2] == ("busy/a", "b/c") and abs(route.approx_legs - 200) <= 100
