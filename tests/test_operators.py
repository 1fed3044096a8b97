"""Tests comparing generic operators with brute force, with a hot key in a third of the rows."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, expr, floor, lit, struct

from tests import brute_force
from tests.support import assert_same_rows, collect_multiset, get_physical_plan
from wayledger.operators import (
    constraints,
    graphs,
    joins,
    ranking,
    sequences,
    summaries,
)
from wayledger.operators.intervals import find_overlapping_pairs
from wayledger.operators.merging import select_newer_rows
from wayledger.operators.similarity import find_near_duplicate_pairs

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

SCHEMA = "owner string, value int, id int"


@pytest.fixture
def chance():
    return random.Random(5)


@pytest.fixture
def rows(chance):
    """Return rows with a hot owner, a null owner and a hot value, sorted by owner, value and id."""
    owners = ["hot"] * 20 + [None] * 3 + [f"o{i}" for i in range(37)]
    random_rows = [
        (chance.choice(owners), chance.choice([0, chance.randint(-50, 50)]), row_id)
        for row_id in range(900)
    ]
    return sorted(
        [*random_rows, ("alone", 1, -1)], key=lambda row: (row[0] or "", *row[1:])
    )


def group_by_owner(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def test_running_totals_per_group(spark, rows):
    expected = [
        (*row, rank, running, len(group), sum(value for _, value, _ in group))
        for group in group_by_owner(rows)
        for rank, (row, running) in enumerate(
            zip(group, accumulate(r[1] for r in group)), start=1
        )
    ]
    measures = {"rank": lit(1), "running": col("value")}
    df = spark.createDataFrame(rows[::-1], SCHEMA)
    result = ranking.with_running_totals(df, ["owner"], ["value", "id"], measures)
    assert_same_rows(result, expected)


def test_global_rank_has_no_gaps_even_for_identical_rows(spark, rows):
    values = spark.createDataFrame(rows, SCHEMA).select("value")
    expected = zip(
        sorted((row[1] for row in rows), reverse=True), range(1, len(rows) + 1)
    )
    assert_same_rows(ranking.with_rank(values, [desc("value")], "rank"), expected)


def test_order_statistics(spark, rows):
    positions = {"first": lambda size: lit(1), "middle": lambda size: ceil(size / 2)}
    df = spark.createDataFrame(rows, SCHEMA)
    result = ranking.compute_order_statistics(df, ["owner"], "value", positions)
    expected = [
        (g[0][0], len(g), g[0][1], g[(len(g) - 1) // 2][1])
        for g in group_by_owner(rows)
    ]
    assert_same_rows(result, expected)


@pytest.mark.parametrize("block_size", [1, 7, 10_000])
def test_lag_and_lead_across_sparse_blocks(spark, rows, block_size):
    args = ("owner", ["id"], floor(col("id") / block_size), ["id"])
    result = sequences.with_previous(spark.createDataFrame(rows, SCHEMA), *args)
    result = sequences.with_next(result, *args).select("id", "previous.id", "next.id")
    id_groups = [sorted(row[2] for row in group) for group in group_by_owner(rows)]
    assert_same_rows(
        result,
        [t for ids in id_groups for t in zip(ids, [None, *ids], [*ids[1:], None])],
    )


@pytest.mark.parametrize("block_size", [1, 7, 300, 10_000])
@pytest.mark.parametrize(
    "condition", ["value > previous.id % 9", "previous IS NULL OR value = 0"]
)
def test_with_previous_filter_pushdown_matches_post_filter(
    spark, rows, block_size, condition
):
    df = spark.createDataFrame([*rows, ("hot", None, -900), ("hot", 20, -2)], SCHEMA)
    args = (df, "owner", ["id"], floor(col("id") / block_size), ["id"])
    expected = collect_multiset(sequences.with_previous(*args).filter(condition))
    assert expected
    assert (
        collect_multiset(sequences.with_previous(*args, where=expr(condition)))
        == expected
    )


@pytest.mark.parametrize("min_days", [1, 2, 20])
def test_overlapping_pairs(spark, chance, min_days):
    intervals = []
    for interval_id in range(150):
        start = date(1969, 11, 1) + timedelta(chance.randrange(120))
        end = start + timedelta(chance.choice([-2, 0, 1, 2, 16, 40, 4000]))
        intervals.append(
            (chance.choice(["a", "a", "b", None]), interval_id, start, end)
        )
    expected = [
        (a[0], a[1], b[1], max(a[2], b[2]), overlap_days)
        for a, b in combinations(intervals, 2)
        if a[0] and a[0] == b[0]
        if (overlap_days := (min(a[3], b[3]) - max(a[2], b[2])).days + 1) >= min_days
    ]
    undated = ("a", -1, None, None)
    df = spark.createDataFrame([*intervals, undated], "o string, k int, f date, l date")
    assert_same_rows(find_overlapping_pairs(df, "o", "k", "f", "l", min_days), expected)


@pytest.mark.parametrize("bucket_size", [2, 32])
def test_near_duplicate_pairs_in_small_and_large_groups(spark, chance, bucket_size):
    def add_typos(text):
        for _ in range(chance.randint(0, 3)):
            pos = chance.randint(0, len(text))
            replacement = chance.choice(["", "a", "b", "🚆"])
            text = text[:pos] + replacement + text[pos + chance.randint(0, 1) :]
        return text

    base_texts = [
        "".join(chance.choices("abcd ", k=size)) for size in (1, 3, 4, 7, 11, 18)
    ]
    groups = {
        "crowded": sorted(
            {add_typos(base_text) for base_text in base_texts for _ in range(40)}
        ),
        "small": sorted({add_typos(base_texts[3]) for _ in range(10)}),
        "one prefix": sorted(
            {f"maria aparecida {chance.randrange(10**4)}" for _ in range(80)}
        ),
        "alone": base_texts[:1],
    }
    texts = [(name, text) for name, group in groups.items() for text in group]
    expected = [
        (name, high, low)
        for name, group in groups.items()
        for low, high in combinations(group, 2)
        if brute_force.edit_distance(low, high) <= 2
    ]
    df = spark.createDataFrame(texts, "g string, t string")
    assert_same_rows(find_near_duplicate_pairs(df, "g", "t", bucket_size), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark, chance):
    chain = chance.sample(range(150), 150)
    edges = [*zip(chain, chain[1:]), *((400, leaf) for leaf in range(300, 400))]
    edges += [tuple(chance.sample(range(500, 600), 2)) for _ in range(60)]
    roots = brute_force.connected_component_roots(
        {node for edge in edges for node in edge}, edges
    )
    df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "high int, low int"
    )
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(graphs.connected_components(df), expected)


@pytest.mark.parametrize("links", ["ab ab ac bc cd ea ed", "ab bc ca ca cb"])
def test_page_rank_with_and_without_dangling_nodes(spark, links):
    links = [tuple(link) for link in links.split()]
    edges = [(*link, weight) for link, weight in Counter(links).items()]
    df = spark.createDataFrame(edges, "source string, target string, weight long")
    result = graphs.page_rank(df, iterations=5).select("node", "score")
    assert_same_rows(result, brute_force.page_rank(links, iterations=5).items())


def test_shortest_paths_prefer_lowest_cost_then_fewest_hops(spark):
    edges = [(n, n + 1, 1) for n in range(13)] + [
        (0, 13, 99),
        (0, 3, 3),
        (13, 0, 1),
        (50, 0, 1),
    ]
    df = spark.createDataFrame(edges, "source int, target int, price long")
    result = graphs.find_shortest_paths(df, spark.sql("SELECT 0 AS node"), "bigint")
    expected = [
        (node, *best) for node, best in brute_force.shortest_paths(edges, 0).items()
    ]
    assert_same_rows(result, expected)


def test_key_is_counted_once_across_label_variants(spark):
    visits = [
        ("SP", "a", 5),
        ("sp", "a", 5),
        ("sp", "b", 1),
        ("Pará", "a", 5),
        (None, "c", 9),
    ]
    df = spark.createDataFrame(visits, "state string, trip string, cost int")
    result = summaries.aggregate_distinct_by_label(df, "state", "trip", "cost")
    assert_same_rows(result, [("SP", 3, 2, 6), ("Pará", 1, 1, 5)])


@pytest.mark.parametrize(("value", "sp_keys"), [("cost", 3), (None, 2)])
def test_aggregate_with_parents_matches_join_then_aggregate(spark, value, sp_keys):
    visits = [
        ("SP", "a"),
        ("sp", "a"),
        ("sp", "a"),
        ("sp", "b"),
        ("pará", "c"),
        ("Pará", "d"),
    ]
    visits += [
        ("PARA", "orphan"),
        ("PARA", None),
        (None, "a"),
        ("", "c"),
        ("RJ", "orphan"),
    ]
    costs = [
        ("a", 5),
        ("b", 1),
        ("b", 1),
        ("b", 2),
        ("c", None),
        ("c", None),
        ("d", 7),
        (None, 9),
    ]
    df = spark.createDataFrame(visits, "state string, trip string")
    parents = spark.createDataFrame(costs, "trip string, cost int")
    expected = summaries.aggregate_distinct_by_label(
        df.join(parents, "trip"), "state", "trip", value
    )
    result = summaries.aggregate_distinct_by_label(
        df, "state", "trip", value, parents=parents
    )
    assert result.dtypes == expected.dtypes and collect_multiset(
        result
    ) == collect_multiset(expected)
    counts = result.select("state", "row_count", "key_count")
    assert_same_rows(counts, [("SP", 6, sp_keys), ("Pará", 3, 2), ("", 2, 1)])


def test_select_newer_rows_returns_latest_change_and_skips_stale_ones(spark):
    schema = "key string, value string, version int"
    existing = [("a", "base", None), ("b", "newer", 5), ("c", "untouched", None)]
    changes = [("a", "first", 1), ("a", "second", 2), ("b", "late", 4), ("d", None, 1)]
    dfs = [
        spark.createDataFrame(records, schema)
        for records in ([*changes, existing[1]], existing)
    ]
    assert_same_rows(
        select_newer_rows(*dfs, "key", ["version"]), [changes[1], changes[3]]
    )


def test_key_constraints_and_semi_and_anti_joins(spark):
    keys = [("a", 1), ("a", 1), ("b", None), ("b", None), (None, 2), ("c", 1)]
    df = spark.createDataFrame(keys, "id string, n int")
    parents = spark.sql("VALUES ('a'), ('a'), ('c'), (NULL) AS parents(id)")
    assert_same_rows(constraints.find_duplicate_keys(df, ["id", "n"]), [("a", 1, 2)])
    assert_same_rows(
        constraints.find_primary_key_violations(df, "id"),
        [("a", 2), ("b", 2), (None, 1)],
    )
    assert_same_rows(
        constraints.find_foreign_key_violations(df, parents, "id"),
        [("b", 2), (None, 1)],
    )
    assert_same_rows(joins.semi_join(df, parents, ["id"]), [*keys[:2], keys[5]])
    assert_same_rows(joins.anti_join(df, parents, ["id"]), keys[2:5])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_triggers_skew_join_where_plain_join_does_not(spark, settings, how):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    children = spark.range(60_000, numPartitions=8)
    children = children.selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    parents = (
        spark.range(0, 60_000, 2)
        .groupBy(col("id").alias("key"))
        .count()
        .filter("count = 1")
    )

    def uses_skew_join(joined):
        aggregated = joined.groupBy("key").agg(F.max(struct("*")))
        aggregated.collect()
        return "skew=true" in get_physical_plan(aggregated)

    assert uses_skew_join(joins.lookup_join(children, parents, ["key"], how))
    assert not uses_skew_join(children.join(parents, "key", how))


def test_hot_key_threshold_depends_on_shuffle_partition_size(spark, settings):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 10 != 1 THEN id END AS key"
    df = spark.range(90_000, numPartitions=8).selectExpr(key_expr)
    assert joins.estimate_hot_keys(df.coalesce(1), min_rows=3000) == [-1]
    settings({"spark.sql.shuffle.partitions": "400"})
    assert joins.estimate_hot_keys(df, min_rows=3000) == [-1, None]
    assert (
        len(
            joins.estimate_hot_keys(
                spark.range(30_000).selectExpr("id % 150"), min_rows=100
            )
        )
        == 150
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_spreads_hot_keys_and_preserves_results(spark, rows, how):
    children = spark.createDataFrame(rows, SCHEMA).repartition(8, "id")
    parents = spark.sql(
        "VALUES ('hot', 1), ('hot', 2), ('o1', 3), (NULL, 4) AS t(owner, n)"
    )
    salted = joins.lookup_join(
        children, parents, ["owner"], how, hot=["hot", "o2", None]
    )
    assert collect_multiset(salted) == collect_multiset(
        children.join(parents, "owner", how)
    )
    owner_partitions = collect_multiset(
        salted.selectExpr("owner", "spark_partition_id()")
    )
    assert (
        sum(
            owner == ("o2" if how == "left_anti" else "hot")
            for owner, _ in owner_partitions
        )
        >= 3
    )


@pytest.mark.parametrize("hot", [(), ("hot", None)])
@pytest.mark.parametrize("how", ["inner", "left_anti"])
def test_lookup_join_without_key_hashing_matches_plain_join(spark, rows, how, hot):
    children = spark.createDataFrame(rows, SCHEMA)
    parents = spark.createDataFrame(
        [("hot",), ("o1",), ("o1",), (None,)], "owner string"
    )
    result = joins.lookup_join(children, parents, ["owner"], how, hot, by_hash=False)
    assert collect_multiset(result) == collect_multiset(
        children.join(parents, "owner", how)
    )
    assert "xxhash64" not in get_physical_plan(result)


@pytest.mark.parametrize("hot", ["'hot'", "NULL"])
def test_only_hot_keys_are_deduplicated(spark, hot):
    df = spark.range(30_004).selectExpr(
        f"if(id < 4, 'rare', {hot}) AS key", "id % 2 AS value"
    )
    result = joins.deduplicate_hot_keys(df, "key").selectExpr("key <=> 'rare'", "value")
    assert collect_multiset(result) == {
        (True, 0): 2,
        (True, 1): 2,
        (False, 0): 1,
        (False, 1): 1,
    }
