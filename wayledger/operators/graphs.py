"""Iterative graph algorithms built on joins and aggregations.

Intermediate results are checkpointed to shared storage to truncate lineage.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from wayledger.operators.joins import lookup_join
from wayledger.session import settle

# Iterations chained into one job. A higher value means fewer checkpoints but slower planning.
_STEPS_PER_CHECKPOINT = 4


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_leaf)")
    node_flags = endpoints.groupBy("node").agg(
        expr("max(is_leaf) = 1 AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Edges must satisfy ``high`` > ``low``. Roots have no row of their own. This alternates the
    large-star and small-star steps of Kiveris et al. (2014), which collapse even a long path in a
    logarithmic number of iterations.
    """
    edges = settle(edges)
    while not _is_star_forest(edges):
        min_neighbours = (
            edges.groupBy("high").agg(F.min("low").alias("root")).toDF("low", "root")
        )
        edges = lookup_join(edges, min_neighbours, ["low"], "left").selectExpr(
            "high", "nvl(root, low) AS low"
        )
        min_neighbours = edges.groupBy("high").agg(F.min("low").alias("root"))
        edges = lookup_join(edges, min_neighbours, ["high"]).selectExpr(
            "if(low = root, high, low) AS high", "root AS low"
        )
        edges = settle(edges.distinct())
    return edges.selectExpr("high AS node", "low AS root")


def _build_transition_weights(
    nodes: DataFrame, edges: DataFrame, virtual_node: DataFrame, size: int
) -> DataFrame:
    """Return the transition weight (``share``) from each ``node`` to each ``target``.

    Includes edges to and from the virtual node. Node ids are wrapped in single-field structs so
    that its null id works as a join key. A dangling node gets one edge, to the virtual node. The
    virtual node represents an equal value at every node, so its weight to each target is the sum
    of that target's incoming weights.
    """
    transitions = lookup_join(
        edges, nodes.selectExpr("node AS source", "weight_out"), ["source"]
    ).selectExpr(
        "struct(source AS id) AS node",
        "struct(target AS id) AS target",
        "weight / weight_out",
    )
    dangling_edges = nodes.filter("weight_out = 0").selectExpr(
        "struct(node AS id)", "struct(NULL AS id)", f"1 / {size}"
    )
    # A zero-weight self-loop keeps the virtual node in the result when there are no dangling nodes.
    transitions = transitions.union(dangling_edges).union(
        virtual_node.selectExpr("node", "node", "0")
    )
    transitions = transitions.toDF("node", "target", "share")
    virtual_out_edges = (
        transitions.groupBy("target").sum("share").selectExpr("struct(NULL AS id)", "*")
    )
    return transitions.union(virtual_out_edges)


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over distinct edges with ``source``, ``target`` and ``weight``.

    Returns ``node``, ``weight_in``, ``weight_out`` and ``score``. A dangling node (one without
    outgoing edges) distributes its score evenly over all nodes.

    The uniform contribution from teleportation and dangling nodes is stored once, in a virtual
    node: each score is the node's own value plus the virtual node's. With edges to and from the
    virtual node, an iteration takes one join and one sum, with no separate global aggregation.
    """
    edges = settle(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, 0L, weight, target, weight, 0L) AS (node, i, o)"
    )
    nodes = settle(
        endpoints.groupBy("node").agg(
            F.sum("i").alias("weight_in"), F.sum("o").alias("weight_out")
        )
    )
    num_nodes = max(nodes.count(), 1)
    node_type = nodes.schema["node"].dataType.simpleString()
    ranks = edges.sparkSession.sql(
        f"SELECT struct(CAST(NULL AS {node_type}) AS id) AS node, 1 / {num_nodes} AS value"
    )
    transitions = settle(
        _build_transition_weights(nodes, edges, ranks, num_nodes).hint("rebalance")
    )

    teleport_term = when(isnull("target.id"), (1 - damping) / num_nodes).otherwise(0.0)
    updated_rank = damping * F.sum(col("share") * col("value")) + teleport_term
    for iteration in range(1, iterations + 1):
        ranks = (
            transitions.join(ranks, "node")
            .groupBy("target")
            .agg(updated_rank)
            .toDF("node", "value")
        )
        if iteration % _STEPS_PER_CHECKPOINT == 0 or iteration == iterations:
            ranks = settle(ranks)
    uniform_rank = ranks.filter("node.id IS NULL").agg(F.sum("value")).scalar()
    node_ranks = ranks.selectExpr("node.id AS node", "value")
    score = coalesce("value", lit(0.0)) + uniform_rank
    return (
        nodes.join(node_ranks, "node", "left").withColumn("score", score).drop("value")
    )


def find_shortest_paths(
    edges: DataFrame, start: DataFrame, cost_type: str
) -> DataFrame:
    """Return each ``node`` reachable from the ``node`` in ``start``, with ``cost`` and ``hops``.

    ``edges`` has ``source``, ``target`` and a positive ``price``. ``hops`` is the fewest edges on
    any minimum-cost path. Uses Bellman-Ford: iteration n relaxes edges only from nodes updated in
    the previous iteration (those with n - 1 hops), and the search stops when there are none.
    """
    distances = start.selectExpr("node", f"CAST(0 AS {cost_type}) AS cost", "0 AS hops")
    candidates_sql = f"stack(2, node, cost, hops, target, CAST(cost + price AS {cost_type}), hops + 1)"
    iteration = 0
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            is_frontier_edge = (col("node") == col("source")) & (
                col("hops") == iteration
            )
            distances = (
                distances.join(edges, is_frontier_edge, "left")
                .selectExpr(f"{candidates_sql} AS (node, cost, hops)")
                .filter("node IS NOT NULL")
                .groupBy("node")
                .agg(F.min(struct("cost", "hops")).alias("offer"))
                .select("node", "offer.*")
            )
            iteration += 1
        distances = settle(distances)
        if distances.filter(col("hops") == iteration).isEmpty():
            return distances
