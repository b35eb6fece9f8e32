"""Iterative graph algorithms implemented with joins and aggregations.

Each algorithm takes ``edges`` with ``source`` and ``target`` columns of any orderable type.
Intermediate state is checkpointed to the shared scratch directory, which truncates lineage and
limits recomputation after an executor failure to the last few steps.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit

from pagefold.operators.skew import skew_join
from pagefold.sinks.scratch import materialize, materialize_counted

# A node's edges are salted into enough parts to keep each part below this size.
EDGES_PER_PART = 100_000
EDGES_PER_PARTITION = 5_000_000
# Below this edge count, repartitioning and caching are not worth the overhead.
MIN_CACHED_EDGES = 500_000
STEPS_PER_CHECKPOINT = 12

MessageSender = Callable[[DataFrame], DataFrame]


def with_mutual_flag(
    edges: DataFrame, source: str, target: str, *scope: str
) -> DataFrame:
    """Add ``is_mutual``, which is true if the reverse edge also exists. ``edges`` must be distinct."""
    pair_window = Window.partitionBy(
        *scope, least(source, target), greatest(source, target)
    )
    return edges.withColumn("is_mutual", F.count("*").over(pair_window) == 2)


def compute_page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score``, in-degree and out-degree of every ``node``.

    Uniformly distributed rank (teleportation and the full score of dangling nodes) is routed
    through one virtual node. Each iteration is then a single multiplication by a fixed sparse
    matrix, with no blocking global aggregation between iterations.
    """
    nodes, n_nodes, indexed_edges = _assign_node_ids(edges)
    uniform_weight = 1 / max(n_nodes, 1)
    virtual_id = f"{math.ceil(math.log2(1 + n_nodes / EDGES_PER_PART)) - 32}L"
    reset_prob = f"IF(dst_out = 0, 1D, 1 - {damping}D)"
    matrix = indexed_edges.selectExpr(
        "src", "dst", f"{damping}D / src_out AS weight", "dst_out"
    ).unionByName(
        nodes.selectExpr(
            f"{virtual_id} AS src",
            "id AS dst",
            f"{uniform_weight}D AS weight",
            "n_out AS dst_out",
        )
    )
    # The teleporting fraction of the rank sent to a node reaches the virtual node in the same step.
    resets = matrix.groupBy("src").agg(
        expr(f"{virtual_id} AS dst"), expr(f"sum(weight * {reset_prob}) AS weight")
    )
    with _message_sender(matrix.drop("dst_out").unionByName(resets)) as send:
        # All rank starts in the virtual node, so the first step distributes it uniformly.
        initial_scores = edges.sparkSession.sql(
            f"SELECT {virtual_id} AS id, 1D AS value"
        )
        scores = _iterate(initial_scores, [_weighted_sum(send)] * (iterations + 1))
    return nodes.join(scores, "id").selectExpr(
        "node", "value AS score", "n_in", "n_out"
    )


def compute_hits(edges: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the HITS ``hub`` and ``authority`` scores of every ``node``, each normalized to sum to 1."""
    nodes, _, indexed_edges = _assign_node_ids(edges)
    forward = indexed_edges.selectExpr("src", "dst", "1D AS weight")
    with _message_sender(forward) as send_to_dst, _message_sender(
        forward.toDF("dst", "src", "weight")
    ) as send_to_src:
        update_authorities = _weighted_sum(send_to_dst)
        update_hubs = _weighted_sum(send_to_src)
        # Normalization preserves score ratios, so it only needs to run often enough to prevent overflow.
        steps = [
            update_authorities,
            *[update_hubs, update_authorities] * (iterations - 1),
        ]
        authorities = _iterate(
            nodes.selectExpr("id", "1D AS value"), steps, _normalize_values
        )
        hubs = _iterate(authorities, [update_hubs], _normalize_values)
    scores = nodes.join(hubs.toDF("id", "hub"), "id", "left").join(
        authorities.toDF("id", "authority"), "id", "left"
    )
    return scores.select("node", "hub", "authority").fillna(0.0, ["hub", "authority"])


def propagate_labels(edges: DataFrame, iterations: int = 10) -> DataFrame:
    """Assign a ``label`` to every ``node`` by synchronous label propagation over edges with a ``weight``.

    Edges are treated as undirected, each node votes for its own label with weight 1, and ties are
    broken by the smallest label.
    """
    nodes, _, indexed_edges = _assign_node_ids(edges)
    symmetric_edges = indexed_edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "weight"
    )
    self_loops = nodes.selectExpr("id AS src", "id AS dst", "1L AS weight")
    with _message_sender(symmetric_edges.unionByName(self_loops)) as send:

        def update_labels(labels: DataFrame) -> DataFrame:
            label_weights = (
                send(labels).groupBy("id", "value").agg(expr("sum(weight) AS weight"))
            )
            return label_weights.groupBy("id").agg(
                expr("min(struct(-weight, value)).value AS value")
            )

        labels = _iterate(
            nodes.selectExpr("id", "id AS value"), [update_labels] * iterations
        )
    label_lookup = nodes.selectExpr("id AS value", "node AS label")
    return skew_join(nodes.join(labels, "id"), label_lookup, "value").select(
        "node", "label"
    )


def compute_shortest_paths(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run BFS from ``seeds`` and return each reachable ``node`` with its ``depth`` and smallest ``parent``.

    Edges into visited nodes are pruned every few levels, so the long tail of a web graph is
    traversed on a much smaller edge set.
    """
    frontier, size = materialize_counted(
        seeds.selectExpr("node", "0 AS depth", "IF(false, node, NULL) AS parent")
    )
    compacted, recent = [], [frontier]
    for depth in count(1):
        if not size:
            return reduce(DataFrame.union, compacted + recent)
        if len(recent) > STEPS_PER_CHECKPOINT:
            compacted.append(
                materialize(reduce(DataFrame.union, recent[:-1]), "levels")
            )
            edges = materialize(
                skew_join(
                    edges,
                    compacted[-1].selectExpr("node AS target"),
                    "target",
                    "left_anti",
                )
            )
            recent = [frontier]
        neighbors = (
            skew_join(
                edges, frontier.selectExpr("node AS source"), "source", "left_semi"
            )
            .groupBy(expr("target AS node"))
            .agg(lit(depth).alias("depth"), expr("min(source) AS parent"))
        )
        frontier, size = materialize_counted(
            neighbors.join(reduce(DataFrame.union, recent), "node", "left_anti")
        )
        recent.append(frontier)


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its ``component``, omitting those smallest nodes themselves.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which halve long paths instead of traversing them hop by hop.
    """
    oriented_edges = edges.selectExpr(
        "greatest(source, target) AS node", "least(source, target) AS other"
    )
    links = materialize(oriented_edges.filter("node != other").distinct(), "links")
    while not _is_star_forest(links):
        symmetric = links.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        large_star = (
            _with_min_neighbor(symmetric)
            .filter("other > node")
            .selectExpr("other AS node", "lowest AS other")
        )
        small_star = _with_min_neighbor(large_star).selectExpr(
            "IF(other = lowest, node, other) AS node", "lowest AS other"
        )
        links = materialize(small_star.distinct(), "links")
    return links.withColumnRenamed("other", "component")


def with_group_size(rows: DataFrame, group_column: str, name: str) -> DataFrame:
    """Add each group's row count as column ``name``, using a skew join since one group may span most of the graph."""
    return skew_join(
        rows, rows.groupBy(group_column).agg(F.count("*").alias(name)), group_column
    )


def _with_min_neighbor(links: DataFrame) -> DataFrame:
    return skew_join(
        links,
        links.groupBy("node").agg(expr("least(node, min(other)) AS lowest")),
        "node",
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = links.selectExpr("stack(2, node, true, other, false) AS (node, points)")
    flagged_nodes = endpoints.groupBy("node").agg(
        expr("bool_or(points) AND count(*) > 1 AS is_tangled")
    )
    return flagged_nodes.filter("is_tangled").isEmpty()


def _assign_node_ids(edges: DataFrame) -> tuple[DataFrame, int, DataFrame]:
    """Return the nodes with IDs and degrees, the node count, and the edges with ``src`` and ``dst`` IDs.

    IDs preserve the sort order of the nodes. The five lowest bits store log2 of the number of
    parts that the node's edges are salted into.
    """
    edges = materialize(edges, "edges")
    degrees = (
        edges.selectExpr("stack(2, source, true, target, false) AS (node, is_source)")
        .groupBy("node")
        .agg(
            expr("count_if(NOT is_source) AS n_in"),
            expr("count_if(is_source) AS n_out"),
        )
    )
    log2_parts = f"ceil(log2(ceil((n_in + n_out) / {EDGES_PER_PART})))"
    with_ids = degrees.orderBy("node").withColumn(
        "id", expr(f"monotonically_increasing_id() * 32 + {log2_parts}")
    )
    nodes, n_nodes = materialize_counted(with_ids, "nodes")
    for key, alias in (("source", "src"), ("target", "dst")):
        edges = skew_join(
            edges,
            nodes.selectExpr(
                f"node AS {key}", f"id AS {alias}", f"n_out AS {alias}_out"
            ),
            key,
        )
    return nodes, n_nodes, edges


@contextmanager
def _message_sender(edges: DataFrame) -> Iterator[MessageSender]:
    """Yield a function that sends each node's ``value`` along its edges, returning ``id``, ``value`` and ``weight``.

    Edges are partitioned once, by source and salt (``part``). Each step then shuffles only the values,
    replicated once per salt, so even a node with a third of all edges is processed by many tasks.
    """
    n_parts = "shiftleft(1L, int(src & 31))"
    salted_edges = edges.withColumn("part", expr(f"pmod(xxhash64(dst), {n_parts})"))
    materialized, n_edges = materialize_counted(salted_edges, "network")
    if n_edges >= MIN_CACHED_EDGES:
        n_partitions = max(
            edges.sparkSession.sparkContext.defaultParallelism,
            n_edges // EDGES_PER_PARTITION,
        )
        materialized = (
            materialized.repartition(n_partitions, "src", "part")
            .sortWithinPartitions("src", "part")
            .persist()
        )

    def send(state: DataFrame) -> DataFrame:
        replicated = state.toDF("src", "value").selectExpr(
            "*", f"explode(sequence(0L, {n_parts} - 1)) AS part"
        )
        return replicated.join(materialized, ["src", "part"]).selectExpr(
            "dst AS id", "value", "weight"
        )

    try:
        yield send
    finally:
        materialized.unpersist()


def _weighted_sum(send: MessageSender) -> MessageSender:
    return (
        lambda state: send(state)
        .groupBy("id")
        .agg(expr("sum(value * weight) AS value"))
    )


def _normalize_values(state: DataFrame) -> DataFrame:
    return state.withColumn("value", col("value") / state.agg(F.sum("value")).scalar())


def _iterate(
    state: DataFrame,
    steps: Sequence[MessageSender],
    after_checkpoint: MessageSender = lambda state: state,
) -> DataFrame:
    for start in range(0, len(steps), STEPS_PER_CHECKPOINT):
        for step in steps[start : start + STEPS_PER_CHECKPOINT]:
            state = step(state)
        state = after_checkpoint(materialize(state, "state"))
    return state
