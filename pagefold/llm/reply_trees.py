"""Select the best root-to-leaf paths in reply trees using pointer jumping (iterative self-joins).

Joins are keyed by individual message, so even a tree with a third of all messages is spread across all tasks.
A tree of depth ``d`` needs about ``log2(d)`` joins, which shuffle only ids and scores. Texts are not shuffled until
the paths are selected. They are then shuffled once, or twice if their tree is too large for one task.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, first, lit, struct

from pagefold.operators.skew import (
    RunningAggregate,
    SlicedWindow,
    skew_join,
    top_per_group,
)
from pagefold.sinks.reports import ObservedCounts
from pagefold.sinks.scratch import materialize

SMALL_TREE_THRESHOLD = 1024
# Up to this many rows per group, Spark applies the top-k limit within each task before the shuffle.
_PRE_SHUFFLE_LIMIT = 1000


class ReplyTrees(NamedTuple):
    """Reply trees with structure and text stored separately. ``wording`` is the digest of a role and a text.

    ``nodes`` has one row per message: ``tree``, ``node``, ``above`` (parent), ``total`` (score) and ``wording``.
    ``texts`` has ``tree``, ``wording`` and the ``message`` itself, and is not deduplicated.
    """

    nodes: DataFrame
    texts: DataFrame


def build_reply_trees(messages: DataFrame) -> ReplyTrees:
    """Build trees from rows of ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.

    A null score counts as 0 and a null ``conv_id`` forms its own tree. Duplicate ids keep the highest-scoring row,
    with ties broken by the smaller parent id, then by digest. Rows with a null id and extra columns are ignored.
    """
    total = expr("coalesce(nanvl(double(score), 0D), 0D) AS total")
    node_cols = col("message_id").alias("node"), col("parent_id").alias("above"), total
    hashed = _with_message_digest(messages.filter("message_id IS NOT NULL"), *node_cols)
    nodes = top_per_group(
        hashed.drop("message"), ["tree", "node"], [desc("total"), "above", "wording"], 1
    )
    return ReplyTrees(nodes.drop("place"), hashed.select("tree", "wording", "message"))


def build_reply_chains(turns: DataFrame) -> ReplyTrees:
    """Build linear reply chains from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    All rows are kept: rows with the same turn are ordered by role and text, and null turns sort last.
    Texts are included in the sort only where they are needed to break such ties.
    """
    hashed = _with_message_digest(turns, struct("conv_id", "turn").alias("slot"))
    conflicts = (
        hashed.groupBy("slot")
        .agg(expr("min(wording) != max(wording) AS contested"))
        .filter("contested")
    )
    rank = expr(
        "IF(contested, struct(nvl(message.role, '') AS role, nvl(message.text, '') AS text), NULL) AS rank"
    )
    flagged = skew_join(hashed, materialize(conflicts, "contested"), "slot", "left")
    row_number = F.row_number().over(
        Window.partitionBy("tree").orderBy(asc_nulls_last("turn"), "rank", "wording")
    )
    numbered = flagged.select("tree", "slot.turn", "wording", rank).withColumn(
        "node", row_number
    )
    nodes = numbered.selectExpr(
        "tree", "node", "nullif(node - 1, 0) AS above", "0D AS total", "wording"
    )
    return ReplyTrees(nodes, hashed.select("tree", "wording", "message"))


def select_best_paths(
    messages: DataFrame | ReplyTrees,
    paths_per_tree: int | None = 1,
    skew_threshold: int = SMALL_TREE_THRESHOLD,
) -> DataFrame:
    """Return each tree's best paths as rows of ``conv_id``, ``branch``, ``score``, ``position``, ``role``, ``text``.

    A DataFrame input is converted with ``build_reply_trees``. Paths are ranked by mean message score, then by
    length, then by the smaller leaf id. ``branch`` is the 1-based rank; ``paths_per_tree=None`` keeps all paths.
    A message whose parent is null or missing is a root. Messages whose ancestors lead into a cycle rather than
    to a root are excluded.

    Trees with more than ``skew_threshold`` rows are partitioned by path. The threshold does not affect the result.
    """
    return select_partitioned_paths(messages, paths_per_tree, skew_threshold).drop(
        "lane"
    )


def select_partitioned_paths(
    messages: DataFrame | ReplyTrees, paths_per_tree: int | None, skew_threshold: int
) -> DataFrame:
    """Like ``select_best_paths``, but partitioned by ``conv_id`` and ``lane`` so paths aggregate without a shuffle.

    ``lane`` is a salt. All paths of a small tree share one value and are co-located with their texts. Each path of
    a large tree gets its own value and is joined to its texts before repartitioning.
    """
    nodes, texts = (
        messages if isinstance(messages, ReplyTrees) else build_reply_trees(messages)
    )
    path_nodes = materialize(
        _expand_best_paths(materialize(nodes, "messages"), paths_per_tree), "members"
    )
    large = materialize(
        texts.groupBy("tree")
        .count()
        .filter(col("count") > skew_threshold)
        .select("tree"),
        "large",
    )
    large_path_nodes, large_texts = (
        skew_join(df, large, "tree", "left_semi") for df in (path_nodes, texts)
    )
    distinct_texts = top_per_group(
        large_texts, ["tree", "wording"], ["wording"], 1
    ).drop("place")
    large_rows = skew_join(
        large_path_nodes, distinct_texts.hint("merge"), ["tree", "wording"]
    )
    small_rows = skew_join(
        path_nodes.unionByName(texts, allowMissingColumns=True),
        large,
        "tree",
        "left_anti",
    )
    salted = small_rows.withColumn("lane", lit(0)).unionByName(
        large_rows.withColumn("lane", col("branch"))
    )
    message = first("message", ignorenulls=True).over(
        Window.partitionBy("conv_id", "lane", "wording")
    )
    return (
        salted.selectExpr("tree.conv_id", "* EXCEPT (tree)")
        .repartition("conv_id", "lane")
        .withColumn("message", message)
        .filter("position IS NOT NULL")
        .select("conv_id", "lane", "branch", "score", "position", "message.*")
    )


def _with_message_digest(df: DataFrame, *extra_cols: Column) -> DataFrame:
    field_digests = "concat(nvl(sha2(role, 256), ''), ':', nvl(sha2(text, 256), ''))"
    digest = expr(f"unhex(left(sha2({field_digests}, 256), 32)) AS wording")
    return df.select(
        struct("conv_id").alias("tree"),
        digest,
        struct("role", "text").alias("message"),
        *extra_cols,
    )


def _expand_best_paths(nodes: DataFrame, paths_per_tree: int | None) -> DataFrame:
    """Return the ``wording`` at each ``position`` of the best paths, expanding from the leaves in halving jumps.

    A path enters the loop at the longest jump that fits it, so a few deep trees add no work for shallow ones.
    """
    rooted, jump_tables = _accumulate_root_paths(
        nodes.selectExpr("tree", "node", "above", "total", "1L AS depth")
    )
    parents = nodes.selectExpr("tree", "above AS node").distinct()
    leaves = rooted.join(parents, ["tree", "node"], "left_anti").withColumn(
        "score", expr("total / depth")
    )
    best = _select_best_leaves(leaves, paths_per_tree or 2**31 - 1)
    selected = materialize(
        best.selectExpr(
            "tree", "int(place) AS branch", "score", "node", "depth AS position"
        )
    )
    path_nodes = selected.limit(0)
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        path_nodes = path_nodes.unionByName(
            selected.filter(f"position > {2**level} AND position <= {2 ** (level + 1)}")
        )
        stack_expr = f"stack(2, node, position, above, position - {2**level}) AS (node, position)"
        expanded = skew_join(
            path_nodes, jump_table, ["tree", "node"], "left"
        ).selectExpr("tree", "branch", "score", stack_expr)
        path_nodes = expanded.filter("position > 0")
    path_nodes = path_nodes.unionByName(selected.filter("position = 1"))
    return skew_join(path_nodes, nodes, ["tree", "node"]).select(
        "tree", "branch", "score", "position", "wording"
    )


def _select_best_leaves(leaves: DataFrame, limit: int) -> DataFrame:
    """Return each tree's top ``limit`` leaves, ranked in ``place``. No task sorts all leaves of a large tree."""
    leaves = leaves.selectExpr("*", "-score AS weakness", "-depth AS brevity")
    order = ["weakness", "brevity", "node"]
    if limit <= _PRE_SHUFFLE_LIMIT:
        return top_per_group(leaves, ["tree"], order, limit)
    ranked = SlicedWindow(["tree"], order).with_running(
        leaves, place=RunningAggregate(F.sum, lit(1))
    )
    return ranked.filter(col("place") <= limit)


def _accumulate_root_paths(paths: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node with the ``depth`` and ``total`` score of its path from the root, plus the jump tables.

    Each row covers the subpath from ``node`` up to, but excluding, ``above``. Joining it to the subpath that starts
    at ``above`` doubles its length. Jump table ``n`` maps each node to its ancestor ``2^n`` levels up.
    """
    rooted = [paths.filter("above IS NULL")]
    jump_tables = []
    n_unresolved = None
    while True:
        unresolved = paths.filter("above IS NOT NULL")
        jump_tables.append(unresolved.select("tree", "node", "above"))
        ancestor_paths = reduce(DataFrame.unionByName, rooted, unresolved).selectExpr(
            "tree", "node AS above", "struct(above, total, depth) AS upper"
        )
        doubled = skew_join(
            unresolved, ancestor_paths, ["tree", "above"], "left"
        ).selectExpr(
            "tree",
            "node",
            "upper.above",
            "total + coalesce(upper.total, 0) AS total",
            "depth + coalesce(upper.depth, 0) AS depth",
        )
        observed = ObservedCounts(doubled, n_open="count(above)")
        paths = materialize(observed.rows, "paths")
        rooted.append(paths.filter("above IS NULL"))
        n_previous = n_unresolved
        n_unresolved = observed.counts()["n_open"]
        # Each iteration resolves at least one path if any can still reach a root. No progress means only cycles remain.
        if n_unresolved in (0, n_previous):
            return reduce(DataFrame.unionByName, rooted), jump_tables
