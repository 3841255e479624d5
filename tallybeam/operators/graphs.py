"""Graph traversal to any depth: root finding, descendant totals and connected components.

All three use pointer jumping. In each iteration a node adopts its ancestors' current pointers, which
multiplies its jump distance, so the number of iterations is logarithmic in the path length.
The state is one row per node; the transitive closure is never materialized.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybeam.operators.joins import skew_join
from tallybeam.storage.scratch import materialize

# Number of joins between state checkpoints. Three joins quadruple each node's jump distance.
_JUMPS_PER_PASS = 3


def find_roots(parents: DataFrame) -> DataFrame:
    """Find the root of each node, returning ``node``, ``top`` and ``depth``.

    ``parents`` has one row per ``node``, whose ``parent`` is null or an existing node. If the parent chain
    reaches a root, ``top`` is that root and ``depth`` is the distance to it. If the chain enters a cycle,
    ``top`` is the cycle's smallest node and ``depth`` is null.
    """
    initial_state = parents.select(
        "node",
        F.col("parent").alias("up"),
        F.isnotnull("parent").cast("bigint").alias("steps"),
        F.col("node").alias("low"),
    )
    return (
        _iterate_until_converged(_climb, initial_state)
        .select("node", "low", "steps")
        .toDF("node", "top", "depth")
    )


def _climb(state: DataFrame) -> DataFrame:
    """Run one pointer-jumping iteration. Each active path spans ``steps`` nodes, up to but excluding ``up``.

    ``low`` is the smallest node visited. A cycle is detected when a path and its continuation have the
    same ``low``. A finished path has a null ``up`` and holds its root in ``low``.
    """
    ancestors = state.toDF("_via", "_up", "_steps", "_low")
    is_done = F.isnull("up")
    ancestor_done = F.isnull("_up")
    has_cycle = ~ancestor_done & (F.col("low") == F.col("_low"))
    next_state_cols = (
        F.col("node"),
        F.when(~is_done & ~has_cycle, F.col("_up")).alias("up"),
        F.when(is_done, F.col("steps"))
        .when(~has_cycle, F.col("steps") + F.col("_steps"))
        .alias("steps"),
        F.when(is_done, F.col("low"))
        .when(ancestor_done, F.col("_low"))
        .otherwise(F.least("low", "_low"))
        .alias("low"),
    )
    active = state.where(~is_done)
    for _ in range(_JUMPS_PER_PASS):
        # Paths that finished in this iteration join on their own node to avoid skew on the null key.
        active = skew_join(
            active.withColumn("_via", F.coalesce("up", "node")),
            ancestors,
            "_via",
            "inner",
        ).select(*next_state_cols)
    return state.where(is_done).union(active)


def sum_descendant_weights(parents: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Sum each weight over the descendants of each ``node``, excluding the node itself.

    ``parents`` is the same as for ``find_roots``, plus non-null weight columns. Each cycle is broken by
    removing its root's parent edge, leaving a forest. A marker placed at the cut then propagates to exactly
    the nodes on the cycle. These use their component's total, since every node in it is their descendant.
    """
    with_roots = parents.join(find_roots(parents), "node")
    is_root = F.col("node") == F.col("top")
    cut_markers = with_roots.where(is_root).select(
        F.col("parent").alias("node"), F.lit(1).cast("bigint").alias("_cuts")
    )
    tree_parent = F.when(~is_root, F.col("parent")).alias("up")
    forest = materialize(
        skew_join(with_roots, cut_markers, "node").select(
            "node", "top", tree_parent, "_cuts", *weights
        )
    )

    subtree_totals = _iterate_until_converged(
        _propagate_totals_up, forest.drop("top")
    ).drop("up")
    component_totals = forest.groupBy("top").agg(
        *(F.sum(name).alias(f"_group_{name}") for name in weights)
    )
    node_weights = (
        skew_join(forest, component_totals, "top")
        .drop("_cuts")
        .withColumnsRenamed({name: f"_own_{name}" for name in weights})
    )
    inclusive_totals = {
        name: F.when(F.col("_cuts") > 0, F.col(f"_group_{name}")).otherwise(F.col(name))
        for name in weights
    }
    return node_weights.join(subtree_totals, "node").select(
        "node",
        *(
            (total - F.col(f"_own_{name}")).alias(name)
            for name, total in inclusive_totals.items()
        ),
    )


def _propagate_totals_up(state: DataFrame) -> DataFrame:
    """Add each node's partial totals to its ancestors one, two and three jumps up, quadrupling the jump distance.

    A node's totals cover its subtree within the current jump distance, and ``up`` is the ancestor one jump above it.
    """
    weights = [name for name in state.columns if name not in ("node", "up")]
    pending = state.where(F.isnotnull("up"))
    senders = pending.withColumnRenamed("up", "_up0")
    for jump in range(_JUMPS_PER_PASS):
        senders = skew_join(
            senders,
            pending.select("node", "up").toDF(f"_up{jump}", f"_up{jump + 1}"),
            f"_up{jump}",
        )
    receivers = F.array("node", *(f"_up{jump}" for jump in range(_JUMPS_PER_PASS)))
    messages = (
        senders.withColumn("_to", F.explode(receivers))
        .where(F.isnotnull("_to"))
        .select(
            F.col("_to").alias("node"),
            F.when(F.col("_to") == F.col("node"), F.col(f"_up{_JUMPS_PER_PASS}")).alias(
                "up"
            ),
            *weights,
        )
    )
    return (
        messages.unionByName(state.where(F.isnull("up")))
        .groupBy("node")
        .agg(F.max("up").alias("up"), *(F.sum(name).alias(name) for name in weights))
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each connected node with the smallest node in its component, returning ``node`` and ``component``.

    ``edge_list`` has two node columns and is treated as undirected. Each node picks one neighbour as its
    parent, and nodes with the same root are contracted. The remaining edges are processed recursively.
    Each level at least halves the node count, and one level is enough if no node has two outgoing edges.
    """
    edges = materialize(
        edge_list.toDF("node", "other").where(F.col("node") != F.col("other"))
    )
    symmetric_edges = edges.withColumn("_outgoing", F.lit(True)).union(
        edges.select("other", "node", F.lit(False))
    )
    parent = F.coalesce(
        F.min(F.when(F.col("_outgoing"), F.col("other"))), F.min("other")
    )
    roots = find_roots(
        materialize(symmetric_edges.groupBy("node").agg(parent.alias("parent")))
    ).drop("depth")

    cross_edges = skew_join(
        skew_join(edges, roots, "node"), roots.toDF("other", "other_top"), "other"
    )
    cross_edges = (
        cross_edges.where(F.col("top") != F.col("other_top"))
        .select("top", "other_top")
        .distinct()
    )
    if not cross_edges.isEmpty():
        merged = connected_components(cross_edges).toDF("top", "merged_top")
        roots = materialize(
            skew_join(roots, merged, "top").select(
                "node", F.coalesce("merged_top", "top").alias("top")
            )
        )
    component_ids = roots.groupBy("top").agg(F.min("node").alias("component"))
    return skew_join(roots, component_ids, "top").drop("top")


def nullify_invalid_parents(nodes: DataFrame) -> DataFrame:
    """Set self-referencing or dangling ``parent`` values to null, and materialize the result."""
    nodes = materialize(nodes)
    known_nodes = nodes.select(
        F.col("node").alias("parent"), F.lit(True).alias("_is_known")
    )
    valid_parent = F.when(
        F.col("_is_known") & (F.col("parent") != F.col("node")), F.col("parent")
    )
    return materialize(
        skew_join(nodes, known_nodes, "parent")
        .withColumn("parent", valid_parent)
        .drop("_is_known")
    )


def _iterate_until_converged(
    step: Callable[[DataFrame], DataFrame], state: DataFrame
) -> DataFrame:
    """Apply ``step`` until every ``up`` is null. Each state is materialized, so a lost executor costs one iteration."""
    while True:
        state = materialize(step(state))
        if state.where(F.isnotnull("up")).isEmpty():
            return state
