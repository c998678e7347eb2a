"""Root resolution and connected components in a logarithmic number of passes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventkeep.operators.joins import lookup
from eventkeep.sources.scratch import materialize

# With three jumps, each pass covers four times the distance of the previous one.
_JUMPS_PER_PASS = 3
# Enough for a path of 2^48 edges, so only a cycle can exhaust this limit.
_MAX_PASSES = 25


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each node to its root by pointer jumping along (``node``, ``target``) edges.

    The graph must be acyclic, with at most one outgoing edge per node. Returns each source ``node``
    with its root as ``target`` and the number of ``hops`` to reach it.
    """
    initial_state = {"hops": F.lit(1).cast("bigint"), "at_end": F.lit(False)}
    pointers = materialize(edges.select("node", "target").withColumns(initial_state))
    for _ in range(_MAX_PASSES):
        next_pointers = pointers.toDF(
            "target", "onward_target", "onward_hops", "onward_at_end"
        )
        # Exclude resolved nodes to avoid join skew: in a large tree they all share the same root.
        unresolved = pointers.where(~F.col("at_end"))
        for _ in range(_JUMPS_PER_PASS):
            unresolved = lookup(unresolved, next_pointers, ["target"]).select(
                "node",
                F.coalesce("onward_target", "target").alias("target"),
                (F.col("hops") + F.zeroifnull("onward_hops")).alias("hops"),
                F.coalesce("onward_at_end", F.lit(True)).alias("at_end"),
            )
        pointers = materialize(pointers.where("at_end").union(unresolved))
        if pointers.where(~F.col("at_end")).isEmpty():
            return pointers.drop("at_end")
    raise ValueError("the links form a cycle")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with its ``component``.

    The label is the component's smallest node. Self-loops are ignored. Each pass links every node
    to its smallest neighbour and contracts the resulting trees to their roots, which at least
    halves the node count every two passes. No step collects a node's full adjacency list.
    """
    edges = materialize(_normalise_edges(edges))
    labels = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = labels.withColumn("component", F.col("node"))
    while not edges.isEmpty():
        parents = edges.groupBy(F.col("b").alias("node")).agg(
            F.min("a").alias("target")
        )
        roots = resolve_roots(parents)
        labels = _map_to_roots(labels, "component", roots)
        edges = materialize(
            _normalise_edges(
                _map_to_roots(_map_to_roots(edges, "a", roots), "b", roots)
            )
        )
    return labels


def _normalise_edges(edges: DataFrame) -> DataFrame:
    """Order each edge so that ``a`` is less than ``b``, dropping duplicates and self-loops."""
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.where(F.col("a") < F.col("b")).distinct()


def _map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup(df, roots.select(F.col("node").alias(column), "target"), [column])
    return joined.withColumn(column, F.coalesce("target", column)).drop("target")
