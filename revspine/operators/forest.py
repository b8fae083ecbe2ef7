"""Resolve the root of each node in a parent-child hierarchy of any depth."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revspine.functions.nulls import all_not_null
from revspine.operators.frames import union_all
from revspine.operators.joins import skew_join
from revspine.workspace import materialize

# Each iteration doubles the distance covered, so nodes still unresolved at this limit indicate a cycle.
_MAX_ITERATIONS = 40


def with_roots(
    nodes: DataFrame, node_col: str, parent_col: str, label: Column
) -> DataFrame:
    """Add ``root`` (the ``label`` of each node's root ancestor) and ``depth`` columns.

    Node ids must be unique, and every non-null parent must exist as a node. Uses pointer jumping:
    each iteration points an unresolved node at its ancestor's ancestor, so a chain of n links takes
    about log2(n) iterations. Each iteration materializes only the previously unresolved nodes to
    shared storage and the next reads only those, so one long chain does not reprocess the whole forest.
    """
    is_unresolved = all_not_null("_ancestor")
    initial_cols = {
        "_ancestor": F.col(parent_col),
        "root": label,
        "depth": F.col(parent_col).isNotNull().cast("long"),
    }
    current_df = materialize(nodes.withColumns(initial_cols), "forest")
    jump_targets = _get_jump_targets(current_df, node_col)
    resolved_dfs = []
    for _ in range(_MAX_ITERATIONS):
        resolved_dfs.append(current_df.filter(~is_unresolved).drop("_ancestor", "_via"))
        if current_df.filter(is_unresolved).isEmpty():
            return union_all(resolved_dfs)
        next_df = skew_join(
            current_df.filter(is_unresolved), jump_targets, ["_ancestor"], "inner"
        ).select(
            *nodes.columns,
            "_hop._ancestor",
            "_hop.root",
            (F.col("depth") + F.col("_hop.depth")).alias("depth"),
            F.when(
                F.col("_hop._ancestor").isNull(), F.struct(*jump_targets.columns)
            ).alias("_via"),
        )
        current_df = materialize(next_df, "forest")
        # A new ancestor may have been resolved earlier. The node that pointed to it is now resolved and holds it in _via.
        jump_targets = _get_jump_targets(current_df, node_col).unionByName(
            current_df.filter(~is_unresolved).select("_via.*").distinct()
        )
    raise ValueError(f"The links from {node_col} to {parent_col} contain a cycle.")


def _get_jump_targets(nodes: DataFrame, node_col: str) -> DataFrame:
    """Return a lookup table from each node id to its current ancestor, root and depth."""
    return nodes.select(
        F.col(node_col).alias("_ancestor"),
        F.struct("_ancestor", "root", "depth").alias("_hop"),
    )
