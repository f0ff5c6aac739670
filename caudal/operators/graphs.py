"""Distributed graph traversals whose iteration count is logarithmic in the graph depth.

Each iteration is written to shared storage and cleaned up afterwards, so losing an executor costs at most
one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.operators.frames import empty_like, run_with_observation, union_all
from caudal.operators.joins import salted_join
from caudal.storage.workspace import Scratch, materialize


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Follow each ``node``'s single edge to its ``target`` until reaching a root, which has no outgoing edge.

    Returns ``node``, its root as ``target`` and the number of ``steps``; the last two are null if the path
    enters a cycle. Uses pointer jumping: each iteration extends a path by its target's path, doubling its length.
    The unresolved path closest to a root always resolves next, so an iteration that resolves none means
    all remaining paths enter cycles.
    """
    with Scratch() as scratch:
        active_df, active_count = run_with_observation(
            scratch.store,
            edges.selectExpr("node", "target", "1L AS steps", "false AS ended"),
        )
        resolved_dfs, previous_count = [], None
        while active_count not in (0, previous_count):
            all_paths_df = union_all([active_df, *resolved_dfs])
            next_hop_df = all_paths_df.selectExpr(
                "node AS target", "struct(target, steps, ended) AS onward"
            )
            extended_df = salted_join(
                active_df, next_hop_df, ["target"], at_most=active_count
            ).selectExpr(
                "node",
                "ifnull(onward.target, target) AS target",
                "steps + ifnull(onward.steps, 0) AS steps",
                "ifnull(onward.ended, true) AS ended",
            )
            previous_count = active_count
            paths_df, active_count = run_with_observation(
                scratch.store, extended_df, "count_if(NOT ended)"
            )
            resolved_dfs.append(paths_df.filter("ended"))
            active_df = paths_df.filter("NOT ended")
        root_exprs = [
            "IF(ended, target, NULL) AS target",
            "IF(ended, steps, NULL) AS steps",
        ]
        return materialize(
            union_all([*resolved_dfs, active_df]).selectExpr("node", *root_exprs)
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node's ``component``, identified by its smallest node, given edges from ``node`` to ``target``.

    The smallest node itself is omitted. Each iteration links every node to its minimum neighbour, if that is
    smaller, and contracts the resulting trees to their roots. A root with no children is merged in the next
    iteration, so the number of nodes with remaining edges at least halves every two iterations.
    """
    with Scratch() as scratch:
        remaining_df, edge_count = run_with_observation(
            scratch.store, _canonicalize_edges(edges)
        )
        root_mappings = [empty_like(remaining_df)]
        while edge_count:
            roots = resolve_roots(
                remaining_df.groupBy("node").agg(F.min("target").alias("target"))
            ).drop("steps")
            root_mappings.append(roots)
            reversed_df = scratch.store(
                _redirect_to_roots(remaining_df, edge_count, roots).selectExpr(
                    "target AS node", "node AS target"
                )
            )
            scratch.release(remaining_df)
            remaining_df, edge_count = run_with_observation(
                scratch.store,
                _canonicalize_edges(_redirect_to_roots(reversed_df, edge_count, roots)),
            )
            scratch.release(reversed_df)
    return resolve_roots(union_all(root_mappings)).selectExpr(
        "node", "target AS component"
    )


def _redirect_to_roots(
    edges: DataFrame, edge_count: int, roots: DataFrame
) -> DataFrame:
    """Replace the target of each of the ``edge_count`` materialized edges with that target's root."""
    joined_df = salted_join(
        edges,
        roots.selectExpr("node AS target", "target AS root"),
        ["target"],
        at_most=edge_count,
    )
    return joined_df.selectExpr("node", "ifnull(root, target) AS target")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger node to the smaller, drop self-loops and deduplicate."""
    oriented_df = edges.selectExpr(
        "greatest(node, target) AS node", "least(node, target) AS target"
    )
    return oriented_df.filter("node != target").distinct()
