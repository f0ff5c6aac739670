"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Every edge is directed from a ``node`` to a smaller ``target``. Both steps preserve connectivity and never increase
the edge count. At convergence, each component is a star rooted at its minimum node.
"""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, xxhash64

from caudal.operators.frames import coalesce_by_row_count, run_with_observation
from caudal.operators.joins import join_with_hot_keys
from caudal.operators.skew import SPLITS_PER_TASK_SHARE, HotKeys
from caudal.session import get_shuffle_partitions, estimate_task_count
from caudal.storage.workspace import Scratch

# The proven bound is O(log^2 n) iterations for n nodes; in practice it takes a few dozen.
MAX_ITERATIONS = 1000
# A node is a hub if its degree exceeds both this threshold and the average number of edges per task.
MIN_HUB_DEGREE = 100


def find_connected_components(
    edges_df: DataFrame, expected_edges: int | None = None
) -> DataFrame:
    """Label each node of a ``node``/``target`` edge list with its ``component``, identified by its minimum node.

    The root (minimum node) itself gets no row. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    No task collects a node's adjacency list: the minimum neighbour is aggregated, and hub edges are salted for the
    join. Each iteration is materialized in the shared directory and releases the previous one. Edges that fit in a
    single task are not shuffled. ``expected_edges`` is an estimate used to size the first step's partitions.
    """
    oriented_df = edges_df.filter("node != target").selectExpr(
        "greatest(node, target) AS node", "least(node, target) AS target"
    )
    with Scratch() as scratch:
        distinct_df = (
            oriented_df.distinct()
            if expected_edges is None
            else coalesce_by_row_count(oriented_df.distinct(), expected_edges)
        )
        current_df, edge_count = run_with_observation(scratch.store, distinct_df)
        for _ in range(MAX_ITERATIONS):
            input_df = (
                current_df.coalesce(1)
                if estimate_task_count(edges_df.sparkSession, edge_count) == 1
                else current_df
            )
            num_unconverged, hubs = _get_graph_stats(input_df)
            if not num_unconverged:
                return scratch.keep(current_df).withColumnRenamed("target", "component")
            updated_df = coalesce_by_row_count(
                _small_star(_large_star(input_df, hubs), hubs), edge_count
            )
            next_df, edge_count = run_with_observation(scratch.store, updated_df)
            scratch.release(current_df)
            current_df = next_df
    raise RuntimeError(
        f"The components have not settled after {MAX_ITERATIONS} passes."
    )


def add_component_roots(components_df: DataFrame) -> DataFrame:
    """Add a row for each component's root (minimum node) to the output of ``find_connected_components``."""
    return components_df.unionByName(
        components_df.selectExpr("component AS node", "component").distinct()
    )


def _get_graph_stats(edges_df: DataFrame) -> tuple[int, dict[int, float]]:
    """Return the number of unconverged nodes (neither star root nor leaf) and each hub's skew factor by node hash.

    The skew factor is the degree divided by the average edges per task. The hub count is below twice the task count.
    """
    num_tasks = get_shuffle_partitions(edges_df.sparkSession)
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, 1, target, 0) AS (node, points_down)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        count("*").alias("edges"), F.sum("points_down").alias("downward")
    )

    def collect_top_degree_nodes(nodes_df: DataFrame) -> list[Row]:
        high_degree_df = nodes_df.filter(col("edges") > MIN_HUB_DEGREE).select(
            xxhash64("node"), "edges"
        )
        return high_degree_df.orderBy(desc("edges")).take(2 * num_tasks)

    metrics_sql = "struct(sum(downward), count_if(downward > 0 AND edges > 1))"
    top_nodes, (edge_count, num_unconverged) = run_with_observation(
        collect_top_degree_nodes, degrees_df, metrics_sql
    )
    return num_unconverged, {
        node: degree * num_tasks / edge_count
        for node, degree in top_nodes
        if degree * num_tasks > edge_count
    }


def _large_star(edges_df: DataFrame, hubs: dict[int, float]) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if that is smaller than the node itself."""
    return _with_min_neighbour("target", edges_df, hubs).selectExpr(
        "node", "ifnull(least, target) AS target"
    )


def _small_star(edges_df: DataFrame, hubs: dict[int, float]) -> DataFrame:
    """Keep each node's edge to its minimum neighbour and reconnect its other smaller neighbours to that minimum."""
    edge_exprs = ["IF(target = least, node, target) AS node", "least AS target"]
    return (
        _with_min_neighbour("node", edges_df, hubs).selectExpr(*edge_exprs).distinct()
    )


def _with_min_neighbour(
    join_key: str, edges_df: DataFrame, hubs: dict[int, float]
) -> DataFrame:
    """Add a ``least`` column: the minimum neighbour of each edge's ``join_key`` node, or null if none is smaller."""
    min_neighbours_df = (
        edges_df.groupBy("node").agg(F.min("target")).toDF(join_key, "least")
    )
    hot_keys = (
        HotKeys(
            xxhash64(join_key).isin(list(hubs)),
            math.ceil(SPLITS_PER_TASK_SHARE * max(hubs.values())),
        )
        if hubs
        else None
    )
    return join_with_hot_keys(edges_df, min_neighbours_df, [join_key], "left", hot_keys)
