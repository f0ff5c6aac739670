"""Connected components within groups, without materializing all pairs or collecting a large group in one task.

Members are compared in tiles of bounded size. Each tile emits a spanning forest, so it has fewer edges than members.
A group that fits in one tile needs a single pass. Larger groups take two:

1. Members are hash-partitioned into tiles, and a few pivots are replicated to every tile. Members connected to the
   pivot that reaches the most members form the core, and never need to be compared with each other again.
2. Each block of non-core members is compared with every other block in the group. If a group has many non-core
   members, provably isolated nodes are pruned first.

No connection is lost, and a group of mutual near-duplicates, or of texts that share only boilerplate, takes linear
time. Only the remaining non-core members cost more: their count times the group size, spread evenly across tasks.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, explode, expr, lit, struct

from caudal.llm.minhash import LinkPredicate
from caudal.llm.workers import map_batches
from caudal.operators.frames import coalesce_by_row_count, run_with_observation
from caudal.operators.joins import Lookup
from caudal.session import get_shuffle_partitions
from caudal.storage.workspace import Scratch

NUM_PIVOTS = 8
# With smaller blocks, too few members would have a path to a pivot.
MIN_BLOCK_SIZE = 8 * NUM_PIVOTS
# Above this many non-core blocks in a group, pruning isolated nodes is cheaper than comparing them.
CROWDED_BLOCKS = 16
ROWS_PER_BATCH = 10_000

_NON_CORE_BLOCKS_SQL = "ceil(sum(IF(in_core, 0, load)))"


def spanning_edges(
    members: DataFrame,
    make_test: Callable[[Sequence[bytes]], LinkPredicate],
    find_loners: Callable[[DataFrame], DataFrame],
    block_members: int,
    block_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Return edges (``node``, ``target``) that span exactly the connected components within each group.

    ``members`` has the columns ``group``, ``node`` and ``payload``. ``make_test`` builds a link predicate from the
    payloads. ``find_loners`` takes a DataFrame of nodes and returns a subset guaranteed to have no link to any other
    node in it. A block is limited to roughly ``block_members`` members and ``block_bytes`` of payload, and to one
    task's share of all members. A tile contains one or two blocks.
    """
    stored, count = run_with_observation(
        scratch.store,
        members.selectExpr("group", "node", "payload", "length(payload) AS bytes"),
    )
    members_per_task = max(
        count // get_shuffle_partitions(members.sparkSession), MIN_BLOCK_SIZE
    )
    load_sql = f"least(greatest(bytes / {block_bytes}, 1 / {min(block_members, members_per_task)}), 1)"
    members = stored.selectExpr("group", "node", "payload", f"{load_sql} AS load")
    group_sizes = members.groupBy("group").agg(
        ceil(F.sum("load")).alias("blocks"), F.count("*").alias("members")
    )
    large_groups = Lookup(
        coalesce_by_row_count(group_sizes.filter("blocks > 1"), count), ["group"]
    )

    with_sizes = large_groups.join(members, "left")
    with_pivots = with_sizes.withColumn(
        "is_pivot",
        expr(f"ifnull(pmod(xxhash64(group, node), members) < {NUM_PIVOTS}, false)"),
    )
    tiles_sql = "IF(is_pivot, sequence(0L, blocks - 1), array(pmod(xxhash64(node), ifnull(blocks, 1))))"
    forest = _build_spanning_forest(
        with_pivots.withColumn("tile", explode(expr(tiles_sql))), make_test
    )
    if not large_groups.is_empty:
        forest = scratch.store(forest)
        large_group_members = _with_core_flag(
            large_groups.join(members, "left_semi"), forest, count
        )
        flagged, non_core_blocks = run_with_observation(
            scratch.store, large_group_members, _NON_CORE_BLOCKS_SQL
        )
        if non_core_blocks > CROWDED_BLOCKS:
            flagged = scratch.store(_drop_isolated_nodes(flagged, find_loners, count))
        forest = forest.unionByName(
            _build_spanning_forest(_stray_tiles(flagged), make_test)
        )
    return forest.filter("node != target").select("node", "target")


def _with_core_flag(members: DataFrame, forest: DataFrame, count: int) -> DataFrame:
    """Add ``in_core``: whether the member is connected to the pivot that reaches the most members of its group."""
    pivot_connected = forest.filter("size(pivots) > 0")
    roots = pivot_connected.filter("node = target").select(
        "group", "size", explode("pivots").alias("pivot")
    )
    pivot_counts = coalesce_by_row_count(
        roots.groupBy("group", "pivot").agg(F.sum("size").alias("count")), count
    )
    top_pivots = pivot_counts.groupBy("group").agg(
        F.max(struct("count", "pivot"))["pivot"].alias("pivot")
    )
    core_edges = (
        Lookup(coalesce_by_row_count(top_pivots), ["group"])
        .join(pivot_connected)
        .filter("array_contains(pivots, pivot)")
    )
    core = core_edges.select("group", "node", lit(True).alias("in_core")).distinct()
    return coalesce_by_row_count(
        members.join(core, ["group", "node"], "left").fillna(False, ["in_core"]), count
    )


def _drop_isolated_nodes(
    members: DataFrame, find_loners: Callable[[DataFrame], DataFrame], count: int
) -> DataFrame:
    """In groups with many non-core blocks, drop members that cannot link to any other member of those groups."""
    groups = members.groupBy("group").agg(
        expr(f"{_NON_CORE_BLOCKS_SQL} > {CROWDED_BLOCKS} AS is_crowded")
    )
    skewed_groups = Lookup(
        coalesce_by_row_count(groups.filter("is_crowded")), ["group"]
    )
    skewed_members = skewed_groups.join(members, "left_semi")
    isolated_nodes = find_loners(
        coalesce_by_row_count(skewed_members.select("node").distinct(), count)
    )
    candidates = coalesce_by_row_count(
        skewed_members.join(isolated_nodes, "node", "left_anti"), count
    )
    return skewed_groups.join(members, "left_anti").unionByName(candidates)


def _stray_tiles(members: DataFrame) -> DataFrame:
    """Hash members into non-core blocks followed by core blocks, and pair each non-core block with all later blocks."""
    block_counts = members.groupBy("group").agg(
        expr(f"{_NON_CORE_BLOCKS_SQL} AS stray_blocks"),
        expr("ceil(sum(IF(in_core, load, 0))) AS core_blocks"),
    )
    block_id_sql = "IF(in_core, stray_blocks + pmod(xxhash64(node), core_blocks), pmod(xxhash64(node), stray_blocks))"
    return (
        Lookup(
            coalesce_by_row_count(block_counts.filter("stray_blocks > 0")), ["group"]
        )
        .join(members)
        .withColumns(
            {
                "own": expr(block_id_sql),
                "blocks": expr("greatest(stray_blocks + core_blocks, 2)"),
            }
        )
        .withColumn(
            "other",
            expr("explode(sequence(0L, IF(in_core, stray_blocks, blocks) - 1))"),
        )
        .filter("own != other")
        .withColumns(
            {
                "tile": expr("least(own, other) * blocks + greatest(own, other)"),
                "is_pivot": lit(False),
            }
        )
    )


def _build_spanning_forest(members: DataFrame, make_test: Callable) -> DataFrame:
    """Return each tile's linked members with their component's smallest node (``target``), ``size`` and ``pivots``."""
    tiles = members.select("group", "tile", "node", "is_pivot", "payload").repartition(
        "group", "tile"
    )
    sorted_tiles = tiles.sortWithinPartitions("group", "tile", "node")
    link_fn = partial(_link_batches, make_test=make_test)
    return map_batches(
        sorted_tiles,
        link_fn,
        "group long, node long, target long, size long, pivots array<long>",
    )


def _link_batches(batches: Iterator[pa.RecordBatch], make_test: Callable):
    members = chain.from_iterable(zip(*batch.to_pydict().values()) for batch in batches)
    edges = chain.from_iterable(
        _link_tile(tile, make_test) for _, tile in groupby(members, itemgetter(0, 1))
    )
    while rows := list(islice(edges, ROWS_PER_BATCH)):
        yield zip(*rows)


def _link_tile(members: Iterator[tuple], make_test: Callable) -> Iterator[tuple]:
    groups, _, nodes, is_pivot, payloads = zip(*members)
    for component in _find_components(len(nodes), make_test(payloads)):
        pivots = [nodes[member] for member in component if is_pivot[member]]
        for member in component:
            yield groups[0], nodes[member], nodes[component[0]], len(component), pivots


def _find_components(count: int, is_linked: LinkPredicate) -> Iterator[list[int]]:
    """Yield non-singleton components, smallest index first, using a BFS that only tests unvisited members."""
    unvisited = np.arange(count)
    while len(unvisited) > 1:
        component = [int(unvisited[0])]
        unvisited = unvisited[1:]
        cursor = 0
        while cursor < len(component) and len(unvisited):
            is_neighbour = is_linked(component[cursor], unvisited)
            component += unvisited[is_neighbour].tolist()
            unvisited = unvisited[~is_neighbour]
            cursor = cursor + 1
        if len(component) > 1:
            yield component
