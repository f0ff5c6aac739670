"""Compare join, lag and graph operators with brute-force results when one hot key holds a third of the rows."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from caudal.operators.graphs import connected_components, resolve_roots
from caudal.operators.joins import Lookup, salted_join
from caudal.operators.ordered import as_of_join, with_previous_value
from caudal.operators.skew import find_hot_keys
from caudal.storage.workspace import materialize
from tests.comparing import assert_same_rows, collect_sorted_tuples

ROW_COUNT = 60_000


@pytest.fixture(scope="module")
def skewed(spark):
    return materialize(
        spark.range(ROW_COUNT).selectExpr("id", "IF(id % 3 = 0, 0, id % 1000) AS key")
    )


@pytest.fixture
def fixed_tasks(spark, as_on_a_cluster):
    """Disable AQE partition coalescing so that tests can observe how rows are distributed."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def largest_task_share(df) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(
        entry["counts"] for entry in partition_ids.value_counts().to_pylist()
    ) / len(partition_ids)


def test_find_hot_keys_flags_only_keys_above_skew_threshold(skewed):
    assert collect_sorted_tuples(
        skewed.filter(find_hot_keys(skewed, ["key"]).is_hot).select("key").distinct()
    ) == [(0,)]
    assert find_hot_keys(skewed, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(500).selectExpr("id AS key", "id * 2 AS value")
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_lookup_above_broadcast_threshold_distributes_hot_key(
    spark, skewed, fixed_tasks
):
    lookup_df = spark.range(1000).selectExpr("id AS key", "id * 2 AS value")
    assert largest_task_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert largest_task_share(Lookup(lookup_df, ["key"]).attach_to(skewed)) < 1 / 5


def test_with_previous_value_distributes_hot_key_when_all_rows_tie(skewed, fixed_tasks):
    tied_df = skewed.select("key", lit(0).alias("time"), lit("x").alias("value"))
    result_df = with_previous_value(tied_df, ["key"], ["time"], "value", "before")
    assert largest_task_share(result_df) < 1 / 5
    assert (
        result_df.filter("before IS NULL").count()
        == tied_df.select("key").distinct().count()
    )


def test_with_previous_value_forward_fills_sparse_values_across_partitions(skewed):
    df = skewed.withColumn(
        "value", when((col("id") % 24_000 == 9_000) | (col("key") % 7 == 1), col("id"))
    )
    expected, last_value_by_key = [], {}
    for row_id, key, value in collect_sorted_tuples(df):
        expected.append((row_id, last_value_by_key.get(key)))
        if value is not None:
            last_value_by_key[key] = value
    assert (
        collect_sorted_tuples(
            with_previous_value(df, ["key"], ["id"], "value", "before"), "id", "before"
        )
        == expected
    )


def test_as_of_join_matches_latest_entry_at_or_before_event_time(
    spark, as_on_a_cluster
):
    rng = random.Random(3)
    history = {
        (rng.choice("aaab"), rng.randrange(5, 60)): rng.choice([None, 1, 2, 3])
        for _ in range(25)
    }
    events = [(row_id, rng.choice("aaabc"), rng.randrange(70)) for row_id in range(300)]

    def brute_force_as_of(key, time):
        since = max(
            (
                since
                for history_key, since in history
                if history_key == key and since <= time
            ),
            default=None,
        )
        return since, history.get((key, since))

    history_rows = [(*entry, value) for entry, value in history.items()]
    joined_df = as_of_join(
        spark.createDataFrame(events, "id int, key string, time int"),
        spark.createDataFrame(history_rows, "key string, since int, value int"),
        ["key"],
        at="time",
        since="since",
        name="found",
    )
    expected = [(row_id, *brute_force_as_of(key, time)) for row_id, key, time in events]
    assert (
        collect_sorted_tuples(joined_df, "id", "found.since", "found.value") == expected
    )


def test_resolve_roots_handles_long_chains_stars_and_cycles(spark, as_on_a_cluster):
    rng = random.Random(4)
    parents = {node: node + 1 for node in range(300)}
    parents |= {node: 150 for node in range(1000, 1400)}
    parents |= {node: rng.randrange(2000, 2210) for node in range(2000, 2200)}
    parents |= {3000: 3000, 3001: 3002, 3002: 3003, 3003: 3001, 3004: 3001}

    def find_root(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = resolve_roots(
        spark.createDataFrame(list(parents.items()), "node int, target int")
    )
    assert collect_sorted_tuples(roots_df) == [
        (node, *find_root(node)) for node in sorted(parents)
    ]


def test_connected_components_match_breadth_first_search(spark):
    rng = random.Random(5)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(leaf, 999) for leaf in range(500, 700)],
        (800, 800),
        (801, 802),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(160)
    ]

    neighbours, component_by_node = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for min_node in sorted(neighbours):
        frontier = {min_node} - component_by_node.keys()
        while frontier:
            component_by_node |= dict.fromkeys(frontier, min_node)
            frontier = (
                set().union(*(neighbours[node] for node in frontier))
                - component_by_node.keys()
            )

    components_df = connected_components(
        spark.createDataFrame(edges, "node int, target int")
    )
    assert collect_sorted_tuples(components_df) == sorted(
        (node, min_node)
        for node, min_node in component_by_node.items()
        if node != min_node
    )


def test_salted_join_supports_special_column_names_and_complex_types(
    spark, skewed, fixed_tasks
):
    df = skewed.selectExpr(
        "key", "array(map('id', id)) AS `meta.tags`", "parse_json('1') AS `odd``name`"
    )
    joined_df = salted_join(
        df, spark.range(1000).withColumnRenamed("id", "key"), ["key"]
    )
    assert joined_df.dtypes == df.dtypes and joined_df.count() == ROW_COUNT
    assert largest_task_share(joined_df.select("key")) < 0.25
