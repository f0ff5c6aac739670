"""Detect hot keys that would skew a shuffle."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import desc, xxhash64

from caudal.operators.frames import run_with_observation
from caudal.session import HOT_KEY_ROWS, get_setting, get_shuffle_partitions

# Hot key splits are hash-partitioned across tasks, so make them smaller than a task's share to balance the load.
SPLITS_PER_TASK_SHARE = 8


class HotKeys(NamedTuple):
    """A predicate matching rows with a hot key, and the number of splits to use for each hot key."""

    is_hot: Column
    pieces: int


def find_hot_keys(
    df: DataFrame, key: Sequence[str], at_most: int | None = None, least_tasks: int = 1
) -> HotKeys | None:
    """Return the keys whose row count exceeds both the per-task average and the configured minimum, or None.

    There are fewer hot keys than tasks, so their hashes can be inlined in the query plan.
    Only the key columns are scanned; pass a materialized DataFrame to avoid recomputing its lineage.
    ``at_most`` is an optional upper bound on the row count, used to skip the scan for small tables.
    Set ``least_tasks`` when the shuffle uses more tasks than the session's shuffle partition count.
    """
    min_rows = get_setting(df.sparkSession, HOT_KEY_ROWS)
    num_tasks = max(get_shuffle_partitions(df.sparkSession), least_tasks)
    if at_most is not None and at_most <= min_rows:
        return None

    def collect_top_keys(counts_df: DataFrame) -> list[Row]:
        return (
            counts_df.filter(f"count > {min_rows}")
            .orderBy(desc("count"))
            .take(num_tasks)
        )

    key_hash = xxhash64(*key)
    candidates, total_rows = run_with_observation(
        collect_top_keys, df.groupBy(key_hash).count(), "ifnull(sum(count), 0)"
    )
    threshold = max(total_rows / num_tasks, min_rows)
    hot_key_counts = {
        hash_value: count for hash_value, count in candidates if count > threshold
    }
    if not hot_key_counts:
        return None
    return HotKeys(
        key_hash.isin(list(hot_key_counts)),
        math.ceil(SPLITS_PER_TASK_SHARE * max(hot_key_counts.values()) / threshold),
    )
