"""Spark session setup, library configuration, and concurrent execution of independent Spark actions."""

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
BROADCAST_BYTES = "spark.caudal.broadcastBytes"
HOT_KEY_ROWS = "spark.caudal.hotKeyRows"
TASK_ROWS = "spark.caudal.taskRows"
CALLER_GROUPS = "spark.caudal.callerGroups"

_DEFAULTS = {
    # Tables with a measured size up to this threshold are broadcast instead of shuffled.
    BROADCAST_BYTES: 256 * 1024 * 1024,
    # Minimum row count at which a skewed key is worth splitting across tasks.
    HOT_KEY_ROWS: 10_000,
    # Target rows per task, small enough to sort in memory.
    TASK_ROWS: 200_000,
}

# Broadcast tables are built on the driver, where they take several times their size and share the heap.
BROADCASTS_PER_HEAP = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("caudal")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the call site of every column expression makes building a plan several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A load runs the same stages in every batch and stream. These two settings let it reuse the compiled code.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.artifact.isolation.enabled": "false",
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_setting(spark: SparkSession, name: str) -> int:
    """Return a library setting from the session config, falling back to its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the configured broadcast threshold in bytes, capped at a fraction of the driver heap."""
    max_heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    return min(
        get_setting(spark, BROADCAST_BYTES), max_heap_bytes // BROADCASTS_PER_HEAP
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to process ``row_count`` rows."""
    return max(math.ceil(row_count / get_setting(spark, TASK_ROWS)), 1)


def get_caller_groups(spark: SparkSession) -> tuple[str, ...]:
    """Return the caller's groups from the comma-separated session setting (empty by default)."""
    return tuple(filter(None, spark.conf.get(CALLER_GROUPS, "").split(",")))


def clone_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the same config, overridden by ``settings``. Temporary views are not copied."""
    cloned_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **(settings or {}),
    }.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(name, value)
    return cloned_session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a batch or streaming DataFrame from another session in the same application to ``spark``."""
    view_name = f"rows_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        reader = spark.readStream if df.isStreaming else spark.read
        return reader.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def read_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Call ``read_fn`` with ``settings`` applied to file listing and splitting, without affecting other reads."""
    return rebind_to_session(spark, read_fn(clone_session(spark, settings)))


def read_in_splits(
    spark: SparkSession, num_splits: int, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call ``read_fn``, targeting about ``num_splits`` input partitions if that exceeds the default parallelism.

    Spark's default splits reach 128 MB, which can hold ten million compressed rows: too many to sort in task memory.
    """
    if num_splits <= spark.sparkContext.defaultParallelism:
        return read_fn(spark)
    return read_with_settings(
        spark, {"spark.sql.files.minPartitionNum": str(num_splits)}, read_fn
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that small jobs don't leave the cluster idle.

    Results are returned in argument order. Exceptions propagate only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
