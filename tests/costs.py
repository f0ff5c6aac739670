"""Helpers for collecting Spark execution metrics and temporarily overriding session config."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from pathlib import Path
from uuid import uuid4

from pyspark.sql import SparkSession


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> tuple:
    """Run the action and return its result and the total size in bytes of the shuffle files it wrote."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    result = action()
    shuffle_bytes = 0
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            shuffle_bytes += file.stat().st_size
    return result, shuffle_bytes


def count_tasks_by_stage(spark: SparkSession, action: Callable[[], object]) -> tuple:
    """Run the action and return its result and the completed task count per stage, across all threads and streams."""
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def run_marker_stage() -> int:
        sc.setLocalProperty("spark.jobGroup.id", job_group := uuid4().hex)
        spark.range(1, numPartitions=1).collect()
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return tracker.getJobInfo(tracker.getJobIdsForGroup(job_group)[0]).stageIds[0]

    start_stage_id = run_marker_stage()
    result = action()
    end_stage_id = run_marker_stage()
    stages = map(tracker.getStageInfo, range(start_stage_id + 1, end_stage_id))
    return result, [stage.numCompletedTasks for stage in stages if stage]
