"""Intermediate storage in the cluster's shared folder, which survives executor loss."""

import atexit
import tempfile
import threading
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from caudal.storage.locations import Location, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_shared_folder_lock = threading.Lock()


def create_workspace(spark: SparkSession, prefix: str) -> Location:
    """Return a unique location under the shared folder, for results that persist after the application exits."""
    return _get_shared_folder(spark) / f"{prefix}-{uuid4().hex}"


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary folder under the shared folder, deleted when the application exits."""
    return TemporaryFolder(_get_shared_folder(spark), "scratch")


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows to a temporary Parquet table, for results that are large or only partially read.

    Unlike a checkpoint, the table gives the optimizer accurate size statistics, which keeps the estimates
    for iterative joins from growing without bound.
    """
    return _materialize_to_parquet(create_scratch_folder(rows.sparkSession), rows)


class Scratch:
    """Context manager that tracks a computation's intermediate tables and deletes them on exit."""

    def __init__(self):
        self._tables: list[tuple[DataFrame, TemporaryFolder]] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        while self._tables:
            self._tables.pop()[1].remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Write rows to a Parquet table, like ``materialize``, and track it for cleanup."""
        folder = create_scratch_folder(rows.sparkSession)
        table = _materialize_to_parquet(folder, rows)
        self._tables.append((table, folder))
        return table

    def release(self, table: DataFrame) -> None:
        """Delete an intermediate table that will not be read again."""
        self._take(table).remove()

    def keep(self, table: DataFrame) -> DataFrame:
        """Retain a table that the result depends on until the application exits."""
        self._take(table)
        return table

    def _take(self, table: DataFrame) -> TemporaryFolder:
        index = next(
            index
            for index, (stored_df, _) in enumerate(self._tables)
            if stored_df is table
        )
        return self._tables.pop(index)[1]


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize rows to a reliable checkpoint, for small results that are read in full."""
    _get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def _materialize_to_parquet(folder: Location, rows: DataFrame) -> DataFrame:
    path = (folder / "rows").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_folder(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _shared_folder_lock:
        if sc.getCheckpointDir() is None:
            folder = configured_dir or _create_local_temp_folder(sc.master)
            sc.setCheckpointDir(folder)
    return Location(spark, configured_dir or sc.getCheckpointDir())


def _create_local_temp_folder(master: str) -> str:
    """Create a temporary folder that is deleted on process exit. Only usable in local mode."""
    if master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
        )
    folder = tempfile.TemporaryDirectory(prefix="caudal-", ignore_cleanup_errors=True)
    atexit.register(folder.cleanup)
    return folder.name
