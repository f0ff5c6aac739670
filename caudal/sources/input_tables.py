"""Batch and streaming readers for the platform's input tables.

Each table is stored in the data directory as ``<name>.parquet``, either a single file or a directory of files.
"""

import math
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from caudal.session import read_in_splits
from caudal.sources.declarations import Source
from caudal.storage.locations import Location
from caudal.storage.values import StoredValue

LANDING_FILES_SCHEMA = (
    "file_path string, source_name string, arrived_at timestamp, file_text string"
)
EVENT_LOG_SCHEMA = (
    "event_id bigint, event_ts timestamp, event_type string, log_level string, message string, "
    "origin struct<update_id: string, flow_name: string, batch_id: bigint>, details string"
)

# Minimum number of micro-batches to target for a backlog, and maximum number of files per micro-batch.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000

# Target rows per chunk and maximum chunks per micro-batch when splitting a single-file table.
PIECE_ROWS, PIECES_PER_BATCH = 10_000, 64

# Spark's minimum Parquet split size, and the much smaller input size that justifies a separate cleaning task.
SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
MIN_TASK_BYTES = 256 * 1024

# After cleaning and hashing, raw records take about 30x their on-disk size in a sort task.
RAW_SPLIT_BYTES = 4 * 1024 * 1024


class InputTable:
    """A Parquet table with an explicit schema. ``split_bytes``, if set, roughly caps the input size per task."""

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        split_bytes: int | None = None,
    ):
        self.location = location
        self.spark = location.spark
        self.schema = schema
        self._split_bytes = split_bytes

    def scan(self) -> DataFrame:
        """Read the table without repartitioning."""
        return self._scan(self.spark)

    def read(self) -> DataFrame:
        """Read the table, partitioned for expensive per-row processing."""
        return self._split(lambda spark: self._spread(self._scan(spark)))

    def stream(self) -> DataFrame:
        """Stream the table in place. Files added to the directory are picked up by subsequent runs."""
        return self._split(
            lambda spark: self._spread(
                self._file_stream(spark, self.location, MAX_FILES_PER_BATCH)
            )
        )

    def stream_in_steps(self, workspace: Location) -> DataFrame:
        """Stream the table's backlog in several micro-batches, so that an interruption loses little progress.

        Micro-batches consist of whole files. A directory is read in place, while a single-file table is split
        by row index into chunk files in the workspace. The workspace is then bound to that directory, or to
        that version of the file, and rejects any other.
        """
        self._claim(workspace)
        input_dir = (
            self._pieces(workspace) if self.location.is_file() else self.location
        )
        num_files = max(len(InputTable(input_dir, self.schema).scan().inputFiles()), 1)
        files_per_batch = min(
            math.ceil(num_files / BACKLOG_BATCHES), MAX_FILES_PER_BATCH
        )
        return self._split(
            lambda spark: self._file_stream(spark, input_dir, files_per_batch)
        )

    def _split(self, read_fn: Callable[[SparkSession], DataFrame]) -> DataFrame:
        return read_in_splits(
            self.spark,
            self.location.size() // self._split_bytes if self._split_bytes else 0,
            read_fn,
        )

    def _scan(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self.location.path)

    def _file_stream(
        self, spark: SparkSession, location: Location, files_per_batch: int
    ) -> DataFrame:
        path = location.pattern if location.is_file() else location.path
        return (
            file_stream_reader(spark, files_per_batch).schema(self.schema).parquet(path)
        )

    def _spread(self, rows: DataFrame) -> DataFrame:
        """Repartition a table that is too small to yield one split per core. Larger tables are not shuffled."""
        size_bytes = self.location.size()
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = min(num_cores, size_bytes // MIN_TASK_BYTES)
        if num_partitions < 2 or size_bytes >= num_cores * SMALLEST_SPLIT_BYTES:
            return rows
        return rows.repartition(num_partitions, col("_metadata.row_index"))

    def _claim(self, workspace: Location) -> None:
        fingerprint = {"path": self.location.uri}
        if self.location.is_file():
            fingerprint |= {
                "bytes": self.location.size(),
                "modified": self.location.modified(),
            }
        fingerprint_store = StoredValue(workspace / "_origins" / self.location.name)
        if (stored_fingerprint := fingerprint_store.read()) not in (None, fingerprint):
            raise ValueError(
                f"The streams in {workspace.parent.path} have read {stored_fingerprint}, and can't go on with {fingerprint}. "
                "Keep a table that grows as one folder to which files are added, or start in a new root."
            )
        fingerprint_store.write(fingerprint)

    def _pieces(self, workspace: Location) -> Location:
        """Split the file into equal-sized chunks, the same number per micro-batch, and return their directory."""
        chunks_dir = workspace / self.location.name
        if not chunks_dir.exists():
            df, staging_dir = self.scan(), chunks_dir.draft()
            row_count = max(df.count(), 1)
            num_chunks = BACKLOG_BATCHES * min(
                math.ceil(row_count / BACKLOG_BATCHES / PIECE_ROWS), PIECES_PER_BATCH
            )
            chunk_id = expr(f"int(_metadata.row_index * {num_chunks} div {row_count})")
            df.repartitionById(num_chunks, chunk_id).write.parquet(staging_dir.path)
            # File streams process files in modification time order.
            file_names = staging_dir.names()
            for mtime, file_name in enumerate(
                file_names, start=int(time.time()) - len(file_names)
            ):
                (staging_dir / file_name).set_modified(mtime)
            staging_dir.rename(chunks_dir)
        return chunks_dir


def file_stream_reader(
    spark: SparkSession, files_per_batch: int = MAX_FILES_PER_BATCH
) -> DataStreamReader:
    """Create a file stream reader that also accepts files arriving over a week late, which Spark skips by default."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def raw_table(spark: SparkSession, data_dir: str, source: Source) -> InputTable:
    """Return a source's raw table: business columns as strings, followed by the source file and ingestion time."""
    fields = [f"{column} string" for column in source.columns] + [
        "source_file string",
        "ingested_at timestamp",
    ]
    return InputTable(
        Location(spark, data_dir) / f"raw_{source.name}.parquet",
        ", ".join(fields),
        RAW_SPLIT_BYTES,
    )


def landing_files_table(spark: SparkSession, data_dir: str) -> InputTable:
    """Return the table of unparsed landing files, with one row per file."""
    return InputTable(
        Location(spark, data_dir) / "landing_files.parquet", LANDING_FILES_SCHEMA
    )


def event_log_table(spark: SparkSession, data_dir: str) -> InputTable:
    """Return the platform's event log of load runs."""
    return InputTable(
        Location(spark, data_dir) / "flow_event_log.parquet", EVENT_LOG_SCHEMA
    )
