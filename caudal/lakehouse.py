"""Lakehouse storage layout: table ``layer.name`` is stored in directory ``layer/name`` under the root."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from caudal.operators.versions import (
    last_write_wins,
    newer_or_rewritten_wins,
    newer_version_wins,
)
from caudal.session import CALLER_GROUPS, get_caller_groups
from caudal.sources.declarations import SOURCES, Source
from caudal.storage.locations import Location
from caudal.storage.protected import read_grants
from caudal.storage.tables import AppendTable, KeyedTable, VersionedTable
from caudal.storage.values import StoredValue
from caudal.storage.workspace import create_workspace

QUARANTINE = "silver.quarantine"
ENRICHED = "gold.transactions_enriched"
ENRICHED_JOURNAL = "gold.transactions_enriched_journal"
EVENT_LOG = "observability.event_log"

RootPath = str | PathLike | None


class Lakehouse:
    """Entry point to all tables and streaming checkpoints under one root directory.

    If ``root`` is omitted, a new directory is created under the cluster's shared directory. ``on_commit`` is called
    with the table name and commit label after each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: RootPath = None,
        on_commit: Callable[[str, str], None] | None = None,
    ):
        self.spark = spark
        self.root = (
            create_workspace(spark, "lakehouse")
            if root is None
            else Location(spark, root)
        )
        self._on_commit = on_commit

    @classmethod
    def for_job(cls, spark: SparkSession, root: RootPath = None) -> Lakehouse:
        """Open a lakehouse for a job that returns unmasked rows. If it is protected, require its authorized group."""
        lakehouse = cls(spark, root)
        grants = read_grants(lakehouse.root)
        if grants and grants.authorized_group not in get_caller_groups(spark):
            raise PermissionError(
                f"{lakehouse.root.path} is protected: {CALLER_GROUPS} must name its authorized group to run this job."
            )
        return lakehouse

    @classmethod
    def fresh(cls, spark: SparkSession, root: RootPath = None) -> Lakehouse:
        """Open a lakehouse that must be empty, for a job that appends full tables and can't resume a previous run."""
        lakehouse = cls.for_job(spark, root)
        if lakehouse.root.names():
            raise FileExistsError(
                f"This job starts from empty tables, but {lakehouse.root.path} is not empty."
            )
        return lakehouse

    def raw(self, source: Source) -> AppendTable:
        """Return the bronze table of raw records, stored as strings with audit columns."""
        return self.append_table(f"bronze.{source.name}")

    def changes(self, source: Source) -> AppendTable:
        """Return the bronze table of upsert events, one per record, with its hash and sequence."""
        return self.append_table(f"bronze.{source.name}_changes")

    def valid_changes(self, source: Source) -> AppendTable:
        """Return the bronze table of typed change events that pass all validation rules."""
        return self.append_table(f"bronze.{source.name}_valid_changes")

    def invalid_changes(self, source: Source) -> AppendTable:
        """Return the bronze table of typed change events that fail validation, with their errors and raw content."""
        return self.append_table(f"bronze.{source.name}_invalid_changes")

    def current(self, source: Source) -> KeyedTable:
        """Return the silver table holding the latest valid record for each key."""
        return self.keyed_table(
            f"silver.{source.name}", [source.key], newer_version_wins
        )

    def export(self, source: Source) -> VersionedTable:
        """Return the partitioned export of the current table for downstream systems."""
        return self.versioned_table(f"export.{source.name}")

    @property
    def quarantine(self) -> AppendTable:
        """The table of rejected records from all sources."""
        return self.append_table(QUARANTINE)

    @property
    def enriched(self) -> KeyedTable:
        """The gold table of current transactions enriched with merchant, user, calendar, channel and risk columns."""
        return self.keyed_table(ENRICHED, ["transaction_id"], newer_or_rewritten_wins)

    @property
    def event_log(self) -> AppendTable:
        """The table of events logged by each run and batch."""
        return self.append_table(EVENT_LOG)

    def data_tables(self) -> dict[str, AppendTable | KeyedTable]:
        """Return the 17 tables populated by a load, keyed by table name."""
        tables = {}
        for source in SOURCES:
            tables[f"bronze.{source.name}"] = self.raw(source)
            tables[f"bronze.{source.name}_changes"] = self.changes(source)
            tables[f"bronze.{source.name}_valid_changes"] = self.valid_changes(source)
            tables[f"bronze.{source.name}_invalid_changes"] = self.invalid_changes(
                source
            )
            tables[f"silver.{source.name}"] = self.current(source)
        return {**tables, QUARANTINE: self.quarantine, ENRICHED: self.enriched}

    @property
    def last_refresh(self) -> StoredValue:
        """The state of the last full refresh: its ``edits``, the ``batches`` it covers and an ``is_complete`` flag."""
        return StoredValue(self.root / "_refresh")

    @property
    def stream_inputs(self) -> Location:
        """The staging directory for inputs that were preprocessed for streaming."""
        return self.root / "streams" / "inputs"

    def checkpoint(self, stream_name: str) -> Location:
        """Return the checkpoint location for a stream's progress and state."""
        return self.root / "streams" / "checkpoints" / stream_name

    def location(self, name: str) -> Location:
        """Return the directory of table ``layer.name``."""
        return self.root / name.replace(".", "/")

    def append_table(self, name: str) -> AppendTable:
        """Return an append-only table by name."""
        return AppendTable(self.location(name), self._listener(name))

    def versioned_table(self, name: str) -> VersionedTable:
        """Return a versioned table by name. Each write is a full overwrite."""
        return VersionedTable(self.location(name), self._listener(name))

    def keyed_table(
        self,
        name: str,
        key: Sequence[str],
        merge: Callable[[DataFrame, Sequence[str]], DataFrame] = last_write_wins,
    ) -> KeyedTable:
        """Return a keyed table by name. It holds one row per key, as resolved by ``merge``."""
        return KeyedTable(self.location(name), key, merge, self._listener(name))

    def _listener(self, name: str) -> Callable[[str], None] | None:
        return self._on_commit and partial(self._on_commit, name)
