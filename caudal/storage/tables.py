"""Parquet tables with atomic, idempotent writes.

A table is a folder of *commits*. Each commit is written under ``_staging``, which Spark's readers
skip, and then renamed into place, so readers never see a partial commit. Each commit has a label,
usually identifying a micro-batch; writing the same label again is a no-op, which turns a stream's
at-least-once retries into exactly-once results. Commits are never modified or deleted, so a
DataFrame is a snapshot of the table at the time it was read.
"""

import json
import logging
import re
import time
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from caudal.operators.frames import empty_like, run_with_observation, repartition_by_key
from caudal.operators.joins import KeyFilter, bloom_prefilter
from caudal.operators.versions import merge_duplicate_keys
from caudal.session import TASK_ROWS, read_in_splits, get_setting, estimate_task_count
from caudal.storage.locations import STAGING_FOLDER, Location, TemporaryFolder

COMMIT_PREFIX = "commit="
SUMMARY_FILE = "_summary.json"

# Commit kinds: a full snapshot, a delta, or all deltas since the last snapshot merged into one.
FULL = "full"
CHANGES = "changes"
FOLDED = "folded"
# Label for compaction commits, which rewrite existing data without changing it.
COMPACTED = "compacted"

# After an append table is rebuilt, its commit names are prefixed with the generation number.
GENERATION_PATTERN = "^(rebuild-[0-9]{8}[.])?"

# A keyed table is rewritten once its pending deltas reach this fraction of its size.
COMPACTION_SHARE = 0.25
# Below that threshold, deltas are merged into one commit once there are this many.
COMPACTION_COMMITS = 32

# Hashes and JSON dominate table size. Snappy doesn't compress hashes, while Zstandard halves both.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

_LATEST_SUBQUERY = "(SELECT * FROM latest)"

logger = logging.getLogger(__name__)


class Table:
    """Base class for tables. ``on_commit`` is called with the label of each new commit."""

    def __init__(
        self, location: Location, on_commit: Callable[[str], None] | None = None
    ):
        self.location = location
        self.spark = location.spark
        self._on_commit = on_commit

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return bool(self._folders())

    def abandoned(self, grace_seconds: float) -> list[str]:
        """List orphaned staging paths for a retention job to delete. The grace period must exceed the longest write."""
        staging = self.location / STAGING_FOLDER
        cutoff = time.time() - grace_seconds
        staged_writes = (staging / name for name in staging.names())
        return [staged.path for staged in staged_writes if staged.modified() <= cutoff]

    def _folders(self) -> list[str]:
        return [
            name for name in self.location.names() if name.startswith(COMMIT_PREFIX)
        ]

    def _publish(
        self, rows: DataFrame, folder: str, label: str, partition_by: Sequence[str]
    ) -> None:
        staging = (self.location / folder).draft()
        _, count = run_with_observation(
            lambda df: _write(df, staging, partition_by), rows
        )
        self._adopt(staging, count, rows.schema, folder, label)

    def _adopt(
        self, staging: Location, count: int, schema: StructType, folder: str, label: str
    ) -> None:
        (staging / SUMMARY_FILE).write_text(
            json.dumps({"rows": count, "schema": schema.jsonValue()})
        )
        staging.rename(self.location / folder)
        logger.info("Wrote %d rows to %s as %s.", count, self.location.path, label)
        if self._on_commit:
            self._on_commit(label)

    def _summary(self, folder: str) -> dict:
        """Read a commit's metadata: its row count (``rows``) and ``schema``."""
        return json.loads((self.location / folder / SUMMARY_FILE).read_text())

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the given commits, with a trailing ``commit`` column."""
        if not folders:
            raise FileNotFoundError(
                f"Nothing has been written to {self.location.path} yet."
            )
        summaries = [self._summary(folder) for folder in folders]
        schema = StructType.fromJson(summaries[-1]["schema"]).add("commit", "string")

        def read(spark: SparkSession) -> DataFrame:
            reader = spark.read.schema(schema).option("basePath", self.location.path)
            return reader.parquet(
                *[(self.location / folder).path for folder in folders]
            ).selectExpr(*schema.names)

        return read_in_splits(
            self.spark,
            estimate_task_count(
                self.spark, sum(summary["rows"] for summary in summaries)
            ),
            read,
        )

    def _sql(self, latest_expr: str, query: str) -> str:
        """Wrap a query with a ``stored`` CTE over all commits.

        In the query, ``_LATEST_SUBQUERY`` evaluates to ``latest_expr``, an aggregate over the commit names.
        The names are listed before the data files, so the data listing includes any commit they refer to.
        Spark prunes the partitions of commits that the query filters out.
        """
        latest_sql = f"SELECT {latest_expr} FROM {self.location.listing_sql()}"
        return f"WITH latest AS ({latest_sql}), stored AS (SELECT * FROM {self.location.parquet_sql()}) {query}"


class AppendTable(Table):
    """A table that is append-only between rebuilds. Writers with different labels can append concurrently."""

    def append(
        self, rows: DataFrame, label: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append the rows unless the label is already committed. Return the rows stored under the label."""
        folder = self._folder_of(label)
        if not (self.location / folder).exists():
            self._publish(rows, folder, label, partition_by)
        return self._scan([folder]).drop("commit")

    @staticmethod
    def append_routed(
        rows: DataFrame,
        label: str,
        columns_by_table: Mapping["AppendTable", Sequence[str]],
    ) -> None:
        """Append to several tables in a single write, using each row's ``route`` as the index of its target table.

        Each table exposes only its own columns. Tables that have already committed the label are skipped.
        """
        folders = {table: table._folder_of(label) for table in columns_by_table}
        pending_tables = [
            table
            for table, folder in folders.items()
            if not (table.location / folder).exists()
        ]
        if not pending_tables:
            return
        staging = TemporaryFolder(pending_tables[0].location / STAGING_FOLDER, "routed")
        count_exprs = ", ".join(
            f"count_if(route = {route})" for route in range(len(columns_by_table))
        )
        output_dir = staging / "rows"
        _, counts = run_with_observation(
            lambda df: _write(df, output_dir, ["route"]), rows, f"struct({count_exprs})"
        )
        for table in pending_tables:
            route, projected_df = list(columns_by_table).index(table), rows.select(
                *columns_by_table[table]
            )
            if counts[route]:
                table._adopt(
                    output_dir / f"route={route}",
                    counts[route],
                    projected_df.schema,
                    folders[table],
                    label,
                )
            else:
                table.append(empty_like(projected_df), label)
        staging.remove()

    def replace(self, rows: DataFrame, label: str) -> DataFrame:
        """Atomically overwrite the table and return the stored rows."""
        generation = int(
            "0" + "".join(filter(str.isdigit, _get_generation_prefix(self._folders())))
        )
        self._publish(
            rows, f"{COMMIT_PREFIX}rebuild-{generation + 1:08d}.{label}", label, ()
        )
        return self.read()

    def labels(self) -> list[str]:
        """Return the commit labels of the current generation."""
        return [
            re.sub(GENERATION_PATTERN, "", folder.removeprefix(COMMIT_PREFIX))
            for folder in self._present()
        ]

    def written_under(self, label: str) -> DataFrame:
        """Return the rows appended under the label."""
        return self._scan([self._folder_of(label)]).drop("commit")

    def count_under(self, label: str) -> int:
        """Return the number of rows appended under the label, from commit metadata."""
        return self._summary(self._folder_of(label))["rows"]

    def read(self) -> DataFrame:
        """Read all rows of the current generation."""
        return self._scan(self._present()).drop("commit")

    def rows_sql(self) -> str:
        """Return Spark SQL that selects the current rows at query time."""
        generation = f"regexp_extract(commit, '{GENERATION_PATTERN}', 0)"
        return self._sql(
            f"max({generation})",
            f"SELECT * EXCEPT (commit) FROM stored WHERE {generation} = {_LATEST_SUBQUERY}",
        )

    def count_sql(self) -> str:
        """Return Spark SQL that counts the current rows at query time."""
        return f"SELECT count(*) AS records FROM ({self.rows_sql()})"

    def superseded(self, grace_seconds: float = 0) -> list[str]:
        """List folders superseded by a rebuild older than the grace period, for a retention job to delete."""
        folders = self._folders()
        cutoff = time.time() - grace_seconds
        rebuilt_folders = (
            folder for folder in reversed(folders) if _get_generation_prefix([folder])
        )
        before_cutoff = (
            folder
            for folder in rebuilt_folders
            if (self.location / folder).modified() <= cutoff
        )
        min_generation = next(
            (_get_generation_prefix([folder]) for folder in before_cutoff), ""
        )
        return [
            (self.location / folder).path
            for folder in folders
            if _get_generation_prefix([folder]) < min_generation
        ]

    def _folder_of(self, label: str) -> str:
        return COMMIT_PREFIX + _get_generation_prefix(self._folders()) + label

    def _present(self) -> list[str]:
        folders = self._folders()
        prefix = COMMIT_PREFIX + _get_generation_prefix(folders)
        return [folder for folder in folders if folder.startswith(prefix)]


class Commit(NamedTuple):
    """A single write to a versioned table. Folder names sort in commit order."""

    version: int
    kind: str
    label: str

    @property
    def folder(self) -> str:
        return f"{COMMIT_PREFIX}{self.version:08d}.{self.kind}.{self.label}"


class VersionedTable(Table):
    """A table that is overwritten in full, by one writer at a time."""

    def replace(
        self, rows: DataFrame, label: str = "rebuilt", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with a new snapshot and return the stored rows."""
        self._commit(rows, FULL, label, partition_by)
        return self.read()

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._scan(self._folders()[-1:]).drop("commit")

    def commits(self) -> list[Commit]:
        """Return the commit history, oldest first."""
        parts = (
            folder.removeprefix(COMMIT_PREFIX).split(".", 2)
            for folder in self._folders()
        )
        return [Commit(int(version), kind, label) for version, kind, label in parts]

    def rows_sql(self) -> str:
        """Return Spark SQL that selects the latest snapshot at query time."""
        return self._sql(
            "max(commit)",
            f"SELECT * EXCEPT (commit) FROM stored WHERE commit = {_LATEST_SUBQUERY}",
        )

    def content_version(self) -> int:
        """Return the last version that may have changed data, ignoring compactions and empty upserts."""
        first, *later = self.commits()
        writes = (commit for commit in reversed(later) if commit.label != COMPACTED)
        return next(
            (
                commit
                for commit in writes
                if commit.kind == FULL or self._count([commit])
            ),
            first,
        ).version

    def superseded(self, grace_seconds: float = 0) -> list[str]:
        """List folders a retention job can delete without affecting readers that started within the grace period."""
        commits = self.commits()
        cutoff = time.time() - grace_seconds
        snapshots = (commit for commit in reversed(commits) if commit.kind == FULL)
        before_cutoff = (
            commit
            for commit in snapshots
            if (self.location / commit.folder).modified() <= cutoff
        )
        min_version = next((commit.version for commit in before_cutoff), 0)
        return [
            (self.location / commit.folder).path
            for commit in commits
            if commit.version < min_version
        ]

    def _count(self, commits: Sequence[Commit]) -> int:
        return sum(self._summary(commit.folder)["rows"] for commit in commits)

    def _commit(
        self, rows: DataFrame, kind: str, label: str, partition_by: Sequence[str] = ()
    ) -> None:
        version = max((commit.version for commit in self.commits()), default=0) + 1
        self._publish(rows, Commit(version, kind, label).folder, label, partition_by)


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, updated by batch upserts.

    An upsert writes only the batch, so its cost is independent of table size. Rows that share a key
    across commits are combined at read time by ``merge``, which receives them with their commit version
    in a ``version`` column and returns one row per key. Keys with a single row may bypass it.
    ``compact`` persists the merged result.
    """

    def __init__(
        self,
        location: Location,
        key: Sequence[str],
        merge_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
        on_commit: Callable[[str], None] | None = None,
    ):
        super().__init__(location, on_commit)
        self.key = list(key)
        self._merge = merge_fn

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        return any(commit.label == label for commit in self.commits())

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Upsert the rows unless the label is already committed. Keys must be unique within the batch."""
        if not self.has(label):
            self._commit(rows, CHANGES, label)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._state(self.commits())

    def written_under(self, label: str) -> DataFrame:
        """Return the rows written under the label, including any that the merge discards."""
        return self._state([self._labelled(label)])

    def count_under(self, label: str) -> int:
        """Return the number of rows written under the label, from commit metadata."""
        return self._count([self._labelled(label)])

    def as_of(self, version: int) -> DataFrame | None:
        """Return the table as of the given version, or None if a retention job has deleted it."""
        commits = [commit for commit in self.commits() if commit.version <= version]
        return self._state(commits) if commits else None

    def with_old_rows(
        self,
        label: str,
        columns: Sequence[str] | None = None,
        key_filter: KeyFilter | None = None,
    ) -> DataFrame:
        """Return the rows upserted under the label, with each key's previous row, if any, in an ``old`` struct.

        Only the stored rows for those keys are shuffled. If given, ``columns`` limits which of their columns
        are read, and ``key_filter`` restricts the result to matching rows.
        """
        upsert = self._labelled(label)
        prior_commits = _get_active_commits(
            [commit for commit in self.commits() if commit.version < upsert.version]
        )
        new_df = (
            key_filter.matching(self._state([upsert]))
            if key_filter
            else self._state([upsert])
        )
        old_columns = new_df.columns if columns is None else [*self.key, *columns]
        old_df = new_df.select(*old_columns).limit(0)
        if prior_commits:
            stored_df = self._versions(prior_commits).select(*old_columns, "version")
            stored_df = (
                key_filter.matching(stored_df)
                if key_filter
                else self._with_keys_of([upsert], stored_df)
            )
            count = key_filter.count if key_filter else self._count([upsert])
            new_df = repartition_by_key(new_df, self.key, count)
            old_df = self._merged(repartition_by_key(stored_df, self.key, count))
        return new_df.join(
            old_df.select(*self.key, struct(*old_columns).alias("old")),
            self.key,
            "left",
        )

    def written_since(self, version: int) -> DataFrame | None:
        """Return one row per key upserted after the version, even if the merge prefers an earlier row for that key.

        Return None if the table has since been overwritten or a retention job has deleted some of those upserts.
        """
        commits = self.commits()
        later_commits = [
            commit
            for commit in commits
            if commit.version > version and commit.label != COMPACTED
        ]
        if commits[0].version > version + 1 or any(
            commit.kind == FULL for commit in later_commits
        ):
            return None
        return (
            self._state(later_commits)
            if later_commits
            else self._state(commits[-1:]).limit(0)
        )

    def count_since(self, version: int) -> int:
        """Return the number of rows written after the version, excluding compactions."""
        later_commits = (
            commit for commit in self.commits() if commit.version > version
        )
        return self._count(
            [commit for commit in later_commits if commit.label != COMPACTED]
        )

    def compact(self, get_retained_rows: Callable[[], DataFrame] | None = None) -> bool:
        """Compact pending deltas if a threshold is reached. Return whether compaction ran.

        Large deltas are merged into a new snapshot. Many small deltas are only merged with each other.
        A writer that knows which rows its last upsert replaced can avoid shuffling them by passing
        ``get_retained_rows``, which returns the rows from before that upsert, minus the replaced ones.
        """
        commits = _get_active_commits(self.commits())
        base, deltas = commits[:1], commits[1:]
        if self._are_many(deltas, base):
            self._commit(
                (
                    self._on_top_of(get_retained_rows(), commits)
                    if get_retained_rows
                    else self.read()
                ),
                FULL,
                COMPACTED,
            )
        elif len(deltas) >= COMPACTION_COMMITS:
            self._commit(self._merged(self._versions(deltas)), FOLDED, COMPACTED)
        else:
            return False
        return True

    def rows_sql(self) -> str:
        """Raise TypeError: resolving a key's rows requires the merge function, so there is no SQL equivalent."""
        raise TypeError(
            "A keyed table can't be published as a view; store its rows in a versioned table first."
        )

    def count_sql(self) -> str:
        """Return Spark SQL that counts rows at query time: the last snapshot plus the keys added since."""
        key = ", ".join(self.key)
        base_sql = f"FROM stored WHERE commit = {_LATEST_SUBQUERY}"
        new_keys_sql = f"SELECT {key} FROM stored WHERE commit > {_LATEST_SUBQUERY} EXCEPT SELECT {key} {base_sql}"
        return self._sql(
            f"ifnull(max(commit) FILTER (WHERE split_part(commit, '.', 2) = '{FULL}'), min(commit))",
            f"SELECT count(*) AS records FROM (SELECT 1 {base_sql} UNION ALL SELECT 1 FROM ({new_keys_sql}))",
        )

    def _labelled(self, label: str) -> Commit:
        return next(
            commit for commit in reversed(self.commits()) if commit.label == label
        )

    def _state(self, commits: Sequence[Commit]) -> DataFrame:
        """Merge the commits into one row per key. Unchanged rows skip the shuffle."""
        commits = _get_active_commits(commits)
        base, deltas = commits[:1], commits[1:]
        if not deltas:
            return self._versions(base).drop("version")
        if self._are_many(deltas, base):
            return merge_duplicate_keys(
                self._versions(commits), self.key, self._merged, self._count(commits)
            )
        unchanged_df = self._with_keys_of(
            deltas, self._versions(base), "left_anti"
        ).drop("version")
        return unchanged_df.unionByName(
            self._merged(self._with_keys_of(deltas, self._versions(commits)))
        )

    def _on_top_of(
        self, previous_df: DataFrame, commits: Sequence[Commit]
    ) -> DataFrame:
        """Merge the last commit into ``previous_df``, the rows of all prior commits, returning one row per key."""
        versions_df = previous_df.withColumn("version", lit(0)).unionByName(
            self._versions(commits[-1:])
        )
        return merge_duplicate_keys(
            versions_df, self.key, self._merged, self._count(commits)
        )

    def _versions(self, commits: Sequence[Commit]) -> DataFrame:
        rows = self._scan([commit.folder for commit in commits])
        return rows.selectExpr(
            "* EXCEPT (commit)", "int(substring_index(commit, '.', 1)) AS version"
        )

    def _merged(self, versions_df: DataFrame) -> DataFrame:
        return self._merge(versions_df, self.key).drop("version")

    def _are_many(self, deltas: Sequence[Commit], base: Sequence[Commit]) -> bool:
        """Return whether the delta row count exceeds ``COMPACTION_SHARE`` of the base row count."""
        return self._count(deltas) > COMPACTION_SHARE * self._count(base)

    def _with_keys_of(
        self, deltas: Sequence[Commit], rows: DataFrame, how: str = "left_semi"
    ) -> DataFrame:
        """Bloom-filter the rows by the deltas' keys. A false positive only costs an unnecessary merge."""
        return bloom_prefilter(
            rows, self._versions(deltas), self.key, self._count(deltas), how
        )


def _write(rows: DataFrame, location: Location, partition_by: Sequence[str]) -> None:
    """Write Parquet with row groups capped at twice the rows per task, since readers can't split a row group."""
    writer = rows.write.option(
        "parquet.block.row.count.limit", 2 * get_setting(rows.sparkSession, TASK_ROWS)
    )
    writer.options(**PARQUET_OPTIONS).parquet(
        location.path, partitionBy=list(partition_by) or None
    )


def _get_active_commits(commits: Sequence[Commit]) -> Sequence[Commit]:
    """Return the last snapshot (or the first commit if there is none) and the active deltas after it."""
    last_index = {commit.kind: index for index, commit in enumerate(commits)}
    base_index = last_index.get(FULL, 0)
    return [
        *commits[base_index : base_index + 1],
        *commits[max(base_index + 1, last_index.get(FOLDED, 0)) :],
    ]


def _get_generation_prefix(folders: Sequence[str]) -> str:
    """Return the commit name prefix of an append table's current generation."""
    return max(
        (
            re.match(GENERATION_PATTERN, folder.removeprefix(COMMIT_PREFIX))[0]
            for folder in folders
        ),
        default="",
    )
