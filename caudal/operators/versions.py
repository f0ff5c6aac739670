"""Deduplicate records by selecting one version per key.

All selections use aggregations. Each task partially aggregates before the shuffle, so even a skewed key with
a third of all rows shuffles only one row per task, and no task holds all of its versions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, struct, unhex, when

from caudal.operators.changes import AUDIT_COLUMNS
from caudal.operators.joins import KeyFilter, key_hash
from caudal.session import TASK_ROWS, get_setting
from caudal.sources.declarations import Source

# Versions are ordered by ingestion time; source file and record hash are deterministic tie-breakers.
SEQUENCE_COLUMNS = ("ingested_at", "source_file", "record_hash")

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"


def get_latest_records(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str] = SEQUENCE_COLUMNS
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. Nulls are not filled from other rows."""
    return _select_row_per_key("max", rows, key, order_by)


def get_earliest_records(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str] = SEQUENCE_COLUMNS
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Nulls are not filled from other rows."""
    return _select_row_per_key("min", rows, key, order_by)


def merge_duplicate_keys(
    rows: DataFrame,
    key: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    row_count: int,
) -> DataFrame:
    """Deduplicate about ``row_count`` stored rows by key with ``merge_fn``, which must leave unique rows unchanged.

    For large inputs, only the key hashes and the duplicate candidates are shuffled. Other rows skip the shuffle.
    """
    if row_count <= get_setting(rows.sparkSession, TASK_ROWS):
        return merge_fn(rows)
    candidates_df, unique_df = split_duplicate_candidates(rows, key, row_count)
    merged_df = merge_fn(candidates_df)
    return merged_df.unionByName(unique_df.select(*merged_df.columns))


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str], row_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split about ``row_count`` rows into possible duplicates and rows whose key is guaranteed to be unique."""
    # At most row_count / 2 keys can be duplicated. A filter sized for half of that still excludes most unique keys.
    duplicate_filter = KeyFilter(
        rows.groupBy(key_hash(key)).count().filter("count > 1"), key, row_count // 4
    )
    return duplicate_filter.matching(rows), duplicate_filter.others(rows)


def get_current_records(
    valid_df: DataFrame, source: Source, stored_row_count: int = 0
) -> DataFrame:
    """Return the latest valid change per key in the current table's schema, keeping the hash to order late arrivals.

    Stored changes are cheap to re-read. When ``stored_row_count`` is given, keys with one change can skip the shuffle.
    """
    versions_df = valid_df.selectExpr(
        *source.typed_columns, *AUDIT_COLUMNS, "processed_at", "record_hash"
    )
    return merge_duplicate_keys(
        versions_df,
        [source.key],
        lambda rows: _get_latest_changes(rows, [source.key]),
        stored_row_count,
    )


def merge_action() -> Column:
    """Classify a row as insert, update or unchanged against the stored row in the ``old`` struct."""
    is_newer = struct(*SEQUENCE_COLUMNS) > struct(
        *[f"old.{column}" for column in SEQUENCE_COLUMNS]
    )
    return when(col("old").isNull(), INSERT).when(is_newer, UPDATE).otherwise(UNCHANGED)


def newer_version_wins(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge rule for keyed tables: only a strictly newer version replaces the stored row."""
    return get_latest_records(
        rows.withColumn("version", -col("version")), key, [*SEQUENCE_COLUMNS, "version"]
    )


def newer_or_rewritten_wins(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge rule for keyed tables: a newer version, or a rewrite of the same version, replaces the stored row."""
    return get_latest_records(rows, key, [*SEQUENCE_COLUMNS, "version"])


def last_write_wins(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Merge rule for keyed tables: an incoming row always replaces the stored row."""
    return get_latest_records(rows, key, ["version"])


def _get_latest_changes(changes_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest change per key, shuffling the record hash as binary.

    The hex hash makes up half of a shuffled row. Binary halves its size and has the same sort order.
    """
    binary_hash_df = changes_df.withColumn("record_hash", unhex("record_hash"))
    return get_latest_records(binary_hash_df, key).withColumn(
        "record_hash", lower(F.hex("record_hash"))
    )


def _select_row_per_key(
    agg_name: str, rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    value_columns = [
        column for column in rows.columns if column not in (*key, *order_by)
    ]
    selected_df = rows.groupBy(*key).agg(
        expr(f"{agg_name}(struct({', '.join([*order_by, *value_columns])})) AS picked")
    )
    return selected_df.selectExpr(
        *[column if column in key else f"picked.{column}" for column in rows.columns]
    )
