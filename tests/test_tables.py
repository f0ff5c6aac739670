"""Tests for table storage: atomic writes, idempotency, upserts and compaction."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from caudal.operators.joins import bloom_prefilter
from caudal.session import BROADCAST_BYTES
from caudal.storage import tables, workspace
from caudal.storage.locations import Location
from tests.comparing import collect_sorted_tuples


def create_key_value_df(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(repr, rows))} AS pairs (key, value)"
    )


def test_append_is_idempotent_per_label(spark, lakehouse):
    table = lakehouse.append_table("bronze.things")
    table.append(create_key_value_df(spark, ("a", 1), ("a", 1)), "first")
    assert collect_sorted_tuples(
        table.append(create_key_value_df(spark, ("z", 9)), "first")
    ) == [("a", 1), ("a", 1)]
    table.append(create_key_value_df(spark, ("b", 2)), "second")
    assert collect_sorted_tuples(table.read()) == [("a", 1), ("a", 1), ("b", 2)]
    assert collect_sorted_tuples(
        spark.read.parquet(table.location.path), "key", "value"
    ) == collect_sorted_tuples(table.read())


def test_failed_write_is_not_visible_and_can_be_retried(spark, lakehouse):
    table = lakehouse.versioned_table("gold.things")
    table.replace(spark.range(2))
    last_task_failure_df = spark.range(100, numPartitions=4).filter(
        assert_true(col("id") < 99, "boom").isNull()
    )
    with pytest.raises(Exception, match="boom"):
        table.replace(last_task_failure_df)
    assert table.read().count() == 2
    assert table.replace(spark.range(100)).count() == 100
    assert [
        Path(staging_dir).parent.name
        for staging_dir in table.abandoned(grace_seconds=0)
    ] == ["_staging"]
    assert table.abandoned(grace_seconds=3600) == []


def test_reader_keeps_snapshot_when_table_is_replaced(spark, lakehouse):
    table = lakehouse.versioned_table("gold.things")
    before_df = table.replace(create_key_value_df(spark, ("a", 1)))
    after_df = table.replace(
        create_key_value_df(spark, ("a", 1)).limit(0), partition_by=["key"]
    )
    assert (
        collect_sorted_tuples(before_df),
        collect_sorted_tuples(after_df),
        after_df.columns,
    ) == ([("a", 1)], [], ["key", "value"])


@pytest.mark.parametrize("keys_fit_in_memory", [True, False])
def test_upserts_merge_by_key_and_track_previous_values(
    spark, lakehouse, request, keys_fit_in_memory
):
    if not keys_fit_in_memory:
        request.getfixturevalue("as_on_a_cluster")
    table = lakehouse.keyed_table("silver.things", ["key"])
    table.upsert(create_key_value_df(spark, ("a", 5), ("b", 5)), "first")
    table.upsert(create_key_value_df(spark, ("b", 1), ("c", 1)), "second")
    table.upsert(create_key_value_df(spark, ("c", 2)), "third")
    table.upsert(create_key_value_df(spark, ("a", 5), ("b", 5)), "first")

    assert collect_sorted_tuples(table.read()) == [("a", 5), ("b", 1), ("c", 2)]
    assert collect_sorted_tuples(table.written_since(1)) == [("b", 1), ("c", 2)]
    assert collect_sorted_tuples(table.with_old_rows("first"), "key", "old.value") == [
        ("a", None),
        ("b", None),
    ]
    assert collect_sorted_tuples(table.with_old_rows("second"), "key", "old.value") == [
        ("b", 5),
        ("c", None),
    ]
    assert collect_sorted_tuples(table.with_old_rows("third"), "key", "old.value") == [
        ("c", 1)
    ]


def test_compaction_runs_only_above_change_threshold_and_preserves_rows(
    spark, lakehouse
):
    def create_df(row_count, salt):
        return spark.range(row_count, numPartitions=1).selectExpr(
            "id AS key", f"sha2(string(id + {salt}), 256) AS value"
        )

    table = lakehouse.keyed_table("silver.things", ["key"])
    table.replace(create_df(5000, 0))
    table.upsert(create_df(10, 1), "small")
    assert not table.compact() and table.superseded() == []

    table.upsert(create_df(3000, 2), "large")
    rows_before = collect_sorted_tuples(table.read())
    assert table.compact() and not table.compact()
    assert collect_sorted_tuples(table.read()) == rows_before
    assert len(table.superseded()) == 3 and all(
        Path(commit_dir).exists() for commit_dir in table.superseded()
    )
    assert table.superseded(grace_seconds=3600) == []


def test_small_commits_are_compacted_without_full_rewrite(
    spark, lakehouse, monkeypatch
):
    def sum_by_key(df, key_columns):
        return df.groupBy(*key_columns).agg(F.sum("value").alias("value"))

    monkeypatch.setattr(tables, "COMPACTION_COMMITS", 2)
    table = lakehouse.keyed_table("silver.things", ["key"], sum_by_key)
    table.upsert(spark.range(100).selectExpr("id AS key", "1L AS value"), "base")
    for i in range(3):
        table.upsert(
            spark.range(99, 101).selectExpr("id AS key", "1L AS value"), f"small-{i}"
        )
        assert table.compact() == (i > 0)
    assert tables.FULL not in [commit.kind for commit in table.commits()]
    assert collect_sorted_tuples(table.read().filter("key >= 98")) == [
        (98, 1),
        (99, 4),
        (100, 3),
    ]
    assert collect_sorted_tuples(spark.sql(table.count_sql())) == [(101,)]
    assert (table.content_version(), collect_sorted_tuples(table.written_since(1))) == (
        5,
        [(99, 3), (100, 3)],
    )


def test_count_sql_skips_superseded_commits(spark, lakehouse):
    table = lakehouse.keyed_table("silver.things", ["id"])
    for row_count in (9, 5, 3):
        table.replace(spark.range(row_count, numPartitions=1))
    table.upsert(spark.range(2, 4), "more")
    # Corrupt a superseded file so that the query fails if it reads it.
    next(Path(table.superseded()[1]).glob("*.parquet")).write_text("ruined")
    assert collect_sorted_tuples(spark.sql(table.count_sql())) == [(4,)]


def test_bloom_prefilter_drops_most_unmatched_rows_when_keys_exceed_broadcast_threshold(
    spark,
):
    spark.conf.set(BROADCAST_BYTES, 64 * 200)
    try:
        df = spark.range(20_000)
        keys_df = spark.range(0, 20_000, 20)
        candidates, excluded = (
            collect_sorted_tuples(bloom_prefilter(df, keys_df, ["id"], 1000, how))
            for how in ("left_semi", "left_anti")
        )
    finally:
        spark.conf.unset(BROADCAST_BYTES)
    assert (
        set(collect_sorted_tuples(keys_df)) <= set(candidates)
        and len(candidates) < 1500
    )
    assert sorted(candidates + excluded) == collect_sorted_tuples(df)


def test_scratch_tables_are_deleted_unless_retained(spark):
    def files_exist(df):
        return all(
            Path(path.removeprefix("file:")).exists() for path in df.inputFiles()
        )

    with workspace.Scratch() as scratch:
        released_df, unreleased_df, retained_df = (
            scratch.store(spark.range(3)) for _ in range(3)
        )
        scratch.release(released_df)
        scratch.keep(retained_df)
        assert (files_exist(released_df), files_exist(unreleased_df)) == (False, True)
    assert (files_exist(unreleased_df), files_exist(retained_df)) == (False, True)


def test_rename_does_not_overwrite_existing_directory(spark, tmp_path):
    for name in ("draft", "taken"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        Location(spark, tmp_path / "draft").rename(Location(spark, tmp_path / "taken"))


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in workspace.materialize(spark.range(3)).inputFiles()
    )


def test_create_workspace_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.create_workspace(
            SimpleNamespace(sparkContext=spark_context, conf={}), "rows"
        )


def test_appended_commits_are_superseded_after_rebuild_grace_period(spark, lakehouse):
    def list_superseded(grace_seconds):
        return [Path(commit_dir).name for commit_dir in table.superseded(grace_seconds)]

    table = lakehouse.append_table("bronze.things")
    table.append(spark.range(1), "loaded")
    assert list_superseded(0) == []

    table.replace(spark.range(2), "old")
    (table.location / "commit=rebuild-00000001.old").set_modified(0)
    table.replace(spark.range(3), "recent")
    table.append(spark.range(4), "later")
    assert list_superseded(3600) == ["commit=loaded"]
    assert list_superseded(0) == ["commit=loaded", "commit=rebuild-00000001.old"]
