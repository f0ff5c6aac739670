"""Tests for shuffle size, storage size and rows per task when tables span many partitions."""

import random
from collections import Counter

import pytest

from caudal.feeds import Feeds
from caudal.models.anomalies import score_anomalies
from caudal.session import TASK_ROWS, get_shuffle_partitions
from caudal.sources import input_tables
from caudal.sources.declarations import TRANSACTIONS
from caudal.streaming.changes import stream_distinct_transaction_records
from caudal.streaming.flows import Flow, raw_stream, run_flows
from tests.comparing import assert_same_rows
from tests.costs import configured, measure_shuffle_bytes, count_tasks_by_stage
from tests.tables import append_table_files, merchant, transaction, user

ROWS, BULK_BYTES = 600, 2000
LARGE_DATA_SETTINGS = {TASK_ROWS: 100, "spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory) -> str:
    """Write synthetic transactions whose long random file names dominate row size, plus a late merchant update."""
    data_dir = tmp_path_factory.mktemp("bulky")
    rng = random.Random(0)
    rows = [
        transaction(
            n, "2024-06-01" if n % 30 else "2025-03-02", merchant=1 if n % 7 else 2
        )
        for n in range(ROWS)
    ]
    rows += [
        transaction(1, "2025-03-03", amount="7"),
        transaction(2, "2024-06-02", currency="ARS"),
    ]
    rows += [
        transaction(ROWS, currency="ARS"),
        transaction(ROWS + 1, transaction_date="02.29.2024"),
    ]
    rows = [row | {"source_file": rng.randbytes(BULK_BYTES // 2).hex()} for row in rows]
    for file_index in range(3):
        append_table_files(data_dir, raw_transactions=[*rows[file_index::3], rows[5]])
    merchants = [merchant(1), merchant(2), merchant(1, "2025-03-02", risk_level="alto")]
    return append_table_files(
        data_dir, raw_merchants=merchants, raw_users=[user(1)], flow_event_log=[]
    )


@pytest.fixture
def many_splits_dir(spark, tmp_path, monkeypatch) -> str:
    """Write twelve single-transaction files per core. Each file counts as a full input split."""
    monkeypatch.setattr(input_tables, "RAW_SPLIT_BYTES", 1000)
    for file_index in range(12 * spark.sparkContext.defaultParallelism):
        append_table_files(
            tmp_path / "data", raw_transactions=[transaction(file_index)]
        )
    return str(tmp_path / "data")


def max_partition_row_count(df) -> int:
    return (
        df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .agg({"count": "max"})
        .first()[0]
    )


def test_sha256_hash_uses_under_40_bytes_of_storage(spark, lakehouse):
    table = lakehouse.append_table("bronze.things")
    table.append(
        spark.range(10_000, numPartitions=1).selectExpr(
            "sha2(string(id), 256) AS hash"
        ),
        "first",
    )
    assert table.location.size() < 40 * 10_000


def test_compaction_shuffles_only_keys_present_in_multiple_commits(spark, lakehouse):
    def make_df(start, end, version):
        return spark.range(start, end).selectExpr(
            "nullif(id, 1000) AS key", f"sha2(id || {version}, 512) AS value"
        )

    table = lakehouse.keyed_table("silver.things", ["key"])
    table.upsert(make_df(0, 1010, 1), "first")
    table.upsert(make_df(990, 2000, 2), "second")
    with configured(spark, LARGE_DATA_SETTINGS):
        compacted, shuffle_bytes = measure_shuffle_bytes(spark, table.compact)
    assert compacted and shuffle_bytes < 2000 * 128 / 2
    assert_same_rows(table.read(), make_df(0, 990, 1).union(make_df(990, 2000, 2)))


def test_micro_batch_scales_task_count_instead_of_partition_size(
    lakehouse, many_splits_dir
):
    max_row_counts = []
    stream = raw_stream(lakehouse, many_splits_dir, TRANSACTIONS)
    run_flows(
        lakehouse,
        Flow(
            "sizes",
            stream,
            lambda df, _: max_row_counts.append(max_partition_row_count(df)),
        ),
    )
    assert max_row_counts == [1, 1, 1]


def test_anomaly_scoring_parallelism_scales_with_transaction_count(spark):
    expected_tasks = 4 * get_shuffle_partitions(spark)
    transactions_df = spark.range(100 * expected_tasks).selectExpr(
        *(
            "string(id div 2) AS user_id",
            "string(id % 7) AS merchant_id",
            "DATE'2024-06-01' AS transaction_date",
        ),
        *("'web' AS channel", "1 + id % 50 AS amount", "'PEN' AS currency"),
    )
    with configured(spark, LARGE_DATA_SETTINGS):
        scored, tasks_per_stage = count_tasks_by_stage(
            spark, lambda: score_anomalies(transactions_df).toArrow()
        )
    assert max(tasks_per_stage) == expected_tasks
    assert_same_rows(scored, score_anomalies(transactions_df))


def test_validation_parallelism_scales_with_raw_table_size_without_changing_session(
    spark, many_splits_dir
):
    original_conf = spark.conf.getAll
    validated_df = Feeds(spark, many_splits_dir).validated(TRANSACTIONS)
    assert max_partition_row_count(validated_df) == 1
    assert validated_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_read_parallelism_scales_with_stored_table_size(spark, lakehouse):
    table = lakehouse.keyed_table("silver.things", ["id"])
    file_count = 4 * spark.sparkContext.defaultParallelism
    table.upsert(spark.range(100 * file_count, numPartitions=file_count), "first")
    with configured(spark, LARGE_DATA_SETTINGS):
        assert max_partition_row_count(table.read()) == 100


def test_streaming_deduplication_shuffles_new_records_once(spark, tmp_path):
    # The synthetic reference IDs are long enough to dominate row size.
    rows = [
        transaction(n, reference_id=random.Random(n).randbytes(BULK_BYTES // 2).hex())
        for n in range(ROWS)
    ]
    for file_index in range(3):
        data_dir = append_table_files(
            tmp_path, raw_transactions=[*rows[file_index::3], *rows[:4]]
        )
    with configured(spark, LARGE_DATA_SETTINGS):
        count, size = measure_shuffle_bytes(
            spark, lambda: stream_distinct_transaction_records(spark, data_dir).count()
        )
    assert count == ROWS and size < 1.4 * ROWS * BULK_BYTES


def test_old_row_lookup_parallelism_scales_with_upsert_size(spark, lakehouse):
    table = lakehouse.keyed_table("silver.things", ["id"])
    row_count = 400 * get_shuffle_partitions(spark)
    table.upsert(spark.range(0, row_count, 2).selectExpr("id", "1 AS value"), "first")
    table.upsert(spark.range(row_count).selectExpr("id", "2 AS value"), "second")
    with configured(spark, LARGE_DATA_SETTINGS):
        old_rows = (
            table.with_old_rows("second")
            .selectExpr("old.value", "spark_partition_id() AS task")
            .collect()
        )
    assert Counter(row.value for row in old_rows) == {
        1: row_count // 2,
        None: row_count // 2,
    }
    assert max(Counter(row.task for row in old_rows).values()) < 200
