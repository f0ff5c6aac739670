"""Streaming tests. A stream interrupted between writing and checkpointing a batch must recover to the same result."""

import pyarrow.parquet as pq
import pytest
from caudal.monitoring.events import aggregate_expectation_results
from caudal.session import SHUFFLE_PARTITIONS
from caudal.sources.declarations import TRANSACTIONS
from caudal.sources.input_tables import event_log_table
from caudal.streaming import changes, health, matching, totals
from caudal.streaming.flows import SMALL_STATE_PARTITIONS, raw_stream, raw_streams
from tests.comparing import collect_sorted_tuples
from tests.tables import append_table_files, reversal, transaction, transaction_id


def valid_changes(lakehouse, data_dir):
    changes.route_changes(
        lakehouse, TRANSACTIONS, raw_stream(lakehouse, data_dir, TRANSACTIONS)
    )
    return lakehouse.valid_changes(TRANSACTIONS).read()


def quarantine(lakehouse, data_dir):
    changes.append_to_quarantine(lakehouse, raw_streams(lakehouse, data_dir))
    return lakehouse.quarantine.read()


def run_deduplication(lakehouse, data_dir):
    return changes.append_distinct_transactions(
        lakehouse, raw_stream(lakehouse, data_dir, TRANSACTIONS)
    ).read()


def run_daily_totals(lakehouse, data_dir):
    totals.update_daily_totals(lakehouse, raw_stream(lakehouse, data_dir, TRANSACTIONS))
    return totals.read_daily_totals(lakehouse)


def matches(lakehouse, data_dir):
    return matching.update_reversal_matches(
        lakehouse, raw_stream(lakehouse, data_dir, TRANSACTIONS)
    ).read()


def run_rejection_alerts(lakehouse, data_dir):
    return health.update_rejection_alerts(
        lakehouse, raw_streams(lakehouse, data_dir)
    ).read()


def flow_status(lakehouse, data_dir):
    events_df = event_log_table(lakehouse.spark, data_dir).stream_in_steps(
        lakehouse.stream_inputs
    )
    return health.update_flow_status(lakehouse, events_df).read()


def metrics(lakehouse, data_dir):
    health.log_validation(lakehouse, raw_streams(lakehouse, data_dir))
    return aggregate_expectation_results(lakehouse.event_log.read())


def test_small_aggregate_uses_fewer_state_partitions_and_restores_session_config(
    spark, odd_dir, lakehouse
):
    original_partitions = spark.conf.get(SHUFFLE_PARTITIONS)
    flow_status(lakehouse, odd_dir)
    assert (
        len((lakehouse.checkpoint("flow_status") / "state" / "0").names())
        == SMALL_STATE_PARTITIONS
        < int(original_partitions)
    )
    assert spark.conf.get(SHUFFLE_PARTITIONS) == original_partitions


def test_daily_totals_apply_corrections_and_ignore_late_stale_versions(
    lakehouse, tmp_path
):
    versions = [
        transaction(1, "2024-06-01", merchant=1),
        transaction(1, "2024-06-03", merchant=2, amount="7"),
        transaction(1, "2024-06-02", merchant=3),
    ]
    for version in versions:
        totals_df = run_daily_totals(
            lakehouse, append_table_files(tmp_path, raw_transactions=[version])
        )
    assert collect_sorted_tuples(
        totals_df, "merchant_id", "transaction_count", "net_amount"
    ) == [("MCH-00002", 1, 7)]


def test_reversal_matches_late_original_within_thirty_days_inclusive(
    lakehouse, tmp_path
):
    reversals = [reversal(10 + number, number, "2024-06-01") for number in range(4)]
    assert matches(
        lakehouse,
        append_table_files(
            tmp_path, raw_transactions=[*reversals, transaction(9, "2025-01-01")]
        ),
    ).isEmpty()

    ingestion_times = [
        "2024-05-02",
        "2024-07-01",
        "2024-05-01 23:59:59.999999",
        "2024-07-01 00:00:00.000001",
    ]
    originals = [
        transaction(number, ingested_at)
        for number, ingested_at in enumerate(ingestion_times)
    ]
    matches_df = matches(
        lakehouse, append_table_files(tmp_path, raw_transactions=originals)
    )
    assert collect_sorted_tuples(matches_df, "original_id") == [
        (transaction_id(0),),
        (transaction_id(1),),
    ]
