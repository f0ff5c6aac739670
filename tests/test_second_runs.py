"""Tests that reruns return correct rows or raise a clear error, and never silently drop or duplicate rows."""

import shutil

import pytest
from caudal.plans.bronze import ingest_transaction_files
from caudal.sources import input_tables
from caudal.sources.declarations import TRANSACTIONS
from caudal.streaming.changes import stream_quarantine, stream_valid_transaction_changes
from caudal.streaming.flows import append_stream, raw_stream
from caudal.streaming.totals import stream_merchant_daily_totals
from tests.comparing import collect_sorted_tuples
from tests.tables import transaction, transaction_id, write_tables


def transactions(count: int) -> list[dict]:
    return [transaction(number) for number in range(count)]


@pytest.mark.parametrize("piece_rows", [2, 1000])
def test_single_file_is_split_into_three_equal_micro_batches(
    lakehouse, tmp_path, monkeypatch, piece_rows
):
    monkeypatch.setattr(input_tables, "PIECE_ROWS", piece_rows)
    stream_df = raw_stream(
        lakehouse,
        write_tables(tmp_path / "data", raw_transactions=transactions(15)),
        TRANSACTIONS,
    )
    table = lakehouse.append_table("bronze.copy")
    append_stream(lakehouse, "copy", stream_df, table)
    stored_df = lakehouse.spark.read.parquet(table.location.path)
    assert collect_sorted_tuples(stored_df, "transaction_id", "commit") == [
        (transaction_id(n), f"copy-{n // 5:08d}") for n in range(15)
    ]
