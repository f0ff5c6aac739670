"""Tests for the persisted state and idempotency of the maintenance jobs."""

import re
from datetime import date

import pytest

from caudal import cli
from caudal.plans import cycle
from tests.comparing import assert_same_rows, run_sql, collect_sorted_tuples
from tests.tables import append_table_files, transaction


def assert_matches_sql(actual_df, data_dir, statement):
    expected = run_sql(data_dir, statement)
    assert_same_rows(actual_df.select(*expected.column_names), expected)


def test_failing_load_is_attempted_three_times_and_skips_star_refresh(
    spark, tmp_path, monkeypatch
):
    calls = []

    def failing_load(*_):
        calls.append("load")
        raise OSError("storage is down")

    monkeypatch.setattr(cycle, "run_load", failing_load)
    monkeypatch.setattr(cycle, "refresh_star", lambda _: calls.append("refresh"))
    with pytest.raises(OSError, match="storage is down"):
        cycle.run_cycle(
            spark,
            "landing",
            str(tmp_path),
            "dev",
            date(2024, 6, 1),
            retry_wait_seconds=0,
        )
    assert calls == ["load"] * 3


def test_rejects_path_traversal_in_environment_name(spark, tmp_path):
    with pytest.raises(ValueError, match="environment"):
        cycle.run_cycle(spark, "landing", str(tmp_path), "../prod", date(2024, 6, 1))


def test_cli_stream_resumes_from_checkpoint_in_root(lakehouse, tmp_path):
    for number in (1, 2):
        data_dir = append_table_files(
            tmp_path / "data", raw_transactions=[transaction(number)]
        )
        cli.main(
            [
                "query",
                "stream_distinct_transaction_records",
                data_dir,
                "--root",
                lakehouse.root.path,
            ]
        )
    table = lakehouse.append_table("bronze.transactions_distinct")
    assert [
        table.count_under(f"transactions_distinct-{batch_id:08d}")
        for batch_id in (0, 1)
    ] == [1, 1]


def test_cli_rejects_root_option_for_reports(spark, odd_dir, tmp_path):
    with pytest.raises(SystemExit, match="stores no tables"):
        cli.main(["query", "parsed_amounts", odd_dir, "--root", str(tmp_path)])
