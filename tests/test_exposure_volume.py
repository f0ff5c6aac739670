"""Tests for the shuffle size of the per-group PII exposure report."""

from caudal.plans.access import (
    PERSONAL_COLUMNS,
    exposure_report,
    protect_personal_data,
    get_readable_tables,
)
from tests.costs import measure_shuffle_bytes

ROWS, USERS = 20_000, 300


def test_exposure_report_has_low_shuffle_overhead_per_value(spark, lakehouse):
    protect_personal_data(lakehouse)
    for table_name, columns in PERSONAL_COLUMNS.items():
        # Synthetic data: two nulls, two identical masked values, and the rest distinct.
        value_sql = (
            "CASE WHEN id < 2 THEN NULL WHEN id < 4 THEN '***' ELSE string(id) END"
        )
        df = spark.range(ROWS, numPartitions=1).selectExpr(
            *[f"{value_sql} AS {column}" for column in columns]
        )
        get_readable_tables(lakehouse)[table_name].replace(df, "first")

    report, shuffle_bytes = measure_shuffle_bytes(
        spark, exposure_report(lakehouse, ["ingenieria"]).collect
    )
    assert sorted(map(tuple, report)) == sorted(
        ("ingenieria", table_name, column, True, ROWS, ROWS - 2, 2, ROWS - 3)
        for table_name, columns in PERSONAL_COLUMNS.items()
        for column in columns
    )
    assert shuffle_bytes / len(report) / ROWS < 7.5
