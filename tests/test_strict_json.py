"""Tests for strict JSON parsing, using intentionally malformed or misleading payloads."""

import json

import pytest

from caudal.monitoring import events
from caudal.plans.bronze import ingest_merchant_files
from tests.comparing import collect_sorted_tuples
from tests.tables import utc_timestamp, landing_file, write_tables

EXPECTATION = {"name": "real", "passed_records": 3, "failed_records": 1}
COUNTS = '{"num_input_rows":7}'


def progress(**fields) -> str:
    return json.dumps(
        {"flow_progress": {"name": "gold.a", "status": "RUNNING", **fields}}
    )


DETAILS = [
    progress(data_quality={"expectations": [EXPECTATION]}) + ',"x":1',
    progress() + ',"reached_end":true}',
    progress() + "],[1",
    progress(metrics=COUNTS, data_quality="[1]"),
    progress(metrics=COUNTS).replace('"{', '"\\u007b'),
    progress(data_quality={"expectations": json.dumps([EXPECTATION])}),
    progress(
        metrics={"z": "{", "num_input_rows": 7},
        data_quality={"expectations": ["{oops", EXPECTATION, json.dumps(EXPECTATION)]},
    ),
    '{"flow_progress": {"metrics": {"z": 1, "a": "[", "z": 2}}}',
]
STATES = [
    '{"update_progress":{"state":"RUNNING"}}',
    '{"update_progress":{"state":"COMPLETED"}},"x":1',
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    payloads = [("flow_progress", text) for text in DETAILS] + [
        ("update_progress", text) for text in STATES
    ]
    common_fields = {
        "event_ts": utc_timestamp("2024-06-01"),
        "log_level": "INFO",
        "origin": {"update_id": "run"},
    }
    event_log = [
        {"event_id": n, "event_type": event_type, "details": text, **common_fields}
        for n, (event_type, text) in enumerate(payloads)
    ]
    valid_json = '{"merchant_id": "MCH-00001"}'
    file_contents = [
        valid_json,
        valid_json + ',"risk_level":"alto"',
        f'[{valid_json}],"count":1',
        f"{valid_json},{valid_json}",
    ]
    landing_files = [
        landing_file(f"merchants/{n}", text) for n, text in enumerate(file_contents)
    ]
    return write_tables(
        tmp_path_factory.mktemp("json"),
        flow_event_log=event_log,
        landing_files=landing_files,
    )


def test_merchant_file_with_trailing_content_yields_one_null_record(spark, data_dir):
    records = collect_sorted_tuples(
        ingest_merchant_files(spark, data_dir),
        "source_file",
        "merchant_id",
        "is_rescued",
    )
    assert records == [("merchants/0", "MCH-00001", False)] + [
        (f"merchants/{n}", None, False) for n in (1, 2, 3)
    ]


def test_flow_progress_is_null_for_trailing_content_and_does_not_parse_nested_strings(
    spark, data_dir
):
    rows = collect_sorted_tuples(
        events.flow_progress(spark, data_dir),
        "event_id",
        "flow_status",
        "input_rows",
        "metrics_json",
    )
    assert [row[1:] for row in rows] == [
        *[(None, None, None)] * 3,
        *[("RUNNING", None, json.dumps(COUNTS))] * 2,
        ("RUNNING", None, None),
        ("RUNNING", 7, '{"z":"{","num_input_rows":7}'),
        (None, None, '{"z":1,"a":"[","z":2}'),
    ]


def test_only_json_objects_in_json_arrays_count_as_expectations(spark, data_dir):
    expectations = collect_sorted_tuples(
        events.quality_expectations(spark, data_dir), "event_id", "expectations_json"
    )
    assert [(event_id, text[0]) for event_id, text in expectations] == [
        (5, '"'),
        (6, "["),
    ]
    trend_df = events.expectation_failure_trend(spark, data_dir)
    assert collect_sorted_tuples(
        trend_df, "expectation_name", "report_count", "failure_rate"
    ) == [("real", 1, 0.25)]


def test_run_outcomes_ignore_state_in_malformed_details(spark, data_dir):
    assert collect_sorted_tuples(
        events.run_outcomes(spark, data_dir), "final_state"
    ) == [("RUNNING",)]
