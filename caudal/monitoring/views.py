"""The seven monitoring views.

They are written in Spark SQL because a SQL-defined view refreshes its file listing on every read, whereas
a view created from a DataFrame keeps the listing from creation time. ``$name`` is an input placeholder:
a relation when the view is published, or a DataFrame when it is evaluated directly.
"""

from collections.abc import Mapping
from string import Template

from pyspark.sql import DataFrame

from caudal.functions.dates import utc_date_sql
from caudal.functions.json_text import (
    count_sql,
    extract_json_field_sql,
    parse_json_strict_sql,
)


def _layer_sql(flow_name: str) -> str:
    prefix = rf"regexp_substr({flow_name}, r'\A(bronze|silver|gold)(?=\.)')"
    return f"ifnull(initcap({prefix}), 'Other')"


def _progress_events_sql(fields_ddl: str) -> str:
    """Build a subquery of progress events, parsing the given ``details`` fields once into a ``progress`` struct."""
    details = parse_json_strict_sql(
        "details", f"STRUCT<flow_progress: STRUCT<{fields_ddl}>>"
    )
    return f"(SELECT *, {details}.flow_progress AS progress FROM $run_events WHERE event_type = 'flow_progress')"


RUN_EVENTS = f"""
    SELECT event_id, event_ts AS event_timestamp, {utc_date_sql("event_ts")} AS event_date,
           event_type, log_level, message, origin.update_id AS origin_update_id,
           origin.flow_name AS origin_flow_name, origin.batch_id AS origin_batch_id, details
    FROM $event_log
"""

FLOW_PROGRESS = f"""
    SELECT event_id, event_timestamp, event_date, event_type,
           progress.name AS flow_name, {_layer_sql("progress.name")} AS layer, progress.status AS flow_status,
           {count_sql("counts.num_input_rows")} AS input_rows,
           {count_sql("counts.num_output_rows")} AS output_rows,
           metrics_json,
           {extract_json_field_sql("progress.data_quality", "details", "flow_progress.data_quality")} AS data_quality_json
    FROM (
        SELECT *, {extract_json_field_sql("progress.metrics", "details", "flow_progress.metrics")} AS metrics_json,
               from_json(metrics_json, 'num_input_rows STRING, num_output_rows STRING') AS counts
        FROM {_progress_events_sql("name: STRING, status: STRING, metrics: STRING, data_quality: STRING")}
    )
"""

_EXPECTATIONS = "data_quality.expectations"
QUALITY_EXPECTATIONS = f"""
    SELECT event_id, event_timestamp, event_date, progress.name AS flow_name, {_layer_sql("progress.name")} AS layer,
           {extract_json_field_sql("progress." + _EXPECTATIONS, "details", "flow_progress." + _EXPECTATIONS)}
               AS expectations_json
    FROM {_progress_events_sql("name: STRING, data_quality: STRUCT<expectations: STRING>")}
    WHERE progress.{_EXPECTATIONS} IS NOT NULL
"""

# $table_sizes has flow_name and records columns. The report date only labels the counts; it is not a filter.
PROCESSED_RECORDS_BY_LAYER = f"""
    SELECT DATE $report_date AS event_date, {_layer_sql("flow_name")} AS layer, flow_name,
           'COMPLETED' AS flow_status, records AS input_records, records AS processed_records
    FROM $table_sizes
"""

# $rejections holds quarantine rows, each weighted by its records column.
REJECTED_RECORDS = """
    SELECT load_date AS event_date, 'Silver' AS layer, source_name, 'silver.' || source_name AS target_table,
           rejection_reason, sum(records) AS rejected_records
    FROM $rejections
    GROUP BY load_date, source_name, rejection_reason
"""

OBSERVABILITY_SUMMARY = """
    SELECT event_date, layer, sum(processed) AS processed_records, sum(rejected) AS rejected_records,
           0D AS rejection_rate
    FROM (
        SELECT 'processed' AS side, event_date, layer, processed_records AS processed, 0 AS rejected
        FROM $processed_records_by_layer
        UNION ALL
        SELECT 'rejected', event_date, layer, 0, rejected_records FROM $rejected_records
    )
    GROUP BY side, event_date, layer
"""

# Rejections use their load date while table counts use the report date, so the rate is 0 on all other dates.
# See quality.lifecycle.daily_load_funnel for a true daily rate.
REJECTION_RATE_BY_LAYER = """
    SELECT event_date, layer, sum(processed_records) AS processed_records, sum(rejected_records) AS rejected_records,
           ifnull(try_divide(sum(rejected_records), sum(processed_records)), 0D) AS rejection_rate
    FROM $observability_summary
    GROUP BY event_date, layer
"""

# Listed in dependency order.
VIEWS = {
    "run_events": RUN_EVENTS,
    "flow_progress": FLOW_PROGRESS,
    "quality_expectations": QUALITY_EXPECTATIONS,
    "processed_records_by_layer": PROCESSED_RECORDS_BY_LAYER,
    "rejected_records": REJECTED_RECORDS,
    "observability_summary": OBSERVABILITY_SUMMARY,
    "rejection_rate_by_layer": REJECTION_RATE_BY_LAYER,
}


def bind_inputs(view_sql: str, inputs: Mapping[str, str]) -> str:
    """Replace the view's input placeholders with the given SQL fragments."""
    return Template(view_sql).safe_substitute(inputs)


def evaluate_view(view_sql: str, **inputs: DataFrame | str) -> DataFrame:
    """Evaluate a view over batch or streaming DataFrames. String inputs are bound as string literals."""
    spark = next(
        value.sparkSession for value in inputs.values() if isinstance(value, DataFrame)
    )
    escaped_sql = view_sql.replace("{", "{{").replace("}", "}}")
    return spark.sql(
        bind_inputs(escaped_sql, {name: f"{{{name}}}" for name in inputs}), **inputs
    )
