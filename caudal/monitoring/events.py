"""Reports on the pipeline event log. Malformed event details produce nulls instead of failing a report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    from_json,
    max_by,
    struct,
    try_sum,
    unix_micros,
    when,
)

from caudal.functions.dates import MICROS_PER_SECOND
from caudal.functions.json_text import (
    count_sql,
    extract_json_objects_sql,
    parse_json_strict_sql,
)
from caudal.functions.measures import ratio_or_zero
from caudal.monitoring import views
from caudal.sources.input_tables import event_log_table


def flatten_events(event_log: DataFrame) -> DataFrame:
    """Return each event with its UTC date and its origin flattened into top-level columns."""
    return views.evaluate_view(views.RUN_EVENTS, event_log=event_log)


def get_progress_events(event_log: DataFrame) -> DataFrame:
    """Return each progress event with its flow, layer, status and row counts."""
    return views.evaluate_view(
        views.FLOW_PROGRESS, run_events=flatten_events(event_log)
    )


def get_expectation_events(event_log: DataFrame) -> DataFrame:
    """Return the progress events that report data quality expectations."""
    return views.evaluate_view(
        views.QUALITY_EXPECTATIONS, run_events=flatten_events(event_log)
    )


def get_expectation_results(event_log: DataFrame) -> DataFrame:
    """Return one row per expectation result with its passed and failed counts. Unparseable counts default to 0."""
    count_cols = ("passed_records", "failed_records")
    return (
        get_expectation_events(event_log)
        .withColumn(
            "element", explode(expr(extract_json_objects_sql("expectations_json")))
        )
        .withColumn(
            "result",
            from_json(
                "element", "name string, passed_records string, failed_records string"
            ),
        )
        .selectExpr(
            "event_date",
            "flow_name",
            "result.name AS expectation_name",
            *[
                f"ifnull({count_sql(f'result.{name}')}, 0) AS {name}"
                for name in count_cols
            ],
        )
    )


def aggregate_expectation_results(event_log: DataFrame) -> DataFrame:
    """Sum passed and failed records per flow and expectation, with flow row counts. Excludes flows with no input."""
    flow_totals = (
        get_progress_events(event_log)
        .groupBy("flow_name")
        .agg(*_safe_sums("input_rows", "output_rows"))
    )
    expectation_totals = (
        get_expectation_results(event_log)
        .groupBy("flow_name", col("expectation_name").alias("rule_message"))
        .agg(*_safe_sums("passed_records", "failed_records"))
    )
    return expectation_totals.join(
        flow_totals.filter("input_rows > 0"), "flow_name"
    ).select(
        "flow_name",
        "rule_message",
        "input_rows",
        "output_rows",
        "passed_records",
        "failed_records",
    )


def summarize_runs(event_log: DataFrame) -> DataFrame:
    """Return one row per run with its start, end, duration, event and error counts, and last reported state."""
    details = expr(
        parse_json_strict_sql(
            "details", "STRUCT<update_progress: STRUCT<state: STRING>>"
        )
    )
    events = event_log.filter("origin.update_id IS NOT NULL").withColumn(
        "state",
        when(
            col("event_type") == "update_progress", details["update_progress"]["state"]
        ),
    )
    started_at = F.min("event_ts")
    ended_at = F.max("event_ts")
    return events.groupBy(col("origin.update_id").alias("update_id")).agg(
        started_at.alias("started_at"),
        ended_at.alias("ended_at"),
        ((unix_micros(ended_at) - unix_micros(started_at)) / MICROS_PER_SECOND).alias(
            "duration_seconds"
        ),
        count("*").alias("event_count"),
        count_if(col("log_level") == "ERROR").alias("error_count"),
        max_by(
            "state", when(col("state").isNotNull(), struct("event_ts", "event_id"))
        ).alias("final_state"),
    )


def run_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the platform's event log with an event date, as the base dataset for monitoring."""
    return flatten_events(event_log_table(spark, data_dir).scan())


def flow_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flow name, layer, status and row counts of each progress event."""
    return get_progress_events(event_log_table(spark, data_dir).read())


def quality_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progress events that report data quality expectations, with the results as JSON."""
    return get_expectation_events(event_log_table(spark, data_dir).read())


def expectation_failure_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each expectation's failure rate by day and flow."""
    passed = col("passed_records").cast("double")
    failed = col("failed_records")
    return (
        get_expectation_results(event_log_table(spark, data_dir).read())
        .groupBy("event_date", "flow_name", "expectation_name")
        .agg(
            count("*").alias("report_count"),
            *_safe_sums("passed_records", "failed_records"),
        )
        .withColumn("failure_rate", ratio_or_zero(failed, passed + failed))
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duration, error count and final state of each pipeline run."""
    return summarize_runs(event_log_table(spark, data_dir).scan())


def flow_throughput_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of input rows, output rows, completions and failures per flow and day."""
    return (
        flow_progress(spark, data_dir)
        .groupBy("event_date", "flow_name", "layer")
        .agg(
            count("*").alias("event_count"),
            *_safe_sums("input_rows", "output_rows"),
            count_if(col("flow_status") == "COMPLETED").alias("completed_events"),
            count_if(col("flow_status") == "FAILED").alias("failed_events"),
        )
    )


def _safe_sums(*columns: str) -> list:
    """Build sum expressions for logged counts that return null on overflow instead of failing the report."""
    return [try_sum(column).alias(column) for column in columns]
