"""Streaming pipeline health monitoring: rejection alerts, flow status, and per-rule metrics.

The aggregations use no watermark, because late rows must still be counted. Their state stays small:
one row per source and window, or per flow.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when, window

from caudal.lakehouse import Lakehouse, RootPath
from caudal.monitoring.events import get_progress_events, aggregate_expectation_results
from caudal.monitoring.run_log import RunLog, count_outcomes, validation_progress
from caudal.operators.frames import union_with_labels
from caudal.operators.validation import validate_records
from caudal.sources.declarations import Source
from caudal.sources.input_tables import event_log_table
from caudal.storage.tables import KeyedTable
from caudal.streaming.flows import Batch, Flow, upsert_aggregate, raw_streams, run_flows

ALERT_PERIOD, ALERT_STEP = "24 hours", "6 hours"
ALERT_MIN_RECORDS = 20
ALERT_REJECTION_RATE = 0.2


def update_rejection_alerts(
    lakehouse: Lakehouse, streams: Mapping[Source, DataFrame]
) -> KeyedTable:
    """Update each source's sliding-window rejection rates and flag windows that breach the alert thresholds."""
    outcomes_by_source = {
        source.name: validate_records(records_df, source).select(
            "ingested_at", "is_valid"
        )
        for source, records_df in streams.items()
    }
    received_count = col("received_records")
    rejection_rate = col("rejected_records") / col("received_records")
    windowed_df = (
        union_with_labels(outcomes_by_source, "source_name")
        .groupBy("source_name", window("ingested_at", ALERT_PERIOD, ALERT_STEP))
        .agg(
            count("*").alias("received_records"),
            count_if(~col("is_valid")).alias("rejected_records"),
        )
        .select(
            "source_name",
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "received_records",
            "rejected_records",
            rejection_rate.alias("rejection_rate"),
            (
                (received_count >= ALERT_MIN_RECORDS)
                & (rejection_rate > ALERT_REJECTION_RATE)
            ).alias("is_alert"),
        )
    )
    table = lakehouse.keyed_table(
        "observability.rejection_alerts", ["source_name", "window_start"]
    )
    upsert_aggregate(lakehouse, "rejection_alerts", windowed_df, table)
    return table


def update_flow_status(lakehouse: Lakehouse, events_df: DataFrame) -> KeyedTable:
    """Upsert one row per flow with its latest status, last completion time and failure count."""
    status = col("flow_status")
    event_time = col("event_timestamp")
    status_df = (
        get_progress_events(events_df)
        .dropna(subset=["flow_name", "flow_status"])
        .groupBy("flow_name", "layer")
        .agg(
            max_by(status, struct(event_time, "event_id")).alias("flow_status"),
            F.max(event_time).alias("last_event_at"),
            F.max(when(status == "COMPLETED", event_time)).alias("last_completed_at"),
            count_if(status == "FAILED").alias("failed_events"),
        )
    )
    table = lakehouse.keyed_table("observability.flow_status", ["flow_name"])
    upsert_aggregate(lakehouse, "flow_status", status_df, table)
    return table


def log_validation(lakehouse: Lakehouse, streams: Mapping[Source, DataFrame]) -> None:
    """Validate streams of records, and log each batch's counts and per-rule results without storing its rows."""
    run_log = RunLog(lakehouse.event_log)

    def log_batch(source: Source, batch_df: DataFrame, batch: Batch) -> None:
        outcomes = count_outcomes(validate_records(batch_df, source))
        run_log.progress(
            [validation_progress(source, outcomes)], batch.label, batch.number
        )

    flows = [
        Flow(f"{source.name}_metrics", df, partial(log_batch, source))
        for source, df in streams.items()
    ]
    run_flows(lakehouse, *flows)


def stream_rejection_alerts(
    spark: SparkSession, data_dir: str, root: RootPath = None
) -> DataFrame:
    """Stream all three raw tables and return the rejection rate per source and 24-hour window."""
    lakehouse = Lakehouse.for_job(spark, root)
    return update_rejection_alerts(lakehouse, raw_streams(lakehouse, data_dir)).read()


def stream_flow_status(
    spark: SparkSession, data_dir: str, root: RootPath = None
) -> DataFrame:
    """Stream the full event log and return the latest status of each flow."""
    lakehouse = Lakehouse.for_job(spark, root)
    events_df = event_log_table(spark, data_dir).stream_in_steps(
        lakehouse.stream_inputs
    )
    return update_flow_status(lakehouse, events_df).read()


def run_metrics_events(
    spark: SparkSession, data_dir: str, root: RootPath = None
) -> DataFrame:
    """Stream the raw tables and aggregate the logged events into passed and failed record counts per rule."""
    lakehouse = Lakehouse.for_job(spark, root)
    log_validation(lakehouse, raw_streams(lakehouse, data_dir))
    return aggregate_expectation_results(lakehouse.event_log.read())
