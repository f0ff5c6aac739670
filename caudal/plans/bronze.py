"""Jobs for each stage of the bronze layer: raw records, change events, and typed and validated changes."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from caudal.feeds import Feeds
from caudal.lakehouse import Lakehouse, RootPath
from caudal.operators.changes import (
    AUDIT_COLUMNS,
    to_change_events,
    add_audit_columns,
    clean_records,
)
from caudal.operators.frames import union_with_labels
from caudal.session import run_concurrently
from caudal.sources.declarations import MERCHANTS, SOURCES, TRANSACTIONS, USERS, Source
from caudal.sources.inlets import Inlet, LandingTable
from caudal.sources.input_tables import landing_files_table
from caudal.streaming.changes import store_validated
from caudal.streaming.flows import Batch, Flow, require_single_writer, run_flows

# Batch identifier for a full load of a raw table.
BACKFILL = Batch("backfill", 0)


def ingest_files(lakehouse: Lakehouse, inlet: Inlet, source: Source) -> None:
    """Append records from a source's new files to its raw table, processing each file exactly once."""

    def write_batch(files_df: DataFrame, batch: Batch) -> None:
        lakehouse.raw(source).append(
            add_audit_columns(inlet.records(files_df, source), source), batch.label
        )

    flow = Flow(f"{source.name}_files", inlet.stream(source), write_batch)
    require_single_writer([flow.name], lakehouse.raw(source))
    run_flows(lakehouse, flow)


def ingest_transaction_files(
    spark: SparkSession, data_dir: str, root: RootPath = None
) -> DataFrame:
    """Ingest the CSV transaction files and return the string-typed raw table."""
    return _ingest_source(spark, data_dir, TRANSACTIONS, root)


def ingest_merchant_files(
    spark: SparkSession, data_dir: str, root: RootPath = None
) -> DataFrame:
    """Ingest the JSON merchant files and return the string-typed raw table."""
    return _ingest_source(spark, data_dir, MERCHANTS, root)


def ingest_user_files(
    spark: SparkSession, data_dir: str, root: RootPath = None
) -> DataFrame:
    """Ingest the pipe-delimited user files and return the string-typed raw table."""
    return _ingest_source(spark, data_dir, USERS, root)


def change_events(
    spark: SparkSession, data_dir: str, root: RootPath = None
) -> DataFrame:
    """Write each source's records as upsert events and return the union of all three sources."""
    feeds = Feeds(spark, data_dir)
    lakehouse = Lakehouse.fresh(spark, root)

    def write_events(source: Source) -> tuple[str, DataFrame]:
        events_df = lakehouse.changes(source).append(
            to_change_events(add_audit_columns(feeds.raw(source), source)),
            BACKFILL.label,
        )
        common_columns = [
            "cdc_operation",
            "sequence_ts",
            "record_hash",
            "raw_record",
            "source_file",
            "load_date",
        ]
        return source.name, events_df.select(*common_columns)

    return union_with_labels(
        dict(
            run_concurrently(
                spark, *[partial(write_events, source) for source in SOURCES]
            )
        ),
        "source_name",
    )


def typed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw transactions with normalized codes and parsed amounts and dates."""
    return _read_typed_records(spark, data_dir, TRANSACTIONS)


def typed_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw merchants with normalized country, status and risk level."""
    return _read_typed_records(spark, data_dir, MERCHANTS)


def typed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw users with normalized email, phone, country and segment."""
    return _read_typed_records(spark, data_dir, USERS)


def validated_transactions(
    spark: SparkSession, data_dir: str, root: RootPath = None
) -> DataFrame:
    """Write the valid and invalid transaction changes and return both, with rejection reasons."""
    return _validate_and_store_source(spark, data_dir, TRANSACTIONS, root)


def validated_merchants(
    spark: SparkSession, data_dir: str, root: RootPath = None
) -> DataFrame:
    """Write the valid and invalid merchant changes and return both, with rejection reasons."""
    return _validate_and_store_source(spark, data_dir, MERCHANTS, root)


def validated_users(
    spark: SparkSession, data_dir: str, root: RootPath = None
) -> DataFrame:
    """Write the valid and invalid user changes and return both, with rejection reasons."""
    return _validate_and_store_source(spark, data_dir, USERS, root)


def _ingest_source(
    spark: SparkSession, data_dir: str, source: Source, root: RootPath
) -> DataFrame:
    lakehouse = Lakehouse.for_job(spark, root)
    ingest_files(lakehouse, LandingTable(landing_files_table(spark, data_dir)), source)
    return lakehouse.raw(source).read().drop("raw_record")


def _read_typed_records(
    spark: SparkSession, data_dir: str, source: Source
) -> DataFrame:
    raw_df = add_audit_columns(Feeds(spark, data_dir).raw(source), source)
    return clean_records(raw_df, source).select(*source.typed_columns, *AUDIT_COLUMNS)


def _validate_and_store_source(
    spark: SparkSession, data_dir: str, source: Source, root: RootPath
) -> DataFrame:
    validated_df = Feeds(spark, data_dir).validated(source)
    lakehouse = Lakehouse.fresh(spark, root)
    valid_df, invalid_df = store_validated(
        lakehouse, source, validated_df, BACKFILL.label
    )
    stored_df = valid_df.unionByName(invalid_df, allowMissingColumns=True)
    return stored_df.select(
        *source.typed_columns,
        "is_valid",
        "rejection_reason",
        "record_hash",
        *AUDIT_COLUMNS,
    )
