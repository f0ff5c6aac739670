"""Streaming writes to the append-only tables: changes, valid and invalid changes, quarantine, distinct records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from caudal.functions.cleaning import calendar_date
from caudal.functions.dates import month_index
from caudal.lakehouse import Lakehouse, RootPath
from caudal.operators.changes import AUDIT_COLUMNS, to_change_events, add_audit_columns
from caudal.operators.frames import run_with_observation, union_all
from caudal.operators.joins import KeyFilter, bloom_prefilter
from caudal.operators.validation import (
    REJECTION_COLUMNS,
    invalid_changes,
    select_validated_changes,
    to_quarantine_rows,
    validate_changes,
    validate_records,
)
from caudal.sources.declarations import TRANSACTIONS, Source
from caudal.sources.input_tables import InputTable
from caudal.storage.tables import AppendTable
from caudal.storage.workspace import Scratch
from caudal.streaming.flows import (
    Batch,
    Flow,
    append_stream,
    raw_stream,
    raw_streams,
    require_single_writer,
    run_flows,
)


def store_validated(
    lakehouse: Lakehouse, source: Source, validated_df: DataFrame, label: str
) -> list[DataFrame]:
    """Append a batch to the valid and invalid change tables, cleaning each record once. Return both stored batches."""
    changes_df = select_validated_changes(validated_df, source)
    columns_by_table = {
        lakehouse.valid_changes(source): changes_df.drop(*REJECTION_COLUMNS).columns,
        lakehouse.invalid_changes(source): changes_df.columns,
    }
    AppendTable.append_routed(
        changes_df.selectExpr("*", "IF(is_valid, 0, 1) AS route"),
        label,
        columns_by_table,
    )
    return [table.written_under(label) for table in columns_by_table]


def route_changes(lakehouse: Lakehouse, source: Source, records_df: DataFrame) -> None:
    """Append a stream to the change table, then stream that table into the valid and invalid change tables.

    The two stages use separate checkpoints, so validation can lag or stop without blocking ingestion.
    """
    change_table = lakehouse.changes(source)
    validation_flow_name = f"{source.name}_validation"
    require_single_writer(
        [validation_flow_name],
        lakehouse.valid_changes(source),
        lakehouse.invalid_changes(source),
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        store_validated(
            lakehouse, source, validate_changes(batch_df, source), batch.label
        )

    events_df = to_change_events(add_audit_columns(records_df, source))
    append_stream(lakehouse, f"{source.name}_changes", events_df, change_table)
    stored_events_df = InputTable(change_table.location, events_df.schema).stream()
    run_flows(lakehouse, Flow(validation_flow_name, stored_events_df, write_batch))


def append_to_quarantine(
    lakehouse: Lakehouse, streams: Mapping[Source, DataFrame]
) -> None:
    """Append the rejected records from several streams to the shared quarantine table."""
    rejected_df = union_all(
        to_quarantine_rows(
            invalid_changes(validate_records(records_df, source), source), source
        )
        for source, records_df in streams.items()
    )
    append_stream(lakehouse, "quarantine", rejected_df, lakehouse.quarantine)


def append_distinct_transactions(
    lakehouse: Lakehouse, records_df: DataFrame
) -> AppendTable:
    """Deduplicate transaction records across batches, appending only the first occurrence of each.

    Duplicates can arrive arbitrarily late, so streaming state would be unbounded. Batches are deduplicated
    against the target table instead. Duplicates share a business date, so each batch is compared only with stored
    records from the same months. Files are sorted by month, which lets Parquet skip the pages of other months.
    Within those months, only stored records that also appear in the batch are shuffled. Duplicates within a batch
    are first reduced by map-side aggregation.
    """
    table = lakehouse.append_table("bronze.transactions_distinct")
    business_month = coalesce(
        month_index(calendar_date(col("transaction_date"))), lit(0)
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        # The hash is larger than the record, so it is added after the shuffle.
        distinct_df = batch_df.groupBy(*TRANSACTIONS.columns).agg(
            F.min("ingested_at").alias("ingested_at")
        )
        hashed_df = to_change_events(
            add_audit_columns(distinct_df, TRANSACTIONS)
        ).withColumn("business_month", business_month)
        new_df = hashed_df.selectExpr(
            "record_hash", *TRANSACTIONS.columns, "business_month"
        )
        with Scratch() as scratch:
            if table.exists():
                # Months have low cardinality, so they are safe to collect.
                staged_df, (count, months) = run_with_observation(
                    scratch.store,
                    new_df,
                    "struct(count(*), collect_set(business_month))",
                )
                existing_df = (
                    table.read()
                    .filter(col("business_month").isin(months))
                    .select("record_hash")
                )
                candidates_df, candidate_count = run_with_observation(
                    scratch.store,
                    bloom_prefilter(existing_df, staged_df, ["record_hash"], count),
                )
                candidate_filter = KeyFilter.of(
                    candidates_df, ["record_hash"], candidate_count
                )
                unmatched_df = candidate_filter.matching(staged_df).join(
                    candidates_df, "record_hash", "left_anti"
                )
                new_df = candidate_filter.others(staged_df).unionByName(unmatched_df)
            table.append(new_df.sortWithinPartitions("business_month"), batch.label)

    run_flows(lakehouse, Flow("transactions_distinct", records_df, write_batch))
    return table


def stream_valid_transaction_changes(
    spark: SparkSession, data_dir: str, root: RootPath = None
) -> DataFrame:
    """Stream all raw transactions through the change table and return the stored valid changes."""
    lakehouse = Lakehouse.for_job(spark, root)
    route_changes(
        lakehouse, TRANSACTIONS, raw_stream(lakehouse, data_dir, TRANSACTIONS)
    )
    valid_df = lakehouse.valid_changes(TRANSACTIONS).read()
    return valid_df.select(
        *TRANSACTIONS.typed_columns,
        "cdc_operation",
        "sequence_ts",
        "record_hash",
        *AUDIT_COLUMNS,
    )


def stream_quarantine(
    spark: SparkSession, data_dir: str, root: RootPath = None
) -> DataFrame:
    """Stream all three raw tables and return the quarantined records."""
    lakehouse = Lakehouse.for_job(spark, root)
    append_to_quarantine(lakehouse, raw_streams(lakehouse, data_dir))
    return lakehouse.quarantine.read().drop("quality_errors", "processed_at")


def stream_distinct_transaction_records(
    spark: SparkSession, data_dir: str, root: RootPath = None
) -> DataFrame:
    """Stream the raw transactions and return the deduplicated records."""
    lakehouse = Lakehouse.for_job(spark, root)
    table = append_distinct_transactions(
        lakehouse, raw_stream(lakehouse, data_dir, TRANSACTIONS)
    )
    return table.read().drop("business_month")
