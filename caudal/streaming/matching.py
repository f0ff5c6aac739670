"""Match reversals to their original transactions, regardless of arrival order.

A stream-stream join would need a watermark, which drops late rows, and would join every version of a
repeatedly re-sent transaction to each of its reversals. State is kept in a table instead, aggregated into *spans*:
time is bucketed into periods as long as the maximum allowed gap, and a span holds a transaction's first and last
ingestion time within one period. These two timestamps determine every match, however many versions lie between them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, least, lit, timestamp_micros

from caudal.functions.dates import MICROS_PER_HOUR
from caudal.lakehouse import Lakehouse, RootPath
from caudal.operators.joins import salted_join, bloom_prefilter
from caudal.operators.validation import valid_changes, validate_records
from caudal.sources.declarations import TRANSACTIONS
from caudal.storage.tables import KeyedTable
from caudal.streaming.flows import Batch, Flow, raw_stream, run_flows

MAX_HOURS_APART = 720


def update_reversal_matches(
    lakehouse: Lakehouse, records_df: DataFrame, max_hours: int = MAX_HOURS_APART
) -> KeyedTable:
    """Upsert each match as soon as both the reversal and its original have arrived.

    Each batch reads the stored spans for its own and adjacent periods (files are sorted for Parquet data skipping)
    and shuffles only the spans of transactions in the batch.
    The stored periods depend on ``max_hours``, so it must stay constant for a given lakehouse.
    """
    spans_table = lakehouse.append_table("silver.transaction_sightings")
    matches_table = lakehouse.keyed_table(
        "gold.reversal_matches", ["reversal_id", "original_id"], _get_earliest_match
    )
    max_gap_micros = max_hours * MICROS_PER_HOUR

    def write_batch(rows: DataFrame, batch: Batch) -> None:
        spans_df = spans(rows, max_gap_micros).withColumn("batch", lit(batch.label))
        new_df = spans_table.append(
            spans_df.sortWithinPartitions("period"), batch.label
        )
        # Periods have low cardinality, so they are safe to collect.
        periods = {
            period + offset
            for (period,) in new_df.select("period").distinct().collect()
            for offset in (-1, 0, 1)
        }
        in_range_df = spans_table.read().filter(col("period").isin(sorted(periods)))
        candidates_df = bloom_prefilter(
            in_range_df, new_df, ["original_id"], spans_table.count_under(batch.label)
        )
        matches_table.upsert(
            match(
                candidates_df.withColumn("is_new", col("batch") == batch.label),
                max_gap_micros,
            ),
            batch.label,
        )

    valid_df = valid_changes(validate_records(records_df, TRANSACTIONS), TRANSACTIONS)
    run_flows(
        lakehouse,
        Flow(
            "reversal_matches",
            valid_df.select("transaction_id", "reference_id", "ingested_at"),
            write_batch,
        ),
    )
    matches_table.compact()
    return matches_table


def spans(valid_df: DataFrame, max_gap_micros: int) -> DataFrame:
    """Aggregate valid transactions into spans, in microseconds. Reversals are keyed by the original transaction ID."""
    bucketed_df = valid_df.selectExpr(
        "ifnull(reference_id, transaction_id) AS original_id",
        "IF(reference_id IS NULL, NULL, transaction_id) AS reversal_id",
        "unix_micros(ingested_at) AS seen_at",
        f"(seen_at - pmod(seen_at, {max_gap_micros})) DIV {max_gap_micros} AS period",
    )
    return bucketed_df.groupBy("original_id", "reversal_id", "period").agg(
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen")
    )


def match(spans_df: DataFrame, max_gap_micros: int) -> DataFrame:
    """Join reversal and original spans at most ``max_gap_micros`` apart, returning each pair's earliest match time.

    At least one side must be flagged ``is_new``. An original has one row per period, so each reversal span
    joins to at most three rows.
    """
    original_span = expr(
        "struct(min(first_seen) AS first_seen, max(last_seen) AS last_seen, any(is_new) AS is_new)"
    )
    originals_df = (
        spans_df.filter("reversal_id IS NULL")
        .groupBy("original_id", "period")
        .agg(original_span.alias("original"))
    )
    neighbouring_periods = expr("explode(sequence(period - 1, period + 1))")
    reversals_df = spans_df.filter("reversal_id IS NOT NULL").withColumn(
        "period", neighbouring_periods
    )

    matched_at = greatest("first_seen", "original.first_seen")
    pairs_df = (
        salted_join(reversals_df, originals_df, ["original_id", "period"], "inner")
        .filter("is_new OR original.is_new")
        .filter(matched_at - least("last_seen", "original.last_seen") <= max_gap_micros)
        .withColumn("first_matched_at", timestamp_micros(matched_at))
    )
    return _get_earliest_match(pairs_df, ["reversal_id", "original_id"])


def stream_reversal_matching(
    spark: SparkSession, data_dir: str, root: RootPath = None
) -> DataFrame:
    """Return each reversal with its original transaction, if they were ingested within 30 days of each other."""
    lakehouse = Lakehouse.for_job(spark, root)
    return update_reversal_matches(
        lakehouse, raw_stream(lakehouse, data_dir, TRANSACTIONS)
    ).read()


def _get_earliest_match(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return rows.groupBy(*key).agg(F.min("first_matched_at").alias("first_matched_at"))
