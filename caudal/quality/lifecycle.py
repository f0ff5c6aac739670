"""Lifecycle reports on rejected, superseded, recovered, orphaned and late-arriving records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    trunc,
    unix_micros,
    when,
)

from caudal.feeds import Feeds, open_feeds
from caudal.functions.dates import MICROS_PER_HOUR
from caudal.operators.frames import union_with_labels
from caudal.operators.ordered import with_previous_value
from caudal.operators.versions import SEQUENCE_COLUMNS, get_earliest_records
from caudal.sources.declarations import MERCHANTS, SOURCES, TRANSACTIONS, USERS, Source

# A transaction that arrives more than this many days after its business date is late.
MAX_ON_TIME_LAG_DAYS = 2


def daily_load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per source and load date, split into rejected, superseded and current.

    Grouping sets aggregate by day and by key in one pass. A key counts as new on its first valid load date and
    as current on its last. No deduplication is needed because versions are ordered by ingestion time first.
    """
    count_columns = (
        "received_records",
        "rejected_records",
        "current_records",
        "new_keys",
    )

    def build_entry(date_column: str, **counts: Column) -> Column:
        return struct(
            col(date_column).alias("load_date"),
            *[counts.get(name, lit(0)).alias(name) for name in count_columns],
        )

    records_df = _validation_outcomes(open_feeds(spark, data_dir), *SOURCES).selectExpr(
        "source_name",
        "load_date",
        "load_date AS day",
        "IF(is_valid, record_key, NULL) AS valid_key",
        "is_valid",
    )
    grouping_sets_df = records_df.groupingSets(
        [["source_name", "day"], ["source_name", "valid_key"]],
        "source_name",
        "day",
        "valid_key",
    ).agg(
        count("*").alias("received"),
        count_if(~col("is_valid")).alias("rejected"),
        F.min("load_date").alias("first_day"),
        F.max("load_date").alias("last_day"),
    )
    day_entries = array(
        build_entry(
            "day", received_records=col("received"), rejected_records=col("rejected")
        )
    )
    key_entries = array(
        build_entry("first_day", new_keys=lit(1)),
        build_entry("last_day", current_records=lit(1)),
    )
    entries = when(col("day").isNotNull(), day_entries).when(
        col("valid_key").isNotNull(), key_entries
    )
    return (
        grouping_sets_df.select("source_name", inline(entries))
        .groupBy("source_name", "load_date")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .selectExpr(
            "source_name",
            "load_date",
            "received_records",
            "rejected_records",
            "received_records - rejected_records - current_records AS superseded_records",
            "current_records",
            "new_keys",
            "rejected_records / received_records AS rejection_rate",
        )
    )


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify keys with rejected records as ``recovered``, ``stale`` (older valid version) or ``missing`` (never valid)."""
    is_valid = col("is_valid")
    last_valid_at = col("last_valid_at")
    outcome = (
        when(last_valid_at.isNull(), "missing")
        .when(last_valid_at >= col("last_rejected_at"), "recovered")
        .otherwise("stale")
    )
    return (
        _validation_outcomes(open_feeds(spark, data_dir), *SOURCES)
        .groupBy("source_name", "record_key")
        .agg(
            count_if(~is_valid).alias("rejected_records"),
            F.max(when(~is_valid, col("ingested_at"))).alias("last_rejected_at"),
            F.max(when(is_valid, col("ingested_at"))).alias("last_valid_at"),
        )
        .filter("record_key IS NOT NULL AND rejected_records > 0")
        .withColumn("outcome", outcome)
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return merchant and user IDs referenced by current transactions but missing from the master data.

    ``was_quarantined`` distinguishes rejected master records from those that were never received.
    """
    feeds = open_feeds(spark, data_dir)
    references_df = (
        feeds.current(TRANSACTIONS, "merchant_id", "user_id", "transaction_date")
        .withColumnsRenamed({source.key: source.name for source in (MERCHANTS, USERS)})
        .unpivot(
            "transaction_date",
            [MERCHANTS.name, USERS.name],
            "source_name",
            "missing_id",
        )
        .groupBy("source_name", "missing_id")
        .agg(
            count("*").alias("transaction_count"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    master_keys_df = (
        _validation_outcomes(feeds, MERCHANTS, USERS)
        .groupBy("source_name", col("record_key").alias("missing_id"))
        .agg(bool_or("is_valid").alias("is_known"))
    )
    orphans_df = references_df.join(
        master_keys_df, ["source_name", "missing_id"], "left"
    ).filter("is_known IS NOT TRUE")
    return orphans_df.withColumn("was_quarantined", col("is_known").isNotNull()).drop(
        "is_known"
    )


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the lag in days from a transaction's business date to its first arrival, by load month and channel.

    Lags are whole days, so exact percentiles come from a small histogram instead of a sort.
    """
    versions_df = (
        open_feeds(spark, data_dir)
        .valid(TRANSACTIONS)
        .select(
            "transaction_id",
            *SEQUENCE_COLUMNS,
            trunc("load_date", "month").alias("load_month"),
            "channel",
            datediff("load_date", "transaction_date").alias("lag"),
        )
    )
    histogram_df = (
        get_earliest_records(versions_df, ["transaction_id"])
        .groupBy("load_month", "channel", "lag")
        .count()
    )
    window = Window.partitionBy("load_month", "channel")
    lag_days = col("lag")

    def count_transactions(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    def compute_percentile(percent: int) -> Column:
        return F.min(when(col("at_most") * 100 >= col("total") * percent, lag_days))

    return (
        histogram_df.withColumns(
            {
                "at_most": F.sum("count").over(window.orderBy(lag_days)),
                "total": F.sum("count").over(window),
            }
        )
        .groupBy("load_month", "channel")
        .agg(
            F.sum("count").alias("transaction_count"),
            count_transactions(lag_days > MAX_ON_TIME_LAG_DAYS).alias("late_count"),
            count_transactions(lag_days < 0).alias("future_count"),
            compute_percentile(50).alias("median_lag_days"),
            compute_percentile(95).alias("p95_lag_days"),
        )
    )


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions between consecutive valid transaction versions, with the mean hours elapsed."""
    versions_df = (
        open_feeds(spark, data_dir)
        .valid(TRANSACTIONS)
        .select(
            "transaction_id",
            *SEQUENCE_COLUMNS,
            struct("status", unix_micros("ingested_at").alias("micros")).alias("state"),
        )
    )
    return (
        with_previous_value(
            versions_df, ["transaction_id"], SEQUENCE_COLUMNS, "state", "before"
        )
        .filter("before.status != state.status")
        .groupBy(
            col("before.status").alias("from_status"),
            col("state.status").alias("to_status"),
        )
        .agg(
            count("*").alias("transition_count"),
            count_distinct("transaction_id").alias("transaction_count"),
            (avg(col("state.micros") - col("before.micros")) / MICROS_PER_HOUR).alias(
                "mean_hours"
            ),
        )
    )


def _validation_outcomes(feeds: Feeds, *sources: Source) -> DataFrame:
    """Return the cleaned key, validation result and ingestion time of every record in the given sources."""
    outcome_columns = ["is_valid", "ingested_at", "load_date"]
    outcome_dfs = {
        source.name: feeds.validated(source).selectExpr(
            f"{source.key} AS record_key", *outcome_columns
        )
        for source in sources
    }
    return union_with_labels(outcome_dfs, "source_name")
