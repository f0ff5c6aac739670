"""Merchant reports: risk metrics, active users, and status and risk level history."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    count_if,
    struct,
    trunc,
    unix_micros,
)

from caudal.analytics.volume import approved_payments
from caudal.feeds import Feeds, open_feeds
from caudal.functions.dates import utc_midnight
from caudal.functions.measures import has_status, risk_score, total_amount
from caudal.functions.sketches import estimate_distinct_count, distinct_sketch
from caudal.operators.enrichment import with_merchant_codes
from caudal.operators.ordered import as_of_join, with_previous_value
from caudal.operators.versions import SEQUENCE_COLUMNS, get_latest_records
from caudal.sources.declarations import MERCHANTS, TRANSACTIONS
from caudal.vocabulary import APPROVED, DECLINED, INACTIVE, SUSPENDED


def merchant_risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's decline rate, reversal rate and mean risk score, plus its category's decline rate."""
    feeds = open_feeds(spark, data_dir)
    transactions = feeds.current(
        TRANSACTIONS, "merchant_id", "user_id", "status", "is_reverse"
    )
    merchant_columns = ["merchant_id", "merchant_category", "risk_level"]
    totals = (
        with_merchant_codes(transactions, feeds.merchant_codes())
        .groupBy(*merchant_columns)
        .agg(
            F.count("*").alias("transaction_count"),
            count_distinct("user_id").alias("user_count"),
            count_if(has_status(DECLINED)).alias("declines"),
            count_if("is_reverse").alias("reversals"),
            avg(risk_score(col("risk_level"))).alias("mean_risk_score"),
        )
    )
    category_window = Window.partitionBy("merchant_category")
    count = col("transaction_count")
    return totals.select(
        *merchant_columns,
        count,
        "user_count",
        (col("declines") / count).alias("decline_rate"),
        (col("reversals") / count).alias("reverse_rate"),
        "mean_risk_score",
        (
            F.sum("declines").over(category_window) / F.sum(count).over(category_window)
        ).alias("category_decline_rate"),
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each merchant's distinct users with approved transactions, per month and all-time (null month).

    The monthly sketches are merged for the all-time row, so the transactions are read once.
    """
    feeds = open_feeds(spark, data_dir)
    transactions = feeds.current(
        TRANSACTIONS, "merchant_id", "user_id", "transaction_date", "status"
    )
    monthly_keys = ["merchant_id", "activity_month"]
    return (
        transactions.filter(has_status(APPROVED))
        .groupBy(
            "merchant_id", trunc("transaction_date", "month").alias("activity_month")
        )
        .agg(
            F.count("*").alias("transactions"),
            distinct_sketch(col("user_id")).alias("users"),
        )
        .groupingSets([monthly_keys, ["merchant_id"]], *monthly_keys)
        .agg(
            F.sum("transactions").alias("transaction_count"),
            estimate_distinct_count("users").alias("active_users"),
        )
    )


def merchant_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of merchant status and risk level. Current rows have a null ``valid_to``."""
    changes = _get_state_changes(open_feeds(spark, data_dir)).withColumn(
        "countdown", -unix_micros("valid_from")
    )
    return with_previous_value(
        changes, ["merchant_id"], ["countdown"], "valid_from", "valid_to"
    ).select(
        "merchant_id",
        "valid_from",
        "valid_to",
        "status",
        "risk_level",
        col("valid_to").isNull().alias("is_current"),
    )


def risk_score_at_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction using its merchant's risk level as of ingestion, and using the current one."""
    feeds = open_feeds(spark, data_dir)
    transactions = feeds.current(
        TRANSACTIONS, "merchant_id", "status", "is_reverse", "ingested_at"
    )
    with_merchant_state = as_of_join(
        transactions,
        _get_merchant_states(feeds),
        ["merchant_id"],
        at="ingested_at",
        since="valid_from",
        name="known",
    )
    return with_merchant_codes(with_merchant_state, feeds.merchant_codes()).select(
        "transaction_id",
        "merchant_id",
        col("known").isNotNull().alias("merchant_known"),
        col("known.risk_level").alias("risk_level_then"),
        risk_score(col("known.risk_level")).alias("risk_score_then"),
        risk_score(col("risk_level")).alias("risk_score_now"),
    )


def blocked_merchant_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum approved payments per suspended or inactive merchant period, as of the start of each business date."""
    feeds = open_feeds(spark, data_dir)
    daily = (
        approved_payments(feeds, "transaction_date")
        .groupBy(
            "merchant_id",
            "currency",
            utc_midnight(col("transaction_date")).alias("midnight"),
        )
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    )
    return (
        as_of_join(
            daily,
            _get_state_changes(feeds),
            ["merchant_id"],
            at="midnight",
            since="valid_from",
            name="period",
        )
        .filter(col("period.status").isin(SUSPENDED, INACTIVE))
        .groupBy(
            "merchant_id",
            "period.valid_from",
            "currency",
            col("period.status").alias("merchant_status"),
        )
        .agg(
            F.sum("payments").alias("payment_count"),
            total_amount().alias("paid_amount"),
        )
    )


def _get_merchant_states(feeds: Feeds) -> DataFrame:
    """Return each merchant's latest status and risk level per load."""
    versions = feeds.valid(MERCHANTS).select(
        "merchant_id", *SEQUENCE_COLUMNS, "status", "risk_level"
    )
    latest_per_load = get_latest_records(
        versions, ["merchant_id", "ingested_at"], SEQUENCE_COLUMNS[1:]
    )
    return latest_per_load.selectExpr(
        "merchant_id", "ingested_at AS valid_from", "status", "risk_level"
    )


def _get_state_changes(feeds: Feeds) -> DataFrame:
    """Return the merchant states whose status or risk level differs from the previous state."""
    states = _get_merchant_states(feeds).withColumn(
        "state", struct("status", "risk_level")
    )
    with_previous_state = with_previous_value(
        states, ["merchant_id"], ["valid_from"], "state", "before"
    )
    return with_previous_state.filter("state IS DISTINCT FROM before").drop(
        "state", "before"
    )
