"""Reports on user transaction activity.

Each report pre-aggregates transactions to one row per user and day, month or merchant. Window functions run
on those rows, so even the most active user's partition is bounded by the number of dates and merchant ids.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    lag,
    lit,
    trunc,
    unix_date,
    when,
)

from caudal.feeds import open_feeds
from caudal.functions.dates import month_index
from caudal.functions.measures import has_status
from caudal.monitoring.layers import REPORT_DATE
from caudal.sources.declarations import TRANSACTIONS, USERS
from caudal.vocabulary import APPROVED, DECLINED

# A burst is a day with at least this many transactions and over this multiple of the user's recent daily mean.
BURST_MIN_TRANSACTIONS = 10
BURST_FACTOR = 5
BASELINE_DAYS = 28


def user_activity_profile(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Compute approved transaction frequency, recency and merchant count per user, including users with no activity."""
    feeds = open_feeds(spark, data_dir)
    day = col("transaction_date")
    transactions = feeds.current(
        TRANSACTIONS, "user_id", "merchant_id", "transaction_date", "status"
    )
    approved = transactions.filter(has_status(APPROVED))
    activity_counts = approved.groupingSets(
        [["user_id", "transaction_date"], ["user_id", "merchant_id"]],
        "user_id",
        "transaction_date",
        "merchant_id",
    ).count()
    activity = (
        activity_counts.withColumn(
            "day_before", lag(day).over(Window.partitionBy("user_id").orderBy(day))
        )
        .groupBy("user_id")
        .agg(
            F.sum(when(day.isNotNull(), col("count"))).alias("transaction_count"),
            F.count(day).alias("active_days"),
            F.count("merchant_id").alias("merchant_count"),
            F.min(day).alias("first_date"),
            F.max(day).alias("last_date"),
            datediff(lit(report_date), F.max(day)).alias("idle_days"),
            F.max(datediff(day, "day_before")).alias("longest_gap_days"),
        )
    )
    profiles = feeds.current(USERS, "segment").join(activity, "user_id", "left")
    return profiles.fillna(0, ["transaction_count", "active_days", "merchant_count"])


def registration_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly cohort with an approved transaction, by months since registration."""
    feeds = open_feeds(spark, data_dir)
    user_cohorts = feeds.current(USERS, "registration_date").select(
        "user_id", trunc("registration_date", "month").alias("cohort_month")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_size")
    )
    active_months = (
        feeds.current(TRANSACTIONS, "user_id", "transaction_date", "status")
        .filter(has_status(APPROVED))
        .select("user_id", month_index(col("transaction_date")).alias("month"))
        .distinct()
    )
    return (
        active_months.join(user_cohorts, "user_id")
        .groupBy(
            "cohort_month",
            (col("month") - month_index(col("cohort_month"))).alias("months_since"),
        )
        .agg(F.count("*").alias("active_users"))
        .filter("months_since >= 0")
        .join(cohort_sizes, "cohort_month")
        .select("cohort_month", "months_since", "cohort_size", "active_users")
        .withColumn("retention_rate", col("active_users") / col("cohort_size"))
    )


def user_daily_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's daily transaction count with a trailing four-week baseline and flag bursts."""
    transactions = open_feeds(spark, data_dir).current(
        TRANSACTIONS, "user_id", "transaction_date", "status"
    )
    window = (
        Window.partitionBy("user_id")
        .orderBy(unix_date("transaction_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    count = col("day_count")
    prior_count = col("prior_count")
    return (
        transactions.groupBy("user_id", "transaction_date")
        .agg(
            F.count("*").alias("day_count"),
            count_if(has_status(DECLINED)).alias("declined_count"),
        )
        .withColumn("prior_count", coalesce(F.sum(count).over(window), lit(0)))
        .withColumn(
            "is_burst",
            (count >= BURST_MIN_TRANSACTIONS)
            & (count * BASELINE_DAYS > prior_count * BURST_FACTOR),
        )
    )
