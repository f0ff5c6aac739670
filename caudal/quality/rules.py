"""Daily failure counts for blocking validation rules, and soft checks on user fields that have no blocking rule."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, size, when

from caudal.feeds import open_feeds
from caudal.functions.cleaning import matches
from caudal.operators.frames import union_with_labels
from caudal.operators.validation import split_rejection_reason
from caudal.sources.declarations import SOURCES, USERS
from caudal.vocabulary import COUNTRY_ALIASES, USER_SEGMENTS

PLAUSIBLE_EMAIL = "[^@]+@[^@]+"
PLAUSIBLE_PHONE = r"\+[0-9]{8,15}"


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that fail each rule, and those that fail only that rule, per source and load date.

    ``sole_failures`` is the number of records that would pass if the rule were relaxed. Records are pre-aggregated
    by combination of failed rules, so only a few rows need to be exploded into individual rules.
    """
    feeds = open_feeds(spark, data_dir)
    outcome_dfs = {
        source.name: feeds.validated(source).select("load_date", "rejection_reason")
        for source in SOURCES
    }
    group_keys = ["source_name", "load_date"]
    failed_rules = split_rejection_reason(col("rejection_reason"))
    return (
        union_with_labels(outcome_dfs, "source_name")
        .groupBy(*group_keys, "rejection_reason")
        .count()
        .withColumn(
            "checked_records", F.sum("count").over(Window.partitionBy(*group_keys))
        )
        .withColumn("rule_message", explode(failed_rules))
        .groupBy(*group_keys, "rule_message")
        .agg(
            F.sum("count").alias("failed_records"),
            F.sum(when(size(failed_rules) == 1, col("count")).otherwise(0)).alias(
                "sole_failures"
            ),
            F.max("checked_records").alias("checked_records"),
        )
        .withColumn("failure_rate", col("failed_records") / col("checked_records"))
    )


def user_soft_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current users with a missing or implausible country, segment, email or phone, or a missing document ID."""
    validity_checks = {
        "bad_country": col("country").isin(*COUNTRY_ALIASES),
        "bad_segment": col("segment").isin(*USER_SEGMENTS),
        "bad_email": matches(col("email"), PLAUSIBLE_EMAIL),
        "bad_phone": matches(col("phone"), PLAUSIBLE_PHONE),
        "bad_document": col("document_id").isNotNull(),
    }
    users_df = open_feeds(spark, data_dir).current(
        USERS, "country", "segment", "email", "phone", "document_id"
    )
    flags_df = users_df.select(
        "user_id",
        *[
            (~check.eqNullSafe(True)).alias(flag)
            for flag, check in validity_checks.items()
        ]
    )
    return flags_df.filter(greatest(*validity_checks))
