"""Payment volume reports. There are no exchange rates, so all totals are per currency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    grouping_id,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from caudal.feeds import Feeds, open_feeds
from caudal.functions.measures import has_status, is_approved_payment, total_amount
from caudal.functions.sketches import merge_salt
from caudal.operators import enrichment
from caudal.sources.declarations import MERCHANTS, TRANSACTIONS, USERS
from caudal.vocabulary import APPROVED, MONEY, MONEY_TOTAL

TOP_MERCHANTS = 5

# A KLL sketch of this size has a rank error of about 0.04%.
QUANTILE_SKETCH_SIZE = 8192
QUANTILES = {"p50_amount": 0.5, "p90_amount": 0.9, "p99_amount": 0.99}


def approved_payments(feeds: Feeds, *columns: str) -> DataFrame:
    """Return the current approved payments with their id, merchant, currency, amount and the given columns."""
    selected_columns = ["merchant_id", "currency", "amount", *columns]
    transactions = feeds.current(
        TRANSACTIONS, *selected_columns, "transaction_type", "status"
    )
    return transactions.filter(is_approved_payment()).select(
        "transaction_id", *selected_columns
    )


def star_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly volume, approvals, reversals and risk by channel group, merchant category and user segment."""
    feeds = open_feeds(spark, data_dir)
    dimension_keys = ["user_id", "merchant_id", "channel", "transaction_date"]
    transactions = feeds.current(
        TRANSACTIONS, *dimension_keys, "amount", "currency", "status", "is_reverse"
    )
    return (
        enrichment.with_merchant_codes(transactions, feeds.merchant_codes())
        .transform(
            enrichment.build_user_lookup(feeds.current(USERS, "segment")).attach_to
        )
        .transform(enrichment.with_calendar)
        .transform(enrichment.with_channel)
        .transform(enrichment.with_measures)
        .withColumnsRenamed(
            {"merchant_category": "category", "user_segment": "risk_segment"}
        )
        .groupBy(
            "year", "month", "channel_group", "category", "risk_segment", "currency"
        )
        .agg(
            count("*").alias("transaction_count"),
            total_amount().alias("total_amount"),
            total_amount(has_status(APPROVED)).alias("approved_amount"),
            avg("approved_transaction_count").alias("approval_rate"),
            avg("reverse_transaction_count").alias("reverse_rate"),
            avg("risk_score").alias("mean_risk_score"),
        )
    )


def payment_volume_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up approved payments per currency, with subtotals by merchant country, category and channel.

    Payments are pre-aggregated per user at the finest grain before being expanded into the four grouping sets.
    """
    feeds = open_feeds(spark, data_dir)
    merchant_lookup = enrichment.build_merchant_lookup(
        feeds.current(MERCHANTS, "country", "category")
    )
    rollup_keys = ["currency", "merchant_country", "merchant_category", "channel"]
    per_user = (
        merchant_lookup.attach_to(approved_payments(feeds, "user_id", "channel"))
        .groupBy(*rollup_keys, "user_id")
        .agg(count("*").alias("payments"), F.sum("amount").alias("amount"))
    )
    subtotals = per_user.groupingSets(
        [rollup_keys[: depth + 1] for depth in range(len(rollup_keys))], *rollup_keys
    ).agg(
        (len(rollup_keys) - 1 - bit_count(grouping_id())).alias("detail_level"),
        F.sum("payments").alias("payment_count"),
        total_amount().alias("paid_amount"),
        count_distinct("user_id").alias("user_count"),
    )
    return subtotals.select(
        "detail_level", *rollup_keys, "payment_count", "paid_amount", "user_count"
    )


def top_merchants_by_category(
    spark: SparkSession, data_dir: str, top_n: int = TOP_MERCHANTS
) -> DataFrame:
    """Return the top merchants by approved payment volume per category and currency, including ties.

    Ranking runs on one row per merchant and currency, so the merchant id format bounds the window size.
    """
    feeds = open_feeds(spark, data_dir)
    volumes = (
        approved_payments(feeds)
        .groupBy("merchant_id", "currency")
        .agg(total_amount().alias("paid_amount"))
    )
    window = Window.partitionBy("category", "currency")
    paid_amount = col("paid_amount")
    ranked = volumes.join(
        feeds.current(MERCHANTS, "merchant_name", "category"), "merchant_id", "left"
    ).select(
        col("category").alias("merchant_category"),
        "currency",
        "merchant_id",
        "merchant_name",
        paid_amount,
        F.rank().over(window.orderBy(paid_amount.desc())).alias("volume_rank"),
        (
            paid_amount.cast("double") / F.sum(paid_amount).over(window).cast("double")
        ).alias("volume_share"),
    )
    return ranked.filter(col("volume_rank") <= top_n)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of approved payment amounts per currency and merchant category, for setting limits.

    The sketch stores integer cents, so each estimate is an observed amount, even where a double would lose precision.
    """
    feeds = open_feeds(spark, data_dir)
    group_keys = ["currency", "merchant_category"]
    cents = (col("amount") * 100).cast("long")
    sketches = (
        enrichment.with_merchant_codes(approved_payments(feeds), feeds.merchant_codes())
        .select("*", merge_salt())
        .groupBy(*group_keys, "lane")
        .agg(
            count("*").alias("payments"),
            kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("payments").alias("payment_count"),
            kll_merge_agg_bigint("sketch").alias("sketch"),
        )
    )
    estimates = {
        name: (
            kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast(MONEY_TOTAL) / 100
        ).cast(MONEY)
        for name, rank in QUANTILES.items()
    }
    return sketches.withColumns(estimates).drop("sketch")
