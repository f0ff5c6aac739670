"""Predict the probability that a transaction is declined.

A logistic regression is fitted on the low-cardinality features. Amount bands and merchants are high-cardinality
and mostly rare, so each then adds a log-odds correction that shrinks towards zero when it has little history.
Both stages train on aggregates, so the cost per iteration does not grow with the number of transactions.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
)

from caudal import vocabulary as words
from caudal.feeds import Feeds, open_feeds
from caudal.functions.measures import has_status, indicator, log_odds, sigmoid
from caudal.models.regression import fit_linear_scores
from caudal.operators.enrichment import build_user_lookup, with_merchant_codes
from caudal.operators.joins import Lookup
from caudal.sources.declarations import TRANSACTIONS, USERS
from caudal.storage.workspace import checkpoint, materialize

TRAINING_CUTOFF_DATE = date(2025, 1, 1)

# All features are known before the transaction's outcome. The catalogs allow about a thousand combinations.
CATEGORICAL_FEATURES = {
    "risk_level": words.RISK_LEVELS,
    "merchant_category": words.MERCHANT_CATEGORIES,
    "user_segment": words.USER_SEGMENTS,
    "channel": words.CHANNELS,
    "transaction_type": (words.WITHDRAWAL,),
}
CORRECTION_COLUMNS = ("amount_band", "merchant_id")

RIDGE_PENALTY = 0.002

# Pseudo-count for smoothing an amount band's or merchant's decline rate towards the current prediction.
PRIOR_TRANSACTIONS = 100
MIN_PROBABILITY = 1e-6


def decline_probability_model(
    spark: SparkSession, data_dir: str, cutoff_date: date = TRAINING_CUTOFF_DATE
) -> DataFrame:
    """Train on settled payments and withdrawals before ``cutoff_date`` and score those on or after it."""
    examples = materialize(build_labelled_examples(open_feeds(spark, data_dir)))
    is_training = col("transaction_date") < cutoff_date
    scored = score_declines(examples.filter(is_training), examples.filter(~is_training))
    return scored.select("transaction_id", "is_declined", "decline_probability")


def build_labelled_examples(feeds: Feeds) -> DataFrame:
    """Return features and labels for approved and declined transactions, excluding reversals."""
    transactions = feeds.current(
        TRANSACTIONS,
        *(
            "user_id",
            "merchant_id",
            "channel",
            "transaction_type",
            "amount",
            "currency",
        ),
        *("transaction_date", "status", "is_reverse"),
    )
    settled = transactions.filter(~col("is_reverse") & ~has_status(words.PENDING))
    user_lookup = build_user_lookup(
        feeds.current(USERS, "segment").filter(
            col("segment").isin(*words.USER_SEGMENTS)
        )
    )
    return (
        user_lookup.attach_to(with_merchant_codes(settled, feeds.merchant_codes()))
        .withColumn("amount_band", concat_ws(" 2^", "currency", floor(log2("amount"))))
        .withColumn("is_declined", has_status(words.DECLINED))
        .select(
            "transaction_id",
            "transaction_date",
            *CATEGORICAL_FEATURES,
            *CORRECTION_COLUMNS,
            "is_declined",
        )
    )


def score_declines(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Add ``decline_probability`` to ``test_df``, falling back to 0.5 unless ``train_df`` has both classes."""
    label_counts = checkpoint(
        train_df.groupBy(
            *CATEGORICAL_FEATURES, col("is_declined").cast("double").alias("label")
        ).count()
    )
    if label_counts.select("label").distinct().count() < 2:
        return test_df.withColumn("decline_probability", lit(0.5))

    one_hot_features = [
        indicator(col(column) == value)
        for column, categories in CATEGORICAL_FEATURES.items()
        for value in categories
    ]
    [base_log_odds] = fit_linear_scores(
        LogisticRegression(weightCol="count", regParam=RIDGE_PENALTY, tol=1e-3),
        label_counts,
        one_hot_features,
    )
    train_df = train_df.withColumn("log_odds", base_log_odds)
    scored = test_df.withColumn("log_odds", base_log_odds)
    for group_col in CORRECTION_COLUMNS:
        corrections = Lookup(_compute_corrections(train_df, group_col), [group_col])
        train_df = _apply_corrections(train_df, corrections)
        scored = _apply_corrections(scored, corrections)

    probability = sigmoid(col("log_odds"))
    clipped_probability = greatest(
        lit(MIN_PROBABILITY), least(lit(1 - MIN_PROBABILITY), probability)
    )
    return scored.select(
        *test_df.columns, clipped_probability.alias("decline_probability")
    )


def _compute_corrections(train_df: DataFrame, group_col: str) -> DataFrame:
    """Compute the log-odds difference between the smoothed observed and predicted decline rates per group."""
    expected = avg(sigmoid(col("log_odds")))
    observed = (count_if("is_declined") + PRIOR_TRANSACTIONS * expected) / (
        count("*") + PRIOR_TRANSACTIONS
    )
    return train_df.groupBy(group_col).agg(
        (log_odds(observed) - log_odds(expected)).alias("correction")
    )


def _apply_corrections(df: DataFrame, corrections: Lookup) -> DataFrame:
    corrected = expr("log_odds + ifnull(correction, 0)")
    return (
        corrections.attach_to(df).withColumn("log_odds", corrected).drop("correction")
    )
