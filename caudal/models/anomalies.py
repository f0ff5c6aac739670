"""Rank transactions for fraud review by how anomalous they are for their user.

Each of the four score components is a surprisal: roughly the transaction's negative log-likelihood given
the user's *other* transactions, or 0 for a typical one. Per-user statistics are smoothed towards a global prior,
so a short history neither masks anomalies nor makes every transaction look anomalous.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lit,
    log,
    log1p,
    sqrt,
    when,
)

from caudal.feeds import open_feeds
from caudal.operators.enrichment import build_user_lookup, with_merchant_codes
from caudal.operators.frames import repartition_by_key
from caudal.operators.joins import Lookup
from caudal.operators.skew import find_hot_keys
from caudal.session import estimate_task_count
from caudal.sources.declarations import TRANSACTIONS, USERS
from caudal.storage.workspace import materialize

SCORE_COMPONENTS = ("amount", "channel", "merchant", "pace")
CATEGORICAL_FEATURES = {"channel": "channel", "merchant": "merchant_id"}

# Weight of the global prior, as a pseudo-count of the user's transactions or days.
PRIOR_WEIGHT = 5
# Expected transactions beyond the first per active day, for a user with no history.
PRIOR_EXTRA_PER_DAY = 0.2
# Variance floor for log amounts, equivalent to a standard deviation of about 10%.
MIN_LOG_VARIANCE = 0.01
DEGREES_OF_FREEDOM = 5
SCORE_DECIMALS = 3


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current transaction with its four component scores, total score, main reason and review rank.

    The merchant risk level and user segment are context for the analyst and do not affect the score.
    """
    feeds = open_feeds(spark, data_dir)
    transactions = feeds.current(
        TRANSACTIONS,
        "user_id",
        "merchant_id",
        "transaction_date",
        "channel",
        "amount",
        "currency",
    )
    scored = with_review_rank(materialize(score_anomalies(materialize(transactions))))
    user_lookup = build_user_lookup(feeds.current(USERS, "segment"))
    enriched = user_lookup.join(
        with_merchant_codes(scored, feeds.merchant_codes()), "left"
    )
    return enriched.select(*scored.columns, "risk_level", "user_segment")


def score_anomalies(transactions: DataFrame) -> DataFrame:
    """Add the component scores, ``anomaly_score`` and ``main_reason`` to materialized transactions.

    Most users are shuffled once and aggregated with window functions. To handle skew, hot keys (users with too many
    rows for one task) are aggregated first and then joined back.
    """
    row_count = transactions.count()
    df = _with_global_stats(transactions, row_count)
    hot_keys = find_hot_keys(
        transactions,
        ["user_id"],
        least_tasks=estimate_task_count(transactions.sparkSession, row_count),
    )
    scored = _with_component_scores(
        repartition_by_key(
            df.filter(~hot_keys.is_hot) if hot_keys else df, ["user_id"], row_count
        ),
        _aggregate_by_window,
    )
    if hot_keys:
        scored = scored.unionByName(
            _with_component_scores(df.filter(hot_keys.is_hot), _aggregate_by_join)
        )

    component_scores = [col(f"{component}_surprise") for component in SCORE_COMPONENTS]
    top_component = greatest(
        *[
            expr(f"struct({component}_surprise AS size, '{component}' AS aspect)")
            for component in SCORE_COMPONENTS
        ]
    )
    return scored.select(
        *transactions.columns,
        *component_scores,
        F.round(sum(component_scores), SCORE_DECIMALS).alias("anomaly_score"),
        when(top_component["size"] > 0, top_component["aspect"]).alias("main_reason"),
    )


def with_review_rank(scored: DataFrame) -> DataFrame:
    """Add ``review_rank``: 1 plus the number of transactions with a higher score.

    Scores are rounded sums of logarithms and stay below a few hundred, so ranks can be computed from a
    bounded histogram instead of sorting all rows in one task.
    """
    higher_scores_window = Window.orderBy(desc("anomaly_score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = coalesce(F.sum("count").over(higher_scores_window), lit(0)) + 1
    ranks = (
        scored.groupBy("anomaly_score")
        .count()
        .select("anomaly_score", rank.alias("review_rank"))
    )
    return scored.join(broadcast(ranks), "anomaly_score").select(
        *scored.columns, "review_rank"
    )


def _with_global_stats(transactions: DataFrame, row_count: int) -> DataFrame:
    """Add the log-amount moments per currency and the relative frequency of each channel and merchant.

    The aggregates are safe to broadcast: catalogs bound the currencies and channels, and the ID format allows
    at most 100,000 merchants.
    """
    log_amount = log("amount")
    total = max(row_count, 1)
    moments = transactions.groupBy("currency").agg(
        avg(log_amount).alias("mean"), avg(log_amount * log_amount).alias("mean_square")
    )
    df = transactions.join(broadcast(moments), "currency")
    for feature in CATEGORICAL_FEATURES.values():
        frequencies = transactions.groupBy(feature).agg(
            (F.count("*") / total).alias(f"{feature}_popularity")
        )
        df = df.join(broadcast(frequencies), feature)
    return df


def _with_component_scores(
    rows: DataFrame,
    with_aggregates: Callable[[DataFrame, list[str], Mapping], DataFrame],
) -> DataFrame:
    """Add the four component scores, using ``with_aggregates`` to attach per-key aggregates to each row."""
    log_amount, count = log("amount"), F.count("*")
    rows = with_aggregates(rows, ["user_id"], {"user_count": count})
    moments = {
        "weight": count,
        "total": F.sum(log_amount),
        "squares": F.sum(log_amount * log_amount),
    }
    rows = with_aggregates(rows, ["user_id", "currency"], moments)
    for column in (*CATEGORICAL_FEATURES.values(), "transaction_date"):
        rows = with_aggregates(rows, ["user_id", column], {f"{column}_count": count})
    mean_surprisals = {
        f"usual_{feature}": avg(_categorical_surprisal(feature))
        for feature in CATEGORICAL_FEATURES.values()
    }
    rows = with_aggregates(
        rows,
        ["user_id"],
        {**mean_surprisals, "days": F.sum(1 / col("transaction_date_count"))},
    )
    # Score each categorical value by how far its surprisal exceeds the user's mean surprisal.
    categorical_scores = {
        f"{component}_surprise": greatest(
            F.round(_categorical_surprisal(feature) - col(f"usual_{feature}"), 9),
            lit(0.0),
        )
        for component, feature in CATEGORICAL_FEATURES.items()
    }
    return rows.withColumns(
        {
            "amount_surprise": _amount_surprisal(),
            **categorical_scores,
            "pace_surprise": _velocity_surprisal(),
        }
    )


def _aggregate_by_window(
    rows: DataFrame, key: list[str], totals: Mapping[str, Column]
) -> DataFrame:
    return rows.withColumns(
        {
            name: agg_expr.over(Window.partitionBy(*key))
            for name, agg_expr in totals.items()
        }
    )


def _aggregate_by_join(
    rows: DataFrame, key: list[str], totals: Mapping[str, Column]
) -> DataFrame:
    return Lookup(
        rows.groupBy(*key).agg(
            *[agg_expr.alias(name) for name, agg_expr in totals.items()]
        ),
        key,
    ).join(rows)


def _amount_surprisal() -> Column:
    """Score the log amount against the user's other amounts in that currency, smoothed with the global prior."""
    log_amount = log("amount")
    effective_count = col("weight") - 1 + PRIOR_WEIGHT
    mean = (col("total") - log_amount + PRIOR_WEIGHT * col("mean")) / effective_count
    mean_square = (
        col("squares") - log_amount * log_amount + PRIOR_WEIGHT * col("mean_square")
    ) / effective_count
    return _student_t_surprisal(
        (log_amount - mean)
        / sqrt(greatest(mean_square - mean * mean, lit(MIN_LOG_VARIANCE)))
    )


def _categorical_surprisal(feature: str) -> Column:
    """Return the negative log-likelihood of a row's channel or merchant, given the user's other rows."""
    smoothed_count = (
        col(f"{feature}_count") - 1 + PRIOR_WEIGHT * col(f"{feature}_popularity")
    )
    return -log(smoothed_count / (col("user_count") - 1 + PRIOR_WEIGHT))


def _velocity_surprisal() -> Column:
    """Score how far the day's transaction count, excluding the first, exceeds that of the user's other active days."""
    extra_count = col("transaction_date_count") - 1
    active_days = F.round("days")
    other_extra_count = col("user_count") - active_days - extra_count
    other_days = active_days - 1
    expected = (other_extra_count + PRIOR_WEIGHT * PRIOR_EXTRA_PER_DAY) / (
        other_days + PRIOR_WEIGHT
    )
    return _student_t_surprisal(
        greatest(extra_count - expected, lit(0.0)) / sqrt(expected)
    )


def _student_t_surprisal(z_score: Column) -> Column:
    """Return the surprisal under Student's t, whose heavy tails keep one outlier from dominating the total score."""
    return (DEGREES_OF_FREEDOM + 1) / 2 * log1p(z_score * z_score / DEGREES_OF_FREEDOM)
