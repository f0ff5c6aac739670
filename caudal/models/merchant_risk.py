"""Predict risk levels for unrated merchants with a model trained on rated merchants' transaction outcomes."""

from collections.abc import Mapping
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    count_if,
    element_at,
    exp,
    expr,
    lit,
    substring,
    when,
)

from caudal.feeds import open_feeds
from caudal.functions.measures import has_status, log_odds
from caudal.models.regression import fit_linear_scores
from caudal.sources.declarations import MERCHANTS, TRANSACTIONS
from caudal.storage.workspace import checkpoint
from caudal.vocabulary import DECLINED, MEDIUM_RISK, RISK_LEVELS

# Rated merchants whose ID ends in one of these digits are held out to evaluate the predictions.
HELD_OUT_DIGITS = ("0", "1", "2")

# Pseudo-count for smoothing a merchant's decline and reversal rates towards the global rates.
PRIOR_TRANSACTIONS = 20

# Each attribute value has a coefficient per risk level, regularised by a pseudo-count of merchants with no effect.
ATTRIBUTES = ("category", "country")
PENALTIES = (1, 10, 100, 1000)


def merchant_risk_level_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data split and the actual and predicted risk levels of each merchant with transactions."""
    feeds = open_feeds(spark, data_dir)
    transaction_stats = (
        feeds.current(TRANSACTIONS, "merchant_id", "status", "is_reverse")
        .groupBy("merchant_id")
        .agg(
            count("*").alias("transactions"),
            count_if(has_status(DECLINED)).alias("declines"),
            count_if("is_reverse").alias("reversals"),
        )
    )
    data_split = (
        when(col("risk_level").isNull(), "unrated")
        .when(substring("merchant_id", -1, 1).isin(*HELD_OUT_DIGITS), "test")
        .otherwise("train")
    )
    ratings = feeds.current(MERCHANTS, "risk_level", *ATTRIBUTES).withColumn(
        "data_role", data_split
    )
    merchants = checkpoint(ratings.join(transaction_stats, "merchant_id"))
    return predict_risk_levels(merchants).select(
        "merchant_id", "data_role", "risk_level", "predicted_level"
    )


def predict_risk_levels(merchants: DataFrame) -> DataFrame:
    """Add ``predicted_level``, training on the merchants whose ``data_role`` is ``train``.

    The base model is a multinomial regression on the log-odds of the decline and reversal rates. These are smoothed
    towards the global rates, so one decline in three transactions does not make a merchant high risk. Category and
    country then each add a coefficient per value, with penalties chosen by leave-one-out cross-validation.
    """
    train_df = merchants.filter("data_role = 'train'")
    global_stats = train_df.selectExpr(
        "collect_set(risk_level) AS levels",
        *[
            f"(sum({count_col}) + 1) / (sum(transactions) + 2) AS {count_col}"
            for count_col in ("declines", "reversals")
        ],
    ).first()
    if len(global_stats.levels) < 2:
        return merchants.withColumn(
            "predicted_level", lit(next(iter(global_stats.levels), MEDIUM_RISK))
        )

    def smoothed_rate(count_col: str) -> Column:
        return (col(count_col) + PRIOR_TRANSACTIONS * global_stats[count_col]) / (
            col("transactions") + PRIOR_TRANSACTIONS
        )

    levels = lit([level for level in RISK_LEVELS if level in global_stats.levels])
    label = when(
        col("data_role") == "train", array_position(levels, col("risk_level")) - 1
    )
    estimator = LogisticRegression(family="multinomial", regParam=0.01, tol=1e-4)
    features = [
        log_odds(smoothed_rate("declines")),
        log_odds(smoothed_rate("reversals")),
    ]
    odds = [
        exp(score)
        for score in fit_linear_scores(
            estimator, train_df.withColumn("label", label), features
        )
    ]
    probabilities = {
        f"chance_{level}": level_odds / sum(odds)
        for level, level_odds in enumerate(odds)
    }
    merchants_with_counts = checkpoint(
        _with_level_counts(
            merchants.withColumns({"label": label, **probabilities}), len(odds)
        )
    )

    penalty_grid = [
        dict(zip(ATTRIBUTES, penalties))
        for penalties in product(PENALTIES[::-1], repeat=len(ATTRIBUTES))
    ]
    losses = merchants_with_counts.selectExpr(
        *[_log_loss_sql(_odds_sql(candidate, len(odds))) for candidate in penalty_grid]
    ).first()
    scores = expr(_odds_sql(penalty_grid[losses.index(min(losses))], len(odds)))
    best_position = array_position(scores, array_max(scores)).cast("int")
    return merchants_with_counts.select(
        *merchants.columns, element_at(levels, best_position).alias("predicted_level")
    )


def _with_level_counts(merchants: DataFrame, num_levels: int) -> DataFrame:
    """Add leave-one-out observed and expected counts of training merchants per level, by category and by country.

    The ID format allows at most 100,000 merchants, which bounds each window partition.
    """
    count_exprs = {}
    for attribute, level in product(ATTRIBUTES, range(num_levels)):
        observed = (col("label") == level).cast("double")
        expected = col(f"chance_{level}")
        for name, value in {"seen": observed, "expected": expected}.items():
            row_value = when(col("label").isNotNull(), value).otherwise(0.0)
            count_exprs[f"{attribute}_{name}_{level}"] = (
                F.sum(row_value).over(Window.partitionBy(attribute)) - row_value
            )
    return merchants.withColumns(count_exprs)


def _odds_sql(penalties: Mapping[str, int], num_levels: int) -> str:
    """Build a SQL array of each level's base probability times the smoothed observed/expected ratio per attribute."""
    ratio_template = "({0}_seen_{2} + {1}) / ({0}_expected_{2} + {1})"
    odds = (
        " * ".join(
            [
                f"chance_{level}",
                *(
                    ratio_template.format(*penalty, level)
                    for penalty in penalties.items()
                ),
            ]
        )
        for level in range(num_levels)
    )
    return f"array({', '.join(odds)})"


def _log_loss_sql(odds: str) -> str:
    return (
        f"avg(ln(aggregate({odds}, 0D, (total, one) -> total + one) / {odds}[label]))"
    )
