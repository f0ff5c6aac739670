"""Predicates, scores and aggregates over typed transaction columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    least,
    lit,
    log,
    try_divide,
    when,
)

from caudal import vocabulary as words


def decode(code: Column, mapping: Mapping[str, object], default: object) -> Column:
    """Map a code to its value, falling back to ``default`` for unknown or null codes."""
    return coalesce(
        *[when(code == key, value) for key, value in mapping.items()], lit(default)
    )


def has_status(status: str) -> Column:
    """Return whether the transaction has the given status."""
    return col("status") == status


def is_approved_payment() -> Column:
    """Return whether the transaction is an approved payment."""
    return (col("transaction_type") == words.PAYMENT) & has_status(words.APPROVED)


def indicator(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return condition.eqNullSafe(True).cast("int")


def risk_points(risk_level: Column) -> Column:
    """Return the points that a merchant's risk level contributes to the risk score."""
    return decode(risk_level, words.RISK_LEVEL_POINTS, words.UNRATED_POINTS)


def risk_score(risk_level: Column) -> Column:
    """Compute a transaction's capped risk score from the merchant risk level plus decline and reversal points."""
    is_declined = indicator(has_status(words.DECLINED))
    is_reversal = indicator(col("is_reverse"))
    points = (
        risk_points(risk_level)
        + is_declined * words.DECLINE_POINTS
        + is_reversal * words.REVERSAL_POINTS
    )
    return least(points, lit(words.MAX_RISK_SCORE))


def total_amount(condition: Column | None = None) -> Column:
    """Sum ``amount`` over a group, optionally filtered by ``condition``. Return 0 if no rows match."""
    amount = col("amount") if condition is None else when(condition, col("amount"))
    return coalesce(F.sum(amount), lit(0)).cast(words.MONEY_TOTAL)


def share(condition: Column) -> Column:
    """Return the fraction of rows in a group that match the condition."""
    return avg(indicator(condition))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either value is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def log_odds(probability: Column) -> Column:
    """Convert a probability to log-odds, returning null if it is 0 or 1."""
    return log(try_divide(probability, 1 - probability))


def sigmoid(logit: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-logit))
