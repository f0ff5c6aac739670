"""Reconciliation of reversals against their original transactions, and duplicate charge detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, map_from_arrays, struct, when

from caudal.feeds import open_feeds
from caudal.functions.measures import has_status, is_approved_payment, total_amount
from caudal.operators.graphs import resolve_roots
from caudal.operators.joins import salted_join
from caudal.sources.declarations import TRANSACTIONS
from caudal.storage.workspace import materialize
from caudal.vocabulary import APPROVED, CURRENCIES, MONEY_TOTAL

PAYMENT_KEY_COLUMNS = ("user_id", "merchant_id", "currency")


def reversal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each reversal with its original transaction and report the first failed check, or ``ok``.

    Reversed amounts are aggregated per original before any join, and the join back to the reversals is salted
    to handle skew, because a sender stuck retrying can emit any number of reversals for one transaction.
    """
    check_columns = [
        *PAYMENT_KEY_COLUMNS,
        "amount",
        "transaction_date",
        "status",
        "is_reverse",
    ]
    transactions = materialize(
        open_feeds(spark, data_dir).current(
            TRANSACTIONS, *check_columns, "reference_id"
        )
    )
    reversals = transactions.filter("is_reverse")

    totals = [
        total_amount(has_status(APPROVED) & (col("currency") == currency))
        for currency in CURRENCIES
    ]
    reversed_totals = reversals.groupBy("reference_id").agg(
        map_from_arrays(lit(list(CURRENCIES)), array(*totals)).alias("totals")
    )
    originals = (
        transactions.select(
            col("transaction_id").alias("reference_id"),
            struct(*check_columns).alias("original"),
        )
        .join(reversed_totals, "reference_id")
        .selectExpr(
            "reference_id", "original", "totals[original.currency] AS reversed_total"
        )
    )
    finding = (
        when(col("original").isNull(), "no_original")
        .when(col("original.is_reverse"), "original_is_reversal")
        .when(col("original.status") != APPROVED, "original_not_approved")
        .when(
            struct(*PAYMENT_KEY_COLUMNS)
            != struct(*[f"original.{key}" for key in PAYMENT_KEY_COLUMNS]),
            "mismatch",
        )
        .when(
            col("transaction_date") < col("original.transaction_date"),
            "before_original",
        )
        .when(col("reversed_total") > col("original.amount"), "over_reversed")
        .otherwise("ok")
    )
    return salted_join(reversals, originals, ["reference_id"]).select(
        "transaction_id",
        "reference_id",
        "amount",
        col("original.amount").alias("original_amount"),
        "reversed_total",
        finding.alias("finding"),
    )


def reversal_chain_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each reversal through any intermediate reversals to its root payment or withdrawal.

    The outcome is ``resolved`` if a root is reached, ``dangling`` for an unknown id, or ``cycle`` if the chain loops.
    """
    transactions = materialize(
        open_feeds(spark, data_dir).current(TRANSACTIONS, "reference_id")
    )
    reversals = transactions.filter("reference_id IS NOT NULL")
    originals = transactions.filter("reference_id IS NULL")
    edges = reversals.selectExpr("transaction_id AS node", "reference_id AS target")
    roots = originals.selectExpr(
        "transaction_id AS target", "transaction_id AS root_id"
    )
    return salted_join(resolve_roots(edges), roots, ["target"]).selectExpr(
        "node AS transaction_id",
        "CASE WHEN steps IS NULL THEN 'cycle' WHEN root_id IS NULL THEN 'dangling' ELSE 'resolved' END AS outcome",
        "root_id",
        "int(IF(root_id IS NULL, steps - 1, steps)) AS chain_length",
    )


def duplicate_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approved payments charged more than once under different ids, and count how many were reversed."""
    charge_keys = ["user_id", "merchant_id", "transaction_date", "currency", "amount"]
    transactions = materialize(
        open_feeds(spark, data_dir)
        .current(
            TRANSACTIONS, *charge_keys, "transaction_type", "status", "reference_id"
        )
        .filter(has_status(APPROVED))
    )
    reversals = transactions.filter("reference_id IS NOT NULL")
    reversed_ids = reversals.selectExpr(
        "reference_id AS transaction_id", "true AS undone"
    )
    return (
        transactions.filter(is_approved_payment())
        .join(reversed_ids.distinct(), "transaction_id", "left")
        .groupBy(*charge_keys)
        .agg(
            count("*").alias("charge_count"),
            F.min("transaction_id").alias("first_transaction_id"),
            (F.sum("amount") - col("amount")).cast(MONEY_TOTAL).alias("excess_amount"),
            count("undone").alias("reversed_count"),
        )
        .filter("charge_count > 1")
    )
