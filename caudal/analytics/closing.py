"""Restatements of closed months caused by late-arriving records and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, last_day, struct, trunc

from caudal.feeds import open_feeds
from caudal.functions.measures import indicator, is_approved_payment, total_amount
from caudal.operators.ordered import with_previous_value
from caudal.operators.versions import SEQUENCE_COLUMNS
from caudal.sources.declarations import TRANSACTIONS

# The month-end close includes records loaded up to this many days after the last day of the month.
CLOSING_DAYS = 2


def monthly_restatements(
    spark: SparkSession, data_dir: str, closing_days: int = CLOSING_DAYS
) -> DataFrame:
    """Compare approved payment totals at month-end close with current totals, per business month and currency.

    The current table keeps no history, so totals are rebuilt from the change records, for all months in one pass.
    """
    ledger = build_payment_ledger(open_feeds(spark, data_dir).valid(TRANSACTIONS))
    loaded_by_close = col("load_date") <= date_add(
        last_day("business_month"), closing_days
    )
    return (
        ledger.groupBy("business_month", "currency")
        .agg(
            F.sum(col("sign") * indicator(loaded_by_close)).alias("closed_count"),
            total_amount(loaded_by_close).alias("closed_amount"),
            F.sum("sign").alias("payment_count"),
            total_amount().alias("paid_amount"),
            total_amount(~loaded_by_close).alias("restated_amount"),
        )
        .filter("closed_count > 0 OR payment_count > 0")
    )


def build_payment_ledger(valid_transactions: DataFrame) -> DataFrame:
    """Build signed ledger entries whose sum up to any ``load_date`` gives the approved payments as of that date.

    Each transaction version posts its own payment and offsets the payment of the previous version.
    """
    month = trunc("transaction_date", "month").alias("business_month")
    entry = struct(
        month, "currency", "amount", is_approved_payment().alias("is_payment")
    )
    versions = valid_transactions.select(
        "transaction_id", *SEQUENCE_COLUMNS, "load_date", entry.alias("booked")
    )
    return (
        with_previous_value(
            versions, ["transaction_id"], SEQUENCE_COLUMNS, "booked", "replaced"
        )
        .selectExpr("load_date", "stack(2, 1, booked, -1, replaced) AS (sign, entry)")
        .filter("entry.is_payment")
        .selectExpr(
            "load_date",
            "entry.business_month",
            "entry.currency",
            "sign",
            "entry.amount * sign AS amount",
        )
    )
