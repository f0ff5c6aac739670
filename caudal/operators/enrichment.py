"""Enrich transactions with merchant, user, calendar, channel and risk columns."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    dayofmonth,
    lit,
    month,
    quarter,
    struct,
    weekofyear,
    year,
)

from caudal import vocabulary as words
from caudal.functions.cleaning import matches
from caudal.functions.dates import date_key
from caudal.functions.measures import decode, has_status, indicator, risk_score
from caudal.operators.changes import AUDIT_COLUMNS
from caudal.operators.joins import Lookup
from caudal.session import run_concurrently

# Map merchant and user columns to their names in an enriched transaction.
MERCHANT_ATTRIBUTES = {
    "merchant_name": "merchant_name",
    "category": "merchant_category",
    "country": "merchant_country",
    "affiliation_date": "affiliation_date",
    "status": "merchant_status",
    "risk_level": "risk_level",
}
USER_ATTRIBUTES = {
    "full_name": "full_name",
    "document_id": "document_id",
    "email": "email",
    "phone": "phone",
    "country": "user_country",
    "segment": "user_segment",
    "registration_date": "registration_date",
}

# The enriched transaction columns that downstream consumers rely on, in order.
COUNTER_COLUMNS = (
    "transaction_count",
    "approved_transaction_count",
    "rejected_transaction_count",
    "pending_transaction_count",
    "reverse_transaction_count",
)
ENRICHED_COLUMNS = (
    "transaction_id",
    "transaction_date",
    "date_key",
    "year",
    "quarter",
    "month",
    "week_of_year",
    "day_of_month",
    "user_id",
    "merchant_id",
    "channel_id",
    "channel",
    "channel_name",
    "amount",
    "currency",
    *COUNTER_COLUMNS,
    "risk_score",
    "transaction_type",
    "status",
    "reference_id",
    "is_reverse",
    *MERCHANT_ATTRIBUTES.values(),
    *USER_ATTRIBUTES.values(),
    *AUDIT_COLUMNS,
)


class Enricher:
    """Enriches transactions using current merchant and user lookups, built once and reused across batches."""

    def __init__(self, merchants: DataFrame, users: DataFrame):
        self._merchants, self._users = run_concurrently(
            merchants.sparkSession,
            lambda: build_merchant_lookup(merchants),
            lambda: build_user_lookup(users),
        )

    def with_attributes(self, transactions: DataFrame) -> DataFrame:
        """Left join merchant and user attributes to the transactions, with nulls for unmatched keys."""
        return self._users.attach_to(self._merchants.attach_to(transactions))

    def enrich(self, transactions: DataFrame, *extra_columns: str) -> DataFrame:
        """Enrich current transactions and select the enriched table's columns, followed by ``extra_columns``."""
        enriched_df = with_measures(
            with_channel(with_calendar(self.with_attributes(transactions)))
        )
        return enriched_df.selectExpr(
            *ENRICHED_COLUMNS, "processed_at", "record_hash", *extra_columns
        )

    def compared(self, enriched_df: DataFrame) -> DataFrame:
        """Flag stale attributes with ``merchant_changed`` and ``user_changed``, without updating their values."""
        stored_df = enriched_df.select(
            "merchant_id", "user_id", struct(*enriched_df.columns).alias("stored")
        )
        change_flags = [
            (
                struct(*attributes.values())
                != struct(*[f"stored.{name}" for name in attributes.values()])
            ).alias(flag)
            for flag, attributes in (
                ("merchant_changed", MERCHANT_ATTRIBUTES),
                ("user_changed", USER_ATTRIBUTES),
            )
        ]
        return self.with_attributes(stored_df).select("stored.*", *change_flags)

    def repairs(self, enriched_df: DataFrame) -> DataFrame:
        """Re-enrich and return only the stored rows with stale merchant or user attributes.

        ``merchant_changed``, ``user_changed`` and ``old_risk_score`` are appended to the stored columns.
        """
        merchant_columns = MERCHANT_ATTRIBUTES.values()
        user_columns = USER_ATTRIBUTES.values()
        previous_df = enriched_df.withColumns(
            {
                "old_merchant": struct(*merchant_columns),
                "old_user": struct(*user_columns),
                "old_risk_score": col("risk_score"),
            }
        ).drop(*merchant_columns, *user_columns)
        flagged_df = self.enrich(
            previous_df, "old_merchant", "old_user", "old_risk_score"
        ).select(
            *enriched_df.columns,
            (col("old_merchant") != struct(*merchant_columns)).alias(
                "merchant_changed"
            ),
            (col("old_user") != struct(*user_columns)).alias("user_changed"),
            "old_risk_score",
        )
        return flagged_df.filter("merchant_changed OR user_changed")


def select_merchant_attributes(merchants: DataFrame) -> DataFrame:
    """Select the available merchant attributes, aliased to their enriched column names."""
    return _select_attributes(merchants, "merchant_id", MERCHANT_ATTRIBUTES)


def select_user_attributes(users: DataFrame) -> DataFrame:
    """Select and alias the available user attributes, excluding users whose ID cannot match a valid transaction."""
    return _select_attributes(
        users.filter(matches(col("user_id"), words.USER_ID_PATTERN)),
        "user_id",
        USER_ATTRIBUTES,
    )


def build_merchant_lookup(merchants: DataFrame) -> Lookup:
    """Build a lookup of merchant attributes keyed by ``merchant_id``."""
    return Lookup(select_merchant_attributes(merchants), ["merchant_id"])


def build_user_lookup(users: DataFrame) -> Lookup:
    """Build a lookup of user attributes keyed by ``user_id``."""
    return Lookup(select_user_attributes(users), ["user_id"])


def with_merchant_codes(df: DataFrame, merchants: DataFrame) -> DataFrame:
    """Add ``merchant_category`` and ``risk_level`` from the current merchants.

    The broadcast needs no size check: validation allows at most 100,000 IDs and only catalog values,
    a few megabytes in total.
    """
    codes_df = merchants.selectExpr(
        "merchant_id", "category AS merchant_category", "risk_level"
    )
    return df.join(broadcast(codes_df), "merchant_id", "left")


def with_calendar(transactions: DataFrame) -> DataFrame:
    """Add the date key and the calendar parts of the transaction date. Weeks are ISO weeks."""
    date_parts = {
        "date_key": date_key,
        "year": year,
        "quarter": quarter,
        "month": month,
        "week_of_year": weekofyear,
        "day_of_month": dayofmonth,
    }
    transaction_date = col("transaction_date")
    return transactions.withColumns(
        {name: extract_fn(transaction_date) for name, extract_fn in date_parts.items()}
    )


def with_channel(transactions: DataFrame) -> DataFrame:
    """Add the channel's ID, display name and group."""
    return transactions.withColumns(_channel_columns())


def with_measures(transactions: DataFrame) -> DataFrame:
    """Add the additive counters and the risk score. Requires a ``risk_level`` column."""
    return transactions.withColumns(_measure_columns())


def _select_attributes(
    df: DataFrame, key: str, aliases: Mapping[str, str]
) -> DataFrame:
    return df.selectExpr(
        key,
        *[
            f"{name} AS {alias}"
            for name, alias in aliases.items()
            if name in df.columns
        ],
    )


@cache
def _channel_columns() -> dict[str, Column]:
    return {
        name: decode(
            col("channel"),
            {code: row[i] for code, row in words.CHANNELS.items()},
            words.UNKNOWN_CHANNEL[i],
        )
        for i, name in enumerate(["channel_id", "channel_name", "channel_group"])
    }


@cache
def _measure_columns() -> dict[str, Column]:
    conditions = [
        lit(True),
        *map(has_status, words.TRANSACTION_STATUSES),
        col("is_reverse"),
    ]
    counters = {
        name: indicator(condition)
        for name, condition in zip(COUNTER_COLUMNS, conditions, strict=True)
    }
    return {**counters, "risk_score": risk_score(col("risk_level"))}
