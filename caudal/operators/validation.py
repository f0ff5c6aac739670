"""Validate change events against their source's rules and split them into valid and rejected records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, split

from caudal.operators.changes import (
    AUDIT_COLUMNS,
    to_change_events,
    add_audit_columns,
    clean_records,
)
from caudal.sources.declarations import Source

REASON_SEPARATOR = "; "
REJECTION_COLUMNS = ("rejection_reason", "raw_record")

_EVENT_COLUMNS = (
    "cdc_operation",
    "sequence_ts",
    "record_hash",
    *AUDIT_COLUMNS,
    "processed_at",
)


def validate_changes(changes_df: DataFrame, source: Source) -> DataFrame:
    """Clean change events and add ``is_valid``, ``rejection_reason`` and ``quality_errors``.

    Every failed rule is reported, in declaration order. ``is_valid`` and ``rejection_reason`` are computed
    independently, so a plan that needs only one of them contains the rules only once.
    """
    is_valid_expr = " AND ".join(
        f"({condition})" for condition in source.rules.values()
    )
    messages_sql = ", ".join(
        f"IF({condition}, NULL, {message!r})"
        for message, condition in source.rules.items()
    )
    return (
        clean_records(changes_df, source)
        .selectExpr("*", f"({is_valid_expr}) IS TRUE AS is_valid")
        .selectExpr(
            "*",
            f"nullif(concat_ws('{REASON_SEPARATOR}', {messages_sql}), '') AS rejection_reason",
        )
        .withColumn(
            "quality_errors",
            coalesce(split_rejection_reason(col("rejection_reason")), array()),
        )
    )


def validate_records(df: DataFrame, source: Source) -> DataFrame:
    """Add audit columns to raw records, convert them to change events and validate them in one pass."""
    return validate_changes(to_change_events(add_audit_columns(df, source)), source)


def split_rejection_reason(rejection_reason: Column) -> Column:
    """Split a rejection reason into its individual error messages."""
    return split(rejection_reason, REASON_SEPARATOR)


def valid_changes(validated_df: DataFrame, source: Source) -> DataFrame:
    """Return the changes that passed validation and can be upserted into the current table."""
    validation_exprs = [
        "true AS is_valid",
        "CAST(array() AS ARRAY<STRING>) AS quality_errors",
    ]
    return _filter_with_processed_at(validated_df, "is_valid").selectExpr(
        *source.typed_columns, *validation_exprs, *_EVENT_COLUMNS
    )


def invalid_changes(validated_df: DataFrame, source: Source) -> DataFrame:
    """Return the rejected changes, including their raw content so that they can be repaired."""
    rejected_df = _filter_with_processed_at(
        validated_df, "rejection_reason IS NOT NULL"
    )
    validation_exprs = ["false AS is_valid", "quality_errors"]
    return rejected_df.selectExpr(
        *source.typed_columns,
        *validation_exprs,
        *_EVENT_COLUMNS,
        "rejection_reason",
        "raw_record",
    )


def select_validated_changes(validated_df: DataFrame, source: Source) -> DataFrame:
    """Return all changes in the ``invalid_changes`` schema. ``REJECTION_COLUMNS`` are null for valid rows."""
    validation_exprs = ["rejection_reason IS NULL AS is_valid", "quality_errors"]
    rejection_exprs = [
        "rejection_reason",
        "IF(rejection_reason IS NULL, NULL, raw_record) AS raw_record",
    ]
    return _filter_with_processed_at(validated_df, "true").selectExpr(
        *source.typed_columns, *validation_exprs, *_EVENT_COLUMNS, *rejection_exprs
    )


def to_quarantine_rows(invalid_df: DataFrame, source: Source) -> DataFrame:
    """Convert rejected changes to the quarantine schema shared by all sources."""
    return invalid_df.selectExpr(
        f"'{source.name}' AS source_name",
        f"'silver.{source.name}' AS target_table",
        *(
            "rejection_reason",
            "raw_record",
            "source_file",
            "load_date",
            "quality_errors",
            "processed_at",
        ),
    )


def _filter_with_processed_at(validated_df: DataFrame, condition: str) -> DataFrame:
    """Filter rows by the condition and add a ``processed_at`` timestamp.

    Exploding a one-element or null array does both, at a third of the cost of a filter and a literal. Catalyst
    would push a filter below the cleaning projection and repeat the cleaning in every rule. It would also inline a
    timestamp literal in the generated code, forcing a recompile for every micro-batch.
    """
    return validated_df.selectExpr(
        "*",
        f"explode(IF({condition}, array(current_timestamp()), NULL)) AS processed_at",
    )
