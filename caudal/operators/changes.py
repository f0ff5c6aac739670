"""Convert raw records to change events with audit columns, a content hash and typed values."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from caudal.functions.dates import utc_date_sql
from caudal.sources.declarations import Source

AUDIT_COLUMNS = ("source_file", "ingested_at", "load_date")

# Source systems never send deletes, so every record is an upsert.
UPSERT = "UPSERT"


def add_audit_columns(df: DataFrame, source: Source) -> DataFrame:
    """Add each record's raw content as JSON (omitting null fields) and its load date."""
    json_expr = (
        f"to_json(struct({', '.join(source.columns)}), map('ignoreNullFields', 'true'))"
    )
    return df.selectExpr(
        "*", f"{json_expr} AS raw_record", f"{utc_date_sql('ingested_at')} AS load_date"
    )


def to_change_events(audited_df: DataFrame) -> DataFrame:
    """Convert records to upsert events. The hash covers only the content, not the source file or ingestion time."""
    return audited_df.selectExpr(
        "*",
        f"'{UPSERT}' AS cdc_operation",
        "ingested_at AS sequence_ts",
        "sha2(raw_record, 256) AS record_hash",
    )


def clean_records(df: DataFrame, source: Source) -> DataFrame:
    """Clean and cast the business columns, then add the derived columns."""
    derived_exprs = [f"{expr} AS {name}" for name, expr in source.derived.items()]
    return df.withColumns(_cleaned_fields(source)).selectExpr("*", *derived_exprs)


@cache
def _cleaned_fields(source: Source) -> dict[str, Column]:
    """Build the cleaning expressions, cached per source to avoid rebuilding hundreds of them per micro-batch."""
    return {name: clean_fn(col(name)) for name, clean_fn in source.fields.items()}
