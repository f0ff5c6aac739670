"""Incrementally maintain daily merchant totals, including corrections that move transactions between groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from caudal.functions.measures import (
    has_status,
    indicator,
    is_approved_payment,
    total_amount,
)
from caudal.lakehouse import Lakehouse, RootPath
from caudal.operators.validation import valid_changes, validate_records
from caudal.operators.versions import (
    SEQUENCE_COLUMNS,
    UNCHANGED,
    get_latest_records,
    merge_action,
    newer_version_wins,
)
from caudal.sources.declarations import TRANSACTIONS
from caudal.storage.tables import KeyedTable
from caudal.streaming.flows import Batch, Flow, raw_stream, run_flows
from caudal.vocabulary import APPROVED, MONEY_TOTAL, PENDING

TOTALS_KEY = ("merchant_id", "transaction_date", "currency")
COUNTED_COLUMNS = (*TOTALS_KEY, "transaction_type", "is_reverse", "status", "amount")
TOTALS_STATE_TABLE = "state.merchant_daily_totals"


def update_daily_totals(lakehouse: Lakehouse, stream_df: DataFrame) -> None:
    """Apply a stream of transaction records to the totals.

    A narrow state table tracks which version of each transaction is included in the totals.
    Deltas are computed against the state as it was before the micro-batch, so a retry produces
    the same deltas even if the batch has already been committed to the state table.
    """
    state_table = lakehouse.keyed_table(
        TOTALS_STATE_TABLE, [TRANSACTIONS.key], newer_version_wins
    )
    totals_table = _totals_table(lakehouse)

    def write_batch(rows: DataFrame, batch: Batch) -> None:
        valid_df = valid_changes(validate_records(rows, TRANSACTIONS), TRANSACTIONS)
        state_table.upsert(
            get_latest_records(
                valid_df.select(*state_table.key, *COUNTED_COLUMNS, *SEQUENCE_COLUMNS),
                state_table.key,
            ),
            batch.label,
        )
        totals_table.upsert(
            compute_total_deltas(state_table.with_old_rows(batch.label)), batch.label
        )

    # Compact each table just before it is read: micro-batches read the state, downstream consumers read the totals.
    state_table.compact()
    run_flows(lakehouse, Flow("merchant_daily_totals", stream_df, write_batch))
    totals_table.compact()


def compute_total_deltas(upserted_df: DataFrame) -> DataFrame:
    """Compute deltas to the totals by adding each new version and retracting the ``old`` version it replaces."""
    addition = struct(*COUNTED_COLUMNS, lit(1).alias("sign"))
    retraction = struct(
        *[f"old.{column}" for column in COUNTED_COLUMNS], lit(-1).alias("sign")
    )
    entries = when(col("old").isNull(), array(addition)).otherwise(
        array(addition, retraction)
    )
    signed_df = upserted_df.filter(merge_action() != UNCHANGED).select(inline(entries))
    return (
        signed_df.withColumn("amount", col("amount") * col("sign"))
        .groupBy(*TOTALS_KEY)
        .agg(
            F.sum("sign").alias("transaction_count"),
            F.sum(col("sign") * indicator(has_status(PENDING))).alias("pending_count"),
            total_amount(is_approved_payment()).alias("paid_amount"),
            total_amount(col("is_reverse") & has_status(APPROVED)).alias(
                "reversed_amount"
            ),
        )
    )


def read_daily_totals(lakehouse: Lakehouse) -> DataFrame:
    """Return the stored totals with ``net_amount``, excluding groups left empty by corrections."""
    net_amount = (col("paid_amount") - col("reversed_amount")).cast(MONEY_TOTAL)
    return (
        _totals_table(lakehouse)
        .read()
        .filter("transaction_count > 0")
        .withColumn("net_amount", net_amount)
    )


def stream_merchant_daily_totals(
    spark: SparkSession, data_dir: str, root: RootPath = None
) -> DataFrame:
    """Stream all raw transactions and return counts and amounts per merchant, business date and currency."""
    lakehouse = Lakehouse.for_job(spark, root)
    update_daily_totals(lakehouse, raw_stream(lakehouse, data_dir, TRANSACTIONS))
    return read_daily_totals(lakehouse)


def _totals_table(lakehouse: Lakehouse) -> KeyedTable:
    return lakehouse.keyed_table("gold.merchant_daily_totals", TOTALS_KEY, _sum_totals)


def _sum_totals(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in rows.drop(*key).schema
    ]
    return rows.groupBy(*key).agg(*sum_exprs)
