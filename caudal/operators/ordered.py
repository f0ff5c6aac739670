"""Previous-value lookups and as-of joins that avoid sorting a hot key in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from caudal.operators.frames import run_with_observation
from caudal.operators.skew import find_hot_keys
from caudal.session import get_shuffle_partitions
from caudal.storage.workspace import materialize


def with_previous_value(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    value_column: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the last non-null ``value_column`` among the preceding rows of the same key.

    Non-skewed keys use a single window. Rows with hot keys are range-partitioned into slices that are windowed
    in parallel; each slice's leading rows are filled from a summary with one row per key and slice.
    """
    materialized_df, row_count = run_with_observation(materialize, df)
    hot_keys = find_hot_keys(materialized_df, key, at_most=row_count)
    if hot_keys is None:
        return materialized_df.withColumn(
            name, _last_non_null_before(value_column, key, order_by)
        )
    non_skewed_df = materialized_df.filter(~hot_keys.is_hot).withColumn(
        name, _last_non_null_before(value_column, key, order_by)
    )

    # The row number lets range boundaries split tied rows. Materializing keeps the slices stable across retries.
    sliced_df = materialize(
        materialized_df.withColumn("row_number", col("_metadata.row_index"))
        .filter(hot_keys.is_hot)
        .repartitionByRange(
            max(hot_keys.pieces, get_shuffle_partitions(df.sparkSession)),
            *key,
            *order_by,
            "row_number"
        )
        .select(*materialized_df.columns, spark_partition_id().alias("slice"))
    )
    sort_key = when(col(value_column).isNotNull(), struct(*order_by))
    last_values_df = sliced_df.groupBy(*key, "slice").agg(
        max_by(value_column, sort_key).alias("ending")
    )
    carryover_df = last_values_df.select(
        *key,
        "slice",
        _last_non_null_before("ending", key, ["slice"]).alias("inherited")
    )
    skewed_df = sliced_df.join(carryover_df, [*key, "slice"]).withColumn(
        name,
        coalesce(
            _last_non_null_before(value_column, [*key, "slice"], order_by), "inherited"
        ),
    )
    return non_skewed_df.unionByName(skewed_df.drop("slice", "inherited"))


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    key: Sequence[str],
    at: str,
    since: str,
    name: str,
) -> DataFrame:
    """Add struct ``name`` with the same key's latest history row whose ``since`` is at or before ``at``.

    ``history_df`` must have at most one row per key and ``since``, and keys and times must be non-null. Both sides
    are unioned into one timeline, so the cost grows with the sum of their sizes rather than the product.
    """
    versions_df = history_df.select(
        *key, col(since).alias(at), lit(0).alias("side"), struct("*").alias("entry")
    )
    timeline_df = df.withColumn("side", lit(1)).unionByName(
        versions_df, allowMissingColumns=True
    )
    return (
        with_previous_value(timeline_df, key, [at, "side"], "entry", name)
        .filter("side = 1")
        .drop("side", "entry")
    )


def _last_non_null_before(
    value_column: str, partition_by: Sequence[str], order_by: Sequence[str]
) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return last(value_column, ignorenulls=True).over(preceding_window)
