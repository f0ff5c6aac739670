"""Data profiling for the raw feeds: column statistics, amount formats and hot keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit

from caudal.feeds import open_feeds
from caudal.functions import cleaning
from caudal.functions.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    merge_salt,
)
from caudal.operators.frames import union_with_labels
from caudal.sources.declarations import SOURCES, TRANSACTIONS

KEY_COLUMNS = ("transaction_id", "user_id", "merchant_id")
HOT_KEY_MIN_SHARE = 0.001


def parsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw amount string with its parsed value and row count."""
    raw_amounts_df = (
        open_feeds(spark, data_dir)
        .raw(TRANSACTIONS)
        .groupBy(col("amount").alias("raw_amount"))
        .count()
    )
    return raw_amounts_df.select(
        "raw_amount",
        cleaning.amount(col("raw_amount")).alias("amount"),
        col("count").alias("row_count"),
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = HOT_KEY_MIN_SHARE
) -> DataFrame:
    """Find the transaction, user and merchant IDs that account for at least ``min_share`` of the raw transactions.

    A frequent-items sketch avoids shuffling the IDs. At this sketch size, the error is below 25% of ``min_share``,
    so a threshold of 75% of ``min_share`` keeps every hot key and excludes any key below half that share.
    """
    max_items_tracked = round(10 / min_share)
    top_k = round(2 / min_share)
    keys_df = (
        open_feeds(spark, data_dir)
        .raw(TRANSACTIONS)
        .select(
            merge_salt(),
            *[cleaning.identifier(col(column)).alias(column) for column in KEY_COLUMNS],
        )
        .unpivot("lane", list(KEY_COLUMNS), "key_column", "key_value")
    )
    return (
        keys_df.groupBy("key_column", "lane")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(key_value, {max_items_tracked}) AS sketch"
            ),
            count("*").alias("total"),
        )
        .groupBy("key_column")
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr(
            "key_column", "total", f"inline(approx_top_k_estimate(sketch, {top_k}))"
        )
        .filter(
            col("item").isNotNull() & (col("count") >= col("total") * min_share * 0.75)
        )
        .selectExpr("key_column", "item AS key_value", "count AS estimated_rows")
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw business column: nulls, null placeholders, maximum length and approximate distinct count."""
    feeds = open_feeds(spark, data_dir)
    unpivoted_dfs = {
        source.name: feeds.raw(source).unpivot(
            [], source.columns, "column_name", "value"
        )
        for source in SOURCES
    }
    group_keys = ["source_name", "column_name"]
    value = col("value")
    count_exprs = {
        "row_count": count("*"),
        "null_count": count_if(value.isNull()),
        "placeholder_count": count_if(
            value.isNotNull() & cleaning.text(value).isNull()
        ),
    }
    profile_df = (
        union_with_labels(unpivoted_dfs, "source_name")
        .select("*", merge_salt())
        .groupBy(*group_keys, "lane")
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.max(length(value)).alias("max_length"),
            distinct_sketch(value).alias("sketch"),
        )
        .groupBy(*group_keys)
        .agg(
            *[F.sum(name).alias(name) for name in count_exprs],
            F.max("max_length").alias("max_length"),
            estimate_distinct_count("sketch").alias("distinct_values"),
        )
    )
    # Left join from the declared columns so that empty feeds still appear in the profile.
    declared_column_dfs = {
        source.name: spark.tvf.explode(lit(source.columns)).toDF("column_name")
        for source in SOURCES
    }
    return (
        union_with_labels(declared_column_dfs, "source_name")
        .join(profile_df, group_keys, "left")
        .fillna(0, [*count_exprs, "distinct_values"])
    )
