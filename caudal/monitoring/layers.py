"""Processed and rejected record counts per layer, read from a lakehouse or derived from raw tables."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from caudal.feeds import Feeds, StoredFeeds, open_feeds
from caudal.lakehouse import ENRICHED, Lakehouse
from caudal.monitoring import views
from caudal.operators.frames import union_with_labels
from caudal.sources.declarations import SOURCES, TRANSACTIONS
from caudal.storage.workspace import checkpoint

# Default report date: the end of the reporting year.
REPORT_DATE = date(2025, 3, 31)

# The tables whose row counts are monitored.
MAIN_TABLES = (
    *[
        name.format(source.name)
        for name in ("bronze.{}", "bronze.{}_valid_changes", "silver.{}")
        for source in SOURCES
    ],
    ENRICHED,
)


class LayerReport(NamedTuple):
    """The ``processed_records_by_layer`` and ``rejected_records`` views, and the metrics derived from them."""

    processed: DataFrame
    rejected: DataFrame

    @classmethod
    def of(cls, feeds: Feeds, report_date: date) -> LayerReport:
        """Build both views from the lakehouse tables, or from a single scan of each raw table.

        The aggregates have only one row per day and combination of rules, so they are coalesced to a single
        partition to avoid further shuffles.
        """
        if isinstance(feeds, StoredFeeds):
            view_dfs = _stored_table_counts(
                feeds.lakehouse, report_date
            ), _rejected_records(feeds)
            return cls(*[checkpoint(df).coalesce(1) for df in view_dfs])
        counts_df = checkpoint(_count_records_by_source(feeds)).coalesce(1)
        rejected_df = views.evaluate_view(
            views.REJECTED_RECORDS,
            rejections=counts_df.dropna(subset="rejection_reason"),
        )
        return cls(_expected_table_counts(counts_df, report_date), rejected_df)

    def summary(self) -> DataFrame:
        """Return processed and rejected totals per date and layer, in separate rows."""
        return views.evaluate_view(
            views.OBSERVABILITY_SUMMARY,
            processed_records_by_layer=self.processed,
            rejected_records=self.rejected,
        )

    def rates(self) -> DataFrame:
        """Return processed and rejected totals and the rejection rate, in one row per date and layer."""
        return views.evaluate_view(
            views.REJECTION_RATE_BY_LAYER, observability_summary=self.summary()
        )


def processed_records_by_layer(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the row counts of the ten main tables, labelled by layer."""
    feeds = open_feeds(spark, data_dir)
    if isinstance(feeds, StoredFeeds):
        return _stored_table_counts(feeds.lakehouse, report_date)
    return _expected_table_counts(_count_records_by_source(feeds), report_date)


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined records by load date, source and combination of rejection reasons."""
    return _rejected_records(open_feeds(spark, data_dir))


def rejection_rate_by_layer(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the rejection rate for each date and layer with processed or rejected records."""
    return LayerReport.of(open_feeds(spark, data_dir), report_date).rates()


def observability_summary(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return processed and rejected totals per date and layer, in separate rows."""
    return LayerReport.of(open_feeds(spark, data_dir), report_date).summary()


def table_sizes_sql(lakehouse: Lakehouse, must_exist: bool = True) -> str:
    """Build Spark SQL that counts the rows in each main table at query time.

    If ``must_exist`` is false, tables that have not been written yet count as empty.
    """
    tables = {name: lakehouse.data_tables()[name] for name in MAIN_TABLES}
    table_queries = {
        name: table.count_sql()
        for name, table in tables.items()
        if must_exist or table.exists()
    }
    all_queries = dict.fromkeys(tables, "SELECT 0L") | table_queries
    union_sql = " UNION ALL ".join(
        f"SELECT '{name}', * FROM ({query})" for name, query in all_queries.items()
    )
    return f"SELECT * FROM ({union_sql}) AS sizes (flow_name, records)"


def _stored_table_counts(lakehouse: Lakehouse, report_date: date) -> DataFrame:
    """Return the actual row count of each stored table, so that lagging tables are visible."""
    sizes_df = lakehouse.spark.sql(table_sizes_sql(lakehouse, must_exist=False))
    return views.evaluate_view(
        views.PROCESSED_RECORDS_BY_LAYER,
        table_sizes=sizes_df,
        report_date=report_date.isoformat(),
    )


def _rejected_records(feeds: Feeds) -> DataFrame:
    return views.evaluate_view(
        views.REJECTED_RECORDS,
        rejections=feeds.quarantine().withColumn("records", lit(1)),
    )


def _count_records_by_source(feeds: Feeds) -> DataFrame:
    """Count each source's valid ``records`` and ``keys`` in one row, and its rejections by load date and reason."""
    validated_dfs = {
        source.name: feeds.validated(source).selectExpr(
            f"IF(rejection_reason IS NULL, {source.key}, NULL) AS key",
            "IF(rejection_reason IS NULL, NULL, load_date) AS load_date",
            "rejection_reason",
        )
        for source in SOURCES
    }
    group_columns = ["source_name", "load_date", "rejection_reason"]
    key_counts_df = (
        union_with_labels(validated_dfs, "source_name")
        .groupBy(*group_columns, "key")
        .count()
    )
    return key_counts_df.groupBy(*group_columns).agg(
        F.sum("count").alias("records"), count("key").alias("keys")
    )


def _expected_table_counts(counts_df: DataFrame, report_date: date) -> DataFrame:
    """Return the expected row counts of the ten main tables once the counted source records are loaded."""
    count_exprs = {}
    for source in SOURCES:
        source_filter = f"source_name = '{source.name}'"
        count_exprs[f"bronze.{source.name}"] = (
            f"sum(records) FILTER (WHERE {source_filter})"
        )
        count_exprs[f"bronze.{source.name}_valid_changes"] = (
            f"sum(records) FILTER (WHERE {source_filter} AND keys > 0)"
        )
        count_exprs[f"silver.{source.name}"] = (
            f"sum(keys) FILTER (WHERE {source_filter})"
        )
    count_exprs[ENRICHED] = count_exprs[f"silver.{TRANSACTIONS.name}"]
    sizes_df = counts_df.selectExpr(
        *[f"ifnull({expr}, 0) AS `{table}`" for table, expr in count_exprs.items()]
    )
    return views.evaluate_view(
        views.PROCESSED_RECORDS_BY_LAYER,
        table_sizes=sizes_df.unpivot([], None, "flow_name", "records"),
        report_date=report_date.isoformat(),
    )
