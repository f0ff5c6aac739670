"""Datasets, chart aggregates, filters and headline metrics for the monitoring dashboard.

Each dataset has at most a few rows per day, regardless of the size of the monitored tables.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, row_number, when

from caudal.feeds import open_feeds
from caudal.functions.measures import ratio_or_zero
from caudal.lakehouse import Lakehouse, RootPath
from caudal.monitoring.layers import REPORT_DATE, LayerReport, rejected_records
from caudal.operators.frames import union_with_labels
from caudal.session import run_concurrently


class DashboardFilters(NamedTuple):
    """Dashboard filter state. The date range is inclusive; an empty ``layers`` selects all layers."""

    first_day: date | None = None
    last_day: date | None = None
    layers: Sequence[str] = ()

    def date_passes(self) -> Column:
        """Return the predicate for the date filter."""
        event_date = col("event_date")
        return event_date.between(
            self.first_day or event_date, self.last_day or event_date
        )

    def layer_passes(self) -> Column:
        """Return the predicate for the layer filter."""
        return col("layer").isin(*self.layers) if self.layers else lit(True)

    def apply(self, df: DataFrame) -> DataFrame:
        """Apply the date and layer filters."""
        return df.filter(self.date_passes() & self.layer_passes())


NO_FILTERS = DashboardFilters()
CLOSING_MONTH_FILTERS = DashboardFilters(
    REPORT_DATE.replace(day=1), REPORT_DATE, ("Bronze", "Silver")
)


class Dashboard:
    """A filtered view of a layer report. Filters select pre-aggregated rows and never change their counts."""

    def __init__(self, report: LayerReport, filters: DashboardFilters = NO_FILTERS):
        self._unfiltered = report
        self._selection = filters
        self._report = LayerReport(
            filters.apply(report.processed), filters.apply(report.rejected)
        )

    def processed_by_layer(self) -> DataFrame:
        """Return processed record counts per date and layer."""
        return _sum_by(
            self._report.processed, "processed_records", "event_date", "layer"
        )

    def processed_by_flow(self) -> DataFrame:
        """Return processed record counts per layer and flow."""
        return _sum_by(
            self._report.processed, "processed_records", "layer", "flow_name"
        )

    def rejected_by_day(self) -> DataFrame:
        """Return rejected record counts per date, layer, source and reason, ordered by the first three."""
        return _sum_by_day_and_reason(self._report.rejected)

    def rejected_by_source(self) -> DataFrame:
        """Return rejected record counts per source and reason."""
        return _sum_by_source_and_reason(self._report.rejected)

    def rejection_rates(self) -> DataFrame:
        """Return the data points for the trend charts, numbered in plotting order."""
        position = row_number().over(Window.orderBy("event_date", "layer"))
        return (
            self._report.rates()
            .withColumn("chart_position", position)
            .orderBy("chart_position")
        )

    def rejection_trend(self) -> DataFrame:
        """Return the mean rejection rate per date and layer."""
        return (
            self._report.rates()
            .groupBy("event_date", "layer")
            .agg(avg("rejection_rate").alias("rejection_rate"))
        )

    def filter_values(self) -> DataFrame:
        """Return each filter's options with facet counts under the other filter, so no filter narrows its own list."""
        totals = _sum_by(
            self._unfiltered.processed, "processed_records", "event_date", "layer"
        )
        cross_filters = {
            "event_date": self._selection.layer_passes(),
            "layer": self._selection.date_passes(),
        }
        facets = {
            name: totals.groupBy(col(name).cast("string").alias("filter_value")).agg(
                count_if(predicate).alias("matching_rows"),
                F.sum(when(predicate, col("processed_records")).otherwise(0)).alias(
                    "processed_records"
                ),
            )
            for name, predicate in cross_filters.items()
        }
        return union_with_labels(facets, "filter_name")

    def headline(self) -> DataFrame:
        """Return the processed total, the rejected total (null if zero) and the overall rejection rate."""
        processed = F.sum("processed_records")
        rejected = F.sum("rejected_records")
        return self._report.summary().agg(
            processed.alias("total_processed_records"),
            when(rejected > 0, rejected).alias("total_rejected_records"),
            ratio_or_zero(rejected, processed).alias("overall_rejection_rate"),
        )

    def refresh(self, lakehouse: Lakehouse) -> dict[str, DataFrame]:
        """Overwrite the ``dashboard.<name>`` tables read by the charting tool and return them keyed by name."""
        datasets = {
            "headline": self.headline(),
            "flows": self._report.processed,
            "processed_by_layer": self.processed_by_layer(),
            "processed_by_flow": self.processed_by_flow(),
            "rejected_by_day": self.rejected_by_day(),
            "rejected_by_source": self.rejected_by_source(),
            "rejection_rates": self.rejection_rates(),
            "rejection_trend": self.rejection_trend(),
            "filter_values": self.filter_values(),
        }

        def write_dataset(name: str) -> tuple[str, DataFrame]:
            return name, lakehouse.versioned_table(f"dashboard.{name}").replace(
                datasets[name]
            )

        return dict(
            run_concurrently(
                lakehouse.spark, *[partial(write_dataset, name) for name in datasets]
            )
        )


def dashboard_refresh_job(
    spark: SparkSession,
    data_dir: str,
    report_date: date = REPORT_DATE,
    root: RootPath = None,
) -> DataFrame:
    """Write all datasets of the unfiltered dashboard and return its three headline metrics."""
    return _build_dashboard(spark, data_dir, report_date).refresh(
        Lakehouse.for_job(spark, root)
    )["headline"]


def dashboard_processed_by_layer(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return processed record counts per date and layer for the volume charts."""
    return _build_dashboard(spark, data_dir, report_date).processed_by_layer()


def dashboard_processed_by_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return processed record counts per layer and flow for the flow comparison chart."""
    return _build_dashboard(spark, data_dir, REPORT_DATE).processed_by_flow()


def dashboard_rejected_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected record counts per source and reason across all dates for the data quality chart."""
    return _sum_by_source_and_reason(rejected_records(spark, data_dir))


def dashboard_rejected_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected record counts per date, layer, source and reason, sorted for the dashboard table."""
    return _sum_by_day_and_reason(rejected_records(spark, data_dir))


def dashboard_rejection_trend(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the mean rejection rate per date and layer for the unfiltered trend chart."""
    return _build_dashboard(spark, data_dir, report_date).rejection_trend()


def dashboard_layer_trend(
    spark: SparkSession,
    data_dir: str,
    filters: DashboardFilters = CLOSING_MONTH_FILTERS,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Return the filtered data points for the volume and rejection trend charts."""
    return _build_dashboard(spark, data_dir, report_date, filters).rejection_rates()


def dashboard_filter_values(
    spark: SparkSession,
    data_dir: str,
    filters: DashboardFilters = CLOSING_MONTH_FILTERS,
    report_date: date = REPORT_DATE,
) -> DataFrame:
    """Return the date and layer filter options, each with its facet counts under the other filter."""
    return _build_dashboard(spark, data_dir, report_date, filters).filter_values()


def _build_dashboard(
    spark: SparkSession,
    data_dir: str,
    report_date: date,
    filters: DashboardFilters = NO_FILTERS,
) -> Dashboard:
    return Dashboard(LayerReport.of(open_feeds(spark, data_dir), report_date), filters)


def _sum_by_day_and_reason(rejected: DataFrame) -> DataFrame:
    sort_cols = ["event_date", "layer", "source_name"]
    return _sum_by(
        rejected, "rejected_records", *sort_cols, "rejection_reason"
    ).orderBy(*sort_cols)


def _sum_by_source_and_reason(rejected: DataFrame) -> DataFrame:
    return _sum_by(rejected, "rejected_records", "source_name", "rejection_reason")


def _sum_by(df: DataFrame, measure: str, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols).agg(F.sum(measure).alias(measure))
