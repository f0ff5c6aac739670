"""Data freshness checks for the source feeds."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, unix_micros, window

from caudal.feeds import open_feeds
from caudal.functions.dates import MICROS_PER_HOUR
from caudal.operators.frames import union_with_labels
from caudal.sources.declarations import SOURCES

# Sources are loaded about four times a day, so a gap longer than this indicates a missed delivery.
MAX_GAP_HOURS = 12


def delivery_gaps(
    spark: SparkSession, data_dir: str, max_gap_hours: int = MAX_GAP_HOURS
) -> DataFrame:
    """Return the gaps between each source's consecutive loads that exceed ``max_gap_hours``.

    Such a gap cannot fit inside a tumbling window of ``max_gap_hours``, so each window is aggregated to its
    first and last load. Only those few rows per day need sorting.
    """
    feeds = open_feeds(spark, data_dir)
    loads_df = union_with_labels(
        {source.name: feeds.raw(source).select("ingested_at") for source in SOURCES},
        "source_name",
    )
    windows_df = loads_df.groupBy(
        "source_name", window("ingested_at", f"{max_gap_hours} hours")
    ).agg(
        F.min("ingested_at").alias("first_load"),
        F.max("ingested_at").alias("last_load"),
    )
    gaps_df = windows_df.select(
        "source_name",
        lag("last_load")
        .over(Window.partitionBy("source_name").orderBy("first_load"))
        .alias("silent_from"),
        col("first_load").alias("silent_until"),
    )
    gap_hours = (
        unix_micros("silent_until") - unix_micros("silent_from")
    ) / MICROS_PER_HOUR
    return gaps_df.withColumn("silent_hours", gap_hours).filter(
        col("silent_hours") > max_gap_hours
    )
