"""Forecast daily transaction counts with a linear trend and day-of-week seasonality."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    avg,
    col,
    explode,
    lit,
    sequence,
    unix_date,
    weekday,
    when,
)

from caudal.feeds import open_feeds
from caudal.functions.measures import ratio_or_zero
from caudal.sources.declarations import TRANSACTIONS
from caudal.storage.workspace import checkpoint

# Start and end dates, both inclusive.
Period = tuple[date, date]

TRAINING_PERIOD = (date(2024, 4, 1), date(2025, 2, 28))
FORECAST_PERIOD = (date(2025, 3, 1), date(2025, 3, 31))


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    training_period: Period = TRAINING_PERIOD,
    forecast_period: Period = FORECAST_PERIOD,
) -> DataFrame:
    """Return forecast and actual transaction counts per channel and day of the forecast period."""
    transactions = open_feeds(spark, data_dir).current(
        TRANSACTIONS, "channel", "transaction_date"
    )
    counts = transactions.groupBy(
        "channel", col("transaction_date").alias("day")
    ).count()
    return forecast_counts(checkpoint(counts), training_period, forecast_period)


def forecast_counts(
    counts: DataFrame, training_period: Period, forecast_period: Period
) -> DataFrame:
    """Forecast each channel's ``count`` per ``day`` by least squares, with per-weekday intercepts and a shared slope.

    The fit has a closed form: the slope comes from regressing counts on time after centring both within
    each weekday. Missing days are filled with 0. Window partitions hold at most one row per day of the two periods.
    """
    days = explode(
        array_union(_date_sequence(training_period), _date_sequence(forecast_period))
    ).alias("day")
    date_spine = counts.select("channel").distinct().select("channel", days)
    series = date_spine.join(counts, ["channel", "day"], "left").fillna(0)

    epoch_day = unix_date("day")
    is_training = col("day").between(*training_period)
    weekday_window = Window.partitionBy("channel", weekday("day"))
    channel_window = Window.partitionBy("channel")
    centred = series.withColumns(
        {
            "elapsed": epoch_day
            - avg(when(is_training, epoch_day)).over(weekday_window),
            "level": avg(when(is_training, col("count"))).over(weekday_window),
        }
    )
    elapsed, level = col("elapsed"), col("level")
    slope = ratio_or_zero(
        F.sum(when(is_training, elapsed * (col("count") - level))).over(channel_window),
        F.sum(when(is_training, elapsed * elapsed)).over(channel_window),
    )
    return centred.select(
        "channel",
        col("day").alias("forecast_date"),
        (level + slope * elapsed).alias("forecast_count"),
        col("count").alias("actual_count"),
    ).filter(col("forecast_date").between(*forecast_period))


def _date_sequence(period: Period) -> Column:
    return sequence(*map(lit, period))
