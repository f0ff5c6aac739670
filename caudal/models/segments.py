"""Cluster users into segments by transaction behaviour."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, lit, log, stddev_pop, when

from caudal.feeds import open_feeds
from caudal.functions.measures import has_status, share
from caudal.sources.declarations import TRANSACTIONS
from caudal.storage.workspace import checkpoint
from caudal.vocabulary import DECLINED

NUM_SEGMENTS = 5
MAX_ITERATIONS = 300
MAX_STARTS = 10

# K-means has converged when no centroid moves by more than this many standard deviations.
CENTRE_TOLERANCE = 0.005


def user_behaviour_segments(
    spark: SparkSession, data_dir: str, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return the activity, channel mix, decline and reversal rates, and segment of each user with transactions."""
    user_features = (
        open_feeds(spark, data_dir)
        .current(TRANSACTIONS, "user_id", "channel", "status", "is_reverse")
        .groupBy("user_id")
        .agg(
            log(count("*")).alias("log_count"),
            share(col("channel") == "web").alias("web_share"),
            share(col("channel") == "app").alias("app_share"),
            share(has_status(DECLINED)).alias("decline_share"),
            share(col("is_reverse")).alias("reverse_share"),
        )
    )
    return with_segments(
        checkpoint(user_features.sortWithinPartitions("user_id")),
        user_features.columns[1:],
        num_segments,
    )


def with_segments(df: DataFrame, features: list[str], num_segments: int) -> DataFrame:
    """Add ``segment_id`` by running k-means on the features, scaled to unit standard deviation.

    Segment IDs follow the sort order of the centroids, so segments are ranked by the first feature.
    """
    stddev_exprs = [
        when(F.min(name) < F.max(name), stddev_pop(name)).alias(name)
        for name in features
    ]
    stddevs = df.agg(*stddev_exprs).first()
    scaled = [col(name) / stddevs[name] for name in features if stddevs[name]]
    if not scaled:
        return df.withColumn("segment_id", lit(0))
    features_df = df.withColumn("features", array_to_vector(array(*scaled)))
    model = _fit_kmeans(
        features_df, min(num_segments, df.select(*features).distinct().count())
    )
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(features_df).select(
        *df.columns, get(segment_ids, "prediction").alias("segment_id")
    )


def _fit_kmeans(features_df: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed and more initialisation steps if any cluster is empty."""
    for attempt in range(MAX_STARTS):
        estimator = KMeans(
            k=num_segments,
            seed=attempt,
            initSteps=2 + attempt,
            maxIter=MAX_ITERATIONS,
            tol=CENTRE_TOLERANCE,
        )
        model = estimator.fit(features_df)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"None of {MAX_STARTS} starts gave {num_segments} segments with members."
    )
