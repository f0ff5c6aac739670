"""Graph analytics on users and merchants: identity resolution and risk propagation through shared customers."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, expr, when

from caudal.feeds import open_feeds
from caudal.functions.measures import risk_points
from caudal.operators.enrichment import with_merchant_codes
from caudal.operators.frames import union_with_labels
from caudal.operators.graphs import connected_components
from caudal.operators.joins import salted_join
from caudal.sources.declarations import TRANSACTIONS, USERS
from caudal.storage.workspace import checkpoint, materialize
from caudal.vocabulary import RISK_LEVEL_POINTS

# Phone numbers with fewer digits are too short to identify a user.
MIN_PHONE_DIGITS = 7

# A merchant's base risk has weight 1/2 in its exposure, so the linear system's eigenvalues lie between 1/2 and 1.
# These are the optimal constants of Polyak's heavy-ball method for that range: each step reduces the error to
# about a sixth on any graph, whereas plain averaging only halves it.
_CONVERGENCE_RATE = 3 - math.sqrt(8)
STEP_SIZE = 8 * _CONVERGENCE_RATE
MOMENTUM = _CONVERGENCE_RATE**2
STEPS_PER_CHECKPOINT = 4
EXPOSURE_TOLERANCE = 1e-8
# At this rate, the solver converges to the tolerance in about sixteen steps.
MAX_STEPS = 100


def user_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each current user to a cluster of accounts linked by a shared document, email or phone.

    Users sharing a value are linked to their minimum user id rather than pairwise, so the edge count stays
    linear instead of quadratic when millions of users share a placeholder phone number.
    """
    users = materialize(
        open_feeds(spark, data_dir).current(USERS, "document_id", "email", "phone")
    )
    valid_phone = when(col("phone").rlike(f"[0-9]{{{MIN_PHONE_DIGITS}}}"), col("phone"))
    identifiers = (
        users.withColumn("phone", valid_phone)
        .unpivot("user_id", None, "kind", "value")
        .dropna()
    )
    groups = identifiers.groupBy("kind", "value").agg(
        F.min("user_id").alias("target"), count("*").alias("holders")
    )
    edges = salted_join(
        identifiers, groups.filter("holders > 1"), ["kind", "value"], "inner"
    )

    members = connected_components(edges.selectExpr("user_id AS node", "target")).toDF(
        "user_id", "cluster_id"
    )
    sizes = members.groupBy("cluster_id").agg((count("*") + 1).alias("cluster_size"))
    clusters = salted_join(members, sizes, ["cluster_id"]).unionByName(
        sizes.withColumn("user_id", col("cluster_id"))
    )
    return users.join(clusters, "user_id", "left").selectExpr(
        "user_id",
        "ifnull(cluster_id, user_id) AS cluster_id",
        "ifnull(cluster_size, 1) AS cluster_size",
    )


def risk_exposure_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute user and merchant risk exposure by propagating merchant risk through the user-merchant graph.

    A user's exposure is the mean exposure of their merchants. A merchant's exposure is the average of its own
    base risk and its users' mean exposure.
    """
    feeds = open_feeds(spark, data_dir)
    edges = materialize(
        feeds.current(TRANSACTIONS, "user_id", "merchant_id")
        .drop("transaction_id")
        .distinct()
    )
    merchants = edges.groupBy("merchant_id").agg(count("*").alias("neighbour_count"))
    base_scores = with_merchant_codes(merchants, feeds.merchant_codes()).select(
        "merchant_id", risk_points(col("risk_level")).cast("double").alias("base")
    )
    exposures = compute_merchant_exposures(edges, base_scores)
    user_exposures = (
        edges.join(broadcast(exposures), "merchant_id")
        .groupBy("user_id")
        .agg(count("*").alias("neighbour_count"), avg("exposure").alias("exposure"))
    )
    entities = {
        "user": user_exposures.withColumnRenamed("user_id", "entity_id"),
        "merchant": merchants.join(exposures, "merchant_id").withColumnRenamed(
            "merchant_id", "entity_id"
        ),
    }
    return union_with_labels(entities, "entity_type")


def compute_merchant_exposures(edges: DataFrame, base_scores: DataFrame) -> DataFrame:
    """Solve for merchant exposures, given materialized user-merchant edges and each merchant's ``base`` score.

    The edges are partitioned by user once and never reshuffled. Each step exchanges only one row of numbers
    per merchant. The id format caps merchants at 100,000, which also bounds the edges per user.
    """
    edges_by_user = (
        edges.repartition("user_id").sortWithinPartitions("user_id").persist()
    )
    try:
        state = checkpoint(
            base_scores.selectExpr(
                "merchant_id", "base", "base AS exposure", "0D AS move"
            )
        )
        for _ in range(MAX_STEPS // STEPS_PER_CHECKPOINT):
            for _ in range(STEPS_PER_CHECKPOINT):
                state = _run_relaxation_step(edges_by_user, state)
            state = checkpoint(state)
            if state.filter(F.abs("residual") > EXPOSURE_TOLERANCE).isEmpty():
                break
        else:
            raise RuntimeError(
                f"The exposures have not settled after {MAX_STEPS} steps."
            )
    finally:
        edges_by_user.unpersist()
    min_score = min(RISK_LEVEL_POINTS.values())
    max_score = max(RISK_LEVEL_POINTS.values())
    return state.selectExpr(
        "merchant_id",
        f"greatest({min_score}D, least({max_score}D, exposure)) AS exposure",
    )


def _run_relaxation_step(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Run one heavy-ball iteration. ``residual`` is the error in each merchant's equation before the update."""
    state_columns = ["merchant_id", "base", "exposure", "move"]
    return (
        edges.join(broadcast(state.select(*state_columns)), "merchant_id")
        .withColumn(
            "user_exposure", avg("exposure").over(Window.partitionBy("user_id"))
        )
        .groupBy(*state_columns)
        .agg(expr("(base + avg(user_exposure)) / 2 - exposure AS residual"))
        .withColumn("move", expr(f"{MOMENTUM}D * move + {STEP_SIZE}D * residual"))
        .withColumn("exposure", expr("exposure + move"))
    )
