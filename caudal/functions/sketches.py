"""Settings and helpers for the mergeable sketches used by the approximate reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    spark_partition_id,
    when,
    xxhash64,
)

# HyperLogLog with 2^14 registers is exact at low cardinality and has about 0.8% error at high cardinality.
DISTINCT_SKETCH_BITS = 14

MERGE_SALT_BUCKETS = 256


def distinct_sketch(value: Column) -> Column:
    """Build an HLL sketch of a group's non-null strings. Values are hashed first so empty strings aren't skipped."""
    return hll_sketch_agg(
        when(value.isNotNull(), xxhash64(value)), DISTINCT_SKETCH_BITS
    )


def estimate_distinct_count(sketch_col: str) -> Column:
    """Merge a group's HLL sketches and estimate the distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def merge_salt() -> Column:
    """Return a salt column for two-stage merging, so that no task receives a sketch from every other task."""
    return (spark_partition_id() % MERGE_SALT_BUCKETS).alias("lane")
