"""Sharded vector indexes: each task builds one shard's index, and queries run against the shards in blocks."""

import io
import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from caudal.llm.workers import map_batches
from caudal.storage.workspace import materialize

# Target number of vector components per shard: 32 MB, or 65,536 vectors of dimension 64.
VALUES_PER_SHARD = 1 << 22
# Number of queries a task processes at a time.
QUERY_BLOCK_SIZE = 2048


class VectorSet(NamedTuple):
    """Materialized ``vec_id`` and ``vector`` rows with unique ids and a single ``dimension``."""

    rows: DataFrame
    dimension: int
    count: int


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` as a ``vector`` of doubles, keeping rows whose components are all finite.

    Rows with a null id or a null or empty vector are dropped.
    """
    vectors = df.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return vectors.filter(col("vec_id").isNotNull() & (size("vector") > 0) & is_finite)


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Keep the lexicographically smallest vector for each id."""
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def store_vectors(
    vectors: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> VectorSet:
    """Store one vector per id and return those with the most common dimension, preferring the larger on ties."""
    stored = store(deduplicate_vectors(vectors))
    dimension_counts = stored.groupBy(size("vector").alias("dimension")).count()
    dimension, count = dimension_counts.orderBy(
        desc("count"), desc("dimension")
    ).first() or (1, 0)
    return VectorSet(stored.filter(size("vector") == dimension), dimension, count)


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert an Arrow column of equal-length vectors to a matrix with one vector per row."""
    combined = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return combined.flatten().to_numpy().reshape(-1, dimension)


def top_k_per_query(candidates: DataFrame, order_by: Column, k: int) -> DataFrame:
    """Return the top ``k`` rows per query, sorted by ``order_by`` and then ``vec_id``, with a 1-based ``rank``."""
    rank = row_number().over(Window.partitionBy("query_id").orderBy(order_by, "vec_id"))
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class ShardedIndex:
    """Per-shard indexes over a vector set, built once and materialized in the shared folder.

    Rows are hash-partitioned by id, so large groups of identical vectors don't cause skew.
    ``index_type`` is a named tuple of arrays, and ``build`` creates one from a shard's ids and vectors.
    """

    def __init__(
        self,
        vectors: VectorSet,
        index_type: type,
        build: Callable,
        shard_values: int = VALUES_PER_SHARD,
    ):
        parallelism = vectors.rows.sparkSession.sparkContext.defaultParallelism
        self.count = max(
            math.ceil(vectors.count * vectors.dimension / shard_values), parallelism
        )
        self.dimension = vectors.dimension
        self._index_type = index_type
        partitioned = vectors.rows.withColumn(
            "shard", self._home("vec_id")
        ).repartitionById(self.count, "shard")
        build_shard = partial(_build_shard_index, build=build, dimension=self.dimension)
        self._indexes = materialize(
            map_batches(partitioned, build_shard, "shard int, index binary")
        )

    def queries(self, vectors: DataFrame) -> DataFrame:
        """Return the deduplicated vectors that match the index dimension, as ``query_id`` and ``vector``."""
        return (
            deduplicate_vectors(vectors)
            .filter(size("vector") == self.dimension)
            .withColumnRenamed("vec_id", "query_id")
        )

    def search(
        self,
        queries: DataFrame,
        answer: Callable,
        score_type: str,
        shard_offsets: range | None = None,
    ) -> DataFrame:
        """Call ``answer(index, block)`` on each block of queries and return ``query_id``, ``vec_id`` and ``score``.

        Each query is hashed to a starting shard. ``shard_offsets`` selects which shards to probe relative to that
        one, and defaults to all of them.
        """
        shard_offsets = range(self.count) if shard_offsets is None else shard_offsets
        probes = queries.withColumn(
            "shard", explode(sequence(lit(shard_offsets[0]), lit(shard_offsets[-1])))
        )
        probes = probes.withColumn(
            "shard", (col("shard") + self._home("query_id")) % self.count
        )
        index_then_queries = (
            self._indexes.unionByName(probes, allowMissingColumns=True)
            .repartitionById(self.count, "shard")
            .sortWithinPartitions(asc_nulls_first("query_id"))
        )
        search_shard = partial(_search, index_type=self._index_type, answer=answer)
        return map_batches(
            index_then_queries,
            search_shard,
            f"query_id long, vec_id long, score {score_type}",
        )

    def _home(self, id_col: str) -> Column:
        return pmod(xxhash64(id_col), lit(self.count)).cast("int")


def _build_shard_index(
    batches: Iterator[pa.RecordBatch], build: Callable, dimension: int
):
    if batches := [batch for batch in batches if len(batch)]:
        table = pa.Table.from_batches(batches).sort_by("vec_id")
        buffer = io.BytesIO()
        np.savez(
            buffer,
            **build(
                table["vec_id"].to_numpy(), to_matrix(table["vector"], dimension)
            )._asdict(),
        )
        yield [table["shard"][0].as_py()], [buffer.getvalue()]


def _search(batches: Iterator[pa.RecordBatch], index_type: type, answer: Callable):
    index = None
    for batch in batches:
        if len(batch) and batch["index"][0].is_valid:
            index = index_type(**np.load(io.BytesIO(batch["index"][0].as_py())))
            batch = batch.slice(1)
        if index is not None:
            for start in range(0, len(batch), QUERY_BLOCK_SIZE):
                yield answer(index, batch.slice(start, QUERY_BLOCK_SIZE))
