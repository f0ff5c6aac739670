"""Near-duplicate document detection with MinHash LSH.

1. Compute each document's shingle set fingerprint, MinHash signature and LSH buckets in a single pass.
2. Link documents with identical shingle sets to the one with the lowest id, which represents them in later steps.
3. Generate candidate pairs that share a bucket and have similar signatures, and cluster them by connected component.
4. Re-read only the clustered texts and verify the edges within each cluster against the full shingle sets.
5. Compute the connected components of the verified edges with the large-star/small-star algorithm.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, size, xxhash64

from caudal.llm.components import find_connected_components, add_component_roots
from caudal.llm.linking import spanning_edges
from caudal.llm.minhash import Banding, jaccard_test, compute_shingle_sets
from caudal.llm.workers import select_id_and_text, map_batches, iter_row_chunks
from caudal.operators.frames import coalesce_by_row_count, run_with_observation
from caudal.operators.joins import Lookup
from caudal.storage.workspace import Scratch, materialize

MAX_HASHES = 288

# Size limits for one block of a bucket or cluster. Each task holds two blocks in memory.
BLOCK_SIGNATURES = 1024
BLOCK_SETS = 256
BLOCK_BYTES = 4 << 20


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    false_negative_rate: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words after ASCII lowercasing; a shorter
    text is a single shingle. Documents match if their Jaccard similarity is at least ``similarity``. ``component_id``
    is the lowest id in the connected component, and that document is kept. There are no false positives. LSH banding
    and the signature test each miss a pair exactly at the threshold with probability at most ``false_negative_rate``,
    and more similar pairs far less often.

    Texts that are null or have no words have an empty set and never match. Rows with a null id never match either, and
    are kept with a null component. Rows that share an id are treated as one document with the matches of all its texts,
    but each produces an output row. Other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and similarity above 0 and at most 1."
        )
    texts = select_id_and_text(docs)
    banding = Banding.for_similarity(similarity, false_negative_rate, MAX_HASHES, seed)
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    with Scratch() as scratch:
        sketches, count = run_with_observation(
            scratch.store,
            map_batches(
                texts,
                partial(
                    _compute_signatures, shingle_words=shingle_words, banding=banding
                ),
                "doc_id long, n_shingles long, fingerprint binary, signature binary, buckets array<long>",
            ),
        )
        exact_edges, unique_sketches = _split_exact_duplicates(
            sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL"), count
        )
        find_isolated = partial(
            _find_isolated_nodes,
            texts,
            shingle_words=shingle_words,
            similarity=threshold,
        )
        find_edges = partial(
            spanning_edges,
            find_loners=find_isolated,
            block_bytes=BLOCK_BYTES,
            scratch=scratch,
        )
        candidates = find_edges(
            _get_bucket_members(unique_sketches, count),
            banding.signature_test,
            block_members=BLOCK_SIGNATURES,
        )
        clusters = coalesce_by_row_count(
            add_component_roots(find_connected_components(candidates, count)), count
        )
        members = _get_cluster_members(texts, clusters, shingle_words)
        verified_edges = find_edges(
            members,
            partial(jaccard_test, similarity=threshold),
            block_members=BLOCK_SETS,
        )

        components = find_connected_components(
            verified_edges.unionByName(exact_edges), count
        ).withColumnRenamed("node", "doc_id")
        assignments = coalesce_by_row_count(
            sketches.select("doc_id", "n_shingles").join(components, "doc_id", "left"),
            count,
        )
        return materialize(
            assignments.selectExpr(
                "doc_id",
                "n_shingles",
                "ifnull(component, doc_id) AS component_id",
                "component IS NULL AS kept",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Return the input rows that ``find_near_duplicates`` keeps, unchanged and deduplicated by non-null id."""
    results = find_near_duplicates(docs, shingle_words, similarity).filter(
        "doc_id IS NOT NULL"
    )
    duplicates = materialize(
        results.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    deduplicated = Lookup(duplicates.select("doc_id"), ["doc_id"]).join(
        docs, "left_anti"
    )
    repeated_ids = Lookup(duplicates.filter("kept").select("doc_id"), ["doc_id"])
    if not repeated_ids.is_empty:
        deduplicated = deduplicated.unionByName(
            repeated_ids.join(docs, "left_semi").dropDuplicates(["doc_id"])
        )
    return deduplicated.to(docs.schema)


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], shingle_words: int, banding: Banding
):
    for rows, texts in iter_row_chunks(batches):
        shingles, doc_offsets = compute_shingle_sets(texts, shingle_words)
        min_hashes = banding.minima(shingles, doc_offsets)
        yield (
            rows["doc_id"],
            np.diff(doc_offsets),
            [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, doc_offsets[1:-1])
            ],
            banding.signatures(min_hashes),
            list(banding.buckets(min_hashes)),
        )


def _split_exact_duplicates(
    sketches: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Return edges from each duplicate to the lowest id with the same shingle set, and the remaining sketches."""
    id_ranges = sketches.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    duplicate_groups = coalesce_by_row_count(
        id_ranges.filter("first < last").drop("last"), count
    )
    joined = Lookup(duplicate_groups, ["fingerprint"]).join(sketches, "left")
    exact_edges = joined.filter("doc_id != first").selectExpr(
        "doc_id AS node", "first AS target"
    )
    return exact_edges, joined.filter("first IS NULL OR doc_id = first")


def _get_bucket_members(sketches: DataFrame, count: int) -> DataFrame:
    """Return the members of every LSH bucket with more than one member, along with their signatures.

    Near-duplicates share most of their bands, so buckets with identical members are deduplicated. The key includes
    the lowest member id as well as a 64-bit sum of hashes, because sums alone would collide across billions of buckets.
    """
    entries = sketches.select(
        col("doc_id").alias("node"), explode("buckets").alias("group")
    )
    # Sum the high and low 32 bits of the member hashes separately to avoid overflow.
    bucket_stats = entries.groupBy("group").agg(
        F.count("*").alias("members"),
        F.min("node").alias("least"),
        expr("sum(shiftright(xxhash64(node), 32)) AS high"),
        expr("sum(shiftright(shiftleft(xxhash64(node), 32), 32)) AS low"),
    )
    by_membership = bucket_stats.filter("members > 1").groupBy(
        "members", "least", "high", "low"
    )
    distinct_buckets = by_membership.agg(F.min("group").alias("group"))
    members = Lookup(
        coalesce_by_row_count(distinct_buckets.select("group"), count), ["group"]
    ).join(entries, "left_semi")
    buckets_by_doc = members.groupBy(col("node").alias("doc_id")).agg(
        collect_set("group").alias("groups")
    )
    with_signatures = Lookup(
        coalesce_by_row_count(buckets_by_doc, count), ["doc_id"]
    ).join(sketches.select("doc_id", "signature"))
    return coalesce_by_row_count(
        with_signatures.dropDuplicates(["doc_id", "signature"]), count
    ).selectExpr("explode(groups) AS group", "doc_id AS node", "signature AS payload")


def _get_cluster_members(
    texts: DataFrame, clusters: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the members of every cluster with their full shingle sets."""

    def add_shingle_sets(batches: Iterator[pa.RecordBatch]):
        for rows, shingle_sets in _with_shingle_sets(batches, shingle_words):
            yield rows["component"], rows["doc_id"], [
                shingles.tobytes() for shingles in shingle_sets
            ]

    return map_batches(
        _lookup_texts(clusters, texts),
        add_shingle_sets,
        "group long, node long, payload binary",
    )


def _find_isolated_nodes(
    texts: DataFrame, nodes: DataFrame, shingle_words: int, similarity: Fraction
) -> DataFrame:
    """Return the nodes that share too few shingles with all other nodes combined to match any one of them."""

    def add_shingle_sets(batches: Iterator[pa.RecordBatch]):
        for rows, shingle_sets in _with_shingle_sets(batches, shingle_words):
            yield rows["doc_id"], [shingles.view(np.int64) for shingles in shingle_sets]

    shingle_sets = map_batches(
        _lookup_texts(nodes, texts), add_shingle_sets, "node long, shingles array<long>"
    )
    # Append a per-text hash as a sentinel shingle, so a text is still counted when all its real shingles are shared.
    hashed_sets = shingle_sets.withColumns(
        {"size": size("shingles"), "hash": xxhash64("node", "shingles")}
    )
    entries = hashed_sets.selectExpr(
        "node", "size", "hash", "explode(array_append(shingles, hash)) AS shingle"
    )
    shingle_counts = entries.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        *(F.min(name).alias(name) for name in ("node", "size", "hash")),
    )
    unshared_counts = (
        shingle_counts.filter("holders = 1").groupBy("node", "size", "hash").count()
    )
    is_isolated = f"(size - (count - 1)) * {similarity.denominator} < size * {similarity.numerator}L"
    return (
        unshared_counts.groupBy("node")
        .agg(expr(f"every({is_isolated}) AS is_loner"))
        .filter("is_loner")
        .select("node")
    )


def _lookup_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    return (
        Lookup(nodes.withColumnRenamed("node", "doc_id"), ["doc_id"])
        .join(texts)
        .distinct()
    )


def _with_shingle_sets(batches: Iterator[pa.RecordBatch], shingle_words: int):
    for rows, texts in iter_row_chunks(batches):
        shingles, doc_offsets = compute_shingle_sets(texts, shingle_words)
        yield rows, np.split(shingles, doc_offsets[1:-1])
