"""Sequence packing by power-of-two decomposition (Pouransari et al., "Dataset Decomposition", 2024).

Each document is split according to the binary representation of its length, and the chunks are bucketed by length.
Every chunk is its own training sequence, so sequences never cross document boundaries or need padding.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from caudal.llm.tokenizing import ID_BYTES, Vocabulary
from caudal.llm.workers import select_id_and_text, map_batches
from caudal.operators.joins import Lookup
from caudal.storage.workspace import materialize

_SEQUENCE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, part int, rank_in_part long"


def compute_sequence_lengths(num_tokens: int, max_length: int) -> list[int]:
    """Decompose ``num_tokens`` into descending powers of two, using ``max_length`` as many times as it fits."""
    num_full, remainder = divmod(num_tokens, max_length)
    return [max_length] * num_full + [
        1 << bit
        for bit in reversed(range(remainder.bit_length()))
        if remainder >> bit & 1
    ]


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_length: int = 4096,
    batch_tokens: int = 1 << 19,
) -> DataFrame:
    """Tokenize each full ``text``, append the EOS token and split it into sequences with power-of-two lengths.

    Returns one row per sequence: ``doc_id``, ``start`` (offset in the document), ``length``, ``doc_tokens``, ``ids``
    (binary, four little-endian bytes per id), ``sequence_id`` and ``batch``. Sequence ids are consecutive from 0 and
    ordered by bucket, longest first. ``batch`` indexes the batches of ``batch_tokens`` tokens within a bucket; only
    the last can be partial. Write the result partitioned by ``length`` to get one directory per bucket.

    Each bucket preserves input order, so mixed sources stay interleaved. A null or empty text produces one sequence
    containing only the EOS token. Every row is packed, including duplicates and rows with a null id. Other columns are
    ignored, and empty input returns no rows.

    Tokens are materialized once and never shuffled: tasks number their sequences locally, and only the per-partition
    counts are aggregated.
    """
    if (
        max_length.bit_count() != 1
        or max_length < 0
        or batch_tokens <= 0
        or batch_tokens % max_length
    ):
        raise ValueError(
            "max_length must be a power of two, and batch_tokens a multiple of it."
        )
    split_documents = partial(
        _split_into_sequences, vocabulary=vocabulary, max_length=max_length
    )
    sequences = materialize(
        map_batches(select_id_and_text(docs), split_documents, _SEQUENCE_SCHEMA)
    )
    with_offsets = Lookup(
        _compute_sequence_offsets(sequences), ["length", "part"]
    ).join(sequences)
    return with_offsets.selectExpr(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids",
        "bucket_start + part_start + rank_in_part AS sequence_id",
        f"(part_start + rank_in_part) * length div {batch_tokens} AS batch",
    )


def _split_into_sequences(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, max_length: int
):
    partition_id = TaskContext.get().partitionId()
    counts_by_length = Counter()
    for documents in vocabulary.encode_rows(batches):
        sequences = []
        for doc_id, token_ids in documents:
            num_tokens, start = len(token_ids) // ID_BYTES, 0
            for length in compute_sequence_lengths(num_tokens, max_length):
                sequence = token_ids[start * ID_BYTES : (start + length) * ID_BYTES]
                sequences.append(
                    (
                        doc_id,
                        start,
                        length,
                        num_tokens,
                        sequence,
                        partition_id,
                        counts_by_length[length],
                    )
                )
                counts_by_length[length] += 1
                start += length
        yield zip(*sequences)


def _compute_sequence_offsets(sequences: DataFrame) -> DataFrame:
    """For each length and partition, count the sequences in longer buckets and in the bucket's earlier partitions."""
    partition_counts = sequences.groupBy("length", "part").count()
    bucket_counts = partition_counts.groupBy("length").agg(
        F.sum("count").alias("count")
    )
    bucket_offset = F.sum("count").over(Window.orderBy(desc("length"))) - col("count")
    partition_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    return partition_counts.select(
        "length", "part", partition_offset.alias("part_start")
    ).join(
        bucket_counts.select("length", bucket_offset.alias("bucket_start")), "length"
    )
