"""Helpers for sampling labelled training data, persisting classifiers, and applying them to full texts."""

import io
from collections.abc import Callable, Mapping, Sequence
from os import PathLike

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    ifnull,
    lit,
    xxhash64,
)

from caudal.llm.workers import prepare_workers, encode_utf8, iter_text_chunks
from caudal.storage.locations import Location

HOLDOUT_MODULUS = 5


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set, based on the CRC-32 of its id cast to a string."""
    return crc32(col(id_col).cast("string")) % HOLDOUT_MODULUS == 0


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` labelled documents, returning ``doc_id``, ``text``, the ``label_cols`` and ``draw``.

    The sampling key ``draw`` is a hash of the id, so the sample doesn't depend on partitioning. Label rows with any
    null are dropped, and nonzero values become 1. Duplicate ids resolve to the maximum label and the maximum text.
    """
    label_aggs = [
        F.max((col(name).cast("double") != 0).cast("int")).alias(name)
        for name in label_cols
    ]
    valid_labels = (
        labels.select("doc_id", *label_cols).dropna().groupBy("doc_id").agg(*label_aggs)
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = (
        matched_labels.withColumn("draw", xxhash64("doc_id", lit(seed)))
        .orderBy("draw", "doc_id")
        .limit(size)
    )
    sampled_docs = docs.select("doc_id", ifnull("text", lit("")).alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "draw", *label_cols).agg(
        F.max("text").alias("text")
    )


def apply_to_texts(
    predict: Callable[[list[bytes]], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply ``predict`` to chunks of full texts in an Arrow UDF. Null is treated as an empty string."""
    prepare_workers(SparkSession.active())

    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([predict(chunk) for chunk in iter_text_chunks(texts)])

    return arrow_udf(predict_batch, result_type)(encode_utf8(text))


def save_arrays(
    spark: SparkSession,
    path: str | PathLike,
    kind: str,
    arrays: Mapping[str, np.ndarray],
) -> None:
    """Write a model's arrays to a new ``.npz`` file on any file system that Spark can access."""
    location = Location(spark, path)
    buffer = io.BytesIO()
    if location.exists():
        raise FileExistsError(f"{location.path} exists already.")
    np.savez(buffer, kind=kind, **arrays)
    location.write_bytes(buffer.getvalue())


def load_arrays(
    spark: SparkSession, path: str | PathLike, kind: str
) -> dict[str, np.ndarray]:
    """Load a saved model's arrays, raising ``ValueError`` if its ``kind`` doesn't match."""
    arrays = dict(
        np.load(io.BytesIO(Location(spark, path).read_bytes()), allow_pickle=False)
    )
    if str(arrays.pop("kind", "")) != kind:
        raise ValueError(f"{path} holds no {kind}.")
    return arrays


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
