"""Quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, with labels at the document level only. A dense layer encodes each passage as ``h``.
Gated attention weights it by the softmax of ``w^T (tanh(V h) * sigmoid(U h))`` over its document, and a logistic unit
scores the weighted sum. All layers are trained jointly, so the model learns which passages determine the label.
"""

from collections.abc import Iterator
from os import PathLike
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from caudal.llm.arrays import offsets, concat_ranges
from caudal.llm.passages import NUM_FEATURES, extract_passage_features
from caudal.llm.training import (
    apply_to_texts,
    sample_labelled_documents,
    load_arrays,
    save_arrays,
    sigmoid,
)
from caudal.llm.workers import map_batches, iter_row_chunks, encode_utf8
from caudal.storage.workspace import Scratch

MODEL_KIND = "quality model"

ENCODING_WIDTH, ATTENTION_WIDTH = 32, 16

# AdamW hyperparameters. The learning rate decays linearly to zero.
STEPS = 1000
BATCH_DOCUMENTS = 64
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.02
MOMENTUM, SQUARE_MOMENTUM = 0.9, 0.999


class _ForwardPass(NamedTuple):
    """Intermediate activations and output scores of a forward pass."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class QualityModel(NamedTuple):
    """Weights of the passage encoder, the gated attention and the output layer."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    scorer: np.ndarray
    scorer_bias: np.ndarray

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> "QualityModel":
        """Return a randomly initialized model that scores every text 0.5."""

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, shape[0] ** -0.5, shape)

        return cls(
            encoder=init_weights(NUM_FEATURES, ENCODING_WIDTH),
            encoder_bias=np.zeros(ENCODING_WIDTH),
            content=init_weights(ENCODING_WIDTH, ATTENTION_WIDTH),
            gate=init_weights(ENCODING_WIDTH, ATTENTION_WIDTH),
            attention=init_weights(ATTENTION_WIDTH),
            scorer=np.zeros(ENCODING_WIDTH),
            scorer_bias=np.zeros(1),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str | PathLike) -> "QualityModel":
        """Load a model written to ``path`` by ``save``."""
        return cls(**load_arrays(spark, path, MODEL_KIND))

    def save(self, spark: SparkSession, path: str | PathLike) -> None:
        """Write the weights to a new file, so that other corpora can be scored consistently and without labels."""
        save_arrays(spark, path, MODEL_KIND, self._asdict())

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that each full text is high quality. Null is scored as an empty string."""
        return apply_to_texts(
            lambda texts: pa.array(
                self.forward(*extract_passage_features(texts)).scores
            ),
            "double",
            text,
        )

    def attention_weights(self, text: Column | str = "text") -> Column:
        """Return each text's attention weights in passage order. The weights sum to 1."""

        def compute_attention(texts: list[bytes]) -> pa.Array:
            features, doc_offsets = extract_passage_features(texts)
            return pa.ListArray.from_arrays(
                doc_offsets.astype(np.int32),
                self.forward(features, doc_offsets).attention,
            )

        return apply_to_texts(compute_attention, "array<double>", text)

    def forward(self, features: np.ndarray, doc_offsets: np.ndarray) -> _ForwardPass:
        """Run a forward pass over passage features, grouped into documents by ``doc_offsets``."""
        starts = doc_offsets[:-1]
        sizes = np.diff(doc_offsets)
        encoded = np.tanh(features @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        logits = (content * gate) @ self.attention
        weights = np.exp(logits - np.maximum.reduceat(logits, starts).repeat(sizes))
        attention = weights / np.add.reduceat(weights, starts).repeat(sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        return _ForwardPass(
            encoded,
            content,
            gate,
            attention,
            pooled,
            sigmoid(pooled @ self.scorer + self.scorer_bias),
        )

    def gradient(
        self, features: np.ndarray, doc_offsets: np.ndarray, labels: np.ndarray
    ) -> "QualityModel":
        """Return the gradient of the documents' mean log loss with respect to every weight."""
        sizes = np.diff(doc_offsets)
        encoded, content, gate, attention, pooled, scores = self.forward(
            features, doc_offsets
        )
        errors = (scores - labels) / len(labels)
        weighted_errors = attention * errors.repeat(sizes)
        d_logits = weighted_errors * (
            encoded @ self.scorer - (pooled @ self.scorer).repeat(sizes)
        )
        d_product = np.outer(d_logits, self.attention)
        d_content = d_product * gate * (1 - content**2)
        d_gate = d_product * content * gate * (1 - gate)
        d_encoded = (
            np.outer(weighted_errors, self.scorer)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_preactivation = d_encoded * (1 - encoded**2)
        return QualityModel(
            encoder=features.T @ d_preactivation,
            encoder_bias=d_preactivation.sum(axis=0),
            content=encoded.T @ d_content,
            gate=encoded.T @ d_gate,
            attention=d_logits @ (content * gate),
            scorer=errors @ pooled,
            scorer_bias=errors.sum(keepdims=True),
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 10_000,
    max_passages: int = 150_000,
    seed: int = 0,
) -> QualityModel:
    """Train on a sample of ``docs`` joined to ``labels`` on ``doc_id``. ``label_col`` is 1 for good and 0 for bad.

    The sample contains at most ``max_documents`` complete documents and ``max_passages`` passages in total. Features
    are extracted on the executors, so only the feature vectors (under 200 bytes per passage) are collected.

    Rows with a null label or id are excluded, and duplicate ids count once. Null text is treated as an empty string.
    Scores depend only on the text. If there are no labelled documents, every score is 0.5.
    """
    sample = sample_labelled_documents(
        docs,
        labels.select("doc_id", col(label_col).alias("good")),
        ["good"],
        max_documents,
        seed,
    )
    with Scratch() as scratch:
        featurized = map_batches(
            sample.select("draw", "good", encode_utf8()),
            _extract_features,
            "draw long, good int, size long, passages binary",
        )
        bags = scratch.store(featurized.filter(col("size") <= max_passages))
        running_totals = bags.select(
            "draw", F.sum("size").over(Window.orderBy("draw")).alias("so_far")
        )
        train_set = bags.join(
            broadcast(running_totals.filter(col("so_far") <= max_passages)),
            "draw",
            "left_semi",
        ).toArrow()
    features = np.frombuffer(
        b"".join(train_set["passages"].to_pylist()), np.float16
    ).reshape(-1, NUM_FEATURES)
    order = np.argsort(train_set["draw"].to_numpy())
    sizes = train_set["size"].to_numpy()
    return _train(
        features,
        offsets(sizes)[order],
        sizes[order],
        train_set["good"].to_numpy()[order],
        seed,
    )


def _extract_features(batches: Iterator[pa.RecordBatch]):
    for rows, texts in iter_row_chunks(batches):
        features, doc_offsets = extract_passage_features(texts)
        bags = [
            bag.tobytes()
            for bag in np.split(features.astype(np.float16), doc_offsets[1:-1])
        ]
        yield rows["draw"], rows["good"], np.diff(doc_offsets), bags


def _train(
    features: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
    seed: int,
) -> QualityModel:
    rng = np.random.default_rng(seed)
    model = QualityModel.untrained(rng)
    if not len(labels):
        return model
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step in range(1, STEPS + 1):
        batch = rng.choice(
            len(labels), min(BATCH_DOCUMENTS, len(labels)), replace=False
        )
        inputs = features[concat_ranges(starts[batch], sizes[batch])].astype(np.float64)
        grads = model.gradient(inputs, offsets(sizes[batch]), labels[batch])
        learning_rate = LEARNING_RATE * (1 - step / STEPS)
        for weights, grad, first_moment, second_moment in zip(
            model, grads, first_moments, second_moments
        ):
            first_moment += (1 - MOMENTUM) * (grad - first_moment)
            second_moment += (1 - SQUARE_MOMENTUM) * (grad**2 - second_moment)
            update = (
                first_moment
                / (1 - MOMENTUM**step)
                / (np.sqrt(second_moment / (1 - SQUARE_MOMENTUM**step)) + 1e-8)
            )
            weights -= learning_rate * (update + WEIGHT_DECAY * weights)
    return model
