"""Toxicity scoring with a classifier chain (Read et al., 2011).

Each category has a logistic model over a text's term densities and the predicted probabilities of the preceding
categories. Training uses out-of-fold probabilities, so later classifiers rely on them only to the extent that they
generalize to unseen texts.
"""

import re
import string
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from os import PathLike
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    greatest,
    lit,
    min_by,
    sqrt,
    try_divide,
    when,
)

from caudal.llm.arrays import sorted_unique, offsets
from caudal.llm.logistic import SparseMatrix, fit_logistic
from caudal.llm.minhash import compute_shingle_sets
from caudal.llm.training import (
    apply_to_texts,
    sample_labelled_documents,
    load_arrays,
    save_arrays,
    sigmoid,
)
from caudal.llm.words import Words
from caudal.llm.workers import map_batches, iter_row_chunks, encode_utf8
from caudal.operators.frames import run_with_observation
from caudal.storage.workspace import Scratch

MODEL_KIND = "toxicity chain"

# English seed words for deriving toxicity subcategories when the labels are only toxic or non-toxic.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": (
        "beat",
        "destroy",
        "hurt",
        "kill",
        "murder",
        "shoot",
        "stab",
        "strangle",
    ),
}

# A term is a whole word or a byte prefix of it, which also matches its inflections and compounds.
TERM_PREFIXES = (None, 4, 6)
# Feature selection thresholds: a term's document frequency within a category, the z-score of that frequency, and
# its odds ratio. These exclude words that are merely common in a language or in long texts.
MIN_SUPPORT = 3
MIN_SURPRISE = 4.0
MIN_ODDS_RATIO = 3.0
# Term density is the count per DENSITY_WORDS words, smoothed by adding PADDING_WORDS to the text length.
DENSITY_WORDS, PADDING_WORDS = 400, 100
# Densities are clipped to this range so that a long text can't dilute a term and a repeated word can't dominate.
DENSITY_RANGE = (1.0, 8.0)

# Prior scales for term weights (per unit of log odds ratio), preceding category weights, and the bias.
TERM_SPREAD = 0.5
CATEGORY_SPREAD = 3.0
BIAS_SPREAD = 10.0

_SEPARATORS = bytes(range(0x21)) + string.punctuation.encode()
# Latin-1 symbols and spaces, general punctuation, and the CJK space, comma and full stop.
_UNICODE_PUNCTUATION = re.compile(r"[\x80-\xbf\u2000-\u206f\u3000-\u3002]")
_FILTER_BITS = 18


class ToxicityChain(NamedTuple):
    """A fitted chain: ``categories`` in chain order, sorted term hashes in ``terms``, and per-classifier ``weights``.

    Each classifier has one weight per term, one for the bias, and one per preceding category.
    """

    categories: tuple[str, ...]
    terms: np.ndarray
    weights: list[np.ndarray]

    @classmethod
    def load(cls, spark: SparkSession, path: str | PathLike) -> "ToxicityChain":
        """Load a chain written by ``save``."""
        arrays = load_arrays(spark, path, MODEL_KIND)
        categories = tuple(arrays["categories"].tolist())
        return cls(
            categories,
            arrays["terms"],
            [arrays[f"link_{i}"] for i in range(len(categories))],
        )

    def save(self, spark: SparkSession, path: str | PathLike) -> None:
        """Write the chain to a new file, so that other corpora can be scored consistently and without labels."""
        named_weights = {f"link_{i}": weights for i, weights in enumerate(self.weights)}
        save_arrays(
            spark,
            path,
            MODEL_KIND,
            {
                "categories": np.array(self.categories),
                "terms": self.terms,
                **named_weights,
            },
        )

    def probabilities(self, text: Column | str = "text") -> Column:
        """Return a struct of per-category probabilities for each full text. Null is scored as an empty string."""
        fields = ", ".join(f"`{category}` double" for category in self.categories)
        return apply_to_texts(self._predict, f"struct<{fields}>", text)

    def _predict(self, texts: list[bytes]) -> pa.Array:
        term_matrix = _build_term_matrix(texts, self.terms)
        chain_features = np.ones((len(texts), 1))
        for weights in self.weights:
            chain_features = np.column_stack(
                [
                    chain_features,
                    sigmoid(term_matrix.beside(chain_features).times(weights)),
                ]
            )
        return pa.StructArray.from_arrays(
            list(chain_features.T[1:].copy()), self.categories
        )


def fit_toxicity_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seeds: Mapping[str, Sequence[str]] | None = None,
    max_documents: int = 30_000,
    max_terms: int = 4096,
    max_entries: int = 1_000_000,
    n_folds: int = 5,
    seed: int = 0,
) -> ToxicityChain:
    """Fit a chain on the binary ``categories`` columns of ``labels``, in order, joined to ``docs`` on ``doc_id``.

    ``seeds`` prepends weakly labelled categories: a document is positive for one if it is positive for the last of
    ``categories`` and contains one of its seed words. Seed words only derive labels; scoring never uses them directly.

    Training samples at most ``max_documents`` full texts and approximately deduplicates them. Terms are counted on
    the executors. The driver collects only each text's densities for the ``max_terms`` most informative terms, or
    for fewer terms if the matrix would exceed ``max_entries`` nonzero entries.

    Rows with a null label or id are dropped, and duplicate ids count once. A null text is treated as empty.
    Other columns are ignored. A category with no positive examples gets a probability near 0, and with no labelled
    documents every probability is exactly 0.5.
    """
    seeds = seeds or {}
    label_cols = [f"label_{i}" for i in range(len(categories))]
    label_exprs = [
        *(
            col(label_cols[-1]) * _contains_any_word(words).cast("int")
            for words in seeds.values()
        ),
        *map(col, label_cols),
    ]
    renamed_labels = labels.select("doc_id", *categories).toDF("doc_id", *label_cols)
    sample = sample_labelled_documents(
        docs, renamed_labels, label_cols, max_documents, seed
    )
    with Scratch() as scratch:
        examples, (n_examples, *positive_counts) = run_with_observation(
            scratch.store,
            _deduplicate_examples(
                sample.select("draw", array(*label_exprs).alias("marks"), encode_utf8())
            ),
            f"struct(count(*), {', '.join(f'count_if(marks[{i}] = 1)' for i in range(len(label_exprs)))})",
        )
        terms = _select_informative_terms(
            examples,
            [count / max(n_examples, 1) for count in positive_counts],
            max_terms,
            max_entries,
        )
        schema = (
            "draw long, marks array<int>, terms array<int>, densities array<double>"
        )
        collected = (
            map_batches(examples, partial(_vectorize_batches, terms=terms), schema)
            .toArrow()
            .sort_by("draw")
        )

    term_indices = collected["terms"].combine_chunks()
    densities = collected["densities"].combine_chunks()
    rows = term_indices.value_parent_indices().to_numpy()
    columns = term_indices.flatten().to_numpy().astype(np.intp)
    term_matrix = SparseMatrix(
        rows, columns, densities.flatten().to_numpy(), (n_examples, len(terms))
    )
    targets = (
        collected["marks"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(n_examples, len(label_exprs))
    )
    return ToxicityChain(
        (*seeds, *categories),
        terms,
        fit_chain_classifiers(term_matrix, targets, np.arange(n_examples) % n_folds),
    )


def fit_chain_classifiers(
    present: SparseMatrix, targets: np.ndarray, fold_ids: np.ndarray
) -> list[np.ndarray]:
    """Fit weights for each column of ``targets``, adding preceding columns' out-of-fold probabilities as features."""
    chain_features = np.ones((len(targets), 1))
    chain_weights = []
    for target in targets.T:
        features = present.beside(chain_features)
        fit = partial(_fit_classifier, features, present, target)
        chain_weights.append(fit(np.ones(len(target))))
        if len(chain_weights) < targets.shape[1]:
            logits = np.zeros(len(target))
            for fold in np.unique(fold_ids):
                holdout_mask = fold_ids == fold
                logits[holdout_mask] = features.times(fit(1.0 - holdout_mask))[
                    holdout_mask
                ]
            chain_features = np.column_stack([chain_features, sigmoid(logits)])
    return chain_weights


def _fit_classifier(
    features: SparseMatrix,
    present: SparseMatrix,
    target: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    """Fit one logistic model, scaling each term's prior by its log odds ratio (Wang and Manning, 2012)."""
    positive_rate = (counts @ target + 1) / (counts.sum() + 2)
    indicators = present._replace(values=np.ones(len(present.values)))
    positive_counts = indicators.transposed_times(counts * target)
    negative_counts = indicators.transposed_times(counts * (1 - target))
    log_odds_ratio = np.log(
        (positive_counts / positive_rate + 1)
        / (negative_counts / (1 - positive_rate) + 1)
    )
    category_scales = np.full(features.shape[1] - present.shape[1] - 1, CATEGORY_SPREAD)
    prior_scales = np.concatenate(
        [TERM_SPREAD * np.maximum(log_odds_ratio, 0), [BIAS_SPREAD], category_scales]
    )
    return fit_logistic(features, target, counts, prior_scales)


def _contains_any_word(words: Sequence[str]) -> Column:
    return col("text").rlike(rf"(?iu)\b(?:{'|'.join(map(re.escape, words))})\b")


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per label set and minimum shingle hash, which most near-duplicates of a text share."""

    def add_min_hash(batches: Iterator[pa.RecordBatch]):
        for rows, texts in iter_row_chunks(batches):
            shingles, row_offsets = compute_shingle_sets(texts, 5)
            min_hashes = np.where(
                np.diff(row_offsets) > 0,
                np.append(shingles.view(np.int64), 0)[row_offsets[:-1]],
                0,
            )
            yield min_hashes, *rows.columns

    keyed = map_batches(
        examples, add_min_hash, "least long, draw long, marks array<int>, text binary"
    )
    deduplicated = keyed.groupBy("least", "marks").agg(
        F.min("draw").alias("draw"), min_by("text", "draw").alias("text")
    )
    return deduplicated.drop("least")


def _select_informative_terms(
    examples: DataFrame,
    positive_rates: Sequence[float],
    max_terms: int,
    max_entries: int,
) -> np.ndarray:
    """Select the terms most overrepresented in any category, by z-score against that category's positive rate."""
    count_cols = [f"in_{i}" for i in range(len(positive_rates))]
    schema = ", ".join(f"{name} long" for name in ["term", "total", *count_cols])
    sums = [F.sum(name).alias(name) for name in ["total", *count_cols]]
    counts = map_batches(examples, _count_terms, schema).groupBy("term").agg(*sums)
    total, z_scores = col("total"), [lit(0.0)]
    for positive_count, rate in zip(map(col, count_cols), positive_rates):
        z_score = try_divide(
            positive_count - total * rate, sqrt(total * rate * (1 - rate))
        )
        meets_odds_ratio = (
            positive_count * (1 - rate)
            >= MIN_ODDS_RATIO * (total - positive_count) * rate
        )
        z_scores.append(
            when((positive_count >= MIN_SUPPORT) & meets_odds_ratio, z_score)
        )
    candidates = counts.withColumn("surprise", greatest(*z_scores)).filter(
        col("surprise") >= MIN_SURPRISE
    )
    top_terms = candidates.orderBy(desc("surprise"), "term").take(max_terms)
    within_limit = np.cumsum([row.total for row in top_terms]) <= max_entries
    return np.sort(np.array([row.term for row in top_terms], np.int64)[within_limit])


def _count_terms(batches: Iterator[pa.RecordBatch]):
    """Yield each term's document frequency, overall and per category, for each chunk of examples."""
    for rows, texts in iter_row_chunks(batches):
        targets = rows["marks"].flatten().to_numpy().reshape(len(texts), -1)
        text_indices, terms = _hash_terms(texts)
        unique_terms, inverse = np.unique(terms, return_inverse=True)
        term_idx, row_idx = np.divmod(
            sorted_unique(inverse * len(texts) + text_indices), len(texts)
        )
        yield unique_terms, np.bincount(term_idx), *(
            np.bincount(term_idx, target[row_idx]).astype(np.int64)
            for target in targets.T
        )


def _vectorize_batches(batches: Iterator[pa.RecordBatch], terms: np.ndarray):
    for rows, texts in iter_row_chunks(batches):
        term_matrix = _build_term_matrix(texts, terms)
        row_offsets = offsets(np.bincount(term_matrix.rows, minlength=len(texts)))[1:-1]
        columns = term_matrix.columns.astype(np.int32)
        yield rows["draw"], rows["marks"], np.split(columns, row_offsets), np.split(
            term_matrix.values, row_offsets
        )


def _build_term_matrix(texts: list[bytes], vocabulary: np.ndarray) -> SparseMatrix:
    """Build a sparse document-term matrix of densities. ``vocabulary`` must be sorted."""
    text_indices, terms = _hash_terms(texts)
    # A lookup table on the low hash bits filters out nearly all terms before the binary search.
    bit_mask = (1 << _FILTER_BITS) - 1
    prefilter = np.zeros(1 << _FILTER_BITS, bool)
    prefilter[vocabulary & bit_mask] = True
    prefix_idx, word_idx = np.nonzero(prefilter[terms & bit_mask])
    columns = np.minimum(
        np.searchsorted(vocabulary, terms[prefix_idx, word_idx]), len(vocabulary) - 1
    )
    flat_indices = (text_indices[word_idx] * len(vocabulary) + columns)[
        vocabulary[columns] == terms[prefix_idx, word_idx]
    ]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows, columns = np.divmod(flat_indices, len(vocabulary))
    densities = (
        counts * DENSITY_WORDS / (np.bincount(text_indices)[rows] + PADDING_WORDS)
    )
    return SparseMatrix(
        rows, columns, densities.clip(*DENSITY_RANGE), (len(texts), len(vocabulary))
    )


def _hash_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's text index and one row of word hashes per prefix length, ignoring case and punctuation."""
    normalized = [
        _UNICODE_PUNCTUATION.sub(" ", text.decode(errors="replace")).casefold().encode()
        for text in texts
    ]
    words = Words(normalized, _SEPARATORS)
    hashes = [
        words.hashes(prefix) + np.uint64(prefix_idx)
        for prefix_idx, prefix in enumerate(TERM_PREFIXES)
    ]
    return words.owners(), np.array(hashes).view(np.int64)
