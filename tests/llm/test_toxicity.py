"""Tests for the toxicity classifier chain. The abusive words are synthetic, apart from one mild English insult."""

import random

import numpy as np
import pytest

from caudal.llm.logistic import SparseMatrix, fit_logistic
from caudal.llm.quality import QualityModel
from caudal.llm.toxicity import (
    CATEGORY_SEEDS,
    ToxicityChain,
    fit_chain_classifiers,
    fit_toxicity_chain,
)
from caudal.llm.training import sigmoid
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    replace_words,
    create_df,
    generate_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"
CATEGORIES = ("insult", "threat", "toxic")
INSULTS = ("idiot", "zorgub", "fleb", "wuzzlé")
THREATS = ("grakk", "yuxbane")


def example(doc_id: int) -> tuple[str, int, int]:
    rng = random.Random(doc_id)
    words = generate_prose(doc_id, 20 + doc_id % 150).split()
    has_insult = doc_id % 7 == 0
    has_threat = doc_id % 11 == 0
    for word in rng.choices(INSULTS, k=2 * has_insult) + rng.choices(
        THREATS, k=2 * has_threat
    ):
        words.insert(rng.randrange(len(words)), word)
    return " ".join(words), int(has_insult), int(has_threat)


EXAMPLES = {doc_id: example(doc_id) for doc_id in range(100, 1600)}
# Add many near-duplicates of one insulting document. They must not cause its benign words to score as toxic.
EXAMPLES |= {
    -seed: (replace_words(example(147)[0], seed, 1), 1, 0) for seed in range(10, 700)
}
TRAINING_LABELS = [
    (doc_id, *labels, max(labels))
    for doc_id, (_, *labels) in EXAMPLES.items()
    if doc_id < 1200
]


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        create_df(
            spark,
            [
                *((doc_id, row[0]) for doc_id, row in EXAMPLES.items()),
                *EDGE_CASE_DOCUMENTS,
            ],
        )
    )


@pytest.fixture(scope="module")
def chain(spark, docs):
    labels_df = create_df(
        spark,
        [
            *TRAINING_LABELS,
            *TRAINING_LABELS[:5],
            (7, 0, 0, 0),
            (9, None, 1, 1),
            (None, 1, 1, 1),
        ],
        LABELS_SCHEMA,
    )
    return fit_toxicity_chain(docs, with_conflicting_columns(labels_df), CATEGORIES)


def chances(df, chain) -> list[tuple]:
    return collect_sorted_tuples(
        df.select("doc_id", chain.probabilities().alias("chances")),
        "doc_id",
        "chances.*",
    )


def test_logistic_regression_converges_to_near_zero_gradient():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 4))
    sample_weights = rng.integers(0, 3, 300)
    prior_stddevs = np.array([1, 2, 3, 9.0])
    labels = rng.random(300) < sigmoid(features @ [2, -1, 0, 1])
    empty_matrix = SparseMatrix(
        np.zeros(0, int), np.zeros(0, int), np.zeros(0), (300, 0)
    )
    weights = fit_logistic(
        empty_matrix.beside(features), labels, sample_weights, prior_stddevs
    )
    assert (
        np.abs(
            features.T @ (sample_weights * (sigmoid(features @ weights) - labels))
            + weights / prior_stddevs**2
        ).max()
        < 0.1
    )


def test_chain_weights_upstream_classifier_by_out_of_fold_performance():
    labels = np.random.default_rng(0).integers(0, 2, 400)

    def fit_upstream_weight(term_indices):
        features = SparseMatrix(np.arange(400), term_indices, np.ones(400), (400, 400))
        return fit_chain_classifiers(
            features, np.column_stack([labels, labels]), np.arange(400) % 5
        )[1][-1]

    # A unique term per document only lets the model memorize labels; a term shared by a whole class generalizes.
    assert fit_upstream_weight(np.arange(400)) < 1 < 3 < fit_upstream_weight(labels)


def test_every_category_has_high_accuracy_on_held_out_documents(docs, chain):
    held_out_scores = chances(docs.filter("doc_id BETWEEN 1200 AND 1599"), chain)
    expected = np.array(
        [
            (*EXAMPLES[doc_id][1:], max(EXAMPLES[doc_id][1:]))
            for doc_id, *_ in held_out_scores
        ]
    )
    assert ((np.array(held_out_scores)[:, 1:] > 0.5) == expected).mean(
        axis=0
    ).min() >= 0.99


def test_detects_toxicity_despite_case_punctuation_inflection_and_long_prefix(
    spark, chain
):
    texts = [
        "“ZORGUB”, ¡WUZZLÉ!",
        "zorgubs and yuxbanes",
        "ka lo " * 100_000 + "grakk yuxbane",
    ]
    assert all(
        row[-1] > 0.5
        for row in chances(create_df(spark, list(enumerate(texts))), chain)
    )


def test_scores_all_edge_case_rows_as_non_toxic(spark, chain):
    scores = chances(create_df(spark, EDGE_CASE_DOCUMENTS), chain)
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row[-1] < 0.5 for row in scores
    )


def test_seed_words_split_single_label_into_categories(spark, docs):
    chain = fit_toxicity_chain(
        docs,
        create_df(spark, TRAINING_LABELS, LABELS_SCHEMA),
        seeds=CATEGORY_SEEDS,
        max_documents=1500,
    )
    assert chain.categories == ("insult", "contempt", "threat", "toxic")
    scores = chances(
        create_df(
            spark,
            [
                (1, "idiot fleb"),
                (2, "grakk yuxbane"),
                (3, "a stupid garbage collector"),
            ],
        ),
        chain,
    )
    assert (np.array(scores)[:, 1:] > 0.5).tolist() == [
        [1, 0, 0, 1],
        [0, 0, 0, 1],
        [0, 0, 0, 0],
    ]


def test_scores_default_to_one_half_without_labels_and_empty_input_returns_no_rows(
    spark,
):
    chain = fit_toxicity_chain(
        create_df(spark, []), create_df(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert chances(create_df(spark, [(1, "some text")]), chain) == [(1, 0.5, 0.5, 0.5)]
    assert chances(create_df(spark, []), chain) == []


def test_saved_chain_round_trips_and_cannot_be_loaded_as_quality_model(
    spark, chain, tmp_path
):
    path = tmp_path / "toxicity.npz"
    docs = create_df(spark, [(1, "zorgub fleb"), (2, generate_prose(2)), (3, None)])
    chain.save(spark, path)
    loaded = ToxicityChain.load(spark, path)
    assert loaded.categories == CATEGORIES and chances(docs, loaded) == chances(
        docs, chain
    )
    with pytest.raises(ValueError, match="no quality model"):
        QualityModel.load(spark, path)
