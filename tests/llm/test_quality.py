"""Tests for the attention-based quality classifier."""

import numpy as np
import pytest

from caudal.llm.passages import NUM_FEATURES, extract_passage_features
from caudal.llm.quality import QualityModel, fit_quality_model
from caudal.llm.training import sample_labelled_documents
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    generate_low_quality_text,
    generate_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_text(doc_id: int) -> str:
    """Generate a document. Every third one is low quality, half of those only in the fifth of eight passages."""
    if doc_id % 3:
        return generate_prose(doc_id, 20 + doc_id * 37 % 500)
    return (
        generate_low_quality_text(doc_id // 6)
        if doc_id % 2
        else f"{generate_prose(doc_id, 256)} {generate_low_quality_text(doc_id // 6, 63)} {generate_prose(-doc_id, 193)}"
    )


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        create_df(
            spark,
            [
                *((doc_id, generate_text(doc_id)) for doc_id in range(100, 700)),
                *EDGE_CASE_DOCUMENTS,
            ],
        )
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(100, 500)] + [
        (7, 0),
        (9, 1),
        (1, None),
        (None, 1),
    ]
    return fit_quality_model(
        docs, with_conflicting_columns(create_df(spark, labels, LABELS_SCHEMA))
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = QualityModel(
        *(rng.normal(0, 0.4, weights.shape) for weights in QualityModel.untrained(rng))
    )
    passages = rng.random((9, NUM_FEATURES)) / 4
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(model):
        scores = model.forward(passages, offsets).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradient(passages, offsets, labels)._asdict().items():
        weights, perturbation = getattr(model, name), rng.normal(
            0, 1e-6, gradient.shape
        )
        loss_delta = compute_loss(
            model._replace(**{name: weights + perturbation})
        ) - compute_loss(model._replace(**{name: weights - perturbation}))
        assert loss_delta / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_passage_features_cover_full_text_and_are_independent_of_batching():
    texts = [
        text.encode()
        for text in (
            "",
            generate_prose(1, 64),
            " ",
            generate_prose(1, 65),
            "a a a a",
            "a a a a",
            generate_prose(3, 1000),
            "",
        )
    ]
    passages, offsets = extract_passage_features(texts)
    assert np.diff(offsets).tolist() == [1, 1, 1, 2, 1, 1, 16, 1]
    assert np.array_equal(
        passages, np.vstack([extract_passage_features([text])[0] for text in texts])
    )


def test_classifies_held_out_documents_including_those_with_one_low_quality_passage(
    docs, model
):
    scores = collect_sorted_tuples(
        docs.filter("doc_id BETWEEN 500 AND 699").select("doc_id", model.score())
    )
    assert (
        np.mean([(score >= 0.5) == (doc_id % 3 > 0) for doc_id, score in scores])
        >= 0.97
    )


def test_attention_locates_low_quality_passage_without_passage_labels(docs, model):
    mixed_quality_df = docs.filter("doc_id BETWEEN 500 AND 699 AND doc_id % 6 = 0")
    weights = np.array(
        [row[0] for row in mixed_quality_df.select(model.attention_weights()).collect()]
    )
    assert np.allclose(weights.sum(axis=1), 1)
    assert np.mean(weights.argmax(axis=1) == 4) >= 0.9


def test_end_of_long_document_affects_score(spark, model):
    clean_text = generate_prose(1, 20_000)
    docs = create_df(
        spark,
        [(1, clean_text), (2, f"{clean_text} {generate_low_quality_text(0, 3000)}")],
    )
    (_, clean_score), (_, mixed_quality_score) = collect_sorted_tuples(
        docs.select("doc_id", model.score())
    )
    assert mixed_quality_score < 0.3 < clean_score


def test_scores_all_edge_case_rows_and_treats_null_as_empty_text(spark, model):
    scores = collect_sorted_tuples(
        create_df(spark, EDGE_CASE_DOCUMENTS).select("doc_id", model.score())
    )
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[7] == pytest.approx(dict(scores)[-3])


def test_sample_is_bounded_and_independent_of_partitioning(spark, docs):
    labels_df = create_df(
        spark, [(doc_id, 1) for doc_id in range(2000)] * 2, LABELS_SCHEMA
    )
    samples = [
        sample_labelled_documents(df, labels_df, ["quality"], 25, 0)
        for df in (docs, docs.repartition(3))
    ]
    original_rows, repartitioned_rows = (
        collect_sorted_tuples(sample, "doc_id") for sample in samples
    )
    assert (
        original_rows == repartitioned_rows
        and len(set(original_rows)) == len(original_rows) == 25
    )


def test_scores_default_to_one_half_without_labels_and_empty_input_returns_no_rows(
    spark,
):
    model = fit_quality_model(create_df(spark, []), create_df(spark, [], LABELS_SCHEMA))
    assert collect_sorted_tuples(
        create_df(spark, [(1, "some text")]).select(model.score())
    ) == [(0.5,)]
    assert create_df(spark, []).select(model.score()).collect() == []


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, model, tmp_path):
    path = tmp_path / "quality.npz"
    docs = create_df(
        spark, [(1, generate_prose(1)), (2, generate_low_quality_text(2)), (3, None)]
    )
    model.save(spark, path)
    loaded = QualityModel.load(spark, path)
    assert collect_sorted_tuples(
        docs.select("doc_id", loaded.score())
    ) == collect_sorted_tuples(docs.select("doc_id", model.score()))
    with pytest.raises(FileExistsError):
        model.save(spark, path)
