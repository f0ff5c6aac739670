"""Test the corpus pipeline stages on a synthetic corpus with known cases. The toxic word is made up for the tests."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    replace_words,
    generate_low_quality_text,
    generate_prose,
    table,
    token_bytes,
)

SCHEMA = "doc_id long, text string, source string, score string, size string"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

CLEAN_DOCS = {
    doc_id: generate_prose(doc_id, 60 + doc_id % 90) for doc_id in range(300)
} | {300: generate_prose(300, 30_000)}
TOXIC_DOCS = {
    doc_id: f"{generate_prose(doc_id, 40)} zorgub {generate_prose(-doc_id, 30)}"
    for doc_id in range(1000, 1060)
}
LOW_QUALITY_DOCS = {
    doc_id: generate_low_quality_text(doc_id) for doc_id in range(2000, 2060)
} | {2060: None, 2061: "", 2062: None, 2063: ""}
DUPLICATE_DOCS = {
    3000 + doc_id: replace_words(CLEAN_DOCS[doc_id], doc_id, doc_id % 2)
    for doc_id in range(40)
}


def get_source(doc_id: int) -> str | None:
    return ("rare", None, "web", "web", "web", "web", "web")[doc_id % 7]


def write_corpus(folder, texts: dict) -> str:
    rows = [
        (doc_id, text, get_source(doc_id), "extra", None)
        for doc_id, text in texts.items()
    ]
    labels = [
        (doc_id, int(doc_id not in LOW_QUALITY_DOCS), int(doc_id in TOXIC_DOCS))
        for doc_id in texts
        if doc_id % 10 != 9
    ]
    pq.write_table(table(rows + rows[:3], SCHEMA), folder / "documents.parquet")
    pq.write_table(table(labels, LABELS_SCHEMA), folder / "labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list[dict]]:
    """Run the pipeline once and return each stage's output rows, keyed by stage name."""
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, folder: stage_inputs.append(docs.toArrow()) or stage(
            spark, docs, folder
        )

    folder = write_corpus(
        tmp_path_factory.mktemp("corpus"),
        CLEAN_DOCS | TOXIC_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS,
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        final_output = corpus_pipeline.run(spark, folder).toArrow()
    return {
        name: output.to_pylist()
        for (name, _), output in zip(
            corpus_pipeline.STAGES, [*stage_inputs[1:], final_output], strict=True
        )
    }


def test_each_filter_drops_only_its_target_documents(results):
    ids_by_stage = {
        name: sorted(row["doc_id"] for row in rows) for name, rows in results.items()
    }
    assert ids_by_stage["toxicity"] == sorted(
        [*CLEAN_DOCS, *LOW_QUALITY_DOCS, *DUPLICATE_DOCS, 0, 1, 2]
    )
    assert ids_by_stage["quality"] == sorted([*CLEAN_DOCS, *DUPLICATE_DOCS, 0, 1, 2])
    assert ids_by_stage["near_duplicates"] == sorted(CLEAN_DOCS)


def test_stages_before_packing_preserve_row_values(results):
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS
    for rows in list(results.values())[:-1]:
        for row in rows:
            assert tuple(row.values()) == (
                row["doc_id"],
                texts[row["doc_id"]],
                get_source(row["doc_id"]),
                "extra",
                None,
            )


def test_mixing_upsamples_rare_source_and_downsamples_large_source(results):
    sample_counts = Counter(row["doc_id"] for row in results["mixing"])
    assert {
        sample_counts[doc_id] for doc_id in CLEAN_DOCS if get_source(doc_id) == "rare"
    } == {3}
    assert {
        sample_counts[doc_id] for doc_id in CLEAN_DOCS if get_source(doc_id) == "web"
    } == {0, 1}


def test_every_document_occurrence_is_packed(results):
    packed_bytes = Counter()
    expected_bytes = Counter()
    for row in results["packing"]:
        assert (
            row["ids"]
            == token_bytes(CLEAN_DOCS[row["doc_id"]], 2)[4 * row["start"] :][
                : 4 * row["length"]
            ]
        )
        packed_bytes[row["doc_id"]] += len(row["ids"])
    for row in results["mixing"]:
        expected_bytes[row["doc_id"]] += len(token_bytes(row["text"], 2))
    assert packed_bytes == expected_bytes


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).collect() == []
