"""Test weighted source mixing."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest

from caudal.llm.mixing import assign_cyclic_weights, mix_sources
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    generate_prose,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"
WEIGHT_SCHEMA = "source string, weight double"
BLOCK_SIZE = 50

# The sources have 9,000, 100, 500, 2,000 and 400 words. Two are too small for their weights, and one has no weight.
DOCUMENT_COUNTS = {"large": 450, "tiny": 5, "small": 25, None: 100, "unlisted": 20}
WEIGHTS = [
    ("large", 1.0),
    ("tiny", 5.0),
    ("small", 1.0),
    (None, 0.5),
    (None, 0.5),
    ("absent", 9.0),
]
TARGETS = {"large": 5100, "tiny": 300, "small": 1500, None: 5100, "unlisted": 0}
SOURCES = [source for source, count in DOCUMENT_COUNTS.items() for _ in range(count)]
ROWS = [
    (doc_id, generate_prose(doc_id, 10 + doc_id % 5 * 5), source)
    for doc_id, source in enumerate(SOURCES)
]
SEGMENT_COLUMNS = ("slot", "offset", "source", "doc_id", "epoch", "start", "length")


@pytest.fixture(scope="module")
def mixture(spark):
    docs = with_conflicting_columns(create_df(spark, ROWS, SCHEMA))
    return mix_sources(
        docs, create_df(spark, WEIGHTS, WEIGHT_SCHEMA), block_words=BLOCK_SIZE
    )


@pytest.fixture(scope="module")
def pieces(mixture):
    return collect_sorted_tuples(mixture.pieces, *SEGMENT_COLUMNS)


def test_assigns_cyclic_weights_in_code_point_order_with_nulls_last(spark):
    docs = create_df(
        spark,
        [(1, "", source) for source in ("b", None, "🙂", "Z", "\uffff", "b", "")],
        SCHEMA,
    )
    assert dict(collect_sorted_tuples(assign_cyclic_weights(docs, (5, 2, 1)))) == {
        "": 5,
        "Z": 2,
        "b": 1,
        "\uffff": 5,
        "🙂": 2,
        None: 1,
    }


def test_redistributes_small_source_shortfall_and_meets_all_targets(mixture):
    words_by_source = Counter()
    for row in mixture.taken().collect():
        assert row.target == pytest.approx(TARGETS[row.source])
        assert row.source_size == 20 * DOCUMENT_COUNTS[row.source]
        full_epochs = TARGETS[row.source] // row.source_size
        assert full_epochs * row.size <= row.taken <= min(full_epochs + 1, 3) * row.size
        words_by_source[row.source] += row.taken
    assert words_by_source == TARGETS


def test_slots_follow_van_der_corput_sequence_over_cumulative_weights(pieces):
    block_sources = [
        source
        for source in (None, "large", "small", "tiny")
        for _ in range(TARGETS[source] // BLOCK_SIZE)
    ]
    points = {slot: int(f"{slot:08b}"[::-1], 2) for slot in range(256)}
    expected = {
        (slot, block_sources[point])
        for slot, point in points.items()
        if point < len(block_sources)
    }
    assert {(segment[0], segment[2]) for segment in pieces} == expected


def test_every_mixture_prefix_preserves_source_proportions(pieces):
    schedule = [segment[2] for segment in pieces if segment[1] == 0]
    for source, target in TARGETS.items():
        cumulative_counts = accumulate(
            slot_source == source for slot_source in schedule
        )
        assert (
            max(
                abs(count - num_slots * target / 12_000)
                for num_slots, count in enumerate(cumulative_counts, 1)
            )
            < 3
        )


def test_blocks_are_full_and_words_are_not_reused_within_an_epoch(pieces):
    words_by_slot = Counter()
    used_positions = defaultdict(list)
    for slot, offset, _, doc_id, epoch, start, length in pieces:
        assert offset == words_by_slot[slot]
        words_by_slot[slot] += length
        used_positions[doc_id, epoch] += range(start, start + length)
    assert set(words_by_slot.values()) == {BLOCK_SIZE}
    assert all(
        positions == list(range(len(positions)))
        for positions in used_positions.values()
    )
    doc_order = [
        doc_id for doc_id, epoch in used_positions if SOURCES[doc_id] == "large"
    ]
    assert doc_order != sorted(doc_order)


def test_mixture_is_independent_of_row_order_and_partitioning(
    spark, pieces, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr("caudal.llm.mixing.SLICES_PER_TASK", 1)
    docs = create_df(spark, ROWS[::-1], SCHEMA).repartition(5)
    assert (
        collect_sorted_tuples(
            mix_sources(
                docs, create_df(spark, WEIGHTS, WEIGHT_SCHEMA), block_words=BLOCK_SIZE
            ).pieces,
            *SEGMENT_COLUMNS,
        )
        == pieces
    )


def test_returns_whole_documents_in_mixture_order(spark, mixture, pieces):
    docs = with_conflicting_columns(create_df(spark, ROWS, SCHEMA))
    sampled_word_counts = Counter()
    for *_, doc_id, epoch, _, length in pieces:
        sampled_word_counts[doc_id, epoch] += length
    mixed_df = mixture.documents(docs)
    assert mixed_df.columns == docs.columns
    expected = [
        ROWS[doc_id]
        for (doc_id, _), num_words in sampled_word_counts.items()
        if 2 * num_words >= len(ROWS[doc_id][1].split())
    ]
    assert [row[:3] for row in mixed_df.collect()] == expected


def test_each_edge_case_row_counts_as_a_document(spark):
    docs = create_df(
        spark,
        [(*row, None) for row in EDGE_CASE_DOCUMENTS] + [(20, None, "wordless")],
        SCHEMA,
    )
    mixture = mix_sources(
        docs, assign_cyclic_weights(docs, (1,)), share=5, max_repeats=2
    )
    word_counts = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in [*EDGE_CASE_DOCUMENTS, (20, None)]
    ]
    assert Counter(
        collect_sorted_tuples(mixture.taken(), "doc_id", "size", "taken")
    ) == Counter((*row, 2 * row[1]) for row in word_counts)
    non_blank_rows = [row for row in EDGE_CASE_DOCUMENTS if (row[1] or "").strip()]
    assert Counter(
        collect_sorted_tuples(mixture.documents(docs), "doc_id", "text")
    ) == Counter(2 * non_blank_rows)


def test_empty_input_returns_empty_mixture(spark):
    docs = create_df(spark, [], SCHEMA)
    assert mix_sources(docs, assign_cyclic_weights(docs, (1,))).taken().collect() == []
