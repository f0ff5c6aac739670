"""Test packing documents into sequences with power-of-two lengths."""

from collections import Counter, defaultdict

import pytest

from caudal.llm.packing import pack_documents, compute_sequence_lengths
from caudal.llm.queries import TOKENIZER_FILE
from caudal.llm.tokenizing import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    generate_prose,
    token_bytes,
    with_conflicting_columns,
)

ROWS = [*EDGE_CASE_DOCUMENTS, *((100 + i, generate_prose(i, i)) for i in range(80))]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(spark, TOKENIZER_FILE, end_id=2)


@pytest.fixture(scope="module")
def sequences(spark, vocabulary):
    docs = with_conflicting_columns(create_df(spark, ROWS)).repartition(3)
    packed_df = pack_documents(docs, vocabulary, max_length=64, batch_tokens=128)
    return packed_df.toArrow().sort_by("sequence_id").to_pylist()


@pytest.mark.parametrize(
    ("tokens", "lengths"), [(1, [1]), (8, [8]), (7, [4, 2, 1]), (21, [8, 8, 4, 1])]
)
def test_sequence_lengths_follow_binary_decomposition(tokens, lengths):
    assert compute_sequence_lengths(tokens, 8) == lengths


def test_every_token_is_packed_exactly_once(sequences):
    expected = Counter()
    for doc_id, text in ROWS:
        encoded_ids, start = token_bytes(text, 2), 0
        while remaining := len(encoded_ids) // 4 - start:
            length = min(64, 1 << remaining.bit_length() - 1)
            expected[
                doc_id,
                start,
                length,
                len(encoded_ids) // 4,
                encoded_ids[4 * start : 4 * (start + length)],
            ] += 1
            start += length
    assert Counter(tuple(row.values())[:5] for row in sequences) == expected


def test_sequences_are_numbered_by_length_bucket_and_batches_are_full(sequences):
    assert [row["sequence_id"] for row in sequences] == list(range(len(sequences)))
    batches_by_length = defaultdict(list)
    for row in sequences:
        batches_by_length[row["length"]].append(row["batch"])
    assert [row["length"] for row in sequences] == sorted(
        (row["length"] for row in sequences), reverse=True
    )
    for length, batch_ids in batches_by_length.items():
        assert batch_ids == [i // (128 // length) for i in range(len(batch_ids))]


def test_empty_input_returns_no_sequences(spark, vocabulary):
    assert pack_documents(create_df(spark, []), vocabulary).collect() == []


def test_max_length_must_be_a_power_of_two(spark, vocabulary):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(create_df(spark, []), vocabulary, max_length=100)
