"""Tests for tokenization and token file round trips."""

from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from caudal.llm import simple8b, tokenizing
from caudal.llm.queries import TOKENIZER_FILE
from caudal.llm.token_files import (
    Segment,
    read_token_files,
    read_token_range,
    write_token_files,
)
from caudal.llm.tokenizing import Vocabulary
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    generate_prose,
    token_bytes,
    with_conflicting_columns,
)

ROWS = [*EDGE_CASE_DOCUMENTS, *((1000 - i, generate_prose(i, i)) for i in range(60))]
EDGE_CASE_FRAGMENTS = [*"Σe\u0301'1! \n\x0b\x1c\x7f\x85\u00a0", "'s", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary(spark, TOKENIZER_FILE, end_id=1)


@pytest.fixture(scope="module")
def folder(spark, vocabulary, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus") / "token files ñ"
    write_token_files(
        with_conflicting_columns(create_df(spark, ROWS)),
        path,
        vocabulary,
        segment_ids=200,
    )
    return path


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encode_matches_full_text_tokenization_regardless_of_whitespace_sensitivity(
    spark, monkeypatch, name
):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 2000)
    vocabulary = Vocabulary(spark, name, end_id=5)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(
                st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=20
            ).map("".join)
        )
    )
    def assert_matches_tokenizer(texts):
        assert vocabulary.encode([text.encode() for text in texts]) == [
            token_bytes(text, 5, name) for text in texts
        ]

    assert_matches_tokenizer()


def test_all_rows_round_trip_in_doc_id_order(spark, folder):
    stored_rows = collect_sorted_tuples(
        read_token_files(spark, folder), "start", "doc_id", "n_tokens", "ids"
    )
    assert sorted((str(doc_id), ids) for _, doc_id, _, ids in stored_rows) == sorted(
        (str(doc_id), token_bytes(text, 1)) for doc_id, text in ROWS
    )
    assert [row[1] for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
        None,
    ]
    assert [4 * row[2] for row in stored_rows] == [len(row[3]) for row in stored_rows]
    assert [row[0] for row in stored_rows] == [
        0,
        *accumulate(row[2] for row in stored_rows[:-1]),
    ]


def test_files_decode_to_same_ids_without_spark(spark, folder):
    manifest_entries = collect_sorted_tuples(
        spark.read.parquet(str(folder / "manifest")), "file", "byte_offset", "n_bytes"
    )
    segments = [
        Segment.from_bytes((folder / name).read_bytes()[start : start + size])
        for name, start, size in manifest_entries
    ]
    assert len(segments) > len({name for name, *_ in manifest_entries}) > 1
    expected = b"".join(
        ids
        for _, ids in collect_sorted_tuples(
            read_token_files(spark, folder), "start", "ids"
        )
    )
    assert (
        b"".join(simple8b.decode(segment.coded).tobytes() for segment in segments)
        == expected
    )


def test_reads_token_ranges_across_blocks_segments_and_files(spark, folder):
    corpus = b"".join(
        ids
        for _, ids in collect_sorted_tuples(
            read_token_files(spark, folder), "start", "ids"
        )
    )
    num_tokens = len(corpus) // 4
    for start, stop in [
        (-5, 3),
        (50_001, 53_000),
        (num_tokens - 3000, num_tokens + 9),
        (7, 7),
        (num_tokens, num_tokens + 1),
    ]:
        chunks, clamped_start = collect_sorted_tuples(
            read_token_range(spark, folder, start, stop)
        ), max(start, 0)
        assert (
            b"".join(ids for *_, ids in chunks) == corpus[4 * clamped_start : 4 * stop]
        )
        assert all(
            count and ids == corpus[4 * offset : 4 * (offset + count)]
            for offset, count, ids in chunks
        )


def test_detects_corrupt_segment(spark, folder):
    name, _, size = collect_sorted_tuples(
        spark.read.parquet(str(folder / "manifest")), "file", "byte_offset", "n_bytes"
    )[0]
    # Flip one bit to simulate corruption.
    content = bytearray((folder / name).read_bytes()[:size])
    content[size // 2] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        Segment.from_bytes(bytes(content))


def test_rejects_non_empty_output_directory(spark, vocabulary, folder):
    with pytest.raises(FileExistsError):
        write_token_files(create_df(spark, ROWS[:1]), folder, vocabulary)


def test_empty_input_round_trips(spark, vocabulary, tmp_path):
    write_token_files(create_df(spark, []), tmp_path, vocabulary)
    assert read_token_files(spark, tmp_path).collect() == []
