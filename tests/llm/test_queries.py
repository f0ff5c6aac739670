"""Tests for the corpus queries on sample data, checked against plain SQL, brute force or held-out labels."""

import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from caudal.llm import plain_sql, queries
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.llm.corpus import token_bytes

# License notices that occur in the sample documents.
NOTICES = {
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "Apache License, Version 2.0": "Apache-2.0",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "GNU General Public License, version 3": "GPL-3.0",
    "under the MIT License": "MIT",
}


def column_by_id(data_dir, table_name: str, column: str) -> dict:
    table = pq.read_table(Path(data_dir, f"{table_name}.parquet"))
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


@pytest.fixture(scope="module")
def larger_dir(sample_dir):
    return str(Path(sample_dir).with_name("sf0.1"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.top_inner_products, plain_sql.TOP_INNER_PRODUCTS_SQL),
        (queries.near_duplicate_components, plain_sql.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.url_verdicts, plain_sql.URL_RULE_VERDICTS_SQL),
    ],
    ids=["top_inner_products", "near_duplicate_components", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        assert_same_rows(
            query(spark, sample_dir).drop("blocked_alias"),
            connection.sql(statement).to_arrow_table(),
        )


def test_stored_tokens_match_tokenizer_output(spark, sample_dir):
    encoded_by_id = {
        doc_id: token_bytes(text, 1)
        for doc_id, text in column_by_id(sample_dir, "documents", "text").items()
    }
    token_counts = [len(encoded) // 4 for encoded in encoded_by_id.values()]
    expected = list(
        zip(
            encoded_by_id,
            [0, *accumulate(token_counts)],
            token_counts,
            map(zlib.crc32, encoded_by_id.values()),
        )
    )
    assert (
        collect_sorted_tuples(queries.compute_stored_token_digests(spark, sample_dir))
        == expected
    )


def test_packed_chunks_cover_all_token_ids(spark, sample_dir):
    texts = column_by_id(sample_dir, "documents", "text")
    packed_counts = Counter()
    chunks = collect_sorted_tuples(
        queries.compute_packed_sequence_digests(spark, sample_dir)
    )
    for doc_id, start, length, checksum, num_tokens, _, offset, _ in chunks:
        encoded = token_bytes(texts[doc_id], 2)
        assert (start, offset, 4 * num_tokens, 4096 % length) == (
            packed_counts[doc_id],
            0,
            len(encoded),
            0,
        )
        assert checksum == zlib.crc32(encoded[4 * start : 4 * (start + length)])
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(token_bytes(text, 2)) // 4 for doc_id, text in texts.items()
    }


def test_nearest_embeddings_meet_recall_target(spark, larger_dir):
    embeddings_by_id = column_by_id(larger_dir, "embeddings", "embedding")
    ids = np.array(list(embeddings_by_id))
    vectors = np.array(list(embeddings_by_id.values()))
    expected = {
        (query_id, neighbour_id)
        for query_id in ids[ids % 100 == 0].tolist()
        for neighbour_id in ids[
            np.argsort(np.linalg.norm(vectors - embeddings_by_id[query_id], axis=1))[
                1:11
            ]
        ].tolist()
    }
    actual = collect_sorted_tuples(
        queries.find_nearest_embeddings(spark, larger_dir), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


@pytest.mark.parametrize(
    ("query", "verdict", "label"),
    [
        (queries.quality_scores, "predicted", "quality"),
        (queries.toxicity_scores, "toxic", "toxic"),
    ],
)
def test_both_classes_have_high_recall_on_held_out_documents(
    spark, larger_dir, query, verdict, label
):
    labels = column_by_id(larger_dir, "labels", label)
    scored_rows = collect_sorted_tuples(
        query(spark, larger_dir), "doc_id", "held_out", verdict
    )
    assert [row[0] for row in scored_rows] == list(
        column_by_id(larger_dir, "documents", "source")
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _ in scored_rows
    )
    for true_label in (0, 1):
        predictions = [
            prediction
            for doc_id, held_out, prediction in scored_rows
            if held_out and labels.get(doc_id) == true_label
        ]
        assert predictions.count(true_label) > 0.9 * len(predictions)


def test_mixture_meets_every_source_target(spark, sample_dir):
    shares = queries.compute_mixture_shares(spark, sample_dir).toArrow().to_pandas()
    texts = column_by_id(sample_dir, "documents", "text")
    word_counts = {doc_id: len(text.encode().split()) for doc_id, text in texts.items()}
    assert (
        dict(zip(shares["doc_id"], shares["size"])) == word_counts
        and (shares["taken"] <= 3 * shares["size"]).all()
    )
    source_totals = shares.groupby("source").agg({"target": "first", "taken": "sum"})
    assert source_totals["target"].sum() == pytest.approx(sum(word_counts.values()))
    assert (source_totals["target"] - source_totals["taken"]).abs().max() <= 0.5


def test_detects_all_license_notices_with_few_false_positives(spark, sample_dir):
    texts = column_by_id(sample_dir, "documents", "text")
    exact_matches = {
        (doc_id, license_id)
        for doc_id, text in texts.items()
        for notice, license_id in NOTICES.items()
        if notice in text
    }
    detected = set(
        collect_sorted_tuples(
            queries.find_declared_licenses(spark, sample_dir).selectExpr(
                "doc_id", "explode(licenses)"
            )
        )
    )
    assert exact_matches <= detected and len(detected) <= 1.1 * len(exact_matches)
