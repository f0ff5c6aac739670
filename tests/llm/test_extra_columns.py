"""Operators that pass rows through must preserve extra columns, including in shuffled and salted joins."""

import pytest
from pyspark.sql.functions import col, create_map, lit, parse_json, struct, to_json

from caudal.llm.mixing import assign_cyclic_weights, mix_sources
from caudal.llm.near_duplicates import drop_near_duplicates
from tests.llm.corpus import create_df, generate_prose

NULL_ID_ROW_COUNT = 300


@pytest.fixture(scope="module")
def docs(spark):
    """Build documents with mostly null IDs, making null a hot key."""
    rows_with_ids = [
        (1, generate_prose(1)),
        (2, generate_prose(1)),
        (3, generate_prose(3)),
        (3, generate_prose(3)),
    ]
    df = create_df(
        spark,
        [
            *rows_with_ids,
            *((None, generate_prose(seed, 9)) for seed in range(NULL_ID_ROW_COUNT)),
        ],
    )
    extra_columns = {
        "source": lit("web"),
        "headers": create_map(lit("server"), col("text")),
        "crawl": parse_json(to_json(struct("doc_id"))),
        "meta.lang": lit("es"),
        "salt": lit("extra"),
    }
    return df.withColumns(extra_columns)


def assert_extra_columns_preserved(result_df, docs, expected_count: int) -> None:
    rows = result_df.collect()
    assert result_df.dtypes == docs.dtypes and len(rows) == expected_count
    assert all(
        (row.headers, row["meta.lang"], row.salt)
        == ({"server": row.text}, "es", "extra")
        for row in rows
    )


def test_drop_near_duplicates_preserves_map_variant_and_dotted_columns(
    docs, as_on_a_cluster
):
    assert_extra_columns_preserved(
        drop_near_duplicates(docs), docs, NULL_ID_ROW_COUNT + 2
    )


def test_mixing_preserves_map_variant_and_dotted_columns(docs, as_on_a_cluster):
    assert_extra_columns_preserved(
        mix_sources(docs, assign_cyclic_weights(docs, [1])).documents(docs),
        docs,
        NULL_ID_ROW_COUNT + 4,
    )
