"""Builders for small test corpora. All texts, labels and vectors are synthetic."""

import os
import random
from collections.abc import Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from caudal.llm.queries import TOKENIZER_FILE

DOCUMENTS_SCHEMA = "doc_id long, text string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "start",
    "length",
    "ids",
    "size",
    "score",
    "rank",
    "node",
    "target",
    "component",
    "group",
    "weight",
    "draw",
    "host",
    "path",
    "rule",
    "vector",
    "shard",
    "query_id",
    "owner",
    "shingle",
    "content",
    "row",
    "kept",
    "count",
)

_SYLLABLES = ("ka", "lo", "mi", "ne", "su", "ta", "ri", "po", "ven", "dal", "or", "ish")


def table(rows: Sequence[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_prose(seed: int, num_words: int = 80) -> str:
    return " ".join(
        word + ("." if i % 11 == 10 else "")
        for i, word in enumerate(words(seed, num_words))
    )


def generate_low_quality_text(seed: int, num_words: int = 80) -> str:
    """Generate text with one of three defects: excess symbols, all caps or repeated words."""
    clean_words = words(seed, num_words)
    repeated_words = sorted(clean_words[:3] * (num_words // 3))
    variants = (
        [f"{word}$$$" for word in clean_words],
        [f"{word.upper()}!!" for word in clean_words],
        repeated_words,
    )
    return " ".join(variants[seed % 3])


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    parts = text.split()
    for i in random.Random(seed).sample(range(len(parts)), num_edits):
        parts[i] = f"new{seed}x{i}"
    return " ".join(parts)


# Covers nulls, empty, blank and very long texts, a long word, special characters, a duplicate row and a duplicate ID.
EDGE_CASE_DOCUMENTS = [
    (7, None),
    (-3, ""),
    (2, " \t\r\n\v\f"),
    (5, generate_prose(1, 120_000)),
    (4, "x" * 3_000),
    (1, "ΟΔΟΣ İs e\u0301 \u0301a\u00a0b\u2028c\x1cd\x00 日本語 🙂 it's <|endoftext|>!"),
    (9, "the same row"),
    (9, "the same row"),
    (3, "one id"),
    (3, "with two texts"),
    (None, "no id at all"),
    (2**62, generate_prose(2)),
]


@cache
def tokenizer(name: str = TOKENIZER_FILE) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


@cache
def token_bytes(text: str | None, end_id: int, name: str = TOKENIZER_FILE) -> bytes:
    """Tokenize the full text directly and return its token IDs plus ``end_id`` as little-endian uint32 bytes."""
    return np.array(
        [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id],
        "<u4",
    ).tobytes()
