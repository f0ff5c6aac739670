"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from caudal.llm.workers import iter_row_chunks

# Token ids are serialized as little-endian unsigned 32-bit integers in a binary column.
ID_TYPE, ID_BYTES = "<u4", 4

# Size limit of each Python worker's word-to-ids cache, enough for over a million words.
CACHE_BYTES = 48 << 20
# Bytes of text per deduplicated cache lookup, and the number of uncached words per tokenizer call.
LOOKUP_BYTES, WORDS_PER_CALL = 2 << 20, 200

_CACHE_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})

# Normalizers that handle each whitespace-delimited word independently of its context.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Pre-tokenizers that split on all whitespace and discard it.
_WORDWISE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


class Vocabulary:
    """A tokenizer definition broadcast to the executors, plus the end-of-document token id.

    A relative ``path`` is resolved against the ``TOKENIZER_DIR`` environment variable, if set.
    """

    def __init__(self, spark: SparkSession, path: str | os.PathLike, end_id: int):
        definition = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()
        self._definition = spark.sparkContext.broadcast(definition)
        self._end = end_id.to_bytes(ID_BYTES, "little")

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Encode each text without truncation or special tokens, and append the end-of-document id."""
        return [
            ids + self._end for ids in _load_text_encoder(self._definition.value)(texts)
        ]

    def encode_rows(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[list[tuple[int | None, bytes]]]:
        """Yield each row's ``doc_id`` and encoded ``text`` in chunks of a few megabytes. Runs inside a task."""
        for rows, texts in iter_row_chunks(batches, LOOKUP_BYTES):
            yield list(zip(rows["doc_id"].to_pylist(), self.encode(texts)))
        # The worker is reused for other tasks, and Arrow's allocator would otherwise retain its largest buffers.
        pa.default_memory_pool().release_unused()


class _CachedWordEncoder:
    """Caches token ids per distinct word. Frequent words appear early, so a full cache evicts its newest entries."""

    # Delimits words in a batched call. If a word's ids include the separator id, the batch is encoded word by word.
    SEPARATOR = b" \x7f "

    def __init__(self, tokenizer: Tokenizer):
        self._encode = partial(_encode_texts, tokenizer)
        self._separator_ids = np.frombuffer(self._encode([self.SEPARATOR])[0], ID_TYPE)
        self._cache: list[pa.RecordBatch] = []

    def __call__(self, texts: Sequence[bytes]) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = word_lists.flatten().view(pa.binary()).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ids), b""
        ).to_pylist()

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, encoding and caching any misses.

        The cache is columnar, a quarter of the size of a dict, and is scanned against a hash table of ``words``.
        """
        cached = pa.Table.from_batches(self._cache, _CACHE_SCHEMA)
        word_indices = pc.index_in(cached["word"], words)
        hits = word_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_words = words.take(misses)
        batches = np.split(
            new_words.to_numpy(zero_copy_only=False),
            range(0, len(misses), WORDS_PER_CALL),
        )[1:]
        new_ids = pa.array(
            [ids for batch in batches for ids in self._encode_together(batch.tolist())],
            pa.binary(),
        )
        self._remember(pa.record_batch([new_words, new_ids], schema=_CACHE_SCHEMA))
        all_ids = pa.concat_arrays(
            [*cached["ids"].filter(word_indices.is_valid()).chunks, new_ids]
        )
        return all_ids.take(np.argsort(np.concatenate([hits, misses])))

    def _remember(self, entries: pa.RecordBatch) -> None:
        if self._cache and self._cache[-1].nbytes < CACHE_BYTES / 100:
            entries = pa.concat_batches([self._cache.pop(), entries])
        while (
            self._cache
            and sum(batch.nbytes for batch in self._cache) + entries.nbytes
            > CACHE_BYTES
        ):
            self._cache.pop()
        self._cache.append(entries)

    def _encode_together(self, words: list[bytes]) -> list[bytes]:
        (ids,) = self._encode([self.SEPARATOR.join(words)])
        split_offsets = ID_BYTES * np.flatnonzero(
            np.frombuffer(ids, ID_TYPE)[:, None] == self._separator_ids
        )
        if len(self._separator_ids) != 1 or len(split_offsets) != len(words) - 1:
            return self._encode(words)
        return [
            ids[start + ID_BYTES : end]
            for start, end in pairwise([-ID_BYTES, *split_offsets.tolist(), len(ids)])
        ]


@lru_cache(maxsize=1)
def _load_text_encoder(definition: bytes) -> Callable[[Sequence[bytes]], list[bytes]]:
    """Load the encoder once per Python worker. Parallelism is off by default because each worker has one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _supports_wordwise_encoding(json.loads(definition)):
        return _CachedWordEncoder(tokenizer)
    return partial(_encode_texts, tokenizer)


def _encode_texts(tokenizer: Tokenizer, texts: Sequence[bytes]) -> list[bytes]:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    return [
        np.array(encode([text.decode(errors="replace")])[0].ids, ID_TYPE).tobytes()
        for text in texts
    ]


def _supports_wordwise_encoding(config: dict) -> bool:
    """Return whether encoding any text equals concatenating the encodings of its whitespace-separated words."""
    normalizers = _get_stage_steps(config, "normalizer", "normalizers")
    pre_tokenizers = _get_stage_steps(config, "pre_tokenizer", "pretokenizers")
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and any(step in _WORDWISE_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            token["content"].split() == [token["content"]]
            for token in config.get("added_tokens", [])
        )
        and not config["model"].get("dropout")
    )


def _get_stage_steps(config: dict, stage: str, steps_key: str) -> list[dict]:
    step = config.get(stage)
    return step.get(steps_key, [step]) if step else []
