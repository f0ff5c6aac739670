"""Store a tokenized corpus as Simple-8b encoded binary files, ordered by ``doc_id``.

A token folder contains ``tokens-<number>.s8b`` files and a Parquet ``manifest`` with one row per segment. Each file is
a sequence of self-contained segments of whole documents. All numbers are little-endian. Segment layout:

    ``S8B1``, the CRC-32 of the rest of the segment, and the lengths of its seven arrays (8 bytes each)
    int64   document ids, document end offsets
    uint64  Simple-8b words
    uint32  word offset of each block, escape offset of each block, code-to-id table, escaped ids
    zero padding to a multiple of eight bytes
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from os import PathLike
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    greatest,
    least,
    lit,
    xxhash64,
)

from caudal.llm import simple8b
from caudal.llm.tokenizing import ID_BYTES, ID_TYPE, Vocabulary
from caudal.llm.workers import select_id_and_text, map_batches
from caudal.session import get_shuffle_partitions
from caudal.storage.locations import Location

MAGIC = b"S8B1"
ARRAY_TYPES = ("<i8", "<i8", "<u8", "<u4", "<u4", "<u4", "<u4")
MANIFEST_SCHEMA = (
    "file string, byte_offset long, n_bytes long, start_in_file long, n_tokens long"
)

# A segment is flushed after the document that brings it to this many ids. A task buffers one segment in memory.
IDS_PER_SEGMENT = 1 << 20


class Segment(NamedTuple):
    """A group of consecutive documents. Documents with a null id come last and have no entry in ``doc_ids``."""

    doc_ids: np.ndarray
    doc_ends: np.ndarray
    coded: simple8b.EncodedIds

    def to_bytes(self) -> bytes:
        """Serialize the segment to its on-disk format."""
        arrays = [self.doc_ids, self.doc_ends, *self.coded]
        lengths = np.array([len(array) for array in arrays], "<u8")
        body = b"".join(
            [
                lengths,
                *(array.astype(dtype) for array, dtype in zip(arrays, ARRAY_TYPES)),
            ]
        )
        body += bytes(-len(body) % 8)
        return _build_header(body) + body

    @classmethod
    def from_bytes(cls, content: bytes) -> "Segment":
        """Deserialize a segment, raising ``ValueError`` if it is corrupt."""
        body = memoryview(content)[8:]
        if content[:8] != _build_header(body):
            raise ValueError(
                "A segment of a token file is damaged: its checksum doesn't match."
            )
        lengths = np.frombuffer(body, "<u8", len(ARRAY_TYPES))
        arrays, offset = [], lengths.nbytes
        for dtype, length in zip(ARRAY_TYPES, lengths.tolist()):
            arrays.append(np.frombuffer(body, dtype, length, offset))
            offset += arrays[-1].nbytes
        return cls(arrays[0], arrays[1], simple8b.EncodedIds(*arrays[2:]))


def write_token_files(
    docs: DataFrame,
    folder: str | PathLike,
    vocabulary: Vocabulary,
    segment_ids: int = IDS_PER_SEGMENT,
) -> None:
    """Tokenize each ``text`` in full and write the token ids to an empty folder, in ascending ``doc_id`` order.

    A null or empty text produces only the end-of-document id. Every row is written: rows with the same id are
    adjacent and ordered by text hash, and rows with a null id come last. Other columns are ignored. Empty input
    produces an empty manifest.

    The texts are shuffled once, to range-partition them by id. Each task writes a temporary file and renames it on
    completion, and the manifest is committed last, so task retries neither lose nor duplicate data.
    """
    location = Location(docs.sparkSession, folder)
    if location.names():
        raise FileExistsError(f"{location.path} is not empty.")
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(get_shuffle_partitions(docs.sparkSession), *sort_keys)
        .sortWithinPartitions(sort_keys)
    )
    write_partition = partial(
        _write_file, folder=location.uri, vocabulary=vocabulary, segment_ids=segment_ids
    )
    map_batches(sorted_docs, write_partition, MANIFEST_SCHEMA).write.parquet(
        (location / "manifest").path
    )


def read_token_files(spark: SparkSession, folder: str | PathLike) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (corpus token offset), ``n_tokens`` and ``ids``.

    ``ids`` is binary, four little-endian bytes per id. Segments are decoded in parallel, even within a single file.
    """
    location = Location(spark, folder)
    read_partition = partial(_read_documents, folder=location.uri)
    return map_batches(
        _read_manifest_with_offsets(location),
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_token_range(
    spark: SparkSession, folder: str | PathLike, start: int, stop: int
) -> DataFrame:
    """Return the tokens at corpus offsets ``[start, stop)``, one row per segment: ``start``, ``n_tokens``, ``ids``.

    Only segments that overlap the range are read, and only their overlapping blocks are decoded. The range is
    clipped to the corpus, and an empty range returns no rows.
    """
    location = Location(spark, folder)
    first = greatest("start", lit(start))
    end = least(col("start") + col("n_tokens"), lit(stop))
    overlapping = (
        _read_manifest_with_offsets(location)
        .withColumns({"first": first, "end": end})
        .filter(first < end)
    )
    return map_batches(
        overlapping,
        partial(_read_ranges, folder=location.uri),
        "start long, n_tokens long, ids binary",
    )


def _read_manifest_with_offsets(location: Location) -> DataFrame:
    """Read the manifest, add each segment's corpus token offset as ``start``, and repartition across all tasks."""
    manifest = location.spark.read.schema(MANIFEST_SCHEMA).parquet(
        (location / "manifest").path
    )
    # There is one file per write task, so this unpartitioned window stays small.
    preceding_files = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    file_totals = manifest.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens"))
    file_offsets = file_totals.select(
        "file",
        coalesce(F.sum("n_tokens").over(preceding_files), lit(0)).alias("before"),
    )
    segments = manifest.join(file_offsets, "file").withColumn(
        "start", col("before") + col("start_in_file")
    )
    return segments.repartition(
        get_shuffle_partitions(location.spark), "file", "byte_offset"
    )


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: Vocabulary,
    segment_ids: int,
):
    segments = _build_segments(batches, vocabulary, segment_ids)
    first_segment = next(segments, None)
    if first_segment is None:
        return
    fs, root = FileSystem.from_uri(folder)
    file_name = f"tokens-{TaskContext.get().partitionId():08d}.s8b"
    temp_path = f"{root}/_draft-{uuid4().hex}"
    entries, tokens_written = [], 0
    fs.create_dir(root)
    with fs.open_output_stream(temp_path) as output:
        for segment in chain([first_segment], segments):
            content, n_tokens = segment.to_bytes(), int(segment.doc_ends[-1])
            entries.append(
                (file_name, output.tell(), len(content), tokens_written, n_tokens)
            )
            output.write(content)
            tokens_written += n_tokens
    fs.move(temp_path, f"{root}/{file_name}")
    yield zip(*entries)


def _build_segments(
    batches: Iterable[pa.RecordBatch], vocabulary: Vocabulary, segment_ids: int
) -> Iterator[Segment]:
    doc_ids, doc_ends, token_buffer = [], [], bytearray()

    def build_segment() -> Segment:
        non_null_doc_ids = np.array(
            [doc_id for doc_id in doc_ids if doc_id is not None], np.int64
        )
        return Segment(
            non_null_doc_ids,
            np.array(doc_ends),
            simple8b.encode(np.frombuffer(token_buffer, ID_TYPE)),
        )

    for doc_id, token_ids in chain.from_iterable(vocabulary.encode_rows(batches)):
        token_buffer += token_ids
        doc_ids.append(doc_id)
        doc_ends.append(len(token_buffer) // ID_BYTES)
        if doc_ends[-1] >= segment_ids:
            yield build_segment()
            doc_ids, doc_ends, token_buffer = [], [], bytearray()
    if doc_ends:
        yield build_segment()


def _read_segments(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[tuple[dict, Segment]]:
    fs, root = FileSystem.from_uri(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{root}/{entry['file']}") as source:
            segment = Segment.from_bytes(
                source.read_at(entry["n_bytes"], entry["byte_offset"])
            )
        yield entry, segment


def _read_ranges(batches: Iterator[pa.RecordBatch], folder: str):
    for entry, segment in _read_segments(batches, folder):
        token_ids = simple8b.decode(
            segment.coded,
            entry["first"] - entry["start"],
            entry["end"] - entry["start"],
        )
        yield [entry["first"]], [len(token_ids)], [token_ids.tobytes()]


def _read_documents(batches: Iterator[pa.RecordBatch], folder: str):
    for entry, segment in _read_segments(batches, folder):
        doc_offsets = np.concatenate([[0], segment.doc_ends])
        token_ids = simple8b.decode(segment.coded)
        yield (
            segment.doc_ids.tolist()
            + [None] * (len(segment.doc_ends) - len(segment.doc_ids)),
            entry["start"] + doc_offsets[:-1],
            np.diff(doc_offsets),
            [
                doc_tokens.tobytes()
                for doc_tokens in np.split(token_ids, doc_offsets[1:-1])
            ],
        )


def _build_header(body: bytes | memoryview) -> bytes:
    return MAGIC + zlib.crc32(body).to_bytes(4, "little")
