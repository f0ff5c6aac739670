"""Shared helpers for operators that run Python on the executors."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import caudal
from caudal.storage.workspace import create_scratch_folder

# Process texts in chunks of about this size so that the derived arrays fit in the CPU cache.
CHUNK_BYTES = 512 * 1024

# By default Spark sends Python batches of up to 64 MB, and both sides keep several off-heap copies.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on the executors and cap the Arrow batch size unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Ship the library to the executors once per application, so it does not have to be installed there."""
    sc = spark.sparkContext
    package_dir = Path(caudal.__file__).parent
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(
            zip_buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        zip_path = create_scratch_folder(spark) / "caudal-modules.zip"
        zip_path.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(zip_path.uri)
        _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield lists of columns in ``schema`` order."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary").alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and UTF-8 encoded ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(col("doc_id").cast("long"), encode_utf8())


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield consecutive chunks of about ``chunk_bytes`` without splitting any text."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text.as_py())
        size += len(chunk[-1])
        if size >= chunk_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield consecutive batch slices, each paired with the values of its ``text`` column."""
    for batch in batches:
        offset = 0
        for texts in iter_text_chunks(batch["text"], chunk_bytes):
            yield batch.slice(offset, len(texts)), texts
            offset += len(texts)
