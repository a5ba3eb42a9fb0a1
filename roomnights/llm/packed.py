"""Serialize arrays as compressed blobs, and read and checkpoint tables that contain them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from roomnights.llm.arrays import pack_binary, unpack_binary
from roomnights.llm.words import SPACE
from roomnights.session import scratch_folder

# Keep row groups small: Spark reads up to thousands of rows from one per batch, and each row here can be megabytes.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}


def deflate(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers into one blob, grouping bytes by significance to improve compression."""
    byte_width = np.min_scalar_type(numbers.max(initial=0)).itemsize
    byte_planes = (
        numbers.astype(f"<u{byte_width}").view(np.uint8).reshape(-1, byte_width).T
    )
    return bytes([byte_width]) + zstandard.compress(byte_planes.tobytes(), 1)


def inflate(cell: bytes) -> np.ndarray:
    """Decompress a blob produced by ``deflate`` into an int64 array."""
    byte_planes = np.frombuffer(zstandard.decompress(cell[1:]), np.uint8).reshape(
        cell[0], -1
    )
    numbers = np.zeros((byte_planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(byte_planes):
        numbers[:, byte_index] = plane
    return numbers.view("<i8").ravel()


def compress_words(words: pa.Array) -> bytes:
    """Compress space-terminated words into one blob."""
    return zstandard.compress(unpack_binary(words)[0].tobytes(), 1)


def decompress_words(cell: bytes) -> pa.Array:
    """Decompress a blob produced by ``compress_words`` into an array of words."""
    data = np.frombuffer(zstandard.decompress(cell), np.uint8)
    return pack_binary(data, np.append(0, np.flatnonzero(data == SPACE) + 1))


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over rows lazily, so that only one row's large blobs are copied at a time."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def checkpoint_blobs(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` like ``checkpointed``, with settings suited to large, already compressed blobs."""
    path = scratch_folder(df.sparkSession, "checkpoint")
    df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path, compression="none")
    return df.sparkSession.read.schema(df.schema).parquet(path)
