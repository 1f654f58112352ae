"""Helpers of the text operators: shared storage for intermediate tables and bounded Arrow slices."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession

from rillet.storage import store

#: Two workers of an executor share its memory, and arrays of numbers take some ten times the text.
SLICE_BYTES = 4 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_once(df: DataFrame, name: str) -> DataFrame:
    """Store `df` in the shared folder and read it back, so that later steps don't compute it again."""
    return store(df, name)


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Each query that runs inside the block deletes its shuffle files when it ends.

    Otherwise they stay until the driver collects garbage, so the files of all steps may lie on disk at once.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    if before == "true":
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `limit` bytes of `column`, one row at least."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
        start, total = 0, 0
        for i, size in enumerate(sizes):
            if i > start and total + size > limit:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < len(sizes):
            yield batch.slice(start)


def pack_numbers(values: np.ndarray) -> bytes:
    """Compress numbers: all first bytes, then all second ones, and so on, which suits sorted or small ones."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpack_numbers(packed: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8)
    return planes.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()
