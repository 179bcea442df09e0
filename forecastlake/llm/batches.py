"""Apply a text function to a corpus in Arrow batches of a few megabytes."""

import ctypes
import gc
import platform
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 2 * 2**20

# Text columns inflate two of Spark's buffers. Both are off-heap and cannot spill to disk.
BUFFER_LIMIT_CONFIG = {
    # An Arrow batch sent to Python can otherwise reach 64 MiB, and a task holds several copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES),
    # Each thread of a vectored read from a mounted disk keeps a copy of a whole column chunk.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def apply_buffer_limits(spark: SparkSession) -> None:
    """Apply each `BUFFER_LIMIT_CONFIG` setting that is not already set on the session."""
    for name, value in BUFFER_LIMIT_CONFIG.items():
        if not (
            spark.conf.get(name, None) or spark.conf.get(f"spark.hadoop.{name}", None)
        ):
            spark.conf.set(name, value)


def slices(sizes: np.ndarray, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Group consecutive rows into slices of about ``target_size``, never splitting a row."""
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert a column of equal-length arrays to a matrix with one row per array."""
    return vectors.flatten().to_numpy().reshape(len(vectors), width)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array. Inverse of `as_matrix`."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def release_memory() -> None:
    """Release freed memory to the operating system.

    Python workers are reused across tasks. Arrow and NumPy allocate from separate pools, each of
    which would otherwise stay at its peak size from any earlier job.
    """
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str | StructType,
    passthrough_cols: Sequence[str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each row's ``passthrough_cols`` followed by the columns computed from its text.

    ``func`` receives whole texts and returns one array per column of ``schema``. A computed column
    replaces a passthrough column of the same name. No shuffle is required.
    """
    apply_buffer_limits(docs.sparkSession)
    computed_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    computed_names = {name.lower() for name in computed_schema.names}
    cols = [
        F.col(f"`{name}`")
        for name in passthrough_cols
        if name.lower() not in computed_names
    ]
    input_df = docs.select(*cols, F.col("text").cast("string").alias("_text"))
    output_schema = StructType(input_df.schema.fields[:-1] + computed_schema.fields)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Free models from this worker's earlier tasks, which reference cycles keep alive.
        gc.collect()
        for batch in batches:
            for row_slice in slices(byte_sizes(batch.columns[-1]), slice_bytes):
                *passthrough, texts = batch[row_slice].columns
                yield pa.record_batch([*passthrough, *func(texts)], schema=arrow_schema)
            release_memory()

    renamed_df = input_df.toDF(*(f"c{index}" for index in range(len(input_df.columns))))
    return renamed_df.mapInArrow(process_partition, output_schema)
