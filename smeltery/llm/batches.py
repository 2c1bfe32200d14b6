"""Helpers for running NumPy code in Spark tasks on size-limited slices of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Arrays derived from a slice of this size fit in the CPU cache.
MAX_SLICE_BYTES = 2**19
MAX_SLICE_ROWS = 2**14

Kernel = Callable[[pa.RecordBatch], Sequence]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**22
_TEXT_TYPES = (pa.string(), pa.large_string(), pa.binary(), pa.large_binary())


def map_slices(
    df: DataFrame,
    kernel: Kernel,
    output_ddl: str,
    passthrough_cols: Sequence[str] = (),
    *,
    max_bytes: int = MAX_SLICE_BYTES,
    max_rows: int = MAX_SLICE_ROWS,
) -> DataFrame:
    """Apply `kernel` to slices of `df`. It must return one array or list per `output_ddl` column.

    Any `passthrough_cols` come first in the result and require one output row per input row.
    """
    kernel_schema = StructType.fromDDL(output_ddl)
    schema = StructType(
        [*(df.schema[name] for name in passthrough_cols), *kernel_schema]
    ).toNullable()
    names = schema.fieldNames()
    arrow_types = to_arrow_schema(kernel_schema).types

    def apply_kernel(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes, max_rows):
            outputs = [
                pa.array(*column)
                for column in zip(kernel(batch), arrow_types, strict=True)
            ]
            yield pa.record_batch(
                [*(batch[name] for name in passthrough_cols), *outputs], names=names
            )

    return map_batches(df, apply_kernel, schema)


def map_batches(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Run `mapInArrow` on text data, setting the session's Arrow batch byte limit if it is unset.

    With Spark's default, each task holds several copies of a 64 MB batch in off-heap memory.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df.mapInArrow(func, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = MAX_SLICE_BYTES,
    max_rows: int = MAX_SLICE_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_bytes` of text. A larger row gets its own slice."""
    for batch in batches:
        byte_offsets = np.zeros(batch.num_rows + 1, np.int64)
        for column in batch.columns:
            if column.type in _TEXT_TYPES:
                byte_offsets[1:] += np.cumsum(
                    pc.binary_length(column).fill_null(0).to_numpy()
                )
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            length = int(np.clip(rows_within_limit, 1, max_rows))
            yield batch.slice(start, length)
            start += length


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def as_strings(texts: pa.Array) -> list[str]:
    """Convert texts to strings, treating nulls as empty and replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]
