"""Helpers for applying vectorized kernels to a DataFrame in size-bounded Arrow batches.

A kernel takes an Arrow record batch and returns one NumPy or Arrow array per output column.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.frames import as_schema
from tablewright.llm.arrays import split_by_size

Kernel = Callable[[pa.RecordBatch], Sequence]

CHUNK_BYTES = 2 * 2**20


def map_batches(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    rebatch: Callable[[Iterable], Iterator] = iter,
) -> DataFrame:
    """Apply a kernel to each record batch and return its output rows."""
    arrow_schema = to_arrow_schema(as_schema(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(kernel(batch), arrow_schema) for batch in rebatch(batches)
        ),
        schema,
    )


def map_chunks(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply a kernel to chunks of rows containing about ``CHUNK_BYTES`` of ``text`` each."""
    return map_batches(df, kernel, schema, _iter_chunks)


def append_columns(
    df: DataFrame, kernel: Kernel, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Apply a kernel to each chunk and append its output columns, which must have one value per input row."""
    added_schema = as_schema(schema)
    arrow_schema = to_arrow_schema(added_schema)

    def append_to_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches, chunk_bytes):
            columns = [
                *chunk.columns,
                *_to_record_batch(kernel(chunk), arrow_schema).columns,
            ]
            yield pa.record_batch(
                columns, schema=pa.schema([*chunk.schema, *arrow_schema])
            )

    return df.mapInArrow(append_to_batches, StructType([*df.schema, *added_schema]))


def map_groups(
    df: DataFrame,
    key: str,
    kernel: Kernel,
    schema: str,
    order_by: Sequence[str] = (),
    groups: int | None = None,
) -> DataFrame:
    """Apply a kernel to batches of complete groups, sorted by the integer ``key`` and then by ``order_by``.

    Unlike ``applyInArrow``, a single call handles many small groups. The caller must bound the group size.
    For large groups with consecutive keys from 0, pass their count as ``groups`` to get one partition per group.
    """
    partitioned_df = (
        df.repartitionById(groups, df[key].cast("int"))
        if groups
        else df.repartition(key)
    )
    sorted_df = partitioned_df.sortWithinPartitions(key, *order_by)
    return map_batches(sorted_df, kernel, schema, partial(_rebatch_by_key, key=key))


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays. The columns must not contain nulls."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column where row ``i`` contains the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = np.asarray(offsets, np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def unpack_binary(
    column: pa.Array, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and row offsets of a non-null binary or string column. Inverse of ``pack_binary``."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def build_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.Array:
    """Build a list column from flat values and their row indices, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )


def concat_by_name(*parts: Mapping[str, np.ndarray | pa.Array]) -> list[pa.Array]:
    """Union sets of columns by name, filling missing columns with nulls. Columns are returned in first-seen order."""
    table = pa.concat_tables(map(pa.table, parts), promote_options="permissive")
    return [column.combine_chunks() for column in table.columns]


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)


def _iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in split_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice]


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending, last_key = [], None
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and keys[0] != last_key):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
        last_key = keys[-1]
    if pending:
        yield pa.concat_batches(pending)
