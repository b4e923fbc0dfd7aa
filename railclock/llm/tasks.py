"""Helpers for running NumPy and Arrow code in Spark tasks on bounded-size chunks of data."""

import gc
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]

# A chunk's intermediate arrays take roughly 20x the memory of its text.
_CHUNK_BYTES = 2 * 2**20
_OUTPUT_BATCH_ROWS = 10_000


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    sized_by: str = "text",
    n_bytes: int = _CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of about ``n_bytes`` in column ``sized_by`` (at least one row)."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Data from earlier tasks may be held in reference cycles, which workers rarely collect.
        gc.collect()
        release_memory()
        for batch in batches:
            for start, stop in iter_chunk_bounds(batch[sized_by], n_bytes):
                yield pa.RecordBatch.from_pydict(func(batch[start:stop]), arrow_schema)
            release_memory()

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group; the caller must bound the group size."""
    arrow_schema = _ddl_to_arrow_schema(schema)
    return df.groupBy(key).applyInArrow(
        lambda group: pa.table(func(group), arrow_schema), schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup both DataFrames by ``key`` and apply ``func`` for each key present in ``left``."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_cogroup(left_rows, right_rows):
        if not left_rows.num_rows:
            return arrow_schema.empty_table()
        return pa.table(func(left_rows, right_rows), arrow_schema)

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_cogroup, schema)
    )


def map_small_groups(
    df: DataFrame, key: str, func: Callable[[list[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Like ``map_groups``, for many tiny groups that share batches and are passed as row dicts."""
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (
            result
            for _, group in groupby(rows, itemgetter(key))
            for result in func(list(group))
        )
        for output_rows in batched(results, _OUTPUT_BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition; each worker unpickles it once."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def release_memory() -> None:
    """Return memory freed by Arrow and NumPy to the OS, so reused workers do not stay at peak."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_chunk_bounds(
    column: pa.Array, n_bytes: int = _CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, stop)`` bounds that split a string or list column into chunks."""
    return iter_run_bounds(np.cumsum(_value_sizes(column)) // n_bytes)


def iter_run_bounds(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the ``(start, stop)`` bounds of each run of equal keys."""
    return pairwise([*np.flatnonzero(is_run_start(keys)).tolist(), len(keys)])


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row where any key differs from the previous row."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def unpack_arrays(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary column of packed arrays into flattened values and per-row lengths."""
    values = np.frombuffer(b"".join(column.to_numpy()), dtype)
    return values, pc.binary_length(column).to_numpy() // values.itemsize


def _value_sizes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return (
            np.diff(column.offsets).astype(np.int64) * column.type.value_type.byte_width
        )
    return pc.binary_length(column).fill_null(0).to_numpy()


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value, even if its module cannot be imported."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)
