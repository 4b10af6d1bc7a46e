"""Helpers that apply Python functions to a column in size-limited Arrow batches. Other columns stay in the JVM."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from roamlake.llm.columns import text_or_empty

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 3 << 20
SLICE_BYTES = 4 << 20
MAX_CACHE_KEY_LENGTH = 64


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size if unset. With Spark's default, each worker and the JVM would hold hundreds of MB."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def _iter_slices(arrays: Iterable[pa.Array]) -> Iterator[pa.Array]:
    """Split arrays, in order, into non-empty slices that fit in ``SLICE_BYTES`` or contain a single value."""
    for array in arrays:
        if len(array) > 1 and array.nbytes > SLICE_BYTES:
            yield from _iter_slices(
                [array[: len(array) // 2], array[len(array) // 2 :]]
            )
        elif len(array):
            yield array


def map_texts(
    docs: DataFrame,
    partition_fn: Callable[[Iterator[pa.Array]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``partition_fn`` to each partition's Arrow slices of ``text``, treating nulls as empty strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from partition_fn(_iter_slices(batch.column(0) for batch in batches))
        pa.default_memory_pool().release_unused()

    _set_default_arrow_batch_size(docs.sparkSession)
    return docs.select(text_or_empty().alias("text")).mapInArrow(run, schema)


def apply_array_udf(
    column: Column,
    fn_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """Apply a vectorized function to a column's Arrow arrays. ``fn_factory`` creates the function once per task."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(fn_factory(), _iter_slices(batches))
        pa.default_memory_pool().release_unused()

    _set_default_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(run, result_type)(column)


def apply_scalar_udf(
    column: Column, fn_factory: Callable[[], Callable], result_type: str
) -> Column:
    """Apply a scalar function to each value of a column. ``fn_factory`` creates the function once per task."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def make_array_fn() -> Callable[[pa.Array], pa.Array]:
        scalar_fn = fn_factory()
        return lambda values: pa.array(
            list(map(scalar_fn, values.to_pylist())), arrow_type
        )

    return apply_array_udf(column, make_array_fn, result_type)


class BoundedCache(dict):
    """A memoization cache of at most ``entries`` results. Keys longer than ``MAX_CACHE_KEY_LENGTH`` are not cached.

    When full, it evicts the newest quarter of its entries, since frequent keys tend to be seen early.
    """

    def __init__(self, function: Callable, entries: int) -> None:
        super().__init__()
        self._function, self._entries = function, entries

    def __missing__(self, key: Hashable) -> object:
        value = self._function(key)
        if len(self) >= self._entries:
            for _ in range(self._entries // 4):
                self.popitem()
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            self[key] = value
        return value
