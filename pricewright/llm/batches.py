"""Helpers for processing Arrow batches in size-bounded chunks, since some rows may contain very long text."""

from collections.abc import Callable, Iterable, Iterator
from typing import Any, TypeVar

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Item = TypeVar("Item")
ColumnFunction = Callable[[Column | str], Column]

CHUNK_BYTES = 2 << 20
ROWS_PER_BATCH = 1024
# A fixed per-text overhead bounds the number of rows in a chunk even when texts are very short.
TEXT_OVERHEAD_BYTES = 64


def weigh_text(text: str | bytes) -> int:
    return len(text) + TEXT_OVERHEAD_BYTES


def chunk_by_weight(
    items: Iterable[Item], weight_fn: Callable[[Item], int], limit: int = CHUNK_BYTES
) -> Iterator[list[Item]]:
    """Yield consecutive chunks of items, ending each chunk once its total weight reaches ``limit``."""
    chunk, chunk_weight = [], 0
    for item in items:
        chunk.append(item)
        chunk_weight += weight_fn(item)
        if chunk_weight >= limit:
            yield chunk
            chunk, chunk_weight = [], 0
    if chunk:
        yield chunk


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[list]:
    """Yield each row as a list of Python values, converting lazily one row at a time."""
    for batch in batches:
        for row in zip(*batch.columns):
            yield [value.as_py() for value in row]


def make_chunked_udf(
    fn_factory: Callable[[], Callable[[list], list]], return_type: DataType, limit: int
) -> ColumnFunction:
    """Build an Arrow UDF that processes a non-null string or binary column in size-bounded chunks.

    Each non-empty task calls ``fn_factory`` once to get a function that maps a list of values to a list of results.
    """
    arrow_type = to_arrow_type(return_type)

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = None
        for chunk in chunk_by_weight(
            (text.as_py() for batch in batches for text in batch), weigh_text, limit
        ):
            chunk_fn = chunk_fn or fn_factory()
            results = chunk_fn(chunk)
            for start in range(0, len(results), ROWS_PER_BATCH):
                yield pa.array(results[start : start + ROWS_PER_BATCH], arrow_type)

    return process_batches


def make_text_udf(
    fn_factory: Callable[[], Callable[[Any], Any]], return_type: DataType
) -> ColumnFunction:
    """Build a UDF like ``make_chunked_udf``, where ``fn_factory`` returns a function that takes a single text."""

    def make_chunk_fn() -> Callable[[list], list]:
        text_fn = fn_factory()
        return lambda chunk: list(map(text_fn, chunk))

    return make_chunked_udf(make_chunk_fn, return_type, CHUNK_BYTES)
