"""Run Python functions in Spark tasks on slices of Arrow batches to bound memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

SLICE_BYTES = 1 << 19
ROW_BYTES = 128


def split_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into contiguous slices that exceed `target_size` by at most their last item."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return [slice(start, end) for start, end in pairwise([*starts, len(sizes)])]


def split_batch(
    columns: Sequence[pa.Array], target_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Return row slices containing about `target_bytes` of text each. Rows are never split."""
    row_sizes = np.full(len(columns[0]), ROW_BYTES)
    for column in columns:
        if column.type in (
            pa.string(),
            pa.binary(),
            pa.large_string(),
            pa.large_binary(),
        ):
            row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return split_by_size(row_sizes, target_bytes)


def map_slices(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    target_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to each slice's Arrow columns; it must return columns matching `schema`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in split_batch(batch.columns, target_bytes):
                if columns := list(func(*batch[row_slice].columns)):
                    yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map `func` over each row's values; it returns zero or more rows matching `schema`."""

    def process_slice(*columns: pa.Array) -> list[tuple]:
        input_rows = zip(*(column.to_pylist() for column in columns))
        return list(
            zip(*(output_row for row in input_rows for output_row in func(*row)))
        )

    return map_slices(df, process_slice, schema)


def map_texts(
    text_col: Column, func: Callable[[list[str]], Sequence], return_type: str
) -> Column:
    """Apply `func` as an Arrow UDF; it takes a list of strings and returns one value for each."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(batch: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(batch[s].to_pylist()), arrow_type)
            for s in split_batch([batch])
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(process_batch, spark_type)(text_col)
