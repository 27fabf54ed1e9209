"""Running Python over Arrow batches, a few rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Python objects are several times the size of Arrow's, so only so many rows are converted at once.
_BATCH_SIZE = 256


def map_values(
    values: Column | str, compute: Callable[[pa.Scalar], Any], returns: str
) -> Column:
    """`compute` applied to each value of a column. `returns` is the type of its result, in DDL."""
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for results in _iter_batches(map(compute, batch)):
                yield pa.array(results, arrow_type)

    apply.__name__ = compute.__name__
    return F.arrow_udf(apply, result_type)(values)


def map_partitions(
    rows: DataFrame, compute: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """`compute` applied to the stream of each partition's rows. It yields rows of `schema`."""
    result_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (
            row
            for batch in batches
            for start in range(0, batch.num_rows, _BATCH_SIZE)
            for row in batch.slice(start, _BATCH_SIZE).to_pylist()
        )
        for results in _iter_batches(compute(stream)):
            yield pa.RecordBatch.from_struct_array(pa.array(results, arrow_type))

    apply.__name__ = compute.__name__
    return rows.mapInArrow(apply, result_type)


def _iter_batches(items: Iterable) -> Iterator[list]:
    items = iter(items)
    while chunk := list(islice(items, _BATCH_SIZE)):
        yield chunk
