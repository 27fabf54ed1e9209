"""Labelled examples, binned, deduplicated and cached for repeated boosting passes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemcast.models.binning import Binning
from redeemcast.models.blocks import BinnedTree, ExampleBlock
from redeemcast.session import materialize

_EXAMPLE_COLUMNS = ["bins", "labels", "margins"]
_FIELD_TYPES = dict(
    zip(ExampleBlock._fields, (np.uint8, np.int8, np.int64, np.int64, np.float64))
)
_BLOCK_SCHEMA = ", ".join(f"{name} binary" for name in ExampleBlock._fields)
_BLOCK_ROWS = 120_000
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_SMALLEST_PARTITION = 16_000
_USUAL_PARTITION = 500_000
_FEWEST_PARTITIONS = 8
_TREES_PER_STORE = 25
_FAN_IN = 32
_PILOTS_PER_PARTITION = 32


def choose_num_partitions(num_rows: int) -> int:
    """Target 500,000 rows per partition, using at least eight unless they would be too small."""
    min_partitions = min(_FEWEST_PARTITIONS, num_rows // _SMALLEST_PARTITION)
    return max(math.ceil(num_rows / _USUAL_PARTITION), min_partitions, 1)


class BinnedDataset(AbstractContextManager):
    """A feature matrix binned to one byte per feature, with each row's label and current margin.

    Rows are shuffled once, after binning, and duplicates are collapsed into one row with a count.
    Blocks are cached on top of a checkpoint, so losing an executor only requires rereading its
    blocks. Margins are checkpointed periodically, and each pass applies the trees added since.
    The cache is an RDD because its bytes reach the Python worker unconverted. A DataFrame would be
    copied into rows and then Arrow batches on every pass, which costs as much as the pass itself.

    Unless `partitions` is given, the shuffle is sized from `num_rows` and the training passes from
    the deduplicated row count. Task startup overhead is the same for any partition size and is
    incurred again for every tree.
    """

    def __init__(
        self,
        matrix: DataFrame,
        binning: Binning,
        margin: Column,
        num_rows: int,
        partitions: int | None = None,
    ) -> None:
        shuffle_partitions = partitions or choose_num_partitions(num_rows)
        distinct_df = materialize(
            deduplicate_examples(matrix, binning, margin, shuffle_partitions)
        )
        self._distinct = distinct_df
        self._size = distinct_df.count()
        # Coalesce by an integer factor to balance tasks, since each pass waits for the largest.
        coalesce_factor = (
            1 if partitions else shuffle_partitions // choose_num_partitions(self._size)
        )
        self._partitions = math.ceil(shuffle_partitions / coalesce_factor)
        self._trees = []
        self._unstored = []
        blocks_df = distinct_df.coalesce(self._partitions).mapInArrow(
            _serialize_blocks, _BLOCK_SCHEMA
        )
        self._blocks = blocks_df.rdd.map(_deserialize_block).persist(_STORAGE_LEVEL)

    def __exit__(self, *exc_info) -> None:
        self._blocks.unpersist()

    def add(self, tree: BinnedTree) -> None:
        """Add a tree's predictions to the margins."""
        if len(self._unstored) == _TREES_PER_STORE:
            updated_rdd = self._current()
            updated_rdd.checkpoint()
            updated_rdd.count()
            self._blocks.unpersist()
            self._blocks, self._unstored = updated_rdd.persist(_STORAGE_LEVEL), []
        self._unstored.append(tree)
        self._trees.append(tree)

    def total(
        self,
        map_fn: Callable[[ExampleBlock], np.ndarray],
        finalize_fn: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> np.ndarray:
        """Apply `map_fn` to every block and sum the flattened integer arrays in one pass.

        Partition sums are combined by tree reduction. The last task applies `finalize_fn`, so the
        driver collects a single flat array regardless of the number of partitions.
        """
        sums_rdd = self._current().map(map_fn).mapPartitions(_sum_arrays)
        num_partitions = self._partitions
        while num_partitions > 1:
            num_partitions = math.ceil(num_partitions / _FAN_IN)
            sums_rdd = sums_rdd.repartition(num_partitions).mapPartitions(_sum_arrays)
        (result,) = sums_rdd.map(finalize_fn).collect()
        return result

    def margin_bounds(self) -> np.ndarray:
        """Return ascending margins that split the examples into roughly partition-sized ranges.

        The bounds are estimated by scoring a small driver-side sample, which avoids a full pass.
        """
        margins = [block.advanced(self._trees).margins for block in self._pilots]
        sorted_margins = np.sort(np.concatenate([np.zeros(1), *margins]))
        return np.unique(
            sorted_margins[
                np.arange(1, self._partitions) * len(sorted_margins) // self._partitions
            ]
        )

    def map(
        self, partition_fn: Callable[[Iterator[ExampleBlock]], Iterator], schema: str
    ) -> DataFrame:
        """Map each partition's up-to-date blocks to record batches, returned as a DataFrame."""
        rows_rdd = self._current().mapPartitions(partition_fn).mapPartitions(_iter_rows)
        return self._distinct.sparkSession.createDataFrame(rows_rdd, schema)

    def _current(self) -> RDD[ExampleBlock]:
        return self._blocks.map(
            partial(ExampleBlock.advanced, trees=list(self._unstored))
        )

    @cached_property
    def _pilots(self) -> list[ExampleBlock]:
        modulus = max(self._size // (_PILOTS_PER_PARTITION * self._partitions), 1)
        sample_batches = (
            self._distinct.filter(F.col("lots") % modulus == 0).toArrow().to_batches()
        )
        return [
            _deserialize_block(row)
            for row in _iter_rows(_serialize_blocks(filter(len, sample_batches)))
        ]


def deduplicate_examples(
    matrix: DataFrame, binning: Binning, margin: Column, partitions: int
) -> DataFrame:
    """Bin and deduplicate rows, counting `copies`. Pre-aggregates to avoid skew in the shuffle."""

    def bin_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrow_type = pa.binary(len(binning.features))
            buffer = pa.py_buffer(binning.bins_of(batch))
            bins = pa.Array.from_buffers(arrow_type, len(batch), [None, buffer]).cast(
                pa.binary()
            )
            table = pa.table([bins, *batch.columns[-2:]], _EXAMPLE_COLUMNS)
            counts = table.group_by(_EXAMPLE_COLUMNS, use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from counts.rename_columns([*_EXAMPLE_COLUMNS, "copies"]).to_batches()

    # Do not cast or alias the features here. Each alias would double the constraints that the
    # optimizer propagates for a margin computed from them.
    target_cols = F.col("label").cast("byte").alias("labels"), margin.cast(
        "double"
    ).alias("margins")
    return (
        matrix.select(*binning.features, *target_cols)
        .mapInArrow(bin_rows, "bins binary, labels byte, margins double, copies long")
        .repartition(partitions, *_EXAMPLE_COLUMNS)
        .groupBy(*_EXAMPLE_COLUMNS)
        .agg(F.sum("copies").alias("copies"))
        .withColumn("lots", F.xxhash64(*_EXAMPLE_COLUMNS))
    )


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        while (
            len(batch) < _BLOCK_ROWS and (next_batch := next(batches, None)) is not None
        ):
            batch = pa.concat_batches([batch, next_batch])
        bins = np.frombuffer(b"".join(batch["bins"].to_pylist()), np.uint8).reshape(
            len(batch), -1
        )
        yield _stored(
            ExampleBlock(
                bins.T, *(batch[name].to_numpy() for name in ExampleBlock._fields[1:])
            )
        )


def _stored(block: ExampleBlock) -> pa.RecordBatch:
    return pa.record_batch(
        {name: [field.tobytes()] for name, field in block._asdict().items()}
    )


def _deserialize_block(row: Sequence[bytes]) -> ExampleBlock:
    bins, *columns = map(np.frombuffer, row, _FIELD_TYPES.values())
    return ExampleBlock(bins.reshape(-1, len(columns[0])), *columns)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _sum_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    int_arrays = (array.astype(np.int64).ravel() for array in arrays)
    if (first := next(int_arrays, None)) is not None:
        yield sum(int_arrays, first)
