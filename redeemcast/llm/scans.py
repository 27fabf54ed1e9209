"""File scan helpers: repartition scans with few large splits and recover row order across files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemcast.operators.lookup import join_small_table
from redeemcast.session import new_scratch_path


def repartition_scan(scan: DataFrame, min_task_bytes: int = 2**20) -> DataFrame:
    """Repartition a file scan if it would otherwise leave most cores idle.

    A Parquet row group is read by a single task, and many writers put a million rows in one.
    Processing text costs far more than shuffling it, so such tables are repartitioned first. A scan
    with enough splits, or too little data to distribute, is returned unchanged. The rows are the
    same either way.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    if 2 * len(scan.inputFiles()) > parallelism:
        return scan
    metadata = scan.metadataColumn("_metadata")
    total_bytes, n_splits = (
        scan.groupBy(metadata.file_path, metadata.file_size.alias("size"))
        .agg(F.count_distinct(metadata.file_block_start).alias("pieces"))
        .agg(F.sum("size"), F.sum("pieces"))
        .first()
    )
    n_partitions = min(parallelism, (total_bytes or 0) // min_task_bytes)
    return (
        scan.repartition(n_partitions)
        if n_splits and n_partitions >= 2 * n_splits
        else scan
    )


def with_row_position(df: DataFrame) -> DataFrame:
    """Set `position` to each row's zero-based index in the table's write order.

    Spark writes sorted rows to sequentially numbered files, but reads files back in size order.
    Only per-file row counts are shuffled here. Input that is not a Parquet scan is first written to
    a scratch Parquet table.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        indexed = df.select(F.struct("*"), metadata.file_path, metadata.row_index)
    except AnalysisException:
        path = new_scratch_path(df.sparkSession, "ordered")
        df.write.parquet(path)
        return with_row_position(df.sparkSession.read.parquet(path))
    indexed = indexed.toDF("row", "file", "at")
    # The window is unpartitioned, but has only one row per file. Sort by length first because
    # longer file names have higher part numbers.
    offset_expr = "sum(count) OVER (ORDER BY length(file), file) - count AS before"
    offsets = indexed.groupBy("file").count().selectExpr("file", offset_expr)
    row_with_position = (
        F.col("row").withField("position", F.col("before") + F.col("at")).alias("row")
    )
    return (
        join_small_table(indexed, offsets, ["file"])
        .select(row_with_position)
        .select("row.*")
    )
