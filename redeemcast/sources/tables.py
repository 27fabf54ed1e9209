"""Readers for input tables, each stored as a Parquet file or directory named `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from redeemcast.sources import schemas

TABLES = {
    "coupon_log": schemas.LABELLED_LOG_SCHEMA,
    "scoring_log": schemas.SCORING_LOG_SCHEMA,
    "log_updates": schemas.PURCHASE_REPORTS_SCHEMA,
    "log_lines": schemas.LOG_LINES_SCHEMA,
    "holdout_scores": schemas.RUN_SCORES_SCHEMA,
    "tree_nodes": schemas.TREE_NODES_SCHEMA,
}

_BATCH_BYTES_PER_CORE = 128 * 2**20


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet data and validate its column names and types against `schema`."""
    return schemas.enforce_schema(spark.read.parquet(path), schema, path)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the `TABLES` and validate it against its schema."""
    return read_parquet(
        spark, _get_table_path(data_dir, table_name), TABLES[table_name]
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    reader = spark.readStream.schema(TABLES[table_name]).options(
        **get_batch_limit_options(spark)
    )
    # A file stream accepts a single file only as a glob; this one matches just the table name.
    return reader.parquet(_get_table_path(data_dir, "{" + table_name + "}"))


def get_batch_limit_options(spark: SparkSession) -> dict[str, str]:
    """Return file stream options that process a backlog in batches of about one split per core."""
    num_cores = spark.sparkContext.defaultParallelism
    return {"maxBytesPerTrigger": str(num_cores * _BATCH_BYTES_PER_CORE)}


def _get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"
