"""Prediction files: headerless CSV of user, coupon, yyyyMMdd date and probability."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemcast.functions.numbers import is_finite
from redeemcast.sources.outputs import NAME_COLUMN, OutputStore
from redeemcast.sources.schemas import PREDICTIONS_SCHEMA

# Output names consist of this prefix and the month, day, hour and minute of the run.
_OUTPUT_PREFIX = "base"


def output_name(run_time: datetime) -> str:
    """Return the output name for a run, such as "base01_18_09_42"."""
    return f"{_OUTPUT_PREFIX}{run_time:%m_%d_%H_%M}"


def check_name_is_free(
    spark: SparkSession, output_dir: str, run_time: datetime
) -> None:
    """Fail fast with `FileExistsError` if the output for `run_time` already exists."""
    store = OutputStore(spark, output_dir)
    name = output_name(run_time)
    if store.has(name):
        raise FileExistsError(store.path_of(name))


def write_predictions(
    scores_df: DataFrame,
    output_dir: str,
    run_time: datetime | None = None,
    single_file: bool = False,
) -> str:
    """Write a new output named after the run time and return its path. Fail if it already exists.

    Part files are published atomically; see `OutputStore`. If a concurrent run publishes the same
    name first, the staged data is retained. `single_file` writes all rows in one task, for
    consumers of small outputs that require a single file.
    """
    store = OutputStore(scores_df.sparkSession, output_dir)
    df = scores_df.select(*PREDICTIONS_SCHEMA.names)
    name = output_name(run_time or datetime.now())
    with store.publishing() as staging_dir:
        (df.repartition(1) if single_file else df).write.csv(
            f"{staging_dir}/{NAME_COLUMN}={name}"
        )
    return store.path_of(name)


def read_predictions(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the given outputs, failing on any line that does not match the schema."""
    split_paths = (posixpath.split(path.rstrip("/")) for path in paths)
    parts = [
        part
        for parent, name in split_paths
        for part in OutputStore(spark, parent or ".").parts_of(name)
    ]
    return spark.read.csv(
        parts, schema=PREDICTIONS_SCHEMA, header=False, mode="FAILFAST"
    )


def export_runs(scores_df: DataFrame, output_dir: str) -> None:
    """Write the finite scores of multiple runs in one pass, one output per minute of `scored_at`.

    Each output is published atomically. A retried or resumed export adds only the missing outputs.
    If a published output differs from the incoming rows for the same name, nothing is written and
    `FileExistsError` is raised.
    """
    spark = scores_df.sparkSession
    store = OutputStore(spark, output_dir)
    time_parts = (F.month, F.dayofmonth, F.hour, F.minute)
    suffix = F.concat_ws(
        "_", *(F.lpad(part("scored_at").cast("string"), 2, "0") for part in time_parts)
    )
    name_col = F.concat(F.lit(_OUTPUT_PREFIX), suffix).alias(NAME_COLUMN)
    export_df = scores_df.filter(is_finite("prob")).select(
        name_col, *PREDICTIONS_SCHEMA.names
    )
    if published_names := _list_published_outputs(store):
        incoming = _compute_fingerprints(
            export_df.filter(F.col(NAME_COLUMN).isin(published_names))
        )
        existing = _compute_fingerprints(_read_outputs_by_name(spark, store, incoming))
        if conflicts := sorted(
            name for name in incoming if incoming[name] != existing.get(name)
        ):
            raise FileExistsError(
                f"{output_dir} has other rows under the names {conflicts}."
            )
        export_df = export_df.filter(~F.col(NAME_COLUMN).isin(published_names))
    with store.publishing() as staging_dir:
        export_df.write.partitionBy(NAME_COLUMN).csv(
            staging_dir, "append", header=False
        )


def read_outputs(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all outputs in a directory, adding an `output_name` column."""
    store = OutputStore(spark, output_dir)
    return _read_outputs_by_name(spark, store, _list_published_outputs(store))


def _read_outputs_by_name(
    spark: SparkSession, store: OutputStore, names: Iterable[str]
) -> DataFrame:
    df = read_predictions(spark, *map(store.path_of, names))
    parent_dir_sql = (
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    return df.selectExpr(
        f"substring_index({parent_dir_sql}, '=', -1) AS {NAME_COLUMN}", "*"
    )


def _compute_fingerprints(df: DataFrame) -> dict[str, tuple]:
    """Return the row count and an order-independent checksum for each output."""
    columns = (F.col(field.name).cast(field.dataType) for field in PREDICTIONS_SCHEMA)
    checksum = F.sum(F.xxhash64(*columns).cast("decimal(38, 0)"))
    return dict(df.groupBy(NAME_COLUMN).agg(F.struct(F.count("*"), checksum)).collect())


def _list_published_outputs(store: OutputStore) -> list[str]:
    return [name for name in store.names() if name.startswith(_OUTPUT_PREFIX)]
