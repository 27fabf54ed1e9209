"""Incremental loading of labelled and scoring log deliveries, with per-file line reconciliation.

A delivery is a directory with CSV files in its `labelled` and `scoring` subdirectories, either of
which may be missing. The logs are stored as tables with the same names in a separate directory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemcast.session import create_literal_df
from redeemcast.sources.csv_logs import BASE_NAME, LAYOUTS, count_lines, ingest_csv
from redeemcast.sources.files import Folder
from redeemcast.sources.stored_table import StoredTable

_FILE_SUMMARY_SCHEMA = (
    "layout string, file_name string, total_lines bigint, stored_rows bigint,"
    " skipped_lines bigint, rejected_lines bigint, first_rejected bigint, last_rejected bigint"
)


def load_delivery(
    spark: SparkSession,
    delivery_dir: str,
    logs_dir: str,
    line_sep: str | None = None,
    by_header: bool = False,
) -> None:
    """Load a delivery into the log tables, with one commit per log. Safe to retry if interrupted.

    Files are identified by name across deliveries. A redelivered file replaces only its own rows
    and rejects. See `ingest_csv` for `by_header` and the handling of empty and hidden files.
    """
    delivery = Folder(spark, delivery_dir)
    if not any(map(delivery.has, LAYOUTS)):
        raise FileNotFoundError(
            f"{delivery_dir} has none of the subfolders {list(LAYOUTS)}."
        )
    options = {"replace": True, "by_name": True, "by_header": by_header}
    for layout, schema in LAYOUTS.items():
        if delivery.has(layout):
            source_path = delivery.path_of(layout)
            table_path = f"{logs_dir}/{layout}"
            ingest_csv(spark, source_path, schema, table_path, line_sep, **options)


def summarize_loaded_files(spark: SparkSession, logs_dir: str) -> DataFrame:
    """Return the `count_lines` statistics of the log tables per `layout` and `file_name`."""
    tables = {layout: StoredTable(spark, f"{logs_dir}/{layout}") for layout in LAYOUTS}
    summary_dfs = (
        count_lines(table.read()).withColumns(
            {"layout": F.lit(layout), "file_name": F.expr(BASE_NAME)}
        )
        for layout, table in tables.items()
        if table.exists()
    )
    return reduce(
        DataFrame.unionByName,
        summary_dfs,
        create_literal_df(spark, [], _FILE_SUMMARY_SCHEMA),
    )
