"""Streaming ingestion that appends incoming CSV files to the stored logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from redeemcast.operators.cleaning import clean_and_label
from redeemcast.session import create_literal_df
from redeemcast.sources.csv_headers import HEADER_LAYOUT_SQL, with_header
from redeemcast.sources.csv_logs import (
    LAYOUTS,
    STATUS,
    IngestedLog,
    parse_lines,
    with_line_position,
    with_status,
)
from redeemcast.sources.schemas import LABELLED_LOG_SCHEMA
from redeemcast.streaming.job import BatchTable, StreamJob

_QUARANTINE_LAYOUT = "quarantine"
_LINE_LOCATION_COLUMNS = ("file_name", "line_position")
_LINE_SCHEMA = "layout string, file_name string, line_position bigint, reason string, line_text string"
_COLUMNS_BY_LAYOUT = {
    **{
        layout: (*schema.names, *_LINE_LOCATION_COLUMNS)
        for layout, schema in LAYOUTS.items()
    },
    _QUARANTINE_LAYOUT: ("layout", *_LINE_LOCATION_COLUMNS, "reason", "line_text"),
}


class IngestLog(StreamJob):
    """Clean and label each line from `stream_lines` exactly once, and quarantine invalid lines.

    Valid and rejected rows share one file sink, whose metadata log commits each batch atomically
    and exactly once.
    """

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        sink = (
            _prepare_sink_rows(lines_df)
            .writeStream.format("parquet")
            .partitionBy(STATUS)
        )
        return sink.option("path", f"{self.path}/log")

    def result(self) -> DataFrame:
        return self._stored().rows

    def rejects(self) -> DataFrame:
        """Return the quarantined lines with their source file and rejection reason."""
        return self._stored().rejects

    def _stored(self) -> IngestedLog:
        empty_df = create_literal_df(
            self.spark, [], "file_name string, line_text string"
        )
        reader = self.spark.read.schema(_prepare_sink_rows(empty_df).schema)
        return IngestedLog.from_stored(reader.parquet(f"{self.path}/log"))


class LoadByHeader(StreamJob):
    """Load the `stream_lines` of both logs from one directory, regardless of column order.

    A file's header determines its columns and target log: files with purchase dates are labelled.
    Raw logs go to the `labelled` and `scoring` subdirectories, and invalid lines to `quarantine`.
    Every row keeps its `file_name` and its 1-based `line_position` among all lines of the file.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._tables = {
            name: BatchTable(spark, f"{path}/{name}") for name in _COLUMNS_BY_LAYOUT
        }

    def writer(self, lines_df: DataFrame) -> DataStreamWriter:
        return lines_df.writeStream.foreachBatch(self._load)

    def log(self, layout: str) -> DataFrame:
        """Return the valid rows of the `labelled` or `scoring` files."""
        return self._read(layout)

    def rejects(self) -> DataFrame:
        """Return the quarantined lines with their `layout`, location, `reason` and `line_text`."""
        return self._read(_QUARANTINE_LAYOUT)

    def result(self) -> DataFrame:
        """Return each non-header, non-blank line with its parsed values or a rejection `reason`."""
        df = self.rejects().drop("line_text")
        for layout in LAYOUTS:
            df = df.unionByName(
                self.log(layout).withColumn("layout", F.lit(layout)), True
            )
        return df

    def _load(self, batch_df: DataFrame, batch_id: int) -> None:
        # A batch holds whole files in fixed partitions, so line numbering is stable across scans.
        indexed_df = batch_df.withColumn("read_no", F.monotonically_increasing_id())
        lines_df = with_header(with_line_position(indexed_df)).withColumn(
            "layout", F.expr(HEADER_LAYOUT_SQL)
        )
        labelled_df, scoring_df = (
            parse_lines(
                lines_df.filter(F.col("layout") == layout), schema, by_header=True
            )
            for layout, schema in LAYOUTS.items()
        )
        parsed_df = with_status(labelled_df.unionByName(scoring_df, True)).persist()
        destination = F.expr(f"IF(reason IS NULL, layout, '{_QUARANTINE_LAYOUT}')")
        try:
            for name, table in self._tables.items():
                table.write(
                    parsed_df.filter(destination == name).select(
                        *_COLUMNS_BY_LAYOUT[name]
                    ),
                    batch_id,
                )
        finally:
            parsed_df.unpersist()

    def _read(self, table_name: str) -> DataFrame:
        if self._tables[table_name].last_batch_id() >= 0:
            return self._tables[table_name].read()
        fields = (field.simpleString() for field in LABELLED_LOG_SCHEMA)
        schema = f"struct<{', '.join([_LINE_SCHEMA, *fields])}>"
        return create_literal_df(self.spark, [], schema).select(
            *_COLUMNS_BY_LAYOUT[table_name]
        )


def _prepare_sink_rows(lines_df: DataFrame) -> DataFrame:
    return with_status(
        clean_and_label(
            parse_lines(lines_df.select("file_name", "line_text"), LABELLED_LOG_SCHEMA)
        )
    )
