"""Schemas for all inputs and outputs. Dates are yyyyMMdd integers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when an expected column is missing or has the wrong data type."""


def _required_field(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


LABELLED_LOG_SCHEMA = StructType(
    [
        _required_field("user_id", LongType()),
        _required_field("merchant_id", LongType()),
        StructField("coupon_id", LongType()),
        StructField("discount_spec", StringType()),
        StructField("distance", IntegerType()),
        StructField("date_received", IntegerType()),
        StructField("date_used", IntegerType()),
    ]
)

SCORING_LOG_SCHEMA = StructType(
    [
        _required_field("user_id", LongType()),
        _required_field("merchant_id", LongType()),
        _required_field("coupon_id", LongType()),
        StructField("discount_spec", StringType()),
        StructField("distance", IntegerType()),
        _required_field("date_received", IntegerType()),
    ]
)

PURCHASE_REPORTS_SCHEMA = StructType(
    [
        _required_field("update_id", LongType()),
        *LABELLED_LOG_SCHEMA,
        _required_field("sent_at", TimestampNTZType()),
    ]
)

LOG_LINES_SCHEMA = StructType(
    [
        _required_field("file_name", StringType()),
        _required_field("line_no", LongType()),
        _required_field("layout", StringType()),
        _required_field("line_text", StringType()),
    ]
)

PREDICTIONS_SCHEMA = StructType(
    [
        _required_field("user_id", LongType()),
        _required_field("coupon_id", LongType()),
        _required_field("date_received", IntegerType()),
        StructField("prob", DoubleType()),
    ]
)

RUN_SCORES_SCHEMA = StructType(
    [
        *PREDICTIONS_SCHEMA,
        StructField("label", IntegerType()),
        _required_field("run_name", StringType()),
        _required_field("scored_at", TimestampNTZType()),
    ]
)

TREE_NODES_SCHEMA = StructType(
    [
        _required_field("tree_no", LongType()),
        _required_field("node_no", LongType()),
        StructField("feature_name", StringType()),
        _required_field("node_value", DoubleType()),
        _required_field("null_goes_left", BooleanType()),
    ]
)


def enforce_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Select the schema's columns in order, or raise `SchemaError` listing every mismatch."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()}"
        f" but is {actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{source_name}: {'; '.join(mismatches)}")
    return df if list(actual_types) == schema.names else df.select(*schema.names)
