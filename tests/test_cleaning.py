"""Tests for cleaning dates, discounts and distances, labelling, and strict-mode validation."""

from __future__ import annotations

from datetime import date

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from redeemcast.functions import discounts
from redeemcast.functions.dates import parse_date
from redeemcast.operators.cleaning import (
    InvalidLogError,
    count_validation_errors,
    clean_and_label,
    validate_log,
)
from redeemcast.session import create_literal_df
from redeemcast.sources.schemas import (
    LABELLED_LOG_SCHEMA,
    SCORING_LOG_SCHEMA,
    SchemaError,
    enforce_schema,
)

VALID_ROWS = [
    (1, 1, 1, "30:5", None, 20160501, 20160420),
    (1, 1, None, None, -1, None, 20160501),
    (1, 1, 1, None, 999, 19700101, None),
]


def make_labelled_log(spark, rows):
    return create_literal_df(spark, rows, LABELLED_LOG_SCHEMA.simpleString())


def calendar_day(ymd: int | None) -> date | None:
    if ymd is None or not 10**7 <= ymd < 10**8:
        return None
    try:
        return date(ymd // 10000, ymd // 100 % 100, ymd % 100)
    except ValueError:
        return None


@given(st.lists(st.none() | st.integers(-(2**31), 2**31 - 1), max_size=200))
@example(
    [
        year * 10000 + mmdd
        for year in (1000, 1582, 1900, 2016, 9999)
        for mmdd in range(1400)
    ]
)
@example([None, 0, 2016051, 9991231, 120160501, -20160501])
def test_parse_date_matches_python_date(spark, numbers):
    parsed = (
        create_literal_df(spark, zip(numbers), "n int")
        .select("n", parse_date("n"))
        .collect()
    )
    assert dict(parsed) == {ymd: calendar_day(ymd) for ymd in numbers}


@pytest.mark.parametrize(
    ("spec", "expected"),
    [
        ("0.95", (0, 0.95, -1)),
        (" 0.90 ", (0, 0.9, -1)),
        ("1", (0, 1.0, -1)),
        ("100:10", (1, 0.9, 100)),
        (" 030:05", (1, 25 / 30, 30)),
        ("7:9", (1, -2 / 7, 7)),
        ("20:2.5", (1, 0.875, 20)),
        ("999999999:0", (1, 1.0, 999_999_999)),
        ("1000000000:1", (1, None, -1)),
        ("00:5", (1, None, -1)),
        ("2.5:1", (1, None, -1)),
        ("30 :5", (1, None, -1)),
        ("30:5:1", (1, None, -1)),
        ("30：5", (0, None, -1)),
        ("0.9\n", (0, None, -1)),
        ("\t0.9", (0, None, -1)),
        (".9", (0, None, -1)),
        ("９", (0, None, -1)),
        ("NaN", (0, None, -1)),
        ("", (0, None, -1)),
        (None, (0, None, -1)),
    ],
)
def test_parses_discount_type_rate_and_minimum_spend(spark, spec, expected):
    parsers = (discounts.is_threshold, discounts.discount_rate, discounts.min_spend)
    spec_df = create_literal_df(spark, [(spec,)], "spec string")
    assert (
        tuple(spec_df.select(*(parse("spec") for parse in parsers)).first()) == expected
    )


def test_label_is_positive_for_purchases_on_or_before_horizon_end(spark):
    purchase_dates = [20160516, 20160517, 20160401, 20160231, None]
    log_df = make_labelled_log(
        spark, [(1, 1, 1, "0.9", 0, 20160501, ymd) for ymd in purchase_dates]
    )
    assert [row.label for row in clean_and_label(log_df).collect()] == [1, 0, 1, 0, 0]
    assert [
        row.label for row in clean_and_label(log_df, horizon_days=16).collect()
    ] == [1, 1, 1, 0, 0]


def test_scoring_log_has_null_labels_and_preserves_extra_columns(spark):
    scoring_df = create_literal_df(
        spark, [(1, 2, 3, "0.9", None, 20160701)], SCORING_LOG_SCHEMA.simpleString()
    )
    row = clean_and_label(scoring_df.selectExpr("*", "42 AS row_id")).first()
    assert (row.row_id, row.date_used, row.label) == (42, None, None)
    assert (row.distance, row.distance_unknown) == (-1, 1)


def test_strict_mode_accepts_valid_edge_cases(spark):
    validate_log(make_labelled_log(spark, VALID_ROWS))


def test_strict_mode_rejects_invalid_log_and_counts_each_error(spark):
    log_df = make_labelled_log(
        spark, [*VALID_ROWS, (1, 1, None, "0:5", 0, 20160230, 0)]
    )
    assert set(count_validation_errors(log_df).values()) == {1}
    with pytest.raises(InvalidLogError, match="missing_coupon"):
        validate_log(log_df)


def test_enforce_schema_reports_every_mismatch(spark):
    log_df = make_labelled_log(spark, VALID_ROWS).drop("coupon_id")
    log_df = log_df.withColumn("distance", log_df.distance.cast("string"))
    with pytest.raises(
        SchemaError, match="coupon_id .* missing; distance should be int"
    ):
        enforce_schema(log_df, LABELLED_LOG_SCHEMA, "log")
