"""Parse, label and validate raw log rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redeemcast.functions import discounts
from redeemcast.functions.dates import days_between, parse_date
from redeemcast.functions.numbers import imputed_distance, is_unknown_distance

HORIZON_DAYS = 15

IS_RECEIPT = "coupon_id IS NOT NULL AND date_received IS NOT NULL"
RECEIPT_COLUMNS = ("user_id", "merchant_id", "coupon_id", "date_received")


class InvalidLogError(ValueError):
    """Raised when a log contains rows that fail strict validation."""


def clean_log(raw_df: DataFrame) -> DataFrame:
    """Parse a log's dates and discounts and impute missing distances. No rows are dropped.

    Invalid dates and unparseable rates become null. A missing `date_used` column is added as null,
    and extra columns pass through. The raw integer dates are kept as `received_ymd` and `used_ymd`
    because filters on them can be pushed down to the file scan, unlike filters on parsed dates.
    """
    return (
        _with_purchase_date(raw_df)
        .withColumns(
            {
                "received_ymd": F.col("date_received"),
                "used_ymd": F.col("date_used"),
                "date_received": parse_date("date_received"),
                "date_used": parse_date("date_used"),
                "distance": imputed_distance("distance"),
                "is_threshold": discounts.is_threshold("discount_spec"),
                "discount_rate": discounts.discount_rate("discount_spec"),
                "min_spend": discounts.min_spend("discount_spec"),
                "distance_unknown": is_unknown_distance("distance"),
            }
        )
        .selectExpr(
            "* EXCEPT (discount_spec)",
            "month(date_received) AS received_month",
            "month(date_used) AS used_month",
        )
    )


def with_label(log_df: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Add `gap_days` from receipt to purchase, and `label` (1 if within the horizon, else 0).

    The horizon is inclusive. A purchase dated before the receipt is also labelled 1.
    """
    gap = days_between("date_received", "date_used")
    return log_df.withColumns(
        {"gap_days": gap, "label": F.when(gap <= horizon_days, 1).otherwise(0)}
    )


def clean_and_label(raw_df: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Clean and label a log for fold splitting and feature engineering.

    If the log has no `date_used` column, outcomes are unknown and all labels are null.
    """
    log_df = with_label(clean_log(raw_df), horizon_days)
    return (
        log_df
        if "date_used" in raw_df.columns
        else log_df.withColumn("label", F.expr("int(NULL)"))
    )


def extract_receipts(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned, labelled rows that have a coupon and a valid `date_received`."""
    return clean_and_label(raw_df).filter(IS_RECEIPT)


def union_logs(labelled_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Union the two raw logs, adding a `source` column that identifies each row's origin."""
    return labelled_df.selectExpr("'labelled' AS source", "*").unionByName(
        scoring_df.selectExpr("'scoring' AS source", "*"), allowMissingColumns=True
    )


def find_invalid_rows(raw_df: DataFrame) -> DataFrame:
    """Return each raw row once per failed check, named in `problem`. Valid rows are omitted."""
    failed_checks = F.array(
        *(F.when(check, name) for name, check in _validation_checks().items())
    )
    errors_df = _with_purchase_date(raw_df).withColumn(
        "problem", F.explode(failed_checks)
    )
    return errors_df.filter("problem IS NOT NULL")


def count_validation_errors(raw_df: DataFrame) -> dict[str, int]:
    """Count the rows that fail each validation check."""
    count_exprs = (
        F.count_if(check).alias(name) for name, check in _validation_checks().items()
    )
    return _with_purchase_date(raw_df).agg(*count_exprs).first().asDict()


def validate_log(raw_df: DataFrame) -> None:
    """Raise `InvalidLogError` if any row fails a validation check (strict mode)."""
    error_counts = {
        name: count for name, count in count_validation_errors(raw_df).items() if count
    }
    if error_counts:
        raise InvalidLogError(
            f"The log has rows that strict processing refuses: {error_counts}"
        )


def _validation_checks() -> dict[str, Column]:
    def is_missing_required(column: str, required_value: Column) -> Column:
        return F.isnotnull(column) & required_value.isNull()

    return {
        "bad_discount": is_missing_required(
            "discount_spec", discounts.discount_rate("discount_spec")
        ),
        "bad_date_received": is_missing_required(
            "date_received", parse_date("date_received")
        ),
        "bad_date_used": is_missing_required("date_used", parse_date("date_used")),
        "missing_coupon": is_missing_required("date_received", F.col("coupon_id")),
    }


def _with_purchase_date(raw_df: DataFrame) -> DataFrame:
    if "date_used" in raw_df.columns:
        return raw_df
    return raw_df.selectExpr("*", "CAST(NULL AS INT) AS date_used")
