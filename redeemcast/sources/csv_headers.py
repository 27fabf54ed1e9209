"""Resolve column positions from each CSV file's header line.

A large file is read in many splits, and only the first contains the header. Headers are therefore
aggregated into a lookup table with one row per file, which is joined back to every line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redeemcast.operators.lookup import join_small_table

# Maps each log column to its name in the CSV header.
HEADER_NAMES = {
    "user_id": "User_id",
    "merchant_id": "Merchant_id",
    "coupon_id": "Coupon_id",
    "discount_spec": "Discount_rate",
    "distance": "Distance",
    "date_received": "Date_received",
    "date_used": "Date",
}
HEADER_LAYOUT_SQL = "IF(header.date_used >= 0, 'labelled', 'scoring')"


def with_header(lines: DataFrame) -> DataFrame:
    """Add a `header` struct describing each file's first line to the output of `read_lines`.

    The struct holds the field count (`width`), a duplicate-column flag (`repeats`) and each
    column's zero-based index, or -1 if it is missing. Names are matched exactly, and unknown
    ones are ignored.
    """
    # Blank out lines that contain no column name, so map-side aggregation can collapse them.
    header_candidate = F.expr(
        f"IF(line_text RLIKE '{'|'.join(HEADER_NAMES.values())}', line_text, '')"
    )
    index_exprs = (
        f"int(array_position(names, '{n}')) - 1 AS {c}" for c, n in HEADER_NAMES.items()
    )
    known_names = ", ".join(f"'{name}'" for name in HEADER_NAMES.values())
    duplicates_expr = "size(known) > size(array_distinct(known)) AS repeats"
    headers = (
        lines.filter("split_start = 0")
        .groupBy("file_name", header_candidate.alias("text"))
        .agg(F.min("read_no").alias("read_no"))
        .groupBy("file_name")
        .agg(F.expr("split(min_by(text, read_no), ',') AS names"))
        .selectExpr("*", f"filter(names, name -> name IN ({known_names})) AS known")
        .selectExpr(
            "file_name",
            f"(size(names) AS width, {duplicates_expr}, {', '.join(index_exprs)}) header",
        )
    )
    return join_small_table(lines, headers, ["file_name"])
