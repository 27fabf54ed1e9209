"""Small synthetic test tables with edge-case rows and heavy key skew."""

from __future__ import annotations

import math
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from redeemcast.functions.dates import date_to_int
from redeemcast.operators.hot_keys import MIN_HOT_ROWS_CONF
from redeemcast.sources.tables import TABLES

# Spark settings that force the large-data code paths on small inputs.
LARGE_DATA_CONF = {MIN_HOT_ROWS_CONF: "3", "spark.sql.autoBroadcastJoinThreshold": "-1"}

HEADER = "User_id,Merchant_id,Coupon_id,Discount_rate,Distance,Date_received,Date"

_USERS = [*range(2, 40), -5, 2**40]
_DISCOUNTS = [
    "30:5",
    "100:10",
    "0.9",
    "0.90",
    "20:1",
    "0.95",
    "30:10",
    " 030:05 ",
    "7:9",
]
_DISCOUNTS += ["5:5", "1"]
_EDGE_CASE_DISCOUNTS = [
    None,
    "",
    "NaN",
    "0:5",
    "30：5",
    "30:",
    ":5",
    "1:2:3",
    "0.9\n",
    "1e1",
    "x" * 2100,
]
_EDGE_CASE_DATES = [
    20160230,
    20160431,
    2016051,
    0,
    -20160501,
    99999999,
    19700101,
    10000101,
    99991231,
]
_DISTANCES = [0, 0, 1, 2, 3, 5, 10, 999, 2**31 - 1, -7]

# Deliberately malformed lines, mixed with a few that look malformed but are valid.
_EDGE_CASE_LINES = [
    HEADER,
    "\ufeff" + HEADER,
    "",
    "   ",
    "\t",
    "1,2,3,30:5,0,20160501",
    "1,2,3,30:5,0,20160501,,",
    "1;2;3;30:5;0;20160501;",
    ",2,3,30:5,x,20160501,",
    "1,null,3,30:5,0,20160501",
    "1,2,,30:5,0,20160501",
    "1,2,3,30:5,0,null",
    "1.0,2.0,3.0,0.9,-1.0,20160501.0,20160502.0",
    "1,2,3,30:5,1.5,20160501,",
    "1,2,3,30:5,1.00,20160501,",
    "1,2,3,30:5, 1,20160501,",
    "+1,2,3,30:5,1,20160501,",
    "1,2,3,30:5,NULL,20160501,",
    "1,2,3,30:5,１,20160501,",
    '1,2,3," 30:5 ,-0,00020160501,null',
    "9223372036854775807,-9223372036854775808,3,null,2147483647,-2147483648,",
    "9223372036854775808,2,3,30:5,0,20160501,",
    "1,2,3,30:5,2147483648,20160501,",
    "1,2,3,30:5,0,20160501,\r",
    "1,2,3,30:5,0,20160501," * 300,
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all six tables. One user, merchant and coupon each have a third of the rows."""
    rng = random.Random(7)
    labelled_rows = [_make_log_row(rng, date(2016, 1, 1), 182) for _ in range(1200)]
    labelled_rows += [
        (1, 1, 1, "30:5", 0, day, day + 1) for day in (20160410, 20160520)
    ] * 80
    candidate_rows = (_make_log_row(rng, date(2016, 6, 29), 12)[:6] for _ in range(300))
    scoring_rows = [
        row for row in candidate_rows if row[2] is not None and row[5] is not None
    ]
    scoring_rows += [(1, 1, 1, "30:5", 0, 20160705)] * 60
    return {
        "coupon_log": labelled_rows,
        "scoring_log": scoring_rows,
        "log_updates": _make_purchase_reports(
            rng, [*scoring_rows, *(row[:6] for row in labelled_rows[:150])]
        ),
        "log_lines": _make_raw_lines(labelled_rows, scoring_rows),
        "holdout_scores": _make_scores(rng),
        "tree_nodes": _make_tree_nodes(),
    }


def write_tables(
    tables: Mapping[str, Sequence[tuple]], data_dir: Path, part: int = 0
) -> str:
    """Write one Parquet part file for each of the given tables under `data_dir`."""
    for name, rows in tables.items():
        schema = to_arrow_schema(TABLES[name])
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, table_dir / f"part-{part}.parquet")
    return str(data_dir)


def csv_line(row: Sequence) -> str:
    return ",".join(
        "null" if value is None else str(value).strip("\n") for value in row
    )


def _make_log_row(rng: random.Random, start_date: date, num_days: int) -> tuple:
    def maybe_inject_edge_case(edge_cases: Sequence, default):
        return rng.choice(edge_cases) if rng.random() < 0.05 else default

    def sample_skewed_key(other_keys: Sequence[int]) -> int:
        return 1 if rng.random() < 1 / 3 else rng.choice(other_keys)

    received_date = start_date + timedelta(rng.randrange(num_days))
    days_to_purchase = rng.choice(
        [None, None, None, None, None, -2, 0, 1, 7, 15, 16, 40]
    )
    return (
        sample_skewed_key(_USERS),
        sample_skewed_key(range(2, 25)),
        maybe_inject_edge_case([None], sample_skewed_key(range(2, 20))),
        maybe_inject_edge_case(_EDGE_CASE_DISCOUNTS, rng.choice(_DISCOUNTS)),
        maybe_inject_edge_case([None, -1], rng.choice(_DISTANCES)),
        maybe_inject_edge_case([None, *_EDGE_CASE_DATES], date_to_int(received_date)),
        maybe_inject_edge_case(
            _EDGE_CASE_DATES,
            (
                None
                if days_to_purchase is None
                else date_to_int(received_date + timedelta(days_to_purchase))
            ),
        ),
    )


def _make_purchase_reports(
    rng: random.Random, receipts: Sequence[tuple]
) -> list[tuple]:
    unmatched_receipts = [
        (777, merchant_id, 5, "0.8", 1, 20160703) for merchant_id in (1, 2, 3)
    ]
    reported_receipts = [
        *rng.choices(receipts, k=260),
        *unmatched_receipts,
        (778, 1, 5, None, None, 20160230),
    ]
    reports = [
        (
            update_id,
            *receipt,
            rng.choice([None, 20160701, 20160709, 20160720, 20160815, 20160732]),
            datetime(2016, 7, rng.randint(20, 22)),
        )
        for update_id, receipt in zip(
            rng.sample(range(1000), len(reported_receipts)), reported_receipts
        )
    ]
    return reports + reports[:40]


def _make_raw_lines(
    labelled_rows: Sequence[tuple], scoring_rows: Sequence[tuple]
) -> list[tuple]:
    return [
        (f"{layout}.csv", line_no, layout, text)
        for layout, rows in (
            ("labelled", labelled_rows),
            ("scoring", scoring_rows),
            ("other", []),
        )
        for line_no, text in enumerate(
            [*_EDGE_CASE_LINES, *map(csv_line, rows)], start=1
        )
    ]


def _make_scores(rng: random.Random) -> list[tuple]:
    edge_case_scores = [
        None,
        math.nan,
        math.inf,
        -math.inf,
        -0.0,
        0.0,
        1.0,
        -3.5,
        1e12,
        5e-324,
        0.3,
    ]
    run_timestamps = {
        "deep": datetime(2016, 3, 13, 2, 30, 5),
        "Deep": datetime(2016, 3, 13, 2, 30, 5),
        "deep ": datetime(2016, 3, 13, 2, 30, 40),
        "tied/é": datetime(2016, 1, 2, 0, 0),
    }
    rows = [(1, 1, 20151201, math.nan, 1, "failed", datetime(2016, 4, 1))]
    for run, scored_at in run_timestamps.items():
        for _ in range(300):
            label = rng.choice([0, 0, 0, 1, 1, None, 2])
            prob = round(
                rng.random() * 0.8 + 0.2 * (label == 1), 1 if "tied" in run else 9
            )
            prob = rng.choice(edge_case_scores) if rng.random() < 0.1 else prob
            coupon_id = 1 if rng.random() < 1 / 3 else rng.randrange(2, 40)
            day = rng.choice([20151201, 20151202, 20160105, 7])
            rows.append(
                (rng.choice(_USERS), coupon_id, day, prob, label, run, scored_at)
            )
    return rows + rows[:100]


def _make_tree_nodes() -> list[tuple]:
    """Build trees with ID gaps, null branches, unknown features, and missing nodes or root."""
    return [
        (1, 1, "discount_rate", 0.9, True),
        (1, 2, "h_user_received", 10.0, False),
        (1, 3, "w_user_merchant_is_last", 0.5, False),
        (1, 4, None, -0.125, False),
        (1, 5, None, -0.25, False),
        (1, 6, None, -0.375, False),
        (1, 7, None, -0.0625, False),
        (3, 1, "discount_rate", 0.85, False),
        (3, 2, None, -0.125, False),
        (3, 3, "w_rate_received", 20.5, True),
        (3, 6, None, -0.03125, False),
        (4, 1, "Distance", 1.5, False),
        (4, 2, None, 9.0, False),
        (4, 3, "label", 0.5, True),
        (4, 6, None, -0.125, False),
        (4, 7, None, 9.0, False),
        (5, 2, None, 9.0, False),
        (6, 1, "h_merchant_distance_median", 0.0, False),
        (6, 2, None, -0.015625, False),
        (6, 3, None, -0.0078125, False),
        (6, 4, None, 9.0, False),
        *((tree_no, 1, None, 0.5, False) for tree_no in range(10, 18)),
    ]
