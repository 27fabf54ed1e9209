"""Tests that streaming jobs match their batch results regardless of arrival order, restarts and replays."""

from __future__ import annotations

import random
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from redeemcast.queries import logs
from redeemcast.queries.inputs import load_stored_ensemble
from redeemcast.session import create_literal_df
from redeemcast.sources.stored_table import StoredTable
from redeemcast.sources.tables import read_table, stream_table
from redeemcast.streaming.activity import MerchantDaily, SameDayRepeats, UserActivity
from redeemcast.streaming.job import BatchTable, upsert_by
from redeemcast.streaming.outcomes import LabelReceipts, MonitorAuc
from redeemcast.streaming.scoring import AttachHistory, RescoreMonth
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.failures import SimulatedCrash

JOBS = {
    "stream_merchant_daily": (MerchantDaily, ["coupon_log"]),
    "stream_same_day_repeats": (SameDayRepeats, ["coupon_log"]),
    "stream_user_activity": (UserActivity, ["scoring_log"]),
    "stream_attach_history": (AttachHistory, ["scoring_log"]),
    "stream_rescore_month": (RescoreMonth, ["scoring_log"]),
    "stream_label_receipts": (LabelReceipts, ["scoring_log", "log_updates"]),
    "stream_mean_coupon_auc": (MonitorAuc, ["holdout_scores"]),
}


def uncommit_last_batch(job_path: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the sink wrote a batch."""
    commits_dir = job_path / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for path in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f"*{last_batch_id}.crc"),
    ]:
        path.unlink()


def get_static_inputs(spark, job_cls: type, data_dir: str) -> list:
    log_inputs = (
        [read_table(spark, data_dir, "coupon_log")]
        if issubclass(job_cls, AttachHistory)
        else []
    )
    return log_inputs + (
        [load_stored_ensemble(spark, data_dir)] if job_cls is RescoreMonth else []
    )


def test_labels_reflect_early_updates_corrections_and_cancellations(spark, tmp_path):
    receipt = (1, 2, 3, "0.9", 0, 20160701)
    sent_at = make_edge_case_tables()["log_updates"][0][-1]
    batches = [
        ([], [(1, *receipt, 20160705, sent_at)], []),
        ([receipt], [], [1]),
        ([receipt], [(3, *receipt, 20160730, sent_at)], [0, 0]),
        ([], [(4, *receipt, 20160716, sent_at), (2, *receipt, None, sent_at)], [1, 1]),
        ([], [(5, *receipt, None, sent_at)], [0, 0]),
    ]
    job = LabelReceipts(spark, f"{tmp_path}/job")
    source_tables = ("scoring_log", "log_updates")
    for part, (receipts, updates, expected_labels) in enumerate(batches):
        data_dir = write_tables(
            dict(zip(source_tables, (receipts, updates))), tmp_path, part
        )
        result_df = job.catch_up(
            *(stream_table(spark, data_dir, table) for table in source_tables)
        )
        assert [row.label for row in result_df.collect()] == expected_labels


def test_rescore_month_polls_at_configured_interval(spark, tmp_path, awkward_dir):
    job = RescoreMonth(
        spark, str(tmp_path), *get_static_inputs(spark, RescoreMonth, awkward_dir)
    )
    with (
        mock.patch.object(job, "drain", side_effect=[None, SimulatedCrash]),
        mock.patch("redeemcast.streaming.scoring.time") as mock_time,
        pytest.raises(SimulatedCrash),
    ):
        job.follow(every="5 minutes")
    mock_time.sleep.assert_called_once_with(300)


def test_compaction_keeps_latest_rows_and_is_idempotent_on_replay(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), upsert_by(["key"]), ["key"], fan_in=2)
    for batch_id in (0, 1, 2, 2, 3, 4, 4, 5, 6):
        rows = [("shared", batch_id), (f"own {batch_id}", batch_id)]
        table.write(create_literal_df(spark, rows, "key string, value int"), batch_id)
    assert dict(table.read().collect()) == {"shared": 6} | {
        f"own {n}": n for n in range(7)
    }
    assert StoredTable(spark, str(tmp_path)).partitions() == ["3", "5", "6"]
    matched_df = table.look_up(
        create_literal_df(spark, [("shared",), ("absent",)], "key string"), before=6
    )
    assert (
        "PushedFilters: [In(bucket"
        in matched_df._jdf.queryExecution().executedPlan().toString()
    )
    assert matched_df.collect() == [("shared", 5)]


def test_starting_job_preserves_session_config(spark, tmp_path, awkward_dir):
    original_conf = spark.conf.getAll
    MerchantDaily(spark, str(tmp_path)).catch_up(
        stream_table(spark, awkward_dir, "coupon_log")
    )
    assert spark.conf.getAll == original_conf
