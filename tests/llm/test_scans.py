"""Tests that scans are repartitioned only when they have too few splits for the available cores."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from redeemcast.llm.decision_list import DecisionList
from redeemcast.llm.quality import filter_by_quality
from redeemcast.llm.scans import repartition_scan
from tests.conftest import configured
from tests.llm.corpus import (
    make_documents,
    make_edge_case_documents,
    get_executed_plan,
    prose,
)


@pytest.fixture
def stored(spark, tmp_path):
    def round_trip_parquet(df, num_files=1, **options):
        df.repartition(num_files).write.options(**options).parquet(f"{tmp_path}/table")
        return spark.read.parquet(f"{tmp_path}/table")

    return round_trip_parquet


def test_single_row_group_is_repartitioned_without_data_loss(spark, stored):
    scan_df = stored(
        make_edge_case_documents(spark).withColumn("_metadata", F.lit("extra"))
    )
    repartitioned_df = repartition_scan(scan_df, min_task_bytes=1)
    assert Counter(repartitioned_df.collect()) == Counter(scan_df.collect())
    assert repartitioned_df.select(F.spark_partition_id()).distinct().count() > 1


def test_quality_filter_runs_after_repartition(spark, stored):
    repartitioned_df = repartition_scan(
        stored(make_documents(spark, [prose(0)])), min_task_bytes=1
    )
    post_shuffle, pre_shuffle = get_executed_plan(
        filter_by_quality(repartitioned_df, DecisionList())
    ).split("Exchange")
    assert "split(" in post_shuffle and "split(" not in pre_shuffle


@pytest.mark.parametrize(
    ("texts", "files", "task_bytes"), [(0, 1, 1), (9, 1, 2**20), (64, 32, 1)]
)
def test_skips_repartition_for_empty_small_or_already_split_tables(
    spark, stored, texts, files, task_bytes
):
    scan_df = stored(make_documents(spark, map(prose, range(texts))), files)
    assert repartition_scan(scan_df, task_bytes) is scan_df


def test_skips_repartition_for_single_file_with_many_row_groups(spark, stored):
    scan_df = stored(
        make_documents(spark, map(prose, range(2000))),
        **{"parquet.block.size": "20000"},
    )
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        assert repartition_scan(scan_df, min_task_bytes=1) is scan_df
