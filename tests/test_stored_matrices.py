"""Tests for materializing frequently read matrices as Parquet."""

from __future__ import annotations
from redeemcast.session import materialize_as_parquet


def test_parquet_round_trip_preserves_special_values_and_empty_dataframes(spark):
    df = spark.range(1).selectExpr("explode(array(0D, -0D, double('nan'), NULL)) AS x")
    for input_df in (df, df.filter("false")):
        stored_df = materialize_as_parquet(input_df)
        assert stored_df.dtypes == input_df.dtypes and repr(
            stored_df.collect()
        ) == repr(input_df.collect())
