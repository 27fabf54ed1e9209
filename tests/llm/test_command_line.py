"""Tests for running corpus operators from the command line."""

from __future__ import annotations

import pytest

import corpus_pipeline
from redeemcast.llm.__main__ import main
from redeemcast.llm.queries import PSEUDONYM_SECRET_CONF
from tests.conftest import configured


def test_writes_query_output_using_secret_from_spark_conf(spark, small_dir, tmp_path):
    results = []
    # Both secrets are dummy test values.
    for secret in ("first", "second"):
        output_path = f"{tmp_path}/{secret}"
        with configured(spark, {PSEUDONYM_SECRET_CONF: secret}):
            main(
                [
                    "pseudonymized_documents",
                    "--data-dir",
                    small_dir,
                    "--output",
                    output_path,
                ]
            )
        results.append(sorted(spark.read.parquet(output_path).collect()))
    assert any(row.n_pii for row in results[0])
    assert all(
        (left.text != right.text) == (left.n_pii > 0) for left, right in zip(*results)
    )


def test_pseudonymization_requires_secret(spark, small_dir, tmp_path):
    with pytest.raises(SystemExit, match=PSEUDONYM_SECRET_CONF):
        main(
            [
                "pseudonymized_documents",
                "--data-dir",
                small_dir,
                "--output",
                f"{tmp_path}/out",
            ]
        )
    with pytest.raises(SystemExit, match=PSEUDONYM_SECRET_CONF):
        corpus_pipeline.main([small_dir, f"{tmp_path}/out"])
    assert not list(tmp_path.iterdir())
