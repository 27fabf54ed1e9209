"""End-to-end CLI tests, from argument parsing to persisted output."""

from __future__ import annotations

import pytest

from redeemcast.cli import main
from redeemcast.queries.sql import load_statement
from redeemcast.sources.predictions import read_predictions
from redeemcast.sources.stored_table import StoredTable
from redeemcast.streaming.ingest import IngestLog
from tests.awkward_tables import HEADER, make_edge_case_tables
from tests.comparison import assert_matches_sql, assert_same_rows


@pytest.fixture
def run(spark, capsys, awkward_dir, tmp_path):
    """Provide a CLI runner that expands {data} and {out} to directories and returns stdout."""

    def run_command(command: str) -> str:
        command = command.replace(
            "{logs}", "{labelled} --scoring {data}/scoring_log.parquet"
        )
        command = command.replace("{labelled}", "--labelled {data}/coupon_log.parquet")
        main([arg.format(data=awkward_dir, out=tmp_path) for arg in command.split()])
        return capsys.readouterr().out.strip()

    return run_command


def test_saved_trees_reproduce_predictions(spark, run):
    predict_path = run(
        "predict {logs} --output {out}/a --rounds 2 --features full --save-trees {out}/t"
    )
    score_path = run("score {logs} --output {out}/b --features full --trees {out}/t")
    expected = read_predictions(spark, predict_path).collect()
    assert expected
    assert_same_rows(read_predictions(spark, score_path).collect(), expected)


def test_explanations_match_scores_and_export_does_not_overwrite(spark, run, tmp_path):
    assert run("export-trees {labelled} --output {out}/t --rounds 2").endswith(
        "nodes stored"
    )
    run("explain {logs} --trees {out}/t --output {out}/why")
    scored_df = read_predictions(
        spark, run("score {logs} --trees {out}/t --output {out}/scores")
    )
    explanations_df = spark.read.parquet(f"{tmp_path}/why")
    implied_scores_df = explanations_df.selectExpr(
        *scored_df.columns[:3], "1 / (1 + exp(-log_odds))"
    )
    assert_same_rows(implied_scores_df.collect(), scored_df.collect())
    with pytest.raises(FileExistsError):
        run("export-trees {labelled} --output {out}/t")


def test_runs_are_blended_and_calibrated(spark, run, tmp_path, awkward_dir):
    path = run("blend --scores {data}/holdout_scores.parquet --output {out}/blend")
    expected_sql = f"SELECT * EXCLUDE (runs, score), score AS prob FROM ({load_statement('blend_runs')})"
    assert_matches_sql(read_predictions(spark, path), expected_sql, awkward_dir)
    run("calibrate --scores {data}/holdout_scores.parquet --output {out}/calibrated")
    calibrated_df = spark.read.parquet(f"{tmp_path}/calibrated").filter(
        "label IN (0, 1)"
    )
    assert calibrated_df.selectExpr("avg(calibrated_prob - label)").first()[
        0
    ] == pytest.approx(0)


def test_load_reports_ingested_files(run, tmp_path):
    (tmp_path / "in" / "labelled").mkdir(parents=True)
    (tmp_path / "in" / "labelled" / "may.csv").write_text(
        "1,2,3,0.9,0,20160501,20160502\n"
    )
    assert "may.csv" in run("load --delivery {out}/in --logs {out}/logs")


def test_experiment_prints_metrics(run):
    assert "mean_auc" in run(
        "experiment validate {labelled} --rounds 1 --scoring-start 2016-06-20"
    )


def test_ingests_files_in_batch_and_streaming_modes(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    # The last line is corrupted on purpose.
    (tmp_path / "in" / "a.csv").write_text(
        f"{HEADER}\n1,2,3,0.9,0,20160501,20160502\nbroken\n"
    )
    stdout = run("ingest labelled --files {out}/in --table {out}/table")
    assert stdout == "1 rows stored, 1 lines quarantined"
    run("roll-history --labelled {out}/table --table {out}/history --dates 2016-05-10")
    (profile,) = StoredTable(spark, f"{tmp_path}/history").read().collect()
    assert (profile.merchant_id, profile.redeemed) == (2, 1)
    run("stream-ingest --files {out}/in --output {out}/job")
    assert [
        row.label for row in IngestLog(spark, f"{tmp_path}/job").result().collect()
    ] == [1]


def test_ingests_files_with_reordered_columns(spark, run, tmp_path):
    (tmp_path / "in").mkdir()
    header = ",".join(reversed(HEADER.split(",")))
    (tmp_path / "in" / "a.csv").write_text(f"{header}\n20160502,20160501,0,0.9,3,2,1\n")
    assert run(
        "ingest labelled --files {out}/in --table {out}/t --by-header"
    ).startswith("1 rows")
    run("stream-load --files {out}/in --output {out}/logs")
    run(
        "roll-history --labelled {out}/logs/labelled --table {out}/history --dates 2016-05-10"
    )
    (profile,) = StoredTable(spark, f"{tmp_path}/history").read().collect()
    assert (profile.merchant_id, profile.redeemed) == (2, 1)


def test_stored_trees_are_refitted_then_extended_then_refreshed(spark, run, tmp_path):
    stdout = run("refit {labelled} --trees {data}/tree_nodes.parquet --output {out}/a")
    assert stdout == f"{len(make_edge_case_tables()['tree_nodes'])} nodes stored"
    assert "is_kept" in run(
        "extend {labelled} --trees {out}/a --output {out}/b --rounds 2"
    )
    refresh_args = (
        "--reports {data}/log_updates.parquet --dates 2016-05-31 2016-07-01 --rounds 2"
    )
    assert "promoted" in run(
        "refresh {logs} --trees {out}/b --output {out}/c " + refresh_args
    )
    assert not spark.read.parquet(f"{tmp_path}/c").isEmpty()


@pytest.mark.parametrize("command", ["backfill", "roll-history"])
def test_writes_partitions_for_requested_dates(spark, run, tmp_path, command):
    run(command + " {labelled} --table {out} --dates 2016-04-01")
    assert StoredTable(spark, str(tmp_path)).partitions() == ["2016-04-01"]


def test_query_prints_or_writes_results(spark, run, tmp_path, awkward_dir):
    assert "validate" in run("query fold_summary --data-dir {data}")
    run("query fold_summary --data-dir {data} --output {out}/summary")
    summary_df = spark.read.parquet(f"{tmp_path}/summary")
    assert_matches_sql(summary_df, load_statement("fold_summary"), awkward_dir)
