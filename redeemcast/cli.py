"""Coupon-redemption jobs on Spark.

A log is Parquet files, or a table that `ingest`, `load`, `stream-load` or `merge-reports` stored.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from redeemcast.features.catalogue import FEATURE_SETS
from redeemcast.models.settings import (
    CLASSIFIER_SETTINGS,
    REGRESSOR_SETTINGS,
    BoostingSettings,
)
from redeemcast.models.trees import StoredEnsemble
from redeemcast.operators.cleaning import clean_and_label
from redeemcast.operators.folds import TEST, build_folds
from redeemcast.plans import experiments, model_upkeep, prediction, rescaling, snapshots
from redeemcast.plans.stored_logs import LabelledLogTable, LatestScoresTable
from redeemcast.queries.registry import QUERIES
from redeemcast.session import build_session
from redeemcast.sources import schemas
from redeemcast.sources.csv_logs import (
    LAYOUTS,
    STATUS,
    IngestedLog,
    ingest_csv,
    stream_lines,
)
from redeemcast.sources.deliveries import summarize_loaded_files, load_delivery
from redeemcast.sources.predictions import check_name_is_free, write_predictions
from redeemcast.sources.stored_table import StoredTable
from redeemcast.sources.tables import read_parquet, read_table, stream_table
from redeemcast.streaming.activity import MerchantDaily, SameDayRepeats, UserActivity
from redeemcast.streaming.ingest import IngestLog, LoadByHeader
from redeemcast.streaming.job import StreamJob
from redeemcast.streaming.outcomes import LabelReceipts, MonitorAuc
from redeemcast.streaming.scoring import AttachHistory, RescoreMonth

_EXPERIMENTS = {
    "validate": experiments.validate_offline,
    "tune": experiments.tune,
    "ablate": experiments.ablate,
    "prune": experiments.prune,
    "learning-curve": experiments.learning_curve,
    "regress": experiments.regressor_progress,
}

# Each streaming job with the tables that it follows.
_STREAMING_JOBS = {
    "merchant-daily": (MerchantDaily, ["coupon_log"]),
    "same-day-repeats": (SameDayRepeats, ["coupon_log"]),
    "user-activity": (UserActivity, ["scoring_log"]),
    "attach-history": (AttachHistory, ["scoring_log"]),
    "rescore-month": (RescoreMonth, ["scoring_log"]),
    "label-receipts": (LabelReceipts, ["scoring_log", "log_updates"]),
    "monitor-auc": (MonitorAuc, ["holdout_scores"]),
}

_MAX_DISPLAY_ROWS = 200


def predict(spark: SparkSession, args: Namespace) -> None:
    """Train on the labelled log and write a prediction file for the scoring log."""
    options = prediction.PredictionOptions(
        folds=build_folds(args.scoring_start),
        features=FEATURE_SETS[args.features],
        settings=_settings(args),
        labelled_fraction=args.labelled_fraction,
        scoring_fraction=args.scoring_fraction,
        leak_free=args.leak_free,
        strict=args.strict,
        single_file=args.single_file,
    )
    if args.csv:
        paths = args.labelled, args.scoring, args.output
        run = prediction.predict_from_csv(
            spark, *paths, options, by_header=args.by_header
        )
    else:
        run = prediction.predict_from_logs(
            *_read_labelled_and_scoring_logs(spark, args), args.output, options
        )
    if args.save_model:
        run.model.save(spark, args.save_model)
    if args.save_trees:
        run.model.trees.to_nodes(spark).write.parquet(args.save_trees)
    print(run.path)


def export_trees(spark: SparkSession, args: Namespace) -> None:
    """Train on the labelled log and store the trees as a node table, for `score` and `explain`."""
    options = prediction.PredictionOptions(
        folds=build_folds(args.scoring_start),
        features=FEATURE_SETS[args.features],
        settings=_settings(args),
        leak_free=args.leak_free,
    )
    nodes = prediction.train_and_export(_labelled(spark, args), args.output, options)
    print(f"{nodes.count()} nodes stored")


def refit(spark: SparkSession, args: Namespace) -> None:
    """Store a copy of some trees with every leaf learned anew from the labelled log."""
    nodes = model_upkeep.refit_ensemble(*_build_maintenance_args(spark, args))
    print(f"{nodes.count()} nodes stored")


def extend(spark: SparkSession, args: Namespace) -> None:
    """Store some trees together with further ones, for as long as those rank better."""
    nodes = model_upkeep.extend_ensemble(*_build_maintenance_args(spark, args))
    nodes.filter("node_no = 1").select("round_no", "auc", "is_kept").sort(1).show(
        _MAX_DISPLAY_ROWS
    )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Close the month and retrain, then store the new trees or, if they are no better, the old."""
    reports = read_parquet(spark, args.reports, schemas.PURCHASE_REPORTS_SCHEMA)
    inputs = (
        *_read_labelled_and_scoring_logs(spark, args),
        reports,
        spark.read.parquet(args.trees),
    )
    model = FEATURE_SETS[args.features], _settings(args)
    model_upkeep.retrain_and_promote(*inputs, args.dates, args.output, *model).show()


def score(spark: SparkSession, args: Namespace) -> None:
    """Write a prediction file with stored trees, without training."""
    run_time = datetime.now()
    check_name_is_free(spark, args.output, run_time)
    ensemble = StoredEnsemble(spark.read.parquet(args.trees))
    fold = build_folds(args.scoring_start)[-1]
    features = FEATURE_SETS[args.features]
    scored = prediction.score_with_ensemble(
        *_read_labelled_and_scoring_logs(spark, args), ensemble, fold, features
    )
    print(write_predictions(scored, args.output, run_time))


def explain(spark: SparkSession, args: Namespace) -> None:
    """Store the three features that move each receipt's score from stored trees most."""
    ensemble = StoredEnsemble(spark.read.parquet(args.trees))
    fold = build_folds(args.scoring_start)[-1]
    features = FEATURE_SETS[args.features]
    reasons = prediction.explain_with_ensemble(
        *_read_labelled_and_scoring_logs(spark, args), ensemble, fold, features
    )
    reasons.write.parquet(args.output)


def blend(spark: SparkSession, args: Namespace) -> None:
    """Write one prediction file from the scores of several model runs."""
    run_time = datetime.now()
    check_name_is_free(spark, args.output, run_time)
    blended = rescaling.blend_runs(
        read_parquet(spark, args.scores, schemas.RUN_SCORES_SCHEMA)
    )
    print(
        write_predictions(
            blended.withColumnRenamed("score", "prob"), args.output, run_time
        )
    )


def calibrate(spark: SparkSession, args: Namespace) -> None:
    """Store the scores of model runs with probabilities that match the observed outcomes."""
    scores = read_parquet(spark, args.scores, schemas.RUN_SCORES_SCHEMA)
    rescaling.calibrate_scores(scores).write.parquet(args.output)


def experiment(spark: SparkSession, args: Namespace) -> None:
    """Train on one labelled fold and evaluate the outcome on the other."""
    train, validate, _ = build_folds(args.scoring_start)
    log = clean_and_label(_labelled(spark, args))
    features = FEATURE_SETS[args.features]
    holdout = experiments.Holdout.from_log(
        log, train, validate, features, args.leak_free
    )
    _EXPERIMENTS[args.kind](holdout, settings=_settings(args)).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Add a delivery of CSV files to a table, with its bad lines in quarantine."""
    options = {"replace": args.replace, "by_header": args.by_header}
    log = ingest_csv(spark, args.files, LAYOUTS[args.layout], args.table, **options)
    print(f"{log.rows.count()} rows stored, {log.rejects.count()} lines quarantined")


def load(spark: SparkSession, args: Namespace) -> None:
    """Add a delivery's `labelled` and `scoring` files to the stored logs, and account for all."""
    load_delivery(spark, args.delivery, args.logs, by_header=args.by_header)
    account = summarize_loaded_files(spark, args.logs)
    account.orderBy(account.rejected_lines.desc(), "file_name").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Store the feature matrices of the folds that start on the given dates and are missing."""
    log = clean_and_label(_labelled(spark, args))
    snapshots.backfill_matrices(
        log, args.dates, args.table, FEATURE_SETS[args.features]
    )


def roll_history(spark: SparkSession, args: Namespace) -> None:
    """Add or replace the merchant profiles of the given dates."""
    snapshots.roll_merchant_history(
        clean_and_label(_labelled(spark, args)), args.dates, args.table
    )


def merge_reports(spark: SparkSession, args: Namespace) -> None:
    """Merge purchase reports into the stored log, which the first run creates from both logs."""
    table = LabelledLogTable(spark, args.table)
    if not table.exists():
        table.create(*_read_labelled_and_scoring_logs(spark, args))
    table.merge(read_parquet(spark, args.reports, schemas.PURCHASE_REPORTS_SCHEMA))


def upsert_scores(spark: SparkSession, args: Namespace) -> None:
    """Merge model runs into the table of each receipt's current score."""
    scores = read_parquet(spark, args.scores, schemas.RUN_SCORES_SCHEMA)
    LatestScoresTable(spark, args.table).upsert_each_run(scores)


def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Append arriving labelled CSV files to the prepared log."""
    lines = stream_lines(spark, args.files)
    _run_stream(IngestLog(spark, args.output), [lines], args.every)


def stream_load(spark: SparkSession, args: Namespace) -> None:
    """Append arriving CSV files to the labelled or the scoring log, as their headers say."""
    lines = stream_lines(spark, args.files)
    _run_stream(LoadByHeader(spark, args.output), [lines], args.every)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a result current as files arrive in the tables of a data folder."""
    job, followed = _STREAMING_JOBS[args.job]
    static = {}
    if issubclass(job, AttachHistory):
        static["labelled"] = read_table(spark, args.data_dir, "coupon_log")
        static["fold"] = build_folds(args.scoring_start)[-1]
    if issubclass(job, RescoreMonth):
        static["ensemble"] = StoredEnsemble(
            read_table(spark, args.data_dir, "tree_nodes")
        )
    streams = [stream_table(spark, args.data_dir, table) for table in followed]
    _run_stream(job(spark, args.output, **static), streams, args.every)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a data folder, and show its first rows or store all of them."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    settings = dict(setting.split("=", 1) for setting in args.settings)
    args.run(SparkSession.getActiveSession() or build_session(settings), args)


def _run_stream(
    job: StreamJob, streams: Sequence[DataFrame], every: str | None
) -> None:
    if every:
        job.follow(*streams, every=every)
    else:
        job.drain(*streams)


def _read_log(spark: SparkSession, path: str, layout: str) -> DataFrame:
    table = StoredTable(spark, path)
    rows = table.read() if table.exists() else spark.read.parquet(path)
    if table.exists() and STATUS in rows.columns:
        rows = IngestedLog.from_deliveries(rows).rows
    return schemas.enforce_schema(rows, LAYOUTS[layout], path)


def _labelled(spark: SparkSession, args: Namespace) -> DataFrame:
    return _read_log(spark, args.labelled, "labelled")


def _read_labelled_and_scoring_logs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return _labelled(spark, args), _read_log(spark, args.scoring, "scoring")


def _build_maintenance_args(spark: SparkSession, args: Namespace) -> tuple:
    tables = _labelled(spark, args), spark.read.parquet(args.trees), args.output
    return (
        *tables,
        build_folds(args.scoring_start)[:-1],
        FEATURE_SETS[args.features],
        _settings(args),
    )


def _settings(args: Namespace) -> BoostingSettings:
    usual = (
        REGRESSOR_SETTINGS
        if getattr(args, "kind", None) == "regress"
        else CLASSIFIER_SETTINGS
    )
    given = {
        name: getattr(args, name, None)
        for name in ("rounds", "learning_rate", "partitions")
    }
    return replace(
        usual, **{name: value for name, value in given.items() if value is not None}
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="redeemcast", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *paths: str) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        sub.add_argument(
            "--set",
            dest="settings",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting, which also overrides this library's session defaults",
        )
        for path in paths:
            sub.add_argument(f"--{path}", required=True, metavar="PATH")
        return sub

    predicting = command(predict, "labelled", "scoring", "output")
    predicting.add_argument("--csv", action="store_true", help="the logs are CSV files")
    predicting.add_argument(
        "--strict", action="store_true", help="fail on any bad line or row"
    )
    predicting.add_argument(
        "--single-file", action="store_true", help="for small outputs"
    )
    predicting.add_argument(
        "--labelled-fraction", type=float, help="sample the labelled log"
    )
    predicting.add_argument(
        "--scoring-fraction", type=float, help="sample the scoring log"
    )
    predicting.add_argument(
        "--save-model", metavar="PATH", help="with its features and gains"
    )
    predicting.add_argument(
        "--save-trees", metavar="PATH", help="as a node table, for `score`"
    )
    scoring = command(score, "labelled", "scoring", "trees", "output")
    exporting = command(export_trees, "labelled", "output")
    refitting = command(refit, "labelled", "trees", "output")
    extending = command(extend, "labelled", "trees", "output")
    refreshing = command(refresh, "labelled", "scoring", "reports", "trees", "output")
    explaining = command(explain, "labelled", "scoring", "trees", "output")
    command(blend, "scores", "output")
    command(calibrate, "scores", "output")
    experimenting = command(experiment, "labelled")
    experimenting.add_argument("kind", choices=_EXPERIMENTS)
    delivering = command(ingest, "files", "table")
    delivering.add_argument("layout", choices=LAYOUTS)
    delivering.add_argument(
        "--replace", action="store_true", help="replace files stored before"
    )
    loading = command(load, "delivery", "logs")
    backfilling = command(backfill, "labelled", "table")
    rolling = command(roll_history, "labelled", "table")
    command(merge_reports, "labelled", "scoring", "reports", "table")
    command(upsert_scores, "scores", "table")
    following = [
        command(run, "files", "output") for run in (stream_ingest, stream_load)
    ]
    streaming = command(stream, "data-dir", "output")
    streaming.add_argument("job", choices=_STREAMING_JOBS)
    querying = command(query, "data-dir")
    querying.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    querying.add_argument("--output", metavar="PATH", help="a new Parquet folder")

    training = (predicting, exporting, experimenting)
    adapting = (refitting, extending)
    for sub in (*training, *adapting, refreshing):
        sub.add_argument("--learning-rate", type=float)
    for sub in (*training, extending, refreshing):
        sub.add_argument("--rounds", type=int, help="the number of trees")
        sub.add_argument(
            "--partitions", type=int, help="of the examples; else by their number"
        )
    for sub in training:
        sub.add_argument(
            "--leak-free", action="store_true", help="hide later purchases"
        )
    for sub in (*training, *adapting, refreshing, scoring, explaining, backfilling):
        sub.add_argument("--features", choices=FEATURE_SETS, default="standard")
    for sub in (*training, *adapting, scoring, explaining, streaming):
        sub.add_argument(
            "--scoring-start",
            type=date.fromisoformat,
            default=TEST.label_start,
            help="the first day of the scored period, by which all folds are placed",
        )
    for sub in (backfilling, rolling, refreshing):
        sub.add_argument("--dates", type=date.fromisoformat, nargs="+", required=True)
    for sub in (predicting, delivering, loading):
        sub.add_argument(
            "--by-header", action="store_true", help="find CSV columns by their names"
        )
    for sub in (*following, streaming):
        sub.add_argument(
            "--every", help="such as '5 minutes'; without it, stop when caught up"
        )
    return parser
