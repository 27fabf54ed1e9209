"""Five-stage pipeline that turns raw documents into a tokenized training mix.

    spark-submit --conf spark.checkpoint.dir=<shared folder> \\
        --conf spark.redeemcast.pseudonymSecret=<secret> corpus_pipeline.py <tables> <output>

Each stage reads the full output of the previous one. All but the last preserve their input
columns, including any extra ones. Null text is treated as empty, long text is never truncated,
and empty input produces empty output. Ties are broken deterministically by id, source and content.
See each operator's docstring for how it handles null and duplicate ids.
"""

from __future__ import annotations

import argparse
import hmac
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemcast.llm.mixing import plan_mix
from redeemcast.llm.near_duplicates import drop_near_duplicates
from redeemcast.llm.pseudonyms import pseudonymize
from redeemcast.llm.quality import fit_quality_rules, filter_by_quality
from redeemcast.llm.queries import (
    MIX_CONFIG,
    TOKENIZER_FILE,
    load_tokenizer,
    get_pseudonym_key,
    read_table,
    read_repartitioned_table,
    require_secret,
)
from redeemcast.llm.scans import with_row_position
from redeemcast.session import build_session, new_scratch_path
from redeemcast.sources.files import Folder
from redeemcast.sources.outputs import NAME_COLUMN, OutputStore

_RUN_FILE = "_run"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed thresholds or a rule fitted on the `labels` table."""
    return filter_by_quality(
        docs, fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in `text` and recompute `n_chars`. No rows are dropped."""
    text = pseudonymize("text", get_pseudonym_key(spark)).text
    return docs.withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times, in an order that interleaves the sources."""
    return plan_mix(docs, MIX_CONFIG).draw(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `position` in the mix, its `token_ids` and a `lossless` round-trip flag."""
    round_trip = load_tokenizer(spark).round_trip("text")
    metadata_cols = ("doc_id", "position", "lang", "source")
    encoded = with_row_position(docs).select(
        *metadata_cols, "text", F.inline(F.array(round_trip))
    )
    return encoded.select(
        *metadata_cols,
        F.size("ids").cast("long").alias("n_tokens"),
        F.col("ids").alias("token_ids"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("lossless"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_copies),
    ("pii", replace_personal_data),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run `STAGES` on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage is written as Parquet under its name in `output` and read back by the next. An
    interrupted run resumes after its last completed stage. `output` defaults to a new scratch path
    in the session's shared directory.
    """
    output = output or new_scratch_path(spark, "corpus")
    _claim_output_dir(Folder(spark, output), _compute_run_fingerprint(spark, sf_dir))
    docs = read_repartitioned_table(spark, sf_dir, "documents")
    store = OutputStore(spark, output)
    for name, stage in STAGES:
        if not store.has(name):
            with store.publishing() as staging_dir:
                stage(spark, docs, sf_dir).write.parquet(
                    f"{staging_dir}/{NAME_COLUMN}={name}"
                )
        docs = spark.read.parquet(*store.parts_of(name))
    return docs


def _compute_run_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    """Return an HMAC of the input file names and sizes and the settings, keyed by the secret."""
    tables = (
        Folder(spark, f"{sf_dir}/{name}.parquet") for name in ("documents", "labels")
    )
    run_metadata = [
        [table.all_files() for table in tables],
        repr(MIX_CONFIG),
        TOKENIZER_FILE,
    ]
    message = json.dumps(run_metadata, sort_keys=True).encode()
    return hmac.digest(get_pseudonym_key(spark), message, "sha256").hex()


def _claim_output_dir(output: Folder, fingerprint: str) -> None:
    if not output.has(_RUN_FILE) and not output.names_in("."):
        output.publish_text(_RUN_FILE, fingerprint)
    if not output.has(_RUN_FILE) or output.read_text(_RUN_FILE) != fingerprint:
        raise FileExistsError(
            f"{output.path} is in use by a run with other input or settings."
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into a tokenized training mix."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="gets one table per stage; name it again to resume"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    require_secret(spark)
    run(spark, args.tables, args.output)


if __name__ == "__main__":
    main()
