"""Queries that run each corpus operator with its production settings on a directory of tables.

The directory contains `<name>.parquet` for these tables:

* `documents`: doc_id, text, lang, source, n_chars
* `labels`: doc_id, quality (1 for good, 0 for bad)
* `pages`: page_id, url, html
* `embeddings`: vec_id, embedding
* `conversations`: conv_id, turn, role, text
"""

from __future__ import annotations

import logging
import os
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemcast.llm.batches import map_values
from redeemcast.llm.bpe import BytePairTokenizer
from redeemcast.llm.chats import format_chats
from redeemcast.llm.columns import split_words
from redeemcast.llm.html_extraction import extract_main_text
from redeemcast.llm.languages import fit_language_model, identify_languages
from redeemcast.llm.licences import scan_licences
from redeemcast.llm.manifests import build_manifest
from redeemcast.llm.mixing import MixConfig, plan_mix
from redeemcast.llm.near_duplicates import find_duplicate_clusters
from redeemcast.llm.neighbours import find_nearest_neighbours
from redeemcast.llm.passages import remove_repeated_passages
from redeemcast.llm.prefix_trie import build_prefix_trie
from redeemcast.llm.pseudonyms import pseudonymize
from redeemcast.llm.quality import fit_quality_rules, evaluate_quality
from redeemcast.llm.scans import repartition_scan

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_SECRET_CONF = "spark.redeemcast.pseudonymSecret"
TOKENIZER_FILE = "byte_bpe_50k.json"
MIX_CONFIG = MixConfig(weights=(3, 1, 2), budget=1.5, max_epochs=2)

_DEMO_KEY = "a public key for trial runs"
_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_repartitioned_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with enough partitions to parallelize expensive per-row processing."""
    return repartition_scan(read_table(spark, data_dir, name))


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the key set in `PSEUDONYM_SECRET_CONF`, or warn and use the public demo key."""
    secret = spark.conf.get(PSEUDONYM_SECRET_CONF, None)
    if not secret:
        _log.warning(
            "%s is not set, so anyone can undo these pseudonyms.", PSEUDONYM_SECRET_CONF
        )
    return (secret or _DEMO_KEY).encode()


def require_secret(spark: SparkSession) -> None:
    """Exit if no secret is set, to avoid persisting pseudonyms made with the public demo key."""
    if not spark.conf.get(PSEUDONYM_SECRET_CONF, None):
        raise SystemExit(
            f"Set {PSEUDONYM_SECRET_CONF}, or anyone could undo the pseudonyms."
        )


def load_tokenizer(spark: SparkSession, folder: str | None = None) -> BytePairTokenizer:
    """Load `TOKENIZER_FILE` from `folder`, which defaults to `$TOKENIZER_DIR`."""
    return BytePairTokenizer(
        spark, f"{folder or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes rules learned from `labels`."""
    docs = read_repartitioned_table(spark, data_dir, "documents")
    return evaluate_quality(
        docs, fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_repartitioned_table(spark, data_dir, "pages"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages.

    A quarter of the documents are excluded from training to measure accuracy, flagged `held_out`.
    """
    docs = read_repartitioned_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "mixture"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest other vectors for each vector whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licence notices in each document."""
    return scan_licences(read_repartitioned_table(spark, data_dir, "documents"))


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML, dropping any that are a prefix of a longer conversation."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under `MIX_CONFIG`."""
    return plan_mix(
        read_repartitioned_table(spark, data_dir, "documents"), MIX_CONFIG
    ).amounts()


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_duplicate_clusters(
        read_repartitioned_table(spark, data_dir, "documents")
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, pseudonym spans and span count."""
    docs = read_repartitioned_table(spark, data_dir, "documents")
    pseudonymized = docs.select(
        "doc_id", F.inline(F.array(pseudonymize("text", get_pseudonym_key(spark))))
    )
    return pseudonymized.withColumn("n_pii", F.size("spans").cast("long"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""

    def compute_checksums(result: pa.Scalar) -> tuple[int, str, str]:
        ids = result["ids"].values.to_numpy().astype("<u4")
        decoded = result["decoded"].as_py()
        return len(ids), sha256(ids).hexdigest(), sha256(decoded.encode()).hexdigest()

    round_trip = load_tokenizer(spark).round_trip("text")
    checksums = map_values(
        round_trip,
        compute_checksums,
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
    docs = read_repartitioned_table(spark, data_dir, "documents")
    return docs.select("doc_id", F.inline(F.array(checksums)))


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that also appear in a document with a smaller id."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"), window=13)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words `unrepeated_texts` removes from each document and checksum the remainder."""
    checksum = F.sha2(F.array_join(split_words("text"), " "), 256).alias("kept_sha256")
    return unrepeated_texts(spark, data_dir).select(
        "doc_id", "n_words", "n_removed", checksum
    )


def shared_beginnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversation prefix trie's nodes, with the bytes saved by prefix sharing."""
    return build_prefix_trie(read_table(spark, data_dir, "conversations")).nodes


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's digest and its Merkle proof against the table's root digest."""
    return build_manifest(read_table(spark, data_dir, "documents"))
