"""Synthetic text and small DataFrames for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from redeemcast.session import create_literal_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """counts digest document epoch group host kept key mixture n_turns n_words node notices
    part place position positive queue rank root row score shard signature size spans target
    tree""".split()


def prose(seed: int, length: int = 120) -> str:
    """Generate `length` random words with no duplicate passages within or across seeds."""
    rng = random.Random(seed)
    words = (rng.choices("aeioulmnrst", k=rng.randint(3, 8)) for _ in range(length))
    return " ".join(map("".join, words))


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], source: str = "web"
) -> DataFrame:
    rows = [
        (doc_id, text, "en", source, len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return create_literal_df(spark, rows, DOCUMENT_SCHEMA)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, empty, blank and very long texts, and a duplicate row and ID."""
    rows = [
        (1, prose(1), "en", "web", 0),
        (1, prose(1), "en", "web", 0),
        (2, prose(2), None, None, None),
        (2, prose(3), "en", "books", 0),
        (None, prose(4), "en", "web", 0),
        (5, None, "en", "web", 0),
        (6, "", "en", "web", 0),
        (7, " \n\t ", "en", "books", 0),
        (8, prose(8, 60_000), "en", "books", 0),
        (None, None, None, None, None),
    ]
    return with_conflicting_columns(create_literal_df(spark, rows, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in _CONFLICTING_COLUMNS})


def run_duckdb_query(sql: str, **tables: DataFrame) -> list[tuple]:
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.execute(sql).fetchall()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def is_native(df: DataFrame) -> bool:
    return not any(
        keyword in get_executed_plan(df) for keyword in ("Python", "Arrow", "Pandas")
    )
