"""Apply one corpus operator to a folder of tables and store its result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from redeemcast.llm import queries
from redeemcast.session import build_session

_QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="redeemcast.llm", description=__doc__)
    parser.add_argument("query", choices=_QUERIES)
    parser.add_argument("--data-dir", required=True, metavar="PATH")
    parser.add_argument(
        "--output", required=True, metavar="PATH", help="a new Parquet folder"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if _QUERIES[args.query] is queries.pseudonymized_documents:
        queries.require_secret(spark)
    _QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
