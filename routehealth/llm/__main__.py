"""Apply one corpus operator to a data folder: ``python -m routehealth.llm NAME DATA_DIR OUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from routehealth.llm import queries
from routehealth.session import build_session

QUERIES = (
    queries.document_quality,
    queries.texts_without_repeated_lines,
    queries.near_duplicate_groups,
    queries.texts_without_repeats,
    queries.benchmark_leaks,
    queries.document_languages,
    queries.personal_data_spans,
    queries.url_verdicts,
    queries.token_round_trip,
    queries.shard_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m routehealth.llm")
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for query in QUERIES:
        summary = query.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            query.__name__, help=summary, description=query.__doc__
        )
        subparser.add_argument("data_dir", help="folder of the Parquet tables")
        subparser.add_argument("output", help="a folder that does not exist yet")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus")
    args.query(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
