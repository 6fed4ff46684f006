"""Command-line interface: ``python -m routehealth <command>``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

import routehealth
from routehealth.cli import batch, streams
from routehealth.cli.arguments import ARGUMENTS, Command
from routehealth.session import build_session


def get_commands() -> list[Command]:
    members = [*vars(streams).values(), *vars(batch).values()]
    return [member for member in members if isinstance(member, Command)]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="routehealth", description=routehealth.__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, summary, arguments, handler in get_commands():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--show", "--save"):
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    result_df = args.run(spark, args)
    if result_df is None:
        print("Nothing has arrived yet.")
        return
    if args.save:
        result_df.write.parquet(args.save)
        result_df = spark.read.parquet(args.save)
    if args.show:
        result_df.show(args.show, truncate=60)
