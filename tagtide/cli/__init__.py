"""CLI entry point: `python -m tagtide COMMAND`, or spark-submit with this package's __main__."""

import argparse
import logging
import sys
from collections.abc import Sequence

import tagtide
from tagtide.cli import batch_commands, stream_commands
from tagtide.cli.arguments import add_key_value_argument
from tagtide.session import build_session
from tagtide.sinks import console


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tagtide", description=tagtide.__doc__)
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    add_key_value_argument(parser, "--conf", "a Spark setting")
    parser.add_argument(
        "--quiet", action="store_true", help="write the outputs but show nothing"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    batch_commands.register(subparsers)
    stream_commands.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(f"tagtide {args.command}", args.cores, dict(args.conf))
    spark.sparkContext.setLogLevel("ERROR")
    handler = logging.StreamHandler(sys.stdout)
    console.log.addHandler(handler)
    console.log.setLevel(logging.WARNING if args.quiet else logging.INFO)
    try:
        args.run(spark, args)
    finally:
        console.log.removeHandler(handler)
        console.log.setLevel(logging.NOTSET)
