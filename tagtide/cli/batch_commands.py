"""CLI subcommands for batch jobs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from tagtide.batch import count_text_files, publish_messages
from tagtide.cli.arguments import (
    add_broker_arguments,
    add_export_arguments,
    export,
    create_broker,
    seconds,
    get_docstring_summary,
)
from tagtide.functions.time import MINUTE
from tagtide.plans.catalog import PLANS
from tagtide.sinks.archive import TextArchive
from tagtide.sources.text_files import read_lines
from tagtide.streaming.capture import CaptureJob
from tagtide.streaming.stores import TweetStoreJob
from tagtide.topics.broker import MESSAGE_TOPIC


def register(subparsers) -> None:
    parser = subparsers.add_parser(
        "word-count", help=get_docstring_summary(count_text_files)
    )
    parser.add_argument(
        "--input", required=True, metavar="PATH", help="a text file or a folder"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="entries to show (default: 20)"
    )
    add_export_arguments(parser)
    parser.set_defaults(run=_run_word_count)

    parser = subparsers.add_parser(
        "publish", help=get_docstring_summary(publish_messages)
    )
    parser.add_argument(
        "--input", required=True, metavar="PATH", help="the table of messages"
    )
    add_broker_arguments(parser, MESSAGE_TOPIC)
    add_export_arguments(parser)
    parser.set_defaults(run=_run_publish)

    parser = subparsers.add_parser(
        "compact", help=get_docstring_summary(TextArchive.compact)
    )
    parser.add_argument(
        "--folder", required=True, metavar="PATH", help="a capture job's folder"
    )
    parser.add_argument(
        "--period", type=seconds, default=MINUTE, help="in seconds (default: 60)"
    )
    parser.add_argument(
        "--all", action="store_true", help="also merge the newest period"
    )
    parser.set_defaults(run=_run_compact)

    parser = subparsers.add_parser(
        "backfill", help=get_docstring_summary(TweetStoreJob.backfill)
    )
    parser.add_argument(
        "--folder", required=True, metavar="PATH", help="a store job's folder"
    )
    parser.add_argument("--input", required=True, metavar="PATH", help="the exports")
    parser.add_argument(
        "--numbered", action="store_true", help="lines start with a number"
    )
    parser.set_defaults(run=_run_backfill)

    parser = subparsers.add_parser(
        "plan", help="Run a ready-made plan over a recorded dataset."
    )
    plan_subparsers = parser.add_subparsers(dest="plan", required=True, metavar="PLAN")
    for name, plan in sorted(PLANS.items()):
        parser = plan_subparsers.add_parser(name, help=get_docstring_summary(plan))
        parser.add_argument(
            "--data", required=True, metavar="PATH", help="the dataset's folder"
        )
        add_export_arguments(parser)
        parser.set_defaults(run=_run_plan)


def _run_word_count(spark: SparkSession, args: Namespace) -> None:
    export(count_text_files(spark, args.input, args.show), args, show=False)


def _run_publish(spark: SparkSession, args: Namespace) -> None:
    report = publish_messages(spark, args.input, create_broker(spark, args), args.topic)
    export(report, args, show=False)


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    CaptureJob(spark, args.folder).archive.compact(args.period, include_newest=args.all)


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    TweetStoreJob(spark, args.folder).backfill(
        read_lines(spark, args.input, args.numbered)
    )


def _run_plan(spark: SparkSession, args: Namespace) -> None:
    export(PLANS[args.plan](spark, args.data), args)
