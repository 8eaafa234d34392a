"""Argument helpers shared by the CLI commands."""

import inspect
from argparse import ArgumentParser, Namespace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tagtide.sinks import console
from tagtide.topics.broker import Broker
from tagtide.topics.folder import FolderBroker
from tagtide.topics.kafka import KafkaBroker


def seconds(text: str) -> int:
    """Parse a duration in seconds and return it in milliseconds."""
    return int(float(text) * 1000 + 0.5)


def size(text: str) -> int:
    """Parse a byte size with an optional k, m, g or t suffix (powers of 1024)."""
    exponent = "kmgt".find(text[-1:].lower()) + 1
    return int(text[:-1] if exponent else text) * 1024**exponent


def get_docstring_summary(obj: Any) -> str:
    """Return the first line of an object's docstring, escaped for argparse help."""
    return inspect.getdoc(obj).splitlines()[0].replace("%", "%%")


def add_key_value_argument(parser: ArgumentParser, flag: str, help_text: str) -> None:
    def parse_key_value(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        type=parse_key_value,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=f"{help_text}; may be repeated",
    )


def add_broker_arguments(parser: ArgumentParser, topic: str) -> None:
    broker_group = parser.add_mutually_exclusive_group(required=True)
    broker_group.add_argument(
        "--kafka", metavar="HOST:PORT", help="Kafka bootstrap servers"
    )
    broker_group.add_argument(
        "--broker-folder", metavar="PATH", help="a folder in place of Kafka"
    )
    add_key_value_argument(
        parser, "--kafka-option", "an option for Spark's Kafka connector"
    )
    parser.add_argument(
        "--topic", default=topic, help="the topic's name (default: %(default)s)"
    )


def create_broker(spark: SparkSession, args: Namespace) -> Broker:
    if args.kafka is None:
        return FolderBroker(spark, args.broker_folder)
    return KafkaBroker(spark, args.kafka, dict(args.kafka_option))


def add_export_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--export", metavar="PATH", help="write the result to a new Parquet folder"
    )


def export(df: DataFrame, args: Namespace, show: bool = True) -> None:
    """Write Parquet to the --export path if set; otherwise optionally show the first rows."""
    if args.export is not None:
        df.write.parquet(args.export)
    elif show and console.is_enabled():
        df.show(console.MAX_CONSOLE_ROWS, truncate=False)
