"""CLI subcommands for streaming jobs, with options generated from each job's settings."""

import dataclasses
import signal
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tagtide.cli.arguments import (
    add_broker_arguments,
    add_export_arguments,
    export,
    create_broker,
    seconds,
    size,
    get_docstring_summary,
)
from tagtide.functions.time import SECOND
from tagtide.operators.sliding import SlidingWindow
from tagtide.sinks.console import print_messages
from tagtide.sources.feed import tweet_file_source
from tagtide.sources.files import IngestOptions
from tagtide.sources.text_files import line_file_source
from tagtide.streaming import (
    capture,
    history,
    ingest,
    leaderboards,
    lengths,
    relay,
    retention,
    revising,
    stores,
    traffic,
    trending,
    windowed,
)
from tagtide.streaming.job import JobInput, StreamJob
from tagtide.topics.broker import MESSAGE_TOPIC, TWEET_TOPIC, StartingOffsets

FEED = ("feed",)
LINES = ("lines",)
TWEETS = (TWEET_TOPIC,)
MESSAGES = (MESSAGE_TOPIC,)


@dataclasses.dataclass(frozen=True)
class StreamCommand:
    """A job class, its input streams, and a result getter for jobs that print no result themselves.

    `start` is the default starting offset: earliest for jobs that build tables, and latest for
    jobs that monitor a topic.
    """

    job: type[StreamJob]
    inputs: tuple[str, ...]
    result: Callable[[Any], DataFrame] | None = None
    start: StartingOffsets = "earliest"

    @property
    def settings(self) -> dict[str, Any]:
        return {
            f.name: f.default
            for f in dataclasses.fields(self.job)
            if f.kw_only and f.init
        }

    @property
    def subscription(self) -> str | None:
        return next((name for name in self.inputs if name in TWEETS + MESSAGES), None)


def _read_stored_table(job: Any) -> DataFrame:
    return job.stored.read()


COMMANDS = {
    "preview": StreamCommand(capture.PreviewJob, FEED),
    "capture": StreamCommand(capture.CaptureJob, FEED),
    "rolling-archive": StreamCommand(retention.RollingArchiveJob, FEED),
    "dump": StreamCommand(capture.TextDumpJob, FEED, capture.TextDumpJob.sizes),
    "average-length": StreamCommand(lengths.AverageLengthJob, FEED),
    "longest-length": StreamCommand(lengths.LongestLengthJob, FEED),
    "sliding-length": StreamCommand(
        windowed.SlidingLengthJob, FEED, lambda job: job.report()
    ),
    "length-totals": StreamCommand(lengths.LengthTotalsJob, FEED),
    "trending": StreamCommand(trending.TrendingJob, FEED),
    "trending-by-creation": StreamCommand(revising.CreationTimeTrendingJob, FEED),
    "trending-revised": StreamCommand(revising.RevisedTrendingJob, FEED),
    "trending-words": StreamCommand(trending.TrendingWordsJob, FEED),
    "trending-tweets": StreamCommand(
        trending.TrendingTweetsJob, FEED, lambda job: job.matches.read()
    ),
    "sliding-counts": StreamCommand(
        windowed.SlidingCountsJob, FEED, lambda job: job.counts()
    ),
    "unbroken-counts": StreamCommand(
        trending.ZeroFilledCountsJob, FEED, lambda job: job.counts.read()
    ),
    "surges": StreamCommand(trending.SurgeJob, FEED),
    "minute-counts": StreamCommand(history.MinuteCountsJob, FEED, _read_stored_table),
    "bursts": StreamCommand(history.BurstsJob, FEED, history.BurstsJob.bursts),
    "decayed-scores": StreamCommand(
        history.DecayedScoresJob, FEED, history.DecayedScoresJob.scores
    ),
    "distinct-hashtags": StreamCommand(
        history.DistinctHashtagsJob, FEED, lambda job: job.estimates()
    ),
    "relay": StreamCommand(relay.RelayJob, FEED, relay.RelayJob.report),
    "fan-out": StreamCommand(relay.FanOutJob, FEED, relay.FanOutJob.account),
    "consume": StreamCommand(
        relay.ConsumeJob, MESSAGES, lambda job: job.messages.read(), "latest"
    ),
    "latency": StreamCommand(
        relay.LatencyJob, FEED + TWEETS, lambda job: job.pairs.read()
    ),
    "leaderboard": StreamCommand(leaderboards.LeaderboardJob, TWEETS, start="latest"),
    "snapshots": StreamCommand(leaderboards.SnapshotJob, TWEETS),
    "hashtag-totals": StreamCommand(
        leaderboards.HashtagTotalsJob, TWEETS, _read_stored_table
    ),
    "distinct-tweets": StreamCommand(
        leaderboards.DistinctTweetsJob, TWEETS, lambda job: job.board()
    ),
    "topic-trending": StreamCommand(
        leaderboards.TopicTrendingJob, TWEETS, lambda job: job.lists()
    ),
    "heavy-hitters": StreamCommand(
        leaderboards.HeavyHittersJob, TWEETS, lambda job: job.heavy_hitters()
    ),
    "drain": StreamCommand(ingest.RawLinesJob, LINES),
    "ingest-feed": StreamCommand(ingest.FeedIngestJob, LINES),
    "ingest-csv": StreamCommand(ingest.CsvIngestJob, LINES),
    "ingest-logs": StreamCommand(ingest.LogIngestJob, LINES),
    "ingest-topic-logs": StreamCommand(ingest.TopicLogIngestJob, MESSAGES),
    "ingest-topic-tweets": StreamCommand(ingest.TopicTweetIngestJob, TWEETS),
    "repair-payloads": StreamCommand(ingest.PayloadRepairJob, TWEETS),
    "schema-audit": StreamCommand(stores.SchemaAuditJob, TWEETS, _read_stored_table),
    "store": StreamCommand(stores.TweetStoreJob, FEED, stores.TweetStoreJob.tweets),
    "store-topic": StreamCommand(
        stores.TopicTweetStoreJob, TWEETS, stores.TopicTweetStoreJob.tweets
    ),
    "store-feed-files": StreamCommand(
        stores.FeedTweetStoreJob, LINES, stores.FeedTweetStoreJob.tweets
    ),
    "latest-values": StreamCommand(
        stores.LatestValuesJob, MESSAGES, stores.LatestValuesJob.values
    ),
    "running-word-count": StreamCommand(stores.WordCountJob, LINES, _read_stored_table),
    "top-paths": StreamCommand(traffic.TopPathsJob, LINES, traffic.TopPathsJob.lists),
    "error-alarm": StreamCommand(traffic.ErrorAlarmJob, LINES),
    "visits": StreamCommand(traffic.VisitsJob, LINES, traffic.VisitsJob.visits),
}


def _make_optional_converter(
    sentinel: str, convert: Callable[[str], Any]
) -> Callable[[str], Any]:
    def parse_optional(text: str) -> Any:
        return None if text == sentinel else convert(text)

    return parse_optional


# Maps each job setting to its (CLI flag, value converter, help text).
_OPTIONS: dict[str, tuple[str, Callable[[str], Any], str]] = {
    "width": ("--batch", seconds, "length of a batch"),
    "delay_ms": (
        "--delay",
        _make_optional_converter("end", seconds),
        "wait for stragglers this long, or to 'end'",
    ),
    "idle_ms": (
        "--idle",
        seconds,
        "silence after which batches close by the time of day",
    ),
    "lateness_ms": ("--lateness", seconds, "delay from which a tweet is late"),
    "gap_ms": ("--gap", seconds, "longest silence within a burst or visit"),
    "half_life_ms": (
        "--half-life",
        seconds,
        "time in which a use loses half its weight",
    ),
    "within_ms": ("--within", seconds, "greatest distance of a pair"),
    "keep_ms": ("--keep", seconds, "age at which a batch is removed"),
    "keep": (
        "--keep",
        _make_optional_converter("all", int),
        "boards to keep on storage, or 'all'",
    ),
    "lang": (
        "--lang",
        _make_optional_converter("each", str),
        "language code, or 'each' for all of them",
    ),
    "tagged_lang": (
        "--tagged-lang",
        str,
        "relay only tweets of this language with a hashtag",
    ),
    "rows": ("--rows", int, "texts to show per batch"),
    "top": ("--top", int, "length of a list"),
    "limit": (
        "--limit",
        _make_optional_converter("none", int),
        "stop above this many tweets, or 'none'",
    ),
    "layout": ("--layout", str, "files per batch: one_file, few_files or as_is"),
    "history": ("--history", int, "minutes to compare with"),
    "factor": ("--factor", int, "multiple of the average that is a surge"),
    "minimum": ("--minimum", int, "least count worth reporting"),
    "share": ("--share", float, "share of errors above which the alarm is raised"),
    "counters": ("--counters", int, "hashtags to keep count of"),
}


def register(subparsers) -> None:
    for name, command in COMMANDS.items():
        summary = get_docstring_summary(command.job)
        parser = subparsers.add_parser(name, help=summary, description=summary)
        parser.add_argument(
            "--folder", required=True, metavar="PATH", help="for output and state"
        )
        _add_input_arguments(parser, command)
        _add_settings_arguments(parser, command)
        _add_schedule_arguments(parser, command)
        if command.result is not None:
            add_export_arguments(parser)
        parser.set_defaults(run=_run_stream_command)


def _add_input_arguments(parser: ArgumentParser, command: StreamCommand) -> None:
    if "feed" in command.inputs:
        parser.add_argument(
            "--feed", required=True, metavar="PATH", help="where tweets land"
        )
        parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    if "lines" in command.inputs:
        parser.add_argument(
            "--input", required=True, metavar="PATH", help="where text files land"
        )
        parser.add_argument(
            "--numbered", action="store_true", help="lines start with a number"
        )
    if command.inputs != (command.subscription,):
        limits = parser.add_mutually_exclusive_group()
        limits.add_argument(
            "--max-files", type=int, help="most files to take in one delivery"
        )
        limits.add_argument(
            "--max-bytes", type=size, help="most bytes to take in one, such as 512m"
        )
        parser.add_argument(
            "--move-to", metavar="PATH", help="where to move files once loaded"
        )
    if command.subscription or "broker" in command.settings:
        add_broker_arguments(parser, command.subscription or command.settings["topic"])
    if command.subscription:
        parser.add_argument(
            "--start",
            choices=["earliest", "latest"],
            default=command.start,
            help="where a new job begins; a restart goes on where it was (default: %(default)s)",
        )


def _add_settings_arguments(parser: ArgumentParser, command: StreamCommand) -> None:
    for name, default in command.settings.items():
        if name in _OPTIONS:
            flag, convert, help_text = _OPTIONS[name]
            is_duration = name == "width" or name.endswith("_ms")
            default_label = (
                f"{default / SECOND:g} seconds"
                if is_duration and default is not None
                else default
            )
            parser.add_argument(
                flag,
                dest=name,
                type=convert,
                default=default,
                metavar="SECONDS" if is_duration else flag[2:].upper(),
                help=f"{help_text} (default: {default_label})",
            )
        elif name == "window":
            for flag, value in (
                ("--window", default.length),
                ("--slide", default.slide),
            ):
                help_text = f"default: {value / SECOND:g}"
                parser.add_argument(
                    flag, type=seconds, default=value, metavar="SECONDS", help=help_text
                )
        elif name == "log_changes":
            help_text = "also write the windows that each delivery changes"
            parser.add_argument("--log-changes", action="store_true", help=help_text)
        elif name == "output":
            parser.add_argument("--to", choices=["table", "stdout"], default="table")


def _add_schedule_arguments(parser: ArgumentParser, command: StreamCommand) -> None:
    interval_ms = command.job.usual_interval_ms
    triggers = parser.add_mutually_exclusive_group()
    triggers.add_argument(
        "--every",
        type=seconds,
        default=interval_ms,
        metavar="SECONDS",
        help=f"take new input this often, until stopped (default: {interval_ms // SECOND})",
    )
    triggers.add_argument(
        "--once", action="store_true", help="take the input that is waiting, and end"
    )
    triggers.add_argument(
        "--finish", action="store_true", help="the same, for input that is complete"
    )


def build_job(
    spark: SparkSession, args: Namespace, command: StreamCommand
) -> StreamJob:
    setting_factories = {
        "window": lambda: SlidingWindow(args.window, args.slide),
        "broker": lambda: create_broker(spark, args),
        "output": lambda: print_messages if args.to == "stdout" else None,
    }
    settings = {
        name: (
            setting_factories[name]()
            if name in setting_factories
            else getattr(args, name)
        )
        for name in command.settings
    }
    return command.job(spark, args.folder, **settings)


def _open(spark: SparkSession, args: Namespace, source: str) -> JobInput:
    if source not in FEED + LINES:
        return create_broker(spark, args).subscribe(
            [args.topic], args.start, args.folder
        )
    ingest_options = IngestOptions(args.max_files, args.max_bytes, args.move_to)
    if source == "feed":
        return tweet_file_source(spark, args.feed, args.format, ingest_options)
    return line_file_source(spark, args.input, args.numbered, ingest_options)


@contextmanager
def _stop_on_signal(job: StreamJob) -> Iterator[list[int]]:
    """On SIGINT or SIGTERM, stop the job gracefully after its current micro-batch."""
    received_signals: list[int] = []

    def handle_signal(signum: int, _frame: Any) -> None:
        received_signals.append(signum)
        job.stop()

    previous_handlers = {
        signum: signal.signal(signum, handle_signal)
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield received_signals
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _run_stream_command(spark: SparkSession, args: Namespace) -> None:
    command = COMMANDS[args.command]
    job = build_job(spark, args, command)
    inputs = [_open(spark, args, source) for source in command.inputs]
    with _stop_on_signal(job) as received_signals:
        job.run(*inputs, every_ms=None if args.once or args.finish else args.every)
    if received_signals:
        return
    if args.finish:
        job.finish()
    if command.result is not None and getattr(args, "to", "table") == "table":
        export(command.result(job), args)
